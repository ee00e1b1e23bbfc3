"""Sync bookkeeping from the audit log: entity state, extraction windows,
cycle summaries and the operations views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

ENTITIES = ["invoices", "orders", "products", "customers", "inventory"]
FIRST_RUN_DAYS = {"inventory": 1}
DEFAULT_FIRST_RUN_DAYS = 30
FULL_REFRESH_DAYS = 365
FINISHED = ["SUCCESS", "FAILED"]


def sync_state(history: DataFrame) -> DataFrame:
    """Per source and entity with a finished attempt: cursor, last run,
    counts of the last success and the last failure's message.

    The cursor is the window end of the latest success, else the window start
    of the first attempt; running attempts are ignored. One aggregate pass.
    """
    done = history.filter(F.col("status").isin(*FINISHED))
    order = F.struct("started_at", "sync_id")
    ok = F.col("status") == "SUCCESS"
    agg = done.groupBy("source_system", "entity_name").agg(
        F.max_by(F.struct("finished_at", "status", "error_message"), order).alias("_last"),
        F.max_by(F.struct("sync_window_to", "rows_fetched", "rows_upserted"), F.when(ok, order)).alias("_ok"),
        F.min_by(F.col("sync_window_from"), order).alias("_first_from"),
    )
    return agg.select(
        "source_system", "entity_name",
        F.coalesce(F.col("_ok.sync_window_to"), F.col("_first_from")).alias("last_synced_at"),
        F.col("_last.finished_at").alias("last_run_at"),
        F.col("_last.status").alias("last_run_status"),
        F.coalesce(F.col("_ok.rows_fetched"), F.lit(0)).cast("int").alias("rows_fetched"),
        F.coalesce(F.col("_ok.rows_upserted"), F.lit(0)).cast("int").alias("rows_upserted"),
        F.when(F.col("_last.status") == "FAILED", F.col("_last.error_message")).alias("error_message"),
    )


def sync_windows(spark: SparkSession, state: DataFrame, now: dt.datetime, entities=ENTITIES,
                 source_system: str = "kiotviet", full_refresh: bool = False) -> DataFrame:
    """Next extraction window per listed entity: from the stored cursor (or a
    first-run lookback), to ``now``; a full refresh restarts entities that have
    state 365 days back."""
    wanted = spark.createDataFrame(
        [(e, now - dt.timedelta(days=FIRST_RUN_DAYS.get(e, DEFAULT_FIRST_RUN_DAYS))) for e in entities],
        "entity_name string, _lookback timestamp_ntz",
    )
    st = state.filter(F.col("source_system") == source_system).select("entity_name", "last_synced_at", F.lit(True).alias("_s"))
    joined = wanted.join(F.broadcast(st), "entity_name", "left")
    has_state = F.coalesce(F.col("_s"), F.lit(False))
    start = F.col("last_synced_at")
    if full_refresh:
        start = F.lit(now - dt.timedelta(days=FULL_REFRESH_DAYS)).cast("timestamp_ntz")
    return joined.select(
        "entity_name",
        F.when(has_state, start).otherwise(F.col("_lookback")).alias("window_from"),
        F.lit(now).cast("timestamp_ntz").alias("window_to"),
        has_state.alias("has_state"),
    )


def cycle_start(ts: F.Column, minutes: int = 15) -> F.Column:
    """Start of the fixed ``minutes`` interval containing ``ts``."""
    return F.date_trunc("hour", ts) + F.make_dt_interval(
        F.lit(0), F.lit(0), (F.floor(F.minute(ts) / minutes) * minutes).cast("int"), F.lit(0)
    )


def sync_cycle_summary(history: DataFrame, minutes: int = 15) -> DataFrame:
    """Per source and polling cycle: totals, failures, the over-half-failed
    alarm and whether anything changed (so marts need a refresh)."""
    done = history.filter(F.col("status").isin(*FINISHED))
    start = cycle_start(F.col("started_at"), minutes).cast("timestamp_ntz").alias("cycle_start")
    return summarise_attempts(done.groupBy("source_system", start))


def summarise_attempts(attempts: GroupedData) -> DataFrame:
    """Totals, failures, alarm and need of a refresh for each group of attempts."""
    agg = attempts.agg(
        F.count(F.lit(1)).alias("entities"),
        F.coalesce(F.sum("rows_fetched"), F.lit(0)).cast("long").alias("total_fetched"),
        F.coalesce(F.sum("rows_upserted"), F.lit(0)).cast("long").alias("total_upserted"),
        F.count_if(F.col("status") == "FAILED").alias("failed_count"),
    )
    return agg.withColumn("alarm", F.col("failed_count") > F.col("entities") * F.lit(0.5)).withColumn(
        "needs_refresh", F.col("total_upserted") > 0)


def recent_syncs(history: DataFrame, n: int = 10) -> DataFrame:
    return history.orderBy(F.col("started_at").desc(), F.col("sync_id").desc()).limit(n).select(
        "sync_id", "entity_name", "started_at", "status", "rows_fetched", "rows_upserted", "duration_ms", "error_message"
    )


def sync_status(state: DataFrame) -> DataFrame:
    return state.orderBy("entity_name", "source_system")


def sync_throughput(history: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Rows upserted per entity by successful attempts started in the last
    hour before ``now`` (default: the log's latest start), largest first."""
    if now is None:
        now = history.agg(F.max("started_at").alias("now")).first()["now"]
        if now is None:
            return history.limit(0).select("entity_name", F.lit(0).cast("long").alias("upserted_last_hour"))
    since = F.lit(now - dt.timedelta(hours=1)).cast("timestamp_ntz")
    recent = history.filter((F.col("status") == "SUCCESS") & (F.col("started_at") >= since))
    return (
        recent.groupBy("entity_name").agg(F.sum("rows_upserted").cast("long").alias("upserted_last_hour"))
        .orderBy(F.col("upserted_last_hour").desc(), "entity_name")
    )
