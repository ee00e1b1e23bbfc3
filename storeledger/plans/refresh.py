"""Scheduled jobs: the daily model rebuild and the fifteen-minute POS polling
cycle."""

from __future__ import annotations

import datetime as dt
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import sync
from storeledger.plans import REPORT_DATE
from storeledger.plans import quality as QP
from storeledger.session import new_work_dir
from storeledger.sources.tables import TableSet, read_table
from storeledger.sources.target_table import TargetTable
from storeledger.streaming import sync_jobs

#: Landed pages and target table of each entity, in the order of their syncs.
POLLED = {
    "invoices": ("invoice_pages", "order_lines"),
    "orders": ("preorder_pages", "order_lines"),
    "products": ("product_pages", "product_catalog"),
    "customers": ("customer_pages", "customers"),
    "inventory": ("product_pages", "stock_snapshots"),
}
CATCH_UP = tuple(dt.datetime(year, month, 1, 12) for year, month in ((2025, 10), (2025, 11), (2025, 12), (2026, 1)))


class QualityGateError(RuntimeError):
    """Raised by a refresh when declared quality rules fail."""


def daily_refresh(spark: SparkSession, tables_dir: str | TableSet, as_of: dt.date = REPORT_DATE,
                  out_dir: str | None = None, fail_on_violations: bool = True) -> DataFrame:
    """After the spreadsheet load, rebuild the customer table, every staging model,
    intermediate table and mart (each written once, then read back), run all
    declared rules on them, store their report and return it. ``tables_dir`` may be
    a ``TableSet`` that reads ``order_lines`` from where the load wrote them.
    With ``fail_on_violations`` broken rules raise ``QualityGateError``, once all
    is written. Forecasts must be fresh on ``as_of``."""
    out_dir = out_dir or new_work_dir(spark, "daily-refresh")
    report = QP.failures_by_column(spark, *QP.write_models(spark, tables_dir, as_of, f"{out_dir}/models"), as_of)
    report.write.mode("overwrite").parquet(f"{out_dir}/quality_report")
    report = spark.read.parquet(f"{out_dir}/quality_report")
    broken = [f"{r['table_name']}.{r['column_name']} {r['rule']}" for r in report.where("failures > 0").collect()]
    if broken and fail_on_violations:
        raise QualityGateError(f"quality rules failed ({'; '.join(broken)}); report at {out_dir}/quality_report")
    return report


def daily_refresh_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily refresh, which here reports broken rules and doesn't fail on them."""
    return daily_refresh(spark, tables_dir, fail_on_violations=False)


def run_cycle(spark: SparkSession, tables_dir: str, now: dt.datetime, out_dir: str) -> list[dict]:
    """Sync every entity from its stored cursor up to ``now``, one after another.

    All cycles with the same ``out_dir`` share their tables and their log; invoices
    and orders share ``order_lines``. An entity that fails is logged, keeps its
    cursor, and doesn't stop the others. After a change, all models but the
    forecast mart are rebuilt. Returns the log rows of this cycle's attempts.
    """
    log_path = f"{out_dir}/sync_log"
    spark.createDataFrame([], sync_jobs.SYNC_LOG_SCHEMA).write.mode("ignore").parquet(log_path)
    earlier = read_table(spark, tables_dir, "sync_log").where(F.col("started_at") < F.lit(now).cast("timestamp_ntz"))
    own = sync_jobs.sync_log(spark, out_dir)
    state = sync.sync_state(earlier.select(*own.columns).unionByName(own))
    windows = {r["entity_name"]: r["window_from"] for r in sync.sync_windows(spark, state.where("last_synced_at is not null"), now).collect()}

    tables = {
        "order_lines": sync_jobs.entity_table("invoices", read_table(spark, tables_dir, "order_lines"), f"{out_dir}/order_lines"),
        "product_catalog": sync_jobs.entity_table("products", read_table(spark, tables_dir, "product_catalog"), f"{out_dir}/product_catalog"),
        "customers": sync_jobs.entity_table("customers", sync_jobs.empty_table(spark, "customers"), f"{out_dir}/customers"),
        "stock_snapshots": sync_jobs.stock_table(read_table(spark, tables_dir, "stock_snapshots"), f"{out_dir}/stock_snapshots"),
    }

    def load(entity: str, attempt: str) -> tuple[int, int]:
        source, target = POLLED[entity]
        fetched_at, until = F.col("fetched_at"), F.lit(now).cast("timestamp_ntz")
        pages = read_table(spark, tables_dir, source).where(fetched_at < until)
        if entity == "inventory":
            return sync_jobs.load_stock(pages, tables[target], attempt, now.date(), now)
        pages = pages.where(fetched_at >= F.lit(windows[entity]).cast("timestamp_ntz"))
        return sync_jobs.load_pages(entity, pages, tables[target], attempt, now)

    attempts = [sync_jobs.logged(spark, log_path, entity, (windows[entity], now), partial(load, entity))[0] for entity in POLLED]
    if sum(a["status"] == "FAILED" for a in attempts) > len(attempts) / 2:
        logging.getLogger(__name__).error("Over half of the entities failed to sync up to %s", now)
    if any(a["rows_upserted"] for a in attempts):
        rebuild_models(spark, tables_dir, tables, now.date(), f"{out_dir}/models/{dt.datetime.now():%Y%m%dT%H%M%S%f}")
    return attempts


def rebuild_models(spark: SparkSession, tables_dir: str, tables: dict[str, TargetTable], as_of: dt.date, out_dir: str) -> None:
    """Write every model but the forecast mart, from ``tables`` as the syncs left them."""
    merged = TableSet(str(tables_dir), tuple((name, table.path) for name, table in tables.items() if table.exists()))
    QP.write_models(spark, merged, as_of, out_dir, tables["customers"].current(), leave_out=("mart_demand_forecast", "raw_customers"))


def polling_cycle(spark: SparkSession, tables_dir: str, now: dt.datetime = CATCH_UP[-1], out_dir: str | None = None) -> DataFrame:
    """One polling cycle up to ``now``; returns its summary."""
    attempts = run_cycle(spark, tables_dir, now, out_dir or new_work_dir(spark, "polling-cycle"))
    return sync.summarise_attempts(spark.createDataFrame(attempts, sync_jobs.SYNC_LOG_SCHEMA).groupBy())


def polling_catch_up(spark: SparkSession, tables_dir: str, cycles: tuple[dt.datetime, ...] = CATCH_UP, out_dir: str | None = None) -> DataFrame:
    """Successive polling cycles, each from where the last one ended; one row per
    cycle and entity."""
    out_dir = out_dir or new_work_dir(spark, "polling-catch-up")
    attempts = [a for now in cycles for a in run_cycle(spark, tables_dir, now, out_dir)]
    return spark.createDataFrame(attempts, sync_jobs.SYNC_LOG_SCHEMA).select(
        F.col("sync_window_to").alias("window_to"), "entity_name", F.col("sync_window_from").alias("window_from"), "status",
        F.col("rows_fetched").cast("long").alias("rows_fetched"), F.col("rows_upserted").cast("long").alias("rows_upserted"))
