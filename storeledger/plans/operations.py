"""Sync operations views from the audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import sync
from storeledger.sources.tables import read_table

WINDOW_NOW = dt.datetime(2026, 1, 1)


def sync_state_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and entity: cursor, last run, counts and error."""
    return sync.sync_state(read_table(spark, tables_dir, "sync_log"))


SYNC_STATE_REBUILD_SQL = ("WITH f AS (SELECT * FROM sync_log WHERE status IN ('SUCCESS', 'FAILED')), "
    "last AS (SELECT source_system, entity_name, arg_max(finished_at, (started_at, sync_id)) AS last_run_at, "
    "arg_max(status, (started_at, sync_id)) AS last_run_status, arg_max(error_message, (started_at, sync_id)) AS err, "
    "arg_min(sync_window_from, (started_at, sync_id)) AS first_from FROM f GROUP BY 1, 2), "
    "ok AS (SELECT source_system, entity_name, arg_max(sync_window_to, (started_at, sync_id)) AS wto, "
    "arg_max(rows_fetched, (started_at, sync_id)) AS rf, arg_max(rows_upserted, (started_at, sync_id)) AS ru "
    "FROM f WHERE status = 'SUCCESS' GROUP BY 1, 2) "
    "SELECT l.source_system, l.entity_name, coalesce(o.wto, l.first_from) AS last_synced_at, l.last_run_at, l.last_run_status, "
    "CAST(coalesce(o.rf, 0) AS INT) AS rows_fetched, CAST(coalesce(o.ru, 0) AS INT) AS rows_upserted, "
    "CASE WHEN l.last_run_status = 'FAILED' THEN l.err END AS error_message "
    "FROM last l LEFT JOIN ok o USING (source_system, entity_name)")


def sync_windows(spark: SparkSession, tables_dir: str, now: dt.datetime = WINDOW_NOW,
                 full_refresh: bool = False) -> DataFrame:
    """Next extraction window of every POS entity."""
    state = sync.sync_state(read_table(spark, tables_dir, "sync_log"))
    return sync.sync_windows(spark, state, now, full_refresh=full_refresh)


def sync_cycle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 15-minute polling cycle: totals, failures, alarm and refresh flag."""
    return sync.sync_cycle_summary(read_table(spark, tables_dir, "sync_log"))


SYNC_CYCLE_SUMMARY_SQL = ("SELECT source_system, cycle_start, count(*) AS entities, CAST(coalesce(sum(rows_fetched), 0) AS BIGINT) AS total_fetched, "
    "CAST(coalesce(sum(rows_upserted), 0) AS BIGINT) AS total_upserted, count(*) FILTER (WHERE status = 'FAILED') AS failed_count, "
    "count(*) FILTER (WHERE status = 'FAILED') > 0.5 * count(*) AS alarm, coalesce(sum(rows_upserted), 0) > 0 AS needs_refresh "
    "FROM (SELECT *, date_trunc('hour', started_at) + INTERVAL 1 MINUTE * (15 * (minute(started_at) // 15)) AS cycle_start "
    "FROM sync_log WHERE status IN ('SUCCESS', 'FAILED')) t GROUP BY 1, 2")


def recent_syncs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten latest sync attempts."""
    return sync.recent_syncs(read_table(spark, tables_dir, "sync_log"))


RECENT_SYNCS_SQL = ("SELECT sync_id, entity_name, started_at, status, rows_fetched, rows_upserted, duration_ms, error_message "
    "FROM sync_log ORDER BY started_at DESC, sync_id DESC LIMIT 10")


def sync_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sync state ordered by entity."""
    return sync.sync_status(sync.sync_state(read_table(spark, tables_dir, "sync_log")))


SYNC_STATUS_SQL = SYNC_STATE_REBUILD_SQL + " ORDER BY entity_name, source_system"


def sync_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows upserted per entity in the log's last hour."""
    return sync.sync_throughput(read_table(spark, tables_dir, "sync_log"))


SYNC_THROUGHPUT_SQL = ("SELECT entity_name, CAST(sum(rows_upserted) AS BIGINT) AS upserted_last_hour FROM sync_log WHERE status = 'SUCCESS' "
    "AND started_at >= (SELECT max(started_at) FROM sync_log) - INTERVAL 1 HOUR GROUP BY 1 ORDER BY 2 DESC, 1")
