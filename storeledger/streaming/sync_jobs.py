"""Incremental sync: landed page files -> normalised rows -> stored tables.

Pages arrive as a stream, or as the pages of a time window. Either way a batch is
merged into its table, of which only the touched partitions are written, and adds one
row to the sync log. A failed attempt is logged as FAILED and stays in the log when it
is repeated. Late edits are simply merged; no watermark drops them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import normalize
from storeledger.sources.api_pages import page_records, page_schema
from storeledger.sources.target_table import TargetTable, number_block

SYNC_LOG_SCHEMA = (
    "sync_id bigint, source_system string, entity_name string, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "duration_ms int, status string, rows_fetched int, rows_upserted int, error_message string, "
    "sync_window_from timestamp_ntz, sync_window_to timestamp_ntz"
)


@dataclass(frozen=True)
class Entity:
    """How an entity's records become rows of its table."""
    normalizer: Callable[[DataFrame], DataFrame]
    key: str
    stamped: bool = True


ENTITIES = {
    "invoices": Entity(normalize.invoice_lines, "order_id"),
    "orders": Entity(normalize.preorder_lines, "order_id"),
    "products": Entity(normalize.normalize_products, "product_code"),
    "customers": Entity(normalize.normalize_customers, "customer_id", stamped=False),
}


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A file source needs a folder or glob; a single file becomes a glob
    that matches just that file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def empty_table(spark: SparkSession, entity: str) -> DataFrame:
    """An empty table with the entity's normalised column types."""
    rows = ENTITIES[entity].normalizer(page_records(spark.createDataFrame([], page_schema(entity)))).drop("_seq")
    if ENTITIES[entity].stamped:
        rows = rows.withColumns({"_row_hash": F.lit(None).cast("string"), "ingested_at": F.lit(None).cast("timestamp_ntz")})
    return rows


def logged(spark: SparkSession, log_path: str, entity: str, window: tuple[dt.datetime | None, dt.datetime | None],
           load: Callable[[str], tuple[int, int]], source_system: str = "kiotviet") -> tuple[dict, Exception | None]:
    """Run ``load`` (attempt id -> rows fetched, rows upserted) and append one row
    to the sync log, whether it fails or not. Returns that row and the error."""
    started, attempt, error, fetched, upserted = dt.datetime.now(), uuid.uuid4(), None, 0, 0
    try:
        fetched, upserted = load(attempt.hex)
    except Exception as exc:
        error = exc
    finished = dt.datetime.now()
    row = {
        "sync_id": attempt.int >> 65, "source_system": source_system, "entity_name": entity, "started_at": started,
        "finished_at": finished, "duration_ms": int((finished - started).total_seconds() * 1000),
        "status": "FAILED" if error else "SUCCESS", "rows_fetched": fetched, "rows_upserted": upserted,
        "error_message": str(error) if error else None, "sync_window_from": window[0], "sync_window_to": window[1],
    }
    spark.createDataFrame([row], SYNC_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    return row, error


def load_pages(entity: str, pages: DataFrame, table: TargetTable, attempt: str, load_time: dt.datetime) -> tuple[int, int]:
    """Merge the records of ``pages``; returns the records read and keys changed."""
    records = page_records(pages)
    return records.count(), table.merge(ENTITIES[entity].normalizer(records), attempt, load_time)


def load_stock(product_pages: DataFrame, table: TargetTable, attempt: str, day: dt.date, load_time: dt.datetime) -> tuple[int, int]:
    """Replace the stock rows of ``day`` by the last entry of each product."""
    records = page_records(product_pages)
    rows = normalize.inventory_snapshot(normalize.flatten_inventory(records), day).withColumn("_seq", F.lit(load_time).cast("timestamp_ntz"))
    return records.select(F.explode("inventories")).count(), table.merge(rows, attempt, load_time, restamp=True)


def entity_table(entity: str, stored: DataFrame, path: str) -> TargetTable:
    """The table that an entity's syncs keep."""
    key = ENTITIES[entity].key
    return TargetTable(stored, path, [key], number_block(key))


def stock_table(stock: DataFrame, path: str) -> TargetTable:
    """Stock snapshots by day, of which a later load replaces an earlier one."""
    return TargetTable(stock, path, ["snapshot_date", "product_code"], F.col("snapshot_date").cast("string"), "timestamp_ntz")


def run_entity_sync(spark: SparkSession, entity: str, pages_path: str, initial: DataFrame | None, out_dir: str,
                    source_system: str = "kiotviet", fmt: str = "parquet", available_now: bool = True,
                    interval: str = "15 minutes", await_result: bool = True):
    """Start (and with ``available_now``, finish) the entity's stream.

    Output lives under ``out_dir``: ``table``, ``sync_log`` (one row per
    attempt) and ``checkpoint``. A failed batch ends the stream with its error;
    the next start repeats it. Returns the current table when the stream was run
    to completion, else the running query.
    """
    stored = initial if initial is not None else empty_table(spark, entity)
    table = entity_table(entity, stored, f"{out_dir}/table")
    source = spark.readStream.schema(page_schema(entity)).format(fmt).load(stream_source_path(spark, pages_path))

    def process(batch: DataFrame, _: int) -> None:
        batch = batch.persist()
        try:
            window = tuple(batch.agg(F.min("fetched_at"), F.max("fetched_at")).first())
            _, error = logged(spark, f"{out_dir}/sync_log", entity, window,
                              lambda attempt: load_pages(entity, batch, table, attempt, dt.datetime.now()), source_system)
        finally:
            batch.unpersist()
        if error:
            raise error

    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if not (available_now and await_result):
        return query
    query.awaitTermination()
    return table.current()


def sync_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SYNC_LOG_SCHEMA).parquet(f"{out_dir}/sync_log")


def run_inventory_sync(spark: SparkSession, product_pages: DataFrame, stock: DataFrame, as_of: dt.date,
                       out_dir: str, source_system: str = "kiotviet", load_time: dt.datetime | None = None) -> DataFrame:
    """Replace the stock rows of ``as_of``; other days are written by the first load
    only. Returns the whole table. An error is logged and raised."""
    table, now = stock_table(stock, f"{out_dir}/table"), load_time or dt.datetime.now()
    _, error = logged(spark, f"{out_dir}/sync_log", "inventory", (None, now),
                      lambda attempt: load_stock(product_pages, table, attempt, as_of, now), source_system)
    if error:
        raise error
    return table.current()
