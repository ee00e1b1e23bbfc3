"""Ingestion jobs: landed API pages, spreadsheets, merges and syncs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.columns import row_digest
from storeledger.operators import merge, normalize, reconcile
from storeledger.operators.product_versions import product_versions
from storeledger.plans import REPORT_DATE
from storeledger.session import new_work_dir
from storeledger.sources import api_pages, sheets
from storeledger.sources.tables import read_table, table_path, write_table
from storeledger.streaming import sync_jobs

log = logging.getLogger(__name__)

ORDER_LINE_BUSINESS = normalize.LINE_COLUMNS
CHANGED_SINCE = dt.datetime(2025, 12, 1)
CHANGED_BRANCHES = [101, 103]


def api_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed invoice record with its origin and line/payment counts."""
    return api_pages.invoice_record_summary(read_table(spark, tables_dir, "invoice_pages"))


def invoices_changed_since(spark: SparkSession, tables_dir: str, since: dt.datetime = CHANGED_SINCE,
                           branch_ids: list[int] | None = CHANGED_BRANCHES) -> DataFrame:
    """Invoice records modified at or after ``since`` in the given branches."""
    recs = api_pages.page_records(read_table(spark, tables_dir, "invoice_pages"))
    return api_pages.changed_since(recs, since, branch_ids).select(
        "file_name", "record_pos", "id", "code", F.col("branchId").alias("branch_id"), "modified_at"
    )


def invoice_lines_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed invoices as order lines, the last version of each line id winning."""
    lines = normalize.invoice_lines(api_pages.page_records(read_table(spark, tables_dir, "invoice_pages")))
    return normalize.last_per_key(lines, ["order_id"], ["_seq"] + ORDER_LINE_BUSINESS).select(*ORDER_LINE_BUSINESS)


def order_line_row_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change digest of every loaded order line."""
    lines = read_table(spark, tables_dir, "order_lines")
    return lines.select("order_id", row_digest(lines, ORDER_LINE_BUSINESS).alias("row_hash"))


def workbook_sheet_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed order workbooks as sheet rows, the input of the header mapping.

    Files that can't be read give no rows. They are listed with their error in
    ``unreadable_files`` under ``out_dir``, and a warning gives their number.
    """
    out_dir = out_dir or new_work_dir(spark, "workbooks")
    parsed = sheets.workbook_rows(read_table(spark, tables_dir, "workbook_files"))
    parsed.write.mode("overwrite").parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    unreadable = parsed.where("error is not null").select("file_name", "error")
    unreadable.write.mode("overwrite").parquet(f"{out_dir}/unreadable_files")
    count = spark.read.parquet(f"{out_dir}/unreadable_files").count()
    if count:
        log.warning("%d workbooks can't be read, see %s/unreadable_files", count, out_dir)
    return parsed.where("error is null").drop("error")


def sheet_header_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spreadsheet file: chosen sheet, mapped, dropped and missing columns."""
    return sheets.map_headers(read_table(spark, tables_dir, "sheet_rows"))


def sheet_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spreadsheet file: rows read, kept and dropped."""
    return sheets.sheet_load_counts(read_table(spark, tables_dir, "sheet_rows"))


def sheet_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned spreadsheet order lines with their file and row."""
    return sheets.sheet_order_rows(read_table(spark, tables_dir, "sheet_rows")).select(
        "file_name", "row_num", *ORDER_LINE_BUSINESS)


def _sheet_batch(spark, tables_dir):
    rows = sheets.sheet_order_rows(read_table(spark, tables_dir, "sheet_rows"))
    return rows.withColumn("_seq", F.struct("file_name", "row_num", "sheet_index"))


def upsert_outcome_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inserted, updated and skipped spreadsheet rows against order_lines.
    The cleaned batch is written once under ``out_dir``, so it is parsed once."""
    out_dir = out_dir or new_work_dir(spark, "sheet-outcomes")
    _sheet_batch(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/batch")
    batch = spark.read.parquet(f"{out_dir}/batch")
    target = read_table(spark, tables_dir, "order_lines")
    cols = [c for c in ORDER_LINE_BUSINESS if c != "order_id"]
    return merge.outcome_counts(merge.upsert_outcomes(target, batch, ["order_id"], cols, "_seq", "_supplied"))


def sheet_order_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     load_time: dt.datetime | None = None) -> DataFrame:
    """Daily spreadsheet load: merge every cleaned row into order_lines, write
    the cleaned batch, the table and its inserted/updated/skipped counts under
    ``out_dir``, return the table. A later load with the same ``out_dir`` goes on from
    that table, and writes only the partitions that hold its orders."""
    out_dir = out_dir or new_work_dir(spark, "sheet-load")
    # The cleaned rows feed both the merge and the outcome counts: parse once.
    _sheet_batch(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/batch")
    batch = spark.read.parquet(f"{out_dir}/batch")
    table = sync_jobs.entity_table("invoices", read_table(spark, tables_dir, "order_lines"), f"{out_dir}/order_lines")
    cols = [c for c in ORDER_LINE_BUSINESS if c != "order_id"]
    # Rows are compared with the table as it was before the load.
    outcomes = merge.upsert_outcomes(table.near(batch), batch, ["order_id"], cols, "_seq", "_supplied")
    merge.outcome_counts(outcomes).write.mode("overwrite").parquet(f"{out_dir}/load_counts")
    table.rewrite(batch, lambda lines: merge.upsert(lines, batch, ["order_id"], cols, "_seq", "_supplied", load_time=load_time, keep=["_seq", "_load"]))
    return table.current()


def invoice_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that differ between the landed invoices and the loaded sales."""
    records = api_pages.page_records(read_table(spark, tables_dir, "invoice_pages"))
    return reconcile.invoice_differences(records, read_table(spark, tables_dir, "order_lines"))


def invoice_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   load_time: dt.datetime | None = None) -> DataFrame:
    """Correct the loaded sales where they differ from the landed invoices. Writes
    ``order_lines`` and ``deleted_lines`` under ``out_dir``; returns the lines."""
    out_dir = out_dir or new_work_dir(spark, "invoice-repair")
    records = api_pages.page_records(read_table(spark, tables_dir, "invoice_pages"))
    table = sync_jobs.entity_table("invoices", read_table(spark, tables_dir, "order_lines"), f"{out_dir}/order_lines")
    reconcile.repair_lines(records, table, f"{out_dir}/deleted_lines", load_time or dt.datetime.now())
    return table.current()


def product_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each product to ``product_history`` under ``out_dir``."""
    path = f"{out_dir or new_work_dir(spark, 'product-history')}/product_history"
    write_table(product_versions(api_pages.page_records(read_table(spark, tables_dir, "product_pages"))), path)
    return spark.read.parquet(path)


def branch_stock_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed product record and branch stock entry."""
    recs = api_pages.page_records(read_table(spark, tables_dir, "product_pages"))
    return normalize.flatten_inventory(recs).select(
        "file_name", "record_pos", "stock_pos", "product_code", "branch_id", "branch_name", "qty_on_hand", "qty_reserved")


def stock_by_product_summed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock per product summed over branches from its latest landed record."""
    return normalize.stock_summed(api_pages.page_records(read_table(spark, tables_dir, "product_pages")))


def _entity_sync(spark, tables_dir, entity, pages, target, out_dir):
    out_dir = out_dir or new_work_dir(spark, f"sync-{entity}")
    initial = read_table(spark, tables_dir, target) if target else None
    return sync_jobs.run_entity_sync(spark, entity, table_path(tables_dir, pages), initial, out_dir)


def invoice_sync(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream landed invoice pages into order_lines; returns the table."""
    return _entity_sync(spark, tables_dir, "invoices", "invoice_pages", "order_lines", out_dir)


def preorder_sync(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream landed POS order pages into order_lines; returns the table."""
    return _entity_sync(spark, tables_dir, "orders", "preorder_pages", "order_lines", out_dir)


def product_sync(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream landed product pages into product_catalog; returns the table."""
    return _entity_sync(spark, tables_dir, "products", "product_pages", "product_catalog", out_dir)


def customer_sync(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream landed customer pages into a customer table; returns it."""
    return _entity_sync(spark, tables_dir, "customers", "customer_pages", None, out_dir)


def inventory_sync(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                   out_dir: str | None = None) -> DataFrame:
    """Overwrite stock rows dated ``as_of`` from landed product pages."""
    out_dir = out_dir or new_work_dir(spark, "sync-inventory")
    return sync_jobs.run_inventory_sync(spark, read_table(spark, tables_dir, "product_pages"),
                                        read_table(spark, tables_dir, "stock_snapshots"), as_of, out_dir)
