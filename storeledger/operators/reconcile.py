"""Loaded sales against the invoices they came from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import clean_text, dec, dec_lit, row_digest
from storeledger.operators.normalize import LINE_COLUMNS, invoice_lines
from storeledger.session import cut_lineage
from storeledger.sources.api_pages import record_seq
from storeledger.sources.target_table import TargetTable

COMPARED = ["product_code", "qty_sold", "selling_price", "discount_amount"]
# An order line's id is its invoice's code, an underscore and the line number.
LINE_NUMBER = r"_[0-9]+\z"


def latest_invoices(records: DataFrame) -> DataFrame:
    """The last landed record of each invoice code, cancelled ones included."""
    coded = records.withColumn("code", clean_text(F.col("code"))).where("code is not null")
    last = coded.groupBy("code").agg(F.max_by(F.struct(*[c for c in coded.columns if c != "code"]), record_seq()).alias("_r"))
    return last.select("code", "_r.*")


def _side(lines: DataFrame, name: str) -> DataFrame:
    discount = F.coalesce(F.col("discount_amount"), dec_lit(0, 15, 2))
    revenue = dec(F.col("qty_sold") * F.col("selling_price") - discount, 27, 4)
    return lines.select("order_id", F.struct(*COMPARED).alias(name), revenue.alias(f"{name}_revenue"))


def invoice_differences(records: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per order line that the latest invoice versions and the loaded lines
    don't agree on, with the revenue of both sides.

    ``missing`` lines were never loaded, ``outdated`` ones are no longer on their
    invoice (or it was cancelled), and ``changed`` ones differ in product, quantity,
    price or discount. Loaded lines of invoices that never landed are not judged.
    """
    latest = latest_invoices(records)
    code = F.regexp_replace("order_id", LINE_NUMBER, "")
    numbered = order_lines.where(F.col("order_id").rlike(LINE_NUMBER)).withColumn("code", code)
    loaded = _side(numbered.join(latest.select("code"), "code", "left_semi"), "loaded")
    both = _side(invoice_lines(latest), "landed").join(loaded, "order_id", "full_outer")
    issue = (F.when(F.col("loaded").isNull(), "missing").when(F.col("landed").isNull(), "outdated")
             .when(~F.col("landed").eqNullSafe(F.col("loaded")), "changed"))
    return both.withColumn("issue", issue).where("issue is not null").select(
        "order_id", F.regexp_replace("order_id", LINE_NUMBER, "").alias("invoice_code"), "issue",
        "landed_revenue", "loaded_revenue")


def repair_lines(records: DataFrame, table: TargetTable, deleted_path: str, load_time: dt.datetime) -> None:
    """Make the loaded lines in ``table`` agree with the latest invoice versions.

    Missing lines are added with ``load_time``, changed ones get all values of the
    invoice, and outdated ones go. These are first appended to the table at
    ``deleted_path``, with the time of the repair; a repair that failed after that and is
    repeated lists them twice. All other lines stay as they are, and only partitions
    with a repaired line are written.
    """
    issues = invoice_differences(records, table.current()).select("order_id", "issue")
    fixes = cut_lineage(issues.join(invoice_lines(latest_invoices(records)), "order_id", "left"))
    gone = fixes.where("issue = 'outdated'").select("order_id")
    outdated = table.near(gone).join(gone, "order_id", "left_semi")
    outdated.withColumn("deleted_at", F.lit(load_time).cast("timestamp_ntz")).write.mode("append").parquet(deleted_path)

    def repaired(known: DataFrame) -> DataFrame:
        types = {f.name: f.dataType for f in known.schema}
        old = known.join(fixes.select("order_id"), "order_id", "left_semi").select("order_id", F.col("ingested_at").alias("_loaded"))
        new = fixes.where("issue != 'outdated'").join(old, "order_id", "left")
        new = new.select(*[F.col(c).cast(types[c]).alias(c) for c in (*LINE_COLUMNS, "_seq")], F.when(
            F.col("issue") == "missing", F.lit(load_time).cast("timestamp_ntz")).otherwise(F.col("_loaded")).alias("ingested_at"))
        new = new.withColumn("_row_hash", row_digest(new, LINE_COLUMNS))
        return known.join(fixes.select("order_id"), "order_id", "left_anti").unionByName(new, allowMissingColumns=True)

    table.rewrite(fixes, repaired)
