"""Sales and stock by branch: what sells where, and what to move between branches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import clean_text, dec, dec_lit
from storeledger.operators.normalize import invoice_lines
from storeledger.operators.reconcile import latest_invoices
from storeledger.operators.staging import valued_lines
from storeledger.sources.api_pages import record_seq


def branch_sales(records: DataFrame) -> DataFrame:
    """Valid sale lines of the latest invoice versions, with their ``branch_id``."""
    lines = invoice_lines(latest_invoices(records).withColumnRenamed("branchId", "branch_id"), keep=["branch_id"])
    return valued_lines(lines)


def branch_season_sales(sales: DataFrame) -> DataFrame:
    """Sales per branch, calendar month (all years together) and product.

    ``qty_rank`` orders the products of a branch and month. ``local_index`` is the
    product's share of the branch's month against its share of that month everywhere:
    above 1 it sells better here than elsewhere. Sales without a branch count as those
    of one more branch.
    """
    sold = sales.groupBy("branch_id", F.month("order_date").alias("month_num"), "product_code").agg(
        dec(F.sum("qty_sold"), 20, 2).alias("qty"), dec(F.sum("revenue"), 30, 4).alias("revenue"))
    # Twelve rows.
    months = sold.groupBy("month_num").agg(F.sum("qty").cast("double").alias("_month"))
    here, everywhere = Window.partitionBy("branch_id", "month_num"), Window.partitionBy("month_num", "product_code")
    share_here = F.col("qty").cast("double") / F.sum("qty").over(here).cast("double")
    shares = sold.withColumn("_product", F.sum("qty").over(everywhere).cast("double")).join(F.broadcast(months), "month_num")
    return shares.select(
        "branch_id", "month_num", "product_code", "qty", "revenue",
        F.rank().over(here.orderBy(F.desc("qty"))).alias("qty_rank"),
        (share_here / (F.col("_product") / F.col("_month"))).alias("local_index"),
    )


def branch_stock(records: DataFrame) -> DataFrame:
    """Free stock per product and branch in each product's latest record, at least 0.
    Entries without a branch are left out."""
    coded = records.withColumn("product_code", clean_text(F.col("code"))).where("product_code is not null")
    latest = coded.groupBy("product_code").agg(F.max_by("inventories", record_seq()).alias("_stock"))
    none = dec_lit(0, 10, 2)
    entries = latest.select("product_code", F.explode("_stock").alias("_s")).where("_s.branchId is not null")
    free = F.sum(F.coalesce("_s.onHand", none) - F.coalesce("_s.reserved", none))
    return entries.groupBy("product_code", F.col("_s.branchId").alias("branch_id")).agg(
        dec(F.greatest(free, none), 20, 2).alias("stock"))


def transfer_plan(stock: DataFrame, sales: DataFrame, as_of: dt.date, cover_days: int = 14, sales_days: int = 30) -> DataFrame:
    """Moves of stock from branches that have more than ``cover_days`` days of sales to
    those that have less.

    Per product, surplus and shortage are laid out in order of branch along one line
    each. Where a stretch of surplus lies over a stretch of shortage, that much is sent.
    The work is one sort of a product's branches, however many send and receive.
    """
    recent = sales.where((F.to_date("order_date") >= F.date_sub(F.lit(as_of), sales_days)) & F.col("branch_id").isNotNull())
    sold = recent.select("product_code", "branch_id", dec_lit(0, 20, 2).alias("stock"), dec(F.col("qty_sold"), 20, 2).alias("sold"))
    both = stock.withColumn("sold", dec_lit(0, 20, 2)).unionByName(sold).groupBy("product_code", "branch_id").agg(
        F.sum("stock").alias("stock"), F.sum("sold").alias("sold"))
    need = F.ceil(dec(F.col("sold"), 20, 2) * dec_lit(cover_days, 4, 0) / dec_lit(sales_days, 4, 0))
    extra = both.withColumn("extra", dec(F.col("stock") - need, 20, 2)).where("extra != 0").withColumn("sends", F.col("extra") > 0)
    so_far = Window.partitionBy("product_code", "sends").orderBy("branch_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = extra.select("product_code", "branch_id", "sends", dec(F.sum(F.abs("extra")).over(so_far), 20, 2).alias("end"))
    # Each stretch between two neighbouring ends belongs to one sender and one receiver:
    # those whose own stretches end next.
    line = Window.partitionBy("product_code").orderBy("end", "sends")
    rest = line.rowsBetween(0, Window.unboundedFollowing)
    moves = ends.select(
        "product_code",
        F.first(F.when(F.col("sends"), F.col("branch_id")), ignorenulls=True).over(rest).alias("from_branch_id"),
        F.first(F.when(~F.col("sends"), F.col("branch_id")), ignorenulls=True).over(rest).alias("to_branch_id"),
        dec(F.col("end") - F.coalesce(F.lag("end").over(line), dec_lit(0, 20, 2)), 20, 2).alias("qty"),
    )
    return moves.where("qty > 0 and from_branch_id is not null and to_branch_id is not null")
