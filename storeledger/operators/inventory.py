"""Inventory health: stock at the latest snapshot against recent sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import dec, dec_lit
from storeledger.functions.rules import stock_status

NEVER_SOLD_DAYS = 999


def latest_snapshot_date(inventory: DataFrame):
    """The table's latest snapshot date, a single scalar (None when empty)."""
    return inventory.agg(F.max("snapshot_date").alias("d")).first()["d"]


def latest_snapshot(inventory: DataFrame) -> DataFrame:
    """Rows at the table's single latest snapshot date.

    The date is resolved first and applied as a literal filter, so it reaches
    the Parquet scan (and prunes partitions when the table is partitioned by
    snapshot date).
    """
    latest = latest_snapshot_date(inventory)
    if latest is None:
        return inventory.limit(0)
    return inventory.filter(F.col("snapshot_date") == F.lit(latest))


def sales_velocity(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product: quantity per day over the last 30 and 90 days (from
    ``as_of - N`` on, later days included) and the all-time last sale."""
    day = F.col("order_date_day")
    q30 = F.sum(F.when(day >= F.date_sub(F.lit(as_of), 30), F.col("qty_sold")))
    q90 = F.sum(F.when(day >= F.date_sub(F.lit(as_of), 90), F.col("qty_sold")))
    return lines.groupBy("product_code").agg(
        dec(F.coalesce(q30, dec_lit(0, 20, 2)), 20, 2).alias("_qty_30d"),
        dec(F.coalesce(q90, dec_lit(0, 20, 2)), 20, 2).alias("_qty_90d"),
        F.max(day).alias("last_sale_date"),
    )


def mart_inventory_health(inventory: DataFrame, products: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product at the latest snapshot: availability, sales rates, days of
    stock, idle days, status and reorder flag."""
    snap = latest_snapshot(inventory)
    attrs = products.select("product_code", "product_name", "category_l1", "brand")
    vel = sales_velocity(lines, as_of)
    on_hand = F.col("qty_on_hand")
    q30 = F.coalesce(F.col("_qty_30d"), dec_lit(0, 20, 2))
    q90 = F.coalesce(F.col("_qty_90d"), dec_lit(0, 20, 2))
    days_of_stock = F.when(q30 > 0, F.round(F.try_divide(dec(on_hand, 12, 2) * dec_lit(30, 2, 0), dec(q30, 20, 2)), 0))
    joined = snap.join(attrs, "product_code", "left").join(vel, "product_code", "left")
    out = joined.select(
        "product_code", "product_name", "category_l1", "brand", "snapshot_date", "qty_on_hand", "qty_reserved",
        dec(on_hand - F.coalesce(F.col("qty_reserved"), dec_lit(0, 10, 2)), 11, 2).alias("qty_available"),
        dec(F.round(q30 / dec_lit(30, 2, 0), 6), 20, 6).alias("avg_daily_sales_30d"),
        dec(F.round(q90 / dec_lit(90, 2, 0), 6), 20, 6).alias("avg_daily_sales_90d"),
        "last_sale_date",
        F.coalesce(F.datediff(F.lit(as_of), F.col("last_sale_date")), F.lit(NEVER_SOLD_DAYS)).alias("days_since_last_sale"),
        dec(days_of_stock, 20, 0).alias("days_of_stock"),
    )
    return out.withColumn(
        "stock_status", stock_status(F.col("qty_on_hand"), F.col("days_of_stock"), F.col("days_since_last_sale"))
    ).withColumn("need_reorder", (F.col("days_of_stock") < 14) | (F.col("qty_on_hand") == 0))


def lost_sales(stock: DataFrame, lines: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Per product that was out of stock in the last ``days`` days: how much it would
    have sold on those days at the rate of the others.

    A known quantity holds until the next snapshot with one; days before the first count
    nowhere. What was sold on days out of stock is taken off. A product that was never in
    stock has no rate, and its estimates are NULL.
    """
    start, end = as_of - dt.timedelta(days=days - 1), as_of + dt.timedelta(days=1)
    known = stock.where((F.col("snapshot_date") <= F.lit(as_of)) & F.col("qty_on_hand").isNotNull()).select(
        "product_code", F.col("snapshot_date").alias("day"), "qty_on_hand", dec_lit(0, 10, 2).alias("qty"), dec_lit(0, 20, 4).alias("revenue"))
    sold = lines.where(F.col("order_date_day").between(F.lit(start), F.lit(as_of))).select(
        "product_code", F.col("order_date_day").alias("day"), F.lit(None).cast(stock.schema["qty_on_hand"].dataType).alias("qty_on_hand"),
        F.col("qty_sold").alias("qty"), "revenue")
    # At most one row for each day of a product. Days without an event belong to the one before.
    events = known.unionByName(sold).groupBy("product_code", "day").agg(
        F.max("qty_on_hand").alias("on_hand"), F.sum("qty").alias("qty"), F.sum("revenue").alias("revenue"))
    by_day = Window.partitionBy("product_code").orderBy("day")
    until = F.coalesce(F.lead("day").over(by_day), F.lit(end))
    spans = events.select(
        "product_code", "qty", "revenue", F.last("on_hand", ignorenulls=True).over(by_day).alias("on_hand"),
        F.greatest(F.datediff(until, F.greatest("day", F.lit(start))), F.lit(0)).alias("days")).where("on_hand is not null")
    out = F.col("on_hand") <= 0

    def total(column: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0))

    sums = spans.groupBy("product_code").agg(
        total("days", out).cast("int").alias("out_of_stock_days"), total("days", ~out).cast("int").alias("in_stock_days"),
        total("qty", ~out).cast("double").alias("_qty"), total("revenue", ~out).cast("double").alias("_revenue"),
        total("qty", out).cast("double").alias("_qty_out")).where("out_of_stock_days > 0")
    daily = F.try_divide("_qty", "in_stock_days")
    lost = F.when(daily.isNotNull(), F.greatest(daily * F.col("out_of_stock_days") - F.col("_qty_out"), F.lit(0.0)))
    return sums.withColumns({"daily_qty": daily, "lost_qty": lost}).select(
        "product_code", "out_of_stock_days", "in_stock_days", "daily_qty", "lost_qty",
        F.when(F.col("_qty") > 0, F.col("lost_qty") * F.col("_revenue") / F.col("_qty")).when(daily.isNotNull(), 0.0).alias("lost_revenue"))
