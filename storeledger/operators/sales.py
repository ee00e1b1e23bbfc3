"""Sales marts: daily sales per order type and 90-day product performance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import count_ids, dec, dec_lit, exact_mean, pct
from storeledger.functions.rules import sales_velocity
from storeledger.operators.ranking import add_places
from storeledger.session import cut_lineage


def sales_daily(lines: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Per day and order type: line and customer counts, totals, mean line
    margin and revenue per line. With ``unique_ids`` no two lines share an ``order_id``."""
    return lines.groupBy(F.col("order_date_day").alias("date"), "order_type").agg(
        count_ids("order_id", unique_ids).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        dec(F.sum("qty_sold"), 20, 2).alias("total_qty"),
        dec(F.sum("revenue"), 30, 4).alias("total_revenue"),
        dec(F.sum("gross_profit"), 30, 4).alias("total_gross_profit"),
        dec(F.round(exact_mean(F.col("gross_margin_pct")), 2), 12, 2).alias("avg_margin_pct"),
    ).withColumn(
        "avg_order_value",
        dec(F.round(F.try_divide(dec(F.col("total_revenue"), 24, 4), dec(F.col("total_orders"), 18, 0)), 0), 30, 0),
    )


def revenue_growth(daily: DataFrame) -> DataFrame:
    """Adds the previous selling day's revenue for the same order type and the
    growth in percent (NULL when that revenue is missing or 0).

    The window is keyed by order type over daily rows, so each task holds one
    row per calendar day, whatever the volume of lines.
    """
    w = Window.partitionBy("order_type").orderBy("date")
    prev = F.lag("total_revenue").over(w)
    with_prev = daily.withColumn("prev_day_revenue", prev)
    growth = F.when(
        F.col("prev_day_revenue") != 0,
        pct(F.col("total_revenue") - F.col("prev_day_revenue"), F.col("prev_day_revenue")),
    )
    return with_prev.select(
        "date",
        F.year("date").alias("order_year"),
        F.month("date").alias("order_month"),
        "order_type", "total_orders", "unique_customers", "total_qty", "total_revenue",
        "total_gross_profit", "avg_margin_pct", "avg_order_value",
        dec(F.col("prev_day_revenue"), 30, 4).alias("prev_day_revenue"),
        dec(growth, 20, 2).alias("revenue_growth_pct"),
    )


def mart_sales_daily(lines: DataFrame, unique_ids: bool = False) -> DataFrame:
    return revenue_growth(sales_daily(lines, unique_ids))


def product_sales(lines: DataFrame, products: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Per product sold on or after ``as_of - days``: totals, mean line margin,
    sale dates and mean daily quantity. Lines aggregate before the catalogue
    join, which is safe because the catalogue key is unique."""
    start = F.date_sub(F.lit(as_of), days)
    agg = (
        lines.filter(F.col("order_date_day") >= start)
        .groupBy("product_code")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            dec(F.sum("qty_sold"), 20, 2).alias("total_qty_sold"),
            dec(F.sum("revenue"), 30, 4).alias("total_revenue"),
            dec(F.sum("gross_profit"), 30, 4).alias("total_gross_profit"),
            dec(F.round(exact_mean(F.col("gross_margin_pct")), 2), 12, 2).alias("avg_margin_pct"),
            F.min("order_date_day").alias("first_sale_date"),
            F.max("order_date_day").alias("last_sale_date"),
        )
    )
    attrs = products.select("product_code", "product_name", "category_l1", "category_l2", "brand")
    return agg.join(attrs, "product_code", "left").select(
        "product_code", "product_name", "category_l1", "category_l2", "brand",
        "total_orders", "total_qty_sold", "total_revenue", "total_gross_profit", "avg_margin_pct",
        "first_sale_date", "last_sale_date",
        F.datediff(F.lit(as_of), F.col("last_sale_date")).alias("days_since_last_sale"),
        dec(F.round(F.col("total_qty_sold") / dec_lit(days, 6, 0), 2), 20, 2).alias("avg_daily_qty"),
    )


def product_ranks(sales: DataFrame) -> DataFrame:
    """Global descending ranks by revenue, quantity and profit, computed with
    the range-partitioned exact ranking (no single-task window)."""
    key = "_rank_key"
    keyed = cut_lineage(sales.withColumn(key, F.coalesce(F.col("product_code"), F.lit(""))))
    ranks = {"revenue_rank": "total_revenue", "qty_rank": "total_qty_sold", "profit_rank": "total_gross_profit"}
    return add_places(keyed, key, ranks).drop(key)


def mart_product_performance(lines: DataFrame, products: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    ranked = product_ranks(product_sales(lines, products, as_of, days))
    return ranked.withColumn("sales_velocity", sales_velocity(F.col("days_since_last_sale"), F.col("avg_daily_qty")))
