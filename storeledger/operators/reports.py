"""Dashboard cards over the marts. "Last N days" means on or after
``as_of - N``, later days included. Top-k cards sort on a full key, so a
limit is deterministic; Spark plans them as a distributed top-k."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import rules
from storeledger.functions.columns import dec, dec_lit, exact_mean


def _since(df: DataFrame, as_of: dt.date, days: int, col: str = "date") -> DataFrame:
    return df.filter(F.col(col) >= F.date_sub(F.lit(as_of), days))


def _latest_day(daily: DataFrame) -> DataFrame:
    latest = daily.agg(F.max("date").alias("date"))
    return daily.join(F.broadcast(latest), "date", "inner")


def latest_day_revenue(daily: DataFrame) -> DataFrame:
    return _latest_day(daily).groupBy("date").agg(dec(F.sum("total_revenue"), 30, 4).alias("revenue"))


def latest_day_orders(daily: DataFrame) -> DataFrame:
    return _latest_day(daily).groupBy("date").agg(F.sum("total_orders").cast("long").alias("orders"))


def revenue_trend(daily: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    return (
        _since(daily, as_of, days).groupBy("date")
        .agg(dec(F.sum("total_revenue"), 30, 4).alias("revenue")).orderBy("date")
    )


def revenue_by_channel(daily: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    channel = F.when(F.col("order_type") == "retail", F.lit(rules.CHANNEL_RETAIL_30D)).otherwise(F.lit(rules.CHANNEL_OTHER_30D))
    return _since(daily, as_of, days).groupBy(channel.alias("channel")).agg(dec(F.sum("total_revenue"), 30, 4).alias("revenue"))


def top_revenue_days(daily: DataFrame, as_of: dt.date, days: int = 90, n: int = 10) -> DataFrame:
    return (
        _since(daily, as_of, days).groupBy("date")
        .agg(dec(F.sum("total_revenue"), 30, 4).alias("revenue"), F.sum("total_orders").cast("long").alias("orders"))
        .orderBy(F.col("revenue").desc(), F.col("date").desc()).limit(n)
    )


def b2b_revenue(daily: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    rows = _since(daily, as_of, days).filter(F.col("order_type").isin(*rules.B2B_ORDER_TYPES))
    return rows.agg(dec(F.coalesce(F.sum("total_revenue"), dec_lit(0, 30, 4)), 30, 4).alias("revenue"))


def b2b_orders(daily: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    rows = _since(daily, as_of, days).filter(F.col("order_type").isin(*rules.B2B_ORDER_TYPES))
    return rows.agg(F.coalesce(F.sum("total_orders"), F.lit(0)).cast("long").alias("orders"))


def channel_trend(daily: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    channel = F.when(F.col("order_type") == "retail", F.lit("B2C")).otherwise(F.lit("B2B"))
    return (
        _since(daily, as_of, days).groupBy("date", channel.alias("channel"))
        .agg(dec(F.sum("total_revenue"), 30, 4).alias("revenue")).orderBy("date", "channel")
    )


def top_products_by_revenue(perf: DataFrame, n: int = 10) -> DataFrame:
    return (
        perf.filter(F.col("revenue_rank") <= n)
        .select("product_code", "product_name", "total_revenue", "revenue_rank")
        .orderBy("revenue_rank", F.col("product_code").asc_nulls_last())
    )


def top_products_by_quantity(perf: DataFrame, n: int = 10) -> DataFrame:
    return (
        perf.filter(F.col("qty_rank") <= n)
        .select("product_code", "product_name", "total_qty_sold", "qty_rank")
        .orderBy("qty_rank", F.col("product_code").asc_nulls_last())
    )


def revenue_by_category(perf: DataFrame) -> DataFrame:
    cat = F.coalesce(F.col("category_l1"), F.lit(rules.OTHER_CATEGORY))
    return (
        perf.groupBy(cat.alias("category")).agg(dec(F.sum("total_revenue"), 30, 4).alias("revenue"))
        .orderBy(F.col("revenue").desc(), "category")
    )


def top_brands(perf: DataFrame, n: int = 10) -> DataFrame:
    grouped = perf.groupBy("brand").agg(dec(F.sum("total_revenue"), 30, 4).alias("revenue"))
    top = grouped.orderBy(F.col("revenue").desc(), F.col("brand").asc_nulls_last()).limit(n)
    return top.select(F.coalesce(F.col("brand"), F.lit(rules.UNKNOWN_BRAND)).alias("brand"), "revenue")


def slow_movers(perf: DataFrame, n: int = 20) -> DataFrame:
    return (
        perf.filter(F.col("sales_velocity").isin(rules.VELOCITY_SLOW, rules.VELOCITY_STALLED))
        .orderBy(F.col("days_since_last_sale").desc(), F.col("product_code").asc_nulls_last())
        .limit(n)
        .select("product_code", "product_name", "category_l1", "sales_velocity", "total_qty_sold",
                "days_since_last_sale", "total_revenue")
    )


def status_count(health: DataFrame, statuses: list[str]) -> DataFrame:
    return health.agg(F.count_if(F.col("stock_status").isin(*statuses)).alias("products"))


def out_of_stock_count(health: DataFrame) -> DataFrame:
    return status_count(health, [rules.STOCK_OUT])


def low_stock_count(health: DataFrame) -> DataFrame:
    return status_count(health, [rules.STOCK_NEARLY_OUT, rules.STOCK_REORDER])


def slow_stock_count(health: DataFrame) -> DataFrame:
    return status_count(health, [rules.STOCK_SLOW, rules.STOCK_DEAD])


def reorder_count(health: DataFrame) -> DataFrame:
    return health.agg(F.count_if(F.col("need_reorder")).alias("products"))


def stock_status_distribution(health: DataFrame) -> DataFrame:
    return (
        health.groupBy("stock_status").agg(F.count(F.lit(1)).alias("products"))
        .orderBy(F.col("products").desc(), "stock_status")
    )


def urgent_reorders(health: DataFrame, n: int = 20) -> DataFrame:
    return (
        health.filter(F.col("need_reorder"))
        .orderBy(F.col("days_of_stock").asc_nulls_first(), F.col("product_code"))
        .limit(n)
        .select("product_code", "product_name", "qty_on_hand", "days_of_stock", "avg_daily_sales_30d", "stock_status")
    )


def slow_stock_quantity(health: DataFrame) -> DataFrame:
    rows = health.filter(F.col("stock_status").isin(rules.STOCK_SLOW, rules.STOCK_DEAD))
    return rows.agg(dec(F.coalesce(F.sum("qty_on_hand"), dec_lit(0, 20, 2)), 20, 2).alias("units"))


def dead_stock(health: DataFrame, n: int = 20) -> DataFrame:
    return (
        health.filter(F.col("stock_status") == rules.STOCK_DEAD)
        .orderBy(F.col("qty_on_hand").desc(), F.col("product_code"))
        .limit(n)
        .select("product_code", "product_name", "category_l1", "qty_on_hand", "days_since_last_sale", "last_sale_date")
    )


def vip_count(rfm: DataFrame) -> DataFrame:
    return rfm.agg(F.count_if(F.col("is_vip")).alias("customers"))


def vip_revenue(rfm: DataFrame) -> DataFrame:
    return rfm.filter(F.col("is_vip")).agg(dec(F.sum("total_revenue"), 30, 0).alias("revenue"))


def at_risk_count(rfm: DataFrame) -> DataFrame:
    return rfm.agg(F.count_if(F.col("segment") == "AT_RISK").alias("customers"))


def segment_distribution(rfm: DataFrame) -> DataFrame:
    return (
        rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), "segment")
    )


def top_vips(rfm: DataFrame, n: int = 20) -> DataFrame:
    return (
        rfm.filter(F.col("is_vip"))
        .orderBy(F.col("total_revenue").desc(), F.col("customer_id"))
        .limit(n)
        .select("customer_id", "segment", "order_count", "total_revenue", "recency_days", "last_order_date")
    )


def top_b2b_customers(lines: DataFrame, as_of: dt.date, days: int = 90, n: int = 20) -> DataFrame:
    rows = _since(lines, as_of, days, "order_date_day").filter(
        F.col("order_type").isin(*rules.B2B_ORDER_TYPES) & (F.col("customer_id") != "UNKNOWN")
    )
    return (
        rows.groupBy("customer_id").agg(
            F.count_distinct("order_id").alias("orders"),
            dec(F.sum("qty_sold"), 20, 2).alias("qty"),
            dec(F.round(F.sum("revenue"), 0), 30, 0).alias("spend"),
            dec(F.round(exact_mean(F.col("revenue")), 0), 30, 0).alias("avg_line_revenue"),
            F.max("order_date_day").alias("last_order"),
        )
        .orderBy(F.col("spend").desc(), F.col("customer_id"))
        .limit(n)
    )
