"""Demand history and seasonality per product.

The dense history has a row for each day of each product that sells often
enough. It is built from the selling days of each product, without a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import count_ids, dec, dec_lit
from storeledger.functions.rules import month_label, season_status


def daily_demand(lines: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Quantity, revenue and distinct lines per product and day. With ``unique_ids`` no
    two lines share an ``order_id``."""
    return (
        lines.filter(F.col("product_code").isNotNull())
        .groupBy("product_code", F.col("order_date_day").alias("ds"))
        .agg(
            dec(F.sum("qty_sold"), 20, 2).alias("qty_sold"),
            dec(F.sum("revenue"), 30, 4).alias("revenue"),
            count_ids("order_id", unique_ids).alias("order_count"),
        )
    )


def fill_demand_gaps(daily: DataFrame, as_of: dt.date, min_sales_days: int = 30, start: dt.date | None = None) -> DataFrame:
    """One row per day of each product with at least ``min_sales_days`` selling days over
    all history, from its first sale (or ``start`` when later) through ``as_of``, zeros on
    days without sales.

    A selling day gives the rows of all days before the next one. Few selling days may
    stand for many rows, so products are dealt over all partitions of a shuffle.
    """
    partitions = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    product = Window.partitionBy("product_code")
    sold = daily.where("ds is not null").withColumnRenamed("ds", "sold_on").repartition(partitions, "product_code").withColumns({
        "sales_days": F.count("sold_on").over(product), "first_sale_date": F.min("sold_on").over(product),
        "next_sale": F.lead("sold_on").over(product.orderBy("sold_on"))})
    begin = F.col("sold_on") if start is None else F.greatest("sold_on", F.lit(start))
    end = F.least(F.date_sub("next_sale", 1), F.lit(as_of))
    dense = sold.where((F.col("sales_days") >= min_sales_days) & (begin <= end)).withColumn("ds", F.explode(F.sequence(begin, end)))

    def on_day(column: str, zero: Column) -> Column:
        return F.coalesce(F.when(F.col("ds") == F.col("sold_on"), F.col(column)), zero).alias(column)

    return dense.select("product_code", "ds", "first_sale_date", on_day("qty_sold", dec_lit(0, 20, 2)),
                        on_day("revenue", dec_lit(0, 30, 4)), on_day("order_count", F.lit(0).cast("long")))


def calendar_features(dense: DataFrame) -> DataFrame:
    """Year, month, day, weekday (Sunday = 0), ISO week, weekend flag and
    days since the product's first sale."""
    ds = F.col("ds")
    dow = F.dayofweek(ds) - 1
    return dense.select(
        "product_code", "ds", "qty_sold", "revenue", "order_count",
        F.year(ds).alias("year"), F.month(ds).alias("month"), F.dayofmonth(ds).alias("day_of_month"),
        dow.alias("day_of_week"), F.weekofyear(ds).alias("iso_week"),
        F.when(dow.isin(0, 6), 1).otherwise(0).alias("is_weekend"),
        F.datediff(ds, F.col("first_sale_date")).alias("days_since_launch"),
    )


def demand_history(lines: DataFrame, as_of: dt.date, min_sales_days: int = 30, start: dt.date | None = None,
                   unique_ids: bool = False) -> DataFrame:
    return calendar_features(fill_demand_gaps(daily_demand(lines, unique_ids), as_of, min_sales_days, start))


def seasonal_index(history: DataFrame, as_of: dt.date, days: int = 730) -> DataFrame:
    """Per product and calendar month: mean daily quantity against the
    product's overall mean over the trailing window, and distinct years."""
    recent = history.filter(F.col("ds") >= F.date_sub(F.lit(as_of), days))
    monthly = recent.groupBy("product_code", "month").agg(
        dec(F.sum("qty_sold"), 18, 2).alias("_msum"),
        F.count(F.lit(1)).alias("_mcnt"),
        F.count_distinct("year").alias("years_observed"),
    )
    w = Window.partitionBy("product_code")
    monthly = monthly.withColumn("_osum", dec(F.sum("_msum").over(w), 18, 2)).withColumn("_ocnt", F.sum("_mcnt").over(w))
    m_mean = F.try_divide(F.col("_msum"), dec(F.col("_mcnt"), 7, 0))
    o_mean = F.try_divide(F.col("_osum"), dec(F.col("_ocnt"), 7, 0))
    ratio = F.try_divide(F.col("_msum") * dec(F.col("_ocnt"), 7, 0), dec(F.col("_mcnt"), 7, 0) * F.col("_osum"))
    index = F.when(F.col("_osum") == 0, dec_lit("1.00", 20, 2)).otherwise(F.round(ratio, 2))
    return monthly.select(
        "product_code", "month",
        dec(F.round(m_mean, 2), 20, 2).alias("avg_qty_in_month"),
        dec(F.round(o_mean, 2), 20, 2).alias("avg_qty_overall"),
        dec(index, 20, 2).alias("seasonal_index"),
        "years_observed",
    )


def seasonal_yoy(history: DataFrame, as_of: dt.date, days: int = 730) -> DataFrame:
    """Mean growth of a month's total over the same month of the previous
    observed year, where that total was positive; 0 when there is none."""
    recent = history.filter(F.col("ds") >= F.date_sub(F.lit(as_of), days))
    totals = recent.groupBy("product_code", "year", "month").agg(dec(F.sum("qty_sold"), 18, 2).alias("_total"))
    w = Window.partitionBy("product_code", "month").orderBy("year")
    prev = F.lag("_total").over(w)
    growth = F.when(prev > 0, dec(F.try_divide((F.col("_total") - prev) * dec_lit(100, 3, 0), prev), 24, 12))
    grown = totals.withColumn("_growth", growth)
    return grown.groupBy("product_code", "month").agg(
        dec(F.coalesce(F.round(F.avg("_growth"), 2), dec_lit(0, 20, 2)), 20, 2).alias("avg_yoy_growth_pct")
    )


def product_seasonality(history: DataFrame, as_of: dt.date, days: int = 730) -> DataFrame:
    idx = seasonal_index(history, as_of, days)
    yoy = seasonal_yoy(history, as_of, days)
    return idx.join(yoy, ["product_code", "month"], "left").select(
        "product_code", "month",
        month_label(F.col("month")).alias("month_label"),
        "avg_qty_in_month", "avg_qty_overall", "seasonal_index",
        season_status(F.col("seasonal_index")).alias("season_status"),
        "years_observed",
        F.coalesce(F.col("avg_yoy_growth_pct"), dec_lit(0, 20, 2)).alias("avg_yoy_growth_pct"),
    )
