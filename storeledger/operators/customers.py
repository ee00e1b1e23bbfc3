"""Customer marts: yearly metrics, RFM scores and segments, and the
customer 360 view with churn risk and contact priority.

All of them exclude the walk-in customer ``UNKNOWN``. The current period is
days on or after ``as_of - 365`` (later days included); the previous one is
``[as_of - 730, as_of - 365)``.

Skew: one account can hold a large share of all lines. Lines are added up per customer
and day first, and ids and preferences partially before their shuffle, so a hot customer
never lands whole on one task. The purchase-gap window holds one row per distinct
purchase day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import dec, dec_lit, pct
from storeledger.functions import rules
from storeledger.operators.ranking import add_places
from storeledger.session import cut_lineage

VIP_REVENUE = 20_000_000


def _periods(lines: DataFrame, as_of: dt.date) -> DataFrame:
    day = F.col("order_date_day")
    cur_start = F.date_sub(F.lit(as_of), 365)
    prev_start = F.date_sub(F.lit(as_of), 730)
    return (
        lines.filter((F.col("customer_id") != "UNKNOWN") & (day >= prev_start))
        .withColumn("_cur", day >= cur_start)
    )


def customer_days(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Totals per customer and purchase day of both periods, with the days since the
    purchase day before (``_gap``) when both lie in the current period."""
    days = _periods(lines, as_of).groupBy("customer_id", "order_date_day", "_cur").agg(
        F.sum("qty_sold").alias("qty_sold"), F.sum("gross_profit").alias("gross_profit"), F.sum("revenue").alias("revenue"),
        F.count("revenue").alias("_revenue_lines"), F.max("revenue").alias("_max_revenue"))
    before = F.lag(F.when(F.col("_cur"), F.col("order_date_day"))).over(Window.partitionBy("customer_id").orderBy("order_date_day"))
    return days.withColumn("_gap", F.datediff("order_date_day", before))


def customer_activity(lines: DataFrame, as_of: dt.date, unique_ids: bool = False) -> DataFrame:
    """Current-period activity, preferences and previous-period totals per customer with
    at least one current line. Gaps between purchase days have a mean from 2 days on and
    a sample deviation from 3. With ``unique_ids`` no two lines share an ``order_id``."""
    cur = F.col("_cur")

    def c(col):
        return F.when(cur, F.col(col))

    revenue = F.sum(c("revenue"))
    totals = customer_days(lines, as_of).groupBy("customer_id").agg(
        F.count(c("order_date_day")).alias("active_days"),
        dec(F.sum(c("qty_sold")), 20, 2).alias("total_qty"),
        dec(revenue, 30, 4).alias("total_revenue"),
        dec(F.sum(c("gross_profit")), 30, 4).alias("total_gross_profit"),
        F.try_divide(dec(revenue, 24, 4), dec(F.sum(c("_revenue_lines")), 18, 0)).alias("_mean_line_revenue"),
        F.max(c("_max_revenue")).alias("_max_line_revenue"),
        F.min(c("order_date_day")).alias("first_order_date"),
        F.max(c("order_date_day")).alias("last_order_date"),
        dec(F.coalesce(F.sum(F.when(~cur, F.col("revenue"))), dec_lit(0, 20, 4)), 30, 4).alias("prev_total_revenue"),
        dec(F.round(F.try_divide(dec(F.sum("_gap"), 18, 0), dec(F.count("_gap"), 18, 0)), 2), 10, 2).alias("avg_days_between_orders"),
        dec(F.round(F.stddev_samp("_gap"), 2), 10, 2).alias("stddev_days_between_orders"),
    )
    ids = _periods(lines, as_of).where("order_id is not null").select("customer_id", "_cur", "order_id")
    orders = (ids if unique_ids else ids.distinct()).groupBy("customer_id").agg(
        F.count_if(cur).alias("order_count"), F.count_if(~cur).alias("prev_order_count")).where("order_count > 0")
    preferences = _periods(lines, as_of).where(cur).groupBy("customer_id").agg(
        F.mode("product_code", deterministic=True).alias("favorite_product"),
        F.mode("order_type", deterministic=True).alias("primary_order_type"),
        F.mode("payment_method", deterministic=True).alias("primary_payment"))
    return totals.join(orders, "customer_id").join(preferences, "customer_id")


def customer_metrics(lines: DataFrame, as_of: dt.date, unique_ids: bool = False) -> DataFrame:
    """One row per known customer active in the current year."""
    rev = F.col("total_revenue")
    prev = F.col("prev_total_revenue")
    return customer_activity(lines, as_of, unique_ids).select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("recency_days"),
        "order_count", "total_revenue", "active_days", "total_qty", "total_gross_profit",
        dec(F.round(F.col("_mean_line_revenue"), 0), 30, 0).alias("avg_order_value"),
        dec(F.round(F.col("_max_line_revenue"), 0), 30, 0).alias("max_order_value"),
        "first_order_date", "last_order_date",
        (F.datediff(F.col("last_order_date"), F.col("first_order_date")) + 1).alias("customer_lifetime_days"),
        "avg_days_between_orders", "stddev_days_between_orders",
        dec(F.when(rev > 0, pct(F.col("total_gross_profit"), rev)).otherwise(0), 12, 2).alias("gross_margin_pct"),
        "prev_order_count", "prev_total_revenue",
        dec(F.when(prev > 0, pct(rev - prev, prev)), 20, 2).alias("revenue_yoy_pct"),
        "favorite_product", "primary_order_type", "primary_payment",
        F.when(F.col("primary_order_type").isin(*rules.B2B_ORDER_TYPES), F.lit("B2B")).otherwise(F.lit("B2C"))
        .alias("customer_segment_b2b_b2c"),
    )


def rfm_scores(metrics: DataFrame, buckets: int = 5) -> DataFrame:
    """Ascending quintiles of recency, order count and revenue, ties broken by
    customer id; r = buckets + 1 - recency bucket."""
    scores = {"_r_bucket": "recency_days", "f_score": "order_count", "m_score": "total_revenue"}
    out = add_places(cut_lineage(metrics), "customer_id", tiles=scores, buckets=buckets)
    out = out.withColumn("r_score", (F.lit(buckets + 1) - F.col("_r_bucket")).cast("int")).drop("_r_bucket")
    return (
        out.withColumn("rfm_code", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int"))
        .withColumn("rfm_total", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
    )


def predicted_clv(aov, gap, order_count):
    """Two-year value: AOV x 365 / gap x 2 for repeat buyers with a positive
    gap, else AOV x 1.5; both from the rounded inputs."""
    repeat = F.try_divide(dec(aov, 20, 0) * dec_lit(730, 3, 0), dec(gap, 10, 2))
    single = dec(aov, 30, 0) * dec_lit("1.5", 2, 1)
    return dec(F.when((order_count >= 2) & (gap > 0), F.round(repeat, 0)).otherwise(F.round(single, 0)), 30, 0)


def mart_rfm(metrics: DataFrame, buckets: int = 5) -> DataFrame:
    """RFM scores, segment, action, two-year value and flags; revenue and
    profit rounded to whole VND. Keeps the metric columns the 360 view needs."""
    scored = rfm_scores(metrics, buckets)
    segment, action = rules.rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    return scored.select(
        "customer_id",
        segment.alias("segment"),
        "rfm_code", "r_score", "f_score", "m_score", "rfm_total", "order_count", "total_qty",
        dec(F.round("total_revenue", 0), 30, 0).alias("total_revenue"),
        dec(F.round("total_gross_profit", 0), 30, 0).alias("total_gross_profit"),
        "avg_order_value", "max_order_value", "gross_margin_pct", "recency_days",
        "avg_days_between_orders", "stddev_days_between_orders", "first_order_date", "last_order_date",
        "customer_lifetime_days",
        predicted_clv(F.col("avg_order_value"), F.col("avg_days_between_orders"), F.col("order_count"))
        .alias("predicted_clv_2y"),
        "revenue_yoy_pct", "favorite_product", "customer_segment_b2b_b2c",
        action.alias("next_best_action"),
        ((F.col("m_score") >= 4) & (F.col("total_revenue") >= VIP_REVENUE)).alias("is_vip"),
        segment.isin("AT_RISK", "CANT_LOSE").alias("needs_winback"),
        (segment == "NEW_CUSTOMER").alias("is_new"),
    )


def mart_customer_360(rfm: DataFrame, weights=(5, "2.5", 5), default_interval: int = 90) -> DataFrame:
    """Churn probability, health, engagement, expected next order, overdue
    days and CRM priority on top of the RFM mart."""
    interval = dec(F.coalesce(F.col("avg_days_between_orders"), dec_lit(default_interval, 10, 2)), 10, 2)
    wr, wf, wm = (dec_lit(w, 4, 1) for w in weights)
    engagement = F.round(F.col("r_score") * wr + F.col("f_score") * wf + F.col("m_score") * wm, 0).cast("int")
    base = rfm.withColumn("expected_interval_days", interval)
    churn = rules.churn_probability(F.col("order_count"), F.col("recency_days"), F.col("expected_interval_days"))
    base = base.withColumn("churn_probability", dec(churn, 6, 4))
    base = base.withColumn("health_status", rules.health_status(F.col("churn_probability")))
    whole_days = F.floor(F.col("expected_interval_days")).cast("int")
    secs = dec((F.col("expected_interval_days") - whole_days) * dec_lit(86400, 5, 0), 18, 6)
    next_order = F.col("last_order_date").cast("timestamp_ntz") + F.make_dt_interval(whole_days, F.lit(0), F.lit(0), secs)
    overdue = F.greatest(dec(F.col("recency_days") - F.col("expected_interval_days"), 12, 2), dec_lit(0, 12, 2))
    return base.select(
        "*",
        engagement.alias("engagement_score"),
        rules.crm_priority(F.col("is_vip"), F.col("health_status"), F.col("m_score"), F.col("is_new"))
        .alias("crm_priority_score"),
        next_order.alias("expected_next_order_date"),
        dec(overdue, 12, 2).alias("days_overdue"),
    )
