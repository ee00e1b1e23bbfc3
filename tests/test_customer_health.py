"""Churn, health and contact priority on both sides of each limit."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeledger.functions import rules
from storeledger.operators.customers import mart_customer_360

SINGLE = [(30, "0.10"), (31, "0.25"), (60, "0.25"), (61, "0.45"), (90, "0.45"), (91, "0.70"), (180, "0.70"), (181, "0.90")]
REPEAT = [(5, "0.05"), (6, "0.15"), (10, "0.15"), (11, "0.35"), (15, "0.35"), (16, "0.55"), (20, "0.55"), (21, "0.75"),
          (30, "0.75"), (31, "0.90"), (50, "0.90"), (51, "0.97")]


def test_churn_steps(spark):
    cases = [(1, *c) for c in SINGLE] + [(2, *c) for c in REPEAT]   # repeat buyers come every 10 days
    df = spark.createDataFrame(cases, "orders int, recency int, want string").withColumn("every", F.lit("10.00").cast("decimal(10,2)"))
    churn = rules.churn_probability(F.col("orders"), F.col("recency"), F.col("every"))
    assert df.where(churn != F.col("want").cast("decimal(6,4)")).collect() == []


def test_health_limits(spark):
    cases = [("0.85", "CHURNED"), ("0.8499", "AT_RISK"), ("0.50", "AT_RISK"), ("0.4999", "WATCHING"), ("0.25", "WATCHING"), ("0.2499", "HEALTHY")]
    df = spark.createDataFrame(cases, "churn string, want string")
    assert df.where(rules.health_status(F.col("churn").cast("decimal(6,4)")) != F.col("want")).collect() == []


def test_contact_priority(spark):
    cases = [(True, "AT_RISK", 5, False, 100), (True, "WATCHING", 5, True, 100), (True, "HEALTHY", 4, True, 80),
             (True, "CHURNED", 4, False, 70), (False, "CHURNED", 4, True, 70), (False, "CHURNED", 3, True, 65),
             (False, "AT_RISK", 2, True, 50), (False, "HEALTHY", 2, True, 35), (False, "HEALTHY", 5, False, 30),
             (False, "WATCHING", 5, False, 10), (False, "CHURNED", 3, False, 10)]
    df = spark.createDataFrame(cases, "vip boolean, health string, m int, new boolean, want int")
    assert df.where(rules.crm_priority(F.col("vip"), F.col("health"), F.col("m"), F.col("new")) != F.col("want")).collect() == []


@pytest.mark.parametrize("gap,interval,overdue,expected", [
    ("12.50", "12.50", "7.50", dt.datetime(2025, 12, 23, 12)), (None, "90.00", "0.00", dt.datetime(2026, 3, 11))])
def test_next_order(spark, gap, interval, overdue, expected):
    rfm = spark.createDataFrame(
        [("K", 2, 20, gap and Decimal(gap), dt.date(2025, 12, 11), 3, 3, 4, False, False)],
        "customer_id string, order_count long, recency_days int, avg_days_between_orders decimal(10,2), last_order_date date, "
        "r_score int, f_score int, m_score int, is_vip boolean, is_new boolean")
    r = mart_customer_360(rfm).first()
    assert (r.expected_interval_days, r.days_overdue, r.expected_next_order_date) == (Decimal(interval), Decimal(overdue), expected)
    assert r.engagement_score == 43   # 15 + 7.5 + 20, half rounded up
