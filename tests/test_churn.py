"""The churn model on made-up customers, and against the fixed rule on stored sales."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from storeledger.operators.churn import churn_chances
from storeledger.plans import analytics

SCORED = dt.date(2025, 10, 2)


def test_lapsed_customers_score_higher_and_later_sales_change_nothing(spark):
    first = dt.date(2024, 1, 1)
    rows = [(f"weekly{i}", first + dt.timedelta(days=7 * k + i)) for i in range(20) for k in range(100)]
    rows += [(f"left{i}", first + dt.timedelta(days=7 * k + 11 * i)) for i in range(40) for k in range(20)]
    lines = spark.createDataFrame([(c, d, Decimal(10)) for c, d in rows], "customer_id string, order_date_day date, revenue decimal(20,4)")
    found = {r.customer_id: r for r in churn_chances(lines, [SCORED]).collect()}
    regular, lapsed = found["weekly3"], found["left30"]
    assert regular.churn_probability < 0.3 < 0.7 < lapsed.churn_probability and lapsed.churned and not regular.churned
    known = churn_chances(lines.where(F.col("order_date_day") <= F.lit(SCORED)), [SCORED]).collect()
    assert {r.customer_id: round(r.churn_probability, 9) for r in known} == {c: round(r.churn_probability, 9) for c, r in found.items()}
    assert churn_chances(lines.limit(0), [SCORED]).count() == 0


def test_customers_are_scored_in_a_session_with_job_tags(spark):
    days = [dt.date(2024, 10, 1) + dt.timedelta(days=30 * k) for k in range(12)]
    lines = spark.createDataFrame([("steady", d, Decimal(10)) for d in days] + [("gone", d, Decimal(10)) for d in days[:5]],
                                  "customer_id string, order_date_day date, revenue decimal(20,4)")
    spark.addTag("nightly")
    try:
        found = {r.customer_id: r.churn_probability for r in churn_chances(lines, [days[-1]]).collect()}
        steady = churn_chances(lines.where("customer_id = 'steady'"), [days[-1]]).collect()
    finally:
        spark.removeTag("nightly")
    assert found["steady"] < 0.5 < found["gone"]
    # Nobody in the past had stayed away.
    assert [r.churn_probability for r in steady] == [0.0]


def test_model_beats_the_rule_and_the_share_that_churned(spark, data_root):
    scores = analytics.churn_model(spark, os.path.join(data_root, "sf0.01")).where("churned is not null")
    truth = F.col("churned").cast("double")
    share = scores.agg(F.avg(truth)).first()[0]
    model, rule, constant = scores.agg(*[F.avg((p - truth) ** 2) for p in (F.col("churn_probability"), F.col("rule_probability").cast("double"), F.lit(share))]).first()
    assert model <= rule and model < constant
