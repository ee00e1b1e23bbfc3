"""How likely customers are to stay away, learned from what earlier ones did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.session import cut_lineage

AWAY_DAYS = 90
#: Habits are learned at this many dates before a score date, ``AWAY_DAYS`` apart.
PAST_DATES = 3
HABITS = ["since_last", "overdue", "days_in_year", "days_in_quarter", "known_for", "spent"]


def purchase_habits(lines: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Habits of each known customer at each of ``dates`` (``at``), from the purchases up
    to it in the year before, and whether the customer then stayed away (``churned``)."""
    days = lines.where("customer_id != 'UNKNOWN'").groupBy("customer_id", F.col("order_date_day").alias("day")).agg(
        F.sum("revenue").cast("double").alias("revenue"))
    age = F.datediff("at", "day")
    seen = days.withColumn("at", F.explode(F.array(*map(F.lit, dates)))).withColumn("age", age).where(f"age between -{AWAY_DAYS} and 365")
    past = F.col("age") >= 0
    habits = seen.groupBy("customer_id", "at").agg(
        F.min(F.when(past, F.col("age"))).alias("last"), F.max(F.when(past, F.col("age"))).alias("first"),
        F.count_if(past).alias("year"), F.count_if(F.col("age").between(0, AWAY_DAYS)).alias("quarter"),
        F.sum(F.when(past, F.greatest("revenue", F.lit(0.0)))).alias("revenue"), (F.count_if(~past) == 0).alias("churned")).where("year > 0")
    gap = (F.col("first") + 1) / F.col("year")
    return habits.select(
        "customer_id", "at", "churned", F.log1p("last").alias("since_last"), F.log1p(F.col("last") / gap).alias("overdue"),
        F.log1p("year").alias("days_in_year"), F.log1p("quarter").alias("days_in_quarter"), F.log1p("first").alias("known_for"),
        F.log1p("revenue").alias("spent"))


def churn_chances(lines: DataFrame, score_dates: list[dt.date]) -> DataFrame:
    """``churn_probability`` of each known customer at each score date: the chance to buy
    nothing in the 90 days after it. ``churned`` tells whether that came true.

    A logistic regression is fitted for each score date, on habits at earlier dates whose
    90 days were over by then. So later purchases never change a probability. Without
    earlier purchases to learn from it is NULL.
    """
    steps = [dt.timedelta(days=AWAY_DAYS * k) for k in range(PAST_DATES + 1)]
    known = purchase_habits(lines, sorted({date - step for date in score_dates for step in steps}))
    known = cut_lineage(known.withColumn("label", F.col("churned").cast("double")))
    scored = []
    for date in score_dates:
        past = known.where(F.col("at").isin([date - step for step in steps[1:]]))
        now, chance = known.where(F.col("at") == F.lit(date)), F.lit(None).cast("double")
        if not past.isEmpty():
            habits = VectorAssembler(inputCols=HABITS, outputCol="habits").transform(past)
            model = LogisticRegression(featuresCol="habits", regParam=0.01).fit(habits)
            # The weights alone go to the tasks. The fitted model also holds its session, which
            # can't be sent once that has job tags. One class in the past gives an infinite intercept.
            weighted = [F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, HABITS, strict=True)]
            chance = 1 / (1 + F.exp(-sum(weighted, F.lit(float(model.intercept)))))
        scored.append(now.select(F.col("at").alias("score_date"), "customer_id", chance.alias("churn_probability"), "churned"))
    result = scored[0]
    for more in scored[1:]:
        result = result.unionByName(more)
    return result
