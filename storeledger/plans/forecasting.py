"""Forecast jobs: training set, fit, stored results and the forecast mart."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import forecast as FC
from storeledger.operators import demand, holidays
from storeledger.operators.inventory import latest_snapshot
from storeledger.plans import REPORT_DATE
from storeledger.plans import marts
from storeledger.session import new_work_dir
from storeledger.sources.tables import read_table

HORIZON = 90
WINDOW = 730


def _training(spark, tables_dir, as_of):
    start = as_of - dt.timedelta(days=WINDOW)
    history = marts.demand_history_table(spark, tables_dir, as_of, start=start)
    return FC.training_set(history, as_of, WINDOW)


def forecast_training_set(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Trailing 730-day training rows of every product with 60+ rows."""
    return _training(spark, tables_dir, as_of)


def demand_forecast_fit(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per-product fit with holidays: history plus 90 days with 80% bounds."""
    train = _training(spark, tables_dir, as_of)
    return FC.forecast_demand(train, holidays.holiday_calendar(spark), HORIZON)


def forecast_actuals_attach(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The fit as stored-result rows: clamped, training days flagged with actuals."""
    train = _training(spark, tables_dir, as_of)
    fit = FC.forecast_demand(train, holidays.holiday_calendar(spark), HORIZON)
    run_id = f"run_{as_of:%Y%m%d}"
    return FC.attach_actuals(fit, train, run_id, dt.datetime.combine(as_of, dt.time()))


def forecast_backtest(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                      test_days: int = 30) -> DataFrame:
    """Error of the weekly forecast on days it has not seen, beside the error that the
    forecast mart reports. The model is fitted as if the last ``test_days`` days had
    not happened yet."""
    cutoff = as_of - dt.timedelta(days=test_days)
    lines = marts.staged_lines(spark, tables_dir)
    known = lines.where(F.col("order_date_day") <= F.lit(cutoff))
    history = demand.demand_history(known, cutoff, start=cutoff - dt.timedelta(days=WINDOW))
    train = FC.training_set(history, cutoff, WINDOW)
    fit = FC.forecast_demand(train, holidays.holiday_calendar(spark), test_days)
    recent = demand.daily_demand(lines.where(F.col("order_date_day") > F.lit(cutoff)))
    in_sample = latest_forecast(spark, tables_dir).groupBy("product_code").agg(
        FC.mean_error_pct(FC.daily_error_pct()).alias("in_sample_mape_pct"))
    return FC.holdout_errors(fit, train, recent, cutoff, as_of).join(in_sample, "product_code", "left")


def forecast_mape_in_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample MAPE per stored run and product."""
    return FC.stored_mape(read_table(spark, tables_dir, "forecast_results"))


FORECAST_MAPE_IN_SAMPLE_SQL = ("SELECT run_id, product_code, count(*) FILTER (WHERE is_actual AND actual_qty > 0) AS days, "
    "CASE WHEN count(*) FILTER (WHERE is_actual AND actual_qty > 0) >= 10 THEN "
    "avg(CASE WHEN is_actual AND actual_qty > 0 THEN abs(CAST(actual_qty AS DOUBLE) - CAST(yhat AS DOUBLE)) / CAST(actual_qty AS DOUBLE) * 100 END) END AS mape_pct "
    "FROM forecast_results GROUP BY run_id, product_code")


def forecast_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: products and rows stored, mean MAPE and the 50% success gate."""
    return FC.run_summary(read_table(spark, tables_dir, "forecast_runs"), read_table(spark, tables_dir, "forecast_results"))


def latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results of the most recently finished successful run."""
    return FC.latest_forecast(read_table(spark, tables_dir, "forecast_runs"), read_table(spark, tables_dir, "forecast_results"))


LATEST_FORECAST_SQL = ("SELECT * FROM forecast_results WHERE run_id = (SELECT run_id FROM forecast_runs WHERE status = 'SUCCESS' "
    "ORDER BY run_finished_at DESC NULLS LAST, run_id DESC LIMIT 1)")


def _daily(spark, tables_dir, as_of):
    fc = latest_forecast(spark, tables_dir)
    stock = FC.current_stock(latest_snapshot(read_table(spark, tables_dir, "stock_snapshots")))
    return FC.forecast_daily(fc, marts.staged_catalog(spark, tables_dir), marts.seasonality_table(spark, tables_dir, as_of), stock)


def forecast_daily_detail(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Daily latest-forecast rows with error, attributes, seasonality and stock."""
    return _daily(spark, tables_dir, as_of).select(
        "product_code", "ds", "forecast_month", "yhat", "confidence_width", "is_actual", "actual_qty", "ape_pct",
        "product_name", "list_price", "seasonal_index", "season_status", "current_stock_qty",
    )


def demand_forecast_mart(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per product: 30/60/90-day demand, reorder quantities, trust and alert."""
    return FC.mart_demand_forecast(_daily(spark, tables_dir, as_of), as_of)


def weekly_demand_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                           out_dir: str | None = None) -> DataFrame:
    """Weekly job: history -> training set -> fit -> stored results (partitioned
    by run) and run record -> the forecast mart over the new run.

    Writes ``forecast_results`` and ``forecast_runs`` under ``out_dir`` (a new
    folder in the shared work area by default) and returns the mart.
    """
    out_dir = out_dir or new_work_dir(spark, "weekly-forecast")
    started = dt.datetime.now()
    run_id = f"run_{as_of:%Y%m%d}_{uuid.uuid4().hex[:8]}"
    start = as_of - dt.timedelta(days=WINDOW)
    history = marts.demand_history_table(spark, tables_dir, as_of, start=start)
    eligible = history.select("product_code").distinct()
    train = FC.training_set(history, as_of, WINDOW)
    fit = FC.forecast_demand(train, holidays.holiday_calendar(spark), HORIZON)
    fit_path = f"{out_dir}/fit"
    fit.write.mode("overwrite").parquet(fit_path)
    fit = spark.read.parquet(fit_path)
    results = FC.attach_actuals(fit, train, run_id)
    # Earlier runs in the same folder stay.
    results.write.mode("append").partitionBy("run_id").parquet(f"{out_dir}/forecast_results")
    skipped = eligible.join(train.select("product_code").distinct(), "product_code", "left_anti").count()
    run = FC.run_record(fit, train, run_id, started, skipped, HORIZON, WINDOW)
    run.write.mode("append").parquet(f"{out_dir}/forecast_runs")
    runs = spark.read.parquet(f"{out_dir}/forecast_runs")
    stored = spark.read.parquet(f"{out_dir}/forecast_results")
    fc = FC.latest_forecast(runs, stored)
    stock = FC.current_stock(latest_snapshot(read_table(spark, tables_dir, "stock_snapshots")))
    daily = FC.forecast_daily(fc, marts.staged_catalog(spark, tables_dir), marts.seasonality_table(spark, tables_dir, as_of), stock)
    return FC.mart_demand_forecast(daily, as_of).withColumn("run_id", F.lit(run_id))
