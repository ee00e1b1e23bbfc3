"""Demand forecasting: training sets, the per-product fit, stored results,
run summaries and the forecast mart.

The fit runs as ``groupBy("product_code").applyInPandas``: one shuffle by
product, then each group (at most the training window, 731 days by default)
is fitted with NumPy inside the task. Everything before and after the fit is
DataFrame code.
"""

from __future__ import annotations

import datetime as dt
import traceback

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import dec, dec_lit, exact_mean
from storeledger.functions import rules
from storeledger.operators import demand_model
from storeledger.operators.demand_model import fit_predict
from storeledger.session import cut_lineage, ship_by_value

# The fit runs in Python workers, which need not have this package installed.
ship_by_value(demand_model)

FIT_SCHEMA = (
    "product_code string, ds date, yhat double, yhat_lower double, yhat_upper double, "
    "trend double, is_history boolean, status string, error string"
)
RESULT_COLUMNS = [
    "run_id", "product_code", "ds", "yhat", "yhat_lower", "yhat_upper", "is_actual", "actual_qty",
    "model_type", "created_at",
]
MODEL_TYPE = "seasonal_trend"


def training_set(history: DataFrame, as_of: dt.date, window: int = 730, min_days: int = 60,
                 skus: list[str] | None = None) -> DataFrame:
    """Trailing window of the dense history as ``(product_code, ds, y)``,
    dropping products with fewer than ``min_days`` rows. Stored once, since the fit
    and its actuals both read it. Fails when nothing remains."""
    rows = history.filter(F.col("ds") >= F.date_sub(F.lit(as_of), window))
    if skus is not None:
        rows = rows.filter(F.col("product_code").isin(*skus))
    counts = rows.groupBy("product_code").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_days)
    out = cut_lineage(rows.join(counts.select("product_code"), "product_code", "left_semi").select(
        "product_code", "ds", F.col("qty_sold").cast("double").alias("y")
    ))
    if out.isEmpty():
        raise ValueError("no product has enough demand history to train on")
    return out


def holiday_day_numbers(calendar: DataFrame) -> dict[str, np.ndarray]:
    """Holiday-and-offset name -> covered day numbers, from the (small,
    fixed-size) holiday calendar."""
    out: dict[str, list[int]] = {}
    epoch = dt.date(1970, 1, 1)
    for r in calendar.collect():
        for off in range(r["lower_window"], r["upper_window"] + 1):
            day = r["ds"] + dt.timedelta(days=off)
            out.setdefault(f"{r['holiday']}{off:+d}", []).append((day - epoch).days)
    return {k: np.array(v, dtype=np.int64) for k, v in out.items()}


def forecast_demand(train: DataFrame, calendar: DataFrame, horizon: int = 90, mode: str = "multiplicative",
                    interval: float = 0.8) -> DataFrame:
    """Fit every product and predict its history plus ``horizon`` days.

    A product whose fit fails yields one row with status ``FAILED`` and the
    error, and the others continue.
    """
    holiday_days = holiday_day_numbers(calendar)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        code = pdf["product_code"].iloc[0]
        try:
            out = fit_predict(pdf[["ds", "y"]], horizon, holiday_days, mode=mode, interval=interval)
            out.insert(0, "product_code", code)
            out["status"] = "SUCCESS"
            out["error"] = None
            return out
        except Exception as exc:
            msg = "".join(traceback.format_exception_only(type(exc), exc)).strip()
            return pd.DataFrame([{
                "product_code": code, "ds": None, "yhat": None, "yhat_lower": None, "yhat_upper": None,
                "trend": None, "is_history": None, "status": "FAILED", "error": msg,
            }])

    return train.groupBy("product_code").applyInPandas(fit_group, schema=FIT_SCHEMA)


def attach_actuals(fit: DataFrame, train: DataFrame, run_id: str, created_at: dt.datetime | None = None,
                   model_type: str = MODEL_TYPE) -> DataFrame:
    """Stored-result rows: forecasts and bounds clamped at 0 to 2 decimals,
    training days flagged with their actual quantity."""
    ok = fit.filter(F.col("status") == "SUCCESS")
    actual = train.select("product_code", "ds", F.col("y").alias("_y"))
    zero = F.lit(0.0)

    def clamp(c):
        return dec(F.round(F.greatest(F.col(c), zero), 2), 12, 2)

    created = F.lit(created_at).cast("timestamp_ntz") if created_at else F.localtimestamp()
    return ok.join(actual, ["product_code", "ds"], "left").select(
        F.lit(run_id).alias("run_id"), "product_code", "ds",
        clamp("yhat").alias("yhat"), clamp("yhat_lower").alias("yhat_lower"), clamp("yhat_upper").alias("yhat_upper"),
        F.col("_y").isNotNull().alias("is_actual"),
        dec(F.round(F.col("_y"), 2), 12, 2).alias("actual_qty"),
        F.lit(model_type).alias("model_type"),
        created.alias("created_at"),
    )


def fit_mape(fit: DataFrame, train: DataFrame, min_days: int = 10) -> DataFrame:
    """In-sample MAPE of the unclamped fit per product over days with y > 0;
    NULL with fewer than ``min_days`` such days."""
    joined = fit.filter(F.col("status") == "SUCCESS").join(train, ["product_code", "ds"], "inner").filter(F.col("y") > 0)
    agg = joined.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("y") - F.col("yhat")) / F.col("y") * 100).alias("_mape"),
    )
    return agg.select("product_code", "days", F.when(F.col("days") >= min_days, F.col("_mape")).alias("mape_pct"))


def holdout_errors(fit: DataFrame, train: DataFrame, daily: DataFrame, cutoff: dt.date, as_of: dt.date) -> DataFrame:
    """Per trained product: how its forecast did on the days after ``cutoff`` up to
    ``as_of``, which the fit has not seen.

    ``daily`` holds the quantities sold. Forecasts below 0 count as 0. The naive
    error is that of repeating the last week of training by weekday. Products
    whose fit failed keep their row without forecast figures.
    """
    next_day = F.lit(cutoff + dt.timedelta(days=1))
    ds, key = F.col("ds"), ["product_code", "ds"]
    days = train.select("product_code").distinct().withColumn("ds", F.explode(F.sequence(next_day, F.lit(as_of))))
    sold = daily.where(ds.between(next_day, F.lit(as_of))).select(*key, F.col("qty_sold").alias("qty"))
    predicted = fit.where((F.col("status") == "SUCCESS") & ds.between(next_day, F.lit(as_of))).select(
        *key, F.greatest("yhat", F.lit(0.0)).alias("forecast"))
    last_week = train.where(ds > F.date_sub(F.lit(cutoff), 7)).select(
        "product_code", F.weekday("ds").alias("weekday"), F.col("y").alias("naive"))
    scored = (days.join(sold, key, "left").join(predicted, key, "left")
              .withColumn("weekday", F.weekday("ds")).join(last_week, ["product_code", "weekday"], "left"))
    actual = F.coalesce(F.col("qty").cast("double"), F.lit(0.0))
    error = F.abs(F.col("forecast") - actual)
    return scored.groupBy("product_code").agg(
        dec(F.coalesce(F.sum("qty"), dec_lit(0, 20, 2)), 20, 2).alias("actual_qty"),
        F.count_if(actual > 0).cast("int").alias("scored_days"),
        F.sum("forecast").alias("forecast_qty"),
        F.avg(F.when(actual > 0, error / actual * 100)).alias("test_mape_pct"),
        F.avg(error).alias("test_mae"),
        F.avg(F.abs(F.col("naive") - actual)).alias("naive_mae"),
    )


def stored_mape(results: DataFrame, min_days: int = 10) -> DataFrame:
    """In-sample MAPE per run and product from stored results, over training
    days with a positive actual; NULL with fewer than ``min_days`` days."""
    pos = F.col("is_actual") & (F.col("actual_qty") > 0)
    ape = F.abs(F.col("actual_qty") - F.col("yhat")).cast("double") / F.col("actual_qty").cast("double") * 100
    agg = results.groupBy("run_id", "product_code").agg(
        F.count_if(pos).alias("days"),
        F.avg(F.when(pos, ape)).alias("_mape"),
    )
    return agg.select("run_id", "product_code", "days",
                      F.when(F.col("days") >= min_days, F.col("_mape")).alias("mape_pct"))


def run_summary(runs: DataFrame, results: DataFrame, min_days: int = 10, gate: float = 0.5) -> DataFrame:
    """Per run: products and rows stored, mean product MAPE, and whether at
    least ``gate`` of the attempted products produced results."""
    per = stored_mape(results, min_days).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("sku_with_rows"),
        dec(F.round(F.avg("mape_pct"), 2), 12, 2).alias("avg_mape"),
    )
    rows = results.groupBy("run_id").agg(F.count(F.lit(1)).alias("result_rows"))
    out = runs.select("run_id", "status", "sku_skipped").join(per, "run_id", "left").join(rows, "run_id", "left")
    with_rows = F.coalesce(F.col("sku_with_rows"), F.lit(0).cast("long"))
    attempted = with_rows + F.coalesce(F.col("sku_skipped"), F.lit(0))
    return out.select(
        "run_id", "status",
        with_rows.alias("sku_with_rows"),
        F.coalesce(F.col("result_rows"), F.lit(0).cast("long")).alias("result_rows"),
        "avg_mape",
        ((attempted > 0) & (with_rows >= attempted * F.lit(gate))).alias("passes_gate"),
    )


def run_record(fit: DataFrame, train: DataFrame, run_id: str, started_at: dt.datetime, skipped: int,
               horizon: int, window: int, min_days: int = 10, gate: float = 0.5) -> DataFrame:
    """The run log row of a fit: successes, skipped (including failures),
    mean MAPE and the success gate in the notes."""
    status = fit.groupBy("product_code").agg(F.max(F.col("status") == "SUCCESS").alias("_ok"))
    mape = fit_mape(fit, train, min_days)
    summary = status.join(mape, "product_code", "left").agg(
        F.count_if("_ok").alias("ok"), F.count_if(~F.col("_ok")).alias("failed"), F.avg("mape_pct").alias("mape")
    )
    ok, failed = F.col("ok"), F.col("failed")
    attempted = ok + failed + F.lit(skipped)
    passes = (attempted > 0) & (ok >= attempted * F.lit(gate))
    return summary.select(
        F.lit(run_id).alias("run_id"),
        F.lit(started_at).cast("timestamp_ntz").alias("run_started_at"),
        F.localtimestamp().alias("run_finished_at"),
        F.lit(horizon).alias("horizon_days"), F.lit(window).alias("train_window_days"),
        ok.cast("int").alias("sku_count"), (failed + F.lit(skipped)).cast("int").alias("sku_skipped"),
        F.lit("SUCCESS").alias("status"), F.lit(None).cast("string").alias("error_message"),
        dec(F.round(F.col("mape"), 2), 12, 2).alias("avg_mape"),
        F.concat(F.lit("passes_gate="), passes.cast("string")).alias("notes"),
    )


def latest_run_id(runs: DataFrame) -> str | None:
    """The most recently finished SUCCESS run (ties: greatest run id)."""
    row = (
        runs.filter(F.col("status") == "SUCCESS")
        .orderBy(F.col("run_finished_at").desc_nulls_last(), F.col("run_id").desc())
        .select("run_id").first()
    )
    return None if row is None else row["run_id"]


def latest_forecast(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Results of the latest successful run, or none. The run id is applied
    as a literal filter, which prunes a results table partitioned by run."""
    run = latest_run_id(runs)
    if run is None:
        return results.limit(0)
    return results.filter(F.col("run_id") == F.lit(run))


def current_stock(snapshot: DataFrame) -> DataFrame:
    """On-hand quantity per product at the latest snapshot."""
    return snapshot.groupBy("product_code").agg(F.max("qty_on_hand").alias("current_stock_qty"))


def daily_error_pct() -> Column:
    """Absolute % error of a stored forecast row; NULL unless it is a training day
    with a positive actual."""
    error = dec(F.abs(F.col("yhat") - F.col("actual_qty")), 14, 2) * dec_lit(100, 3, 0)
    return dec(F.when(F.col("is_actual") & (F.col("actual_qty") > 0),
                      F.round(F.try_divide(error, dec(F.col("actual_qty"), 14, 2)), 2)), 12, 2)


def mean_error_pct(daily_error: Column) -> Column:
    """Aggregate: a product's mean daily error."""
    return dec(F.round(exact_mean(daily_error), 2), 12, 2)


def forecast_daily(forecast: DataFrame, products: DataFrame, seasonality: DataFrame, stock: DataFrame) -> DataFrame:
    """Daily forecast rows with interval width, absolute % error on training
    days with a positive actual, product attributes, the month's seasonal
    index (default 1.00, NORMAL) and current stock (default 0)."""
    month = F.month("ds")
    season = seasonality.select(F.col("product_code").alias("_sp"), F.col("month").alias("_sm"),
                                "seasonal_index", "season_status")
    attrs = products.select("product_code", "product_name", "category_l1", "category_l2", "brand", "list_price")
    base = forecast.withColumn("forecast_month", month)
    joined = (
        base.join(attrs, "product_code", "left")
        .join(season, (F.col("product_code") == F.col("_sp")) & (F.col("forecast_month") == F.col("_sm")), "left")
        .join(stock, "product_code", "left")
    )
    return joined.select(
        "product_code", "ds", "forecast_month", "yhat", "yhat_lower", "yhat_upper",
        dec(F.col("yhat_upper") - F.col("yhat_lower"), 13, 2).alias("confidence_width"),
        "is_actual", "actual_qty", daily_error_pct().alias("ape_pct"),
        "product_name", "category_l1", "category_l2", "brand", "list_price",
        dec(F.coalesce(F.col("seasonal_index"), dec_lit("1.00", 20, 2)), 20, 2).alias("seasonal_index"),
        F.coalesce(F.col("season_status"), F.lit("NORMAL")).alias("season_status"),
        dec(F.coalesce(F.col("current_stock_qty"), dec_lit(0, 10, 2)), 10, 2).alias("current_stock_qty"),
    )


def forecast_horizons(daily: DataFrame, as_of: dt.date, horizons=(30, 60, 90)) -> DataFrame:
    """Per product: forecast sums over ``[as_of, as_of + N]`` of future days,
    the 30-day upper bound and the mean daily error on training days."""
    future = ~F.col("is_actual")

    def within(n):
        return future & F.col("ds").between(F.lit(as_of), F.date_add(F.lit(as_of), n))

    sums = [dec(F.round(F.coalesce(F.sum(F.when(within(n), F.col("yhat"))), dec_lit(0, 20, 2)), 2), 20, 2)
            .alias(f"forecast_qty_{n}d") for n in horizons]
    return daily.groupBy("product_code").agg(
        F.first("product_name", ignorenulls=True).alias("product_name"),
        F.first("category_l1", ignorenulls=True).alias("category_l1"),
        F.first("category_l2", ignorenulls=True).alias("category_l2"),
        F.first("brand", ignorenulls=True).alias("brand"),
        F.first("list_price", ignorenulls=True).alias("list_price"),
        F.max("current_stock_qty").alias("current_stock_qty"),
        *sums,
        dec(F.round(F.coalesce(F.sum(F.when(within(30), F.col("yhat_upper"))), dec_lit(0, 20, 2)), 2), 20, 2)
        .alias("forecast_upper_30d"),
        mean_error_pct(F.col("ape_pct")).alias("backtest_mape_pct"),
    )


def reorder_plan(horizons: DataFrame) -> DataFrame:
    """Reorder quantities against the 30-day forecast and its upper bound,
    and days of stock at the forecast rate."""
    stock = F.col("current_stock_qty")
    f30 = F.col("forecast_qty_30d")
    zero = dec_lit(0, 20, 0)
    return horizons.select(
        "*",
        dec(F.greatest(F.ceil(f30 - stock), zero), 20, 0).alias("suggested_reorder_qty"),
        dec(F.greatest(F.ceil(F.col("forecast_upper_30d") - stock), zero), 20, 0).alias("safety_reorder_qty"),
        dec(F.when(f30 > 0, F.round(F.try_divide(dec(stock, 12, 2) * dec_lit(30, 2, 0), f30), 0)), 20, 0)
        .alias("days_of_stock"),
    )


def forecast_alerts(plan: DataFrame) -> DataFrame:
    return plan.select(
        "product_code", "product_name", "category_l1", "category_l2", "brand", "list_price", "current_stock_qty",
        "forecast_qty_30d", "forecast_qty_60d", "forecast_qty_90d", "forecast_upper_30d",
        "suggested_reorder_qty", "safety_reorder_qty", "days_of_stock", "backtest_mape_pct",
        rules.forecast_trust(F.col("backtest_mape_pct")).alias("forecast_trust"),
        rules.stock_alert(F.col("current_stock_qty"), F.col("forecast_qty_30d"), F.col("forecast_qty_90d"))
        .alias("stock_alert"),
    )


def mart_demand_forecast(daily: DataFrame, as_of: dt.date) -> DataFrame:
    return forecast_alerts(reorder_plan(forecast_horizons(daily, as_of)))
