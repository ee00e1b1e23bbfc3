"""Demand history, seasonality, forecast tables and sync windows on rows made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeledger.operators import demand, forecast, sync

D = dt.date


def sales(spark, *rows):
    return spark.createDataFrame([(p, d, Decimal(q), Decimal(q) * 10, o) for p, d, q, o in rows],
                                 "product_code string, order_date_day date, qty_sold decimal(10,2), revenue decimal(20,4), order_id string")


def test_dense_history(spark):
    lines = sales(spark, ("P", D(2025, 12, 27), 2, "a"), ("P", D(2025, 12, 27), 3, "b"), ("P", D(2026, 1, 5), 1, "c"),
                  ("Q", D(2025, 12, 27), 1, "d"), (None, D(2025, 12, 27), 1, "e"), ("R", D(2026, 1, 1), 1, "f"), ("R", D(2026, 1, 2), 1, "g"))
    rows = demand.demand_history(lines, D(2025, 12, 29), min_sales_days=2).orderBy("ds").collect()
    assert [tuple(r) for r in rows] == [
        ("P", D(2025, 12, 27), 5, 50, 2, 2025, 12, 27, 6, 52, 1, 0),
        ("P", D(2025, 12, 28), 0, 0, 0, 2025, 12, 28, 0, 52, 1, 1),
        ("P", D(2025, 12, 29), 0, 0, 0, 2025, 12, 29, 1, 1, 0, 2)]


def test_dense_history_is_spread_over_tasks(spark):
    lines = sales(spark, *[(f"P{i}", D(2020, 1, 1 + i % 2), 1, f"{i}") for i in range(200)])
    history = demand.demand_history(lines, D(2025, 12, 31), min_sales_days=1)
    sizes = [r["count"] for r in history.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100 * (2192 + 2191) and max(sizes) < sum(sizes) / 3
    late = demand.demand_history(lines, D(2025, 12, 31), min_sales_days=1, start=D(2025, 12, 30))
    assert late.agg(F.count("*"), F.min("ds"), F.sum("qty_sold"), F.min("days_since_launch")).first()[:] == (400, D(2025, 12, 30), 0, 2189)


def test_seasonality(spark):
    history = spark.createDataFrame(
        [("P", D(y, m, 1), Decimal(q), y, m) for y, m, q in [(2024, 2, 4), (2025, 2, 6), (2024, 3, 0), (2025, 3, 2)]]
        + [("P", D(2023, 1, 1), Decimal(99), 2023, 1), ("Z", D(2025, 7, 1), Decimal(0), 2025, 7)],
        "product_code string, ds date, qty_sold decimal(20,2), year int, month int")
    rows = {(r.product_code, r.month): tuple(r)[2:] for r in demand.product_seasonality(history, D(2025, 12, 31)).collect()}
    assert rows == {
        ("P", 2): ("Tháng 2 (Tết)", 5, 3, Decimal("1.67"), "PEAK", 2, 50),
        ("P", 3): ("Tháng 3", 1, 3, Decimal("0.33"), "OFF_SEASON", 2, 0),
        ("Z", 7): ("Tháng 7 (Hè)", 0, 0, 1, "NORMAL", 1, 0)}


def test_training_set_needs_enough_days(spark):
    days = [("P", D(2025, 1, d), Decimal(d)) for d in range(1, 6)] + [("Q", D(2025, 1, 5), Decimal(1))]
    history = spark.createDataFrame(days, "product_code string, ds date, qty_sold decimal(20,2)")
    rows = forecast.training_set(history, D(2025, 1, 5), window=2, min_days=3).orderBy("ds").collect()
    assert [tuple(r) for r in rows] == [("P", D(2025, 1, d), float(d)) for d in (3, 4, 5)]
    with pytest.raises(ValueError):
        forecast.training_set(history, D(2025, 1, 5), window=2, min_days=4)


def stored(spark, *rows):
    return spark.createDataFrame(
        [(run, p, d, Decimal(y), Decimal(y) - 1, Decimal(y) + 2, a is not None, a and Decimal(a)) for run, p, d, y, a in rows],
        "run_id string, product_code string, ds date, yhat decimal(12,2), yhat_lower decimal(12,2), yhat_upper decimal(12,2), "
        "is_actual boolean, actual_qty decimal(12,2)")


def test_forecast_mart(spark):
    results = stored(spark, ("r", "P", D(2025, 12, 30), "8", "10"), ("r", "P", D(2025, 12, 31), "3", "4"), ("r", "P", D(2026, 1, 30), "10.5", None),
                     ("r", "P", D(2026, 1, 31), "20", None), ("r", "P", D(2026, 3, 31), "30", None), ("r", "P", D(2026, 4, 1), "99", None))
    products = spark.createDataFrame([("P", "Name", "L1", "L2", "B", Decimal(5))],
                                     "product_code string, product_name string, category_l1 string, category_l2 string, brand string, list_price decimal(15,2)")
    season = spark.createDataFrame([("P", 1, Decimal("1.30"), "HIGH")],
                                   "product_code string, month int, seasonal_index decimal(20,2), season_status string")
    stock = spark.createDataFrame([("P", Decimal(4))], "product_code string, current_stock_qty decimal(10,2)")
    daily = forecast.forecast_daily(results, products, season, stock)
    shown = {r.ds: (r.ape_pct, r.confidence_width, r.seasonal_index, r.season_status) for r in daily.collect()}
    assert shown[D(2025, 12, 30)] == (20, 3, 1, "NORMAL") and shown[D(2026, 1, 30)] == (None, 3, Decimal("1.30"), "HIGH")
    r = forecast.mart_demand_forecast(daily, D(2025, 12, 31)).first()
    assert (r.forecast_qty_30d, r.forecast_qty_60d, r.forecast_qty_90d, r.forecast_upper_30d) == (Decimal("10.5"), Decimal("30.5"), Decimal("60.5"), Decimal("12.5"))
    assert (r.suggested_reorder_qty, r.safety_reorder_qty, r.days_of_stock) == (7, 9, 11)
    assert (r.backtest_mape_pct, r.forecast_trust, r.stock_alert) == (Decimal("22.50"), "MEDIUM", "NEED_REORDER")


def test_run_summary(spark):
    runs = spark.createDataFrame([("r1", "SUCCESS", 1), ("r2", "SUCCESS", 2), ("r3", "FAILED", None)], "run_id string, status string, sku_skipped int")
    days = [(run, "P", D(2025, 1, d), "9", "10") for run in ("r1", "r2") for d in range(1, 11)]
    rows = forecast.run_summary(runs, stored(spark, *days)).orderBy("run_id").collect()
    assert [tuple(r) for r in rows] == [("r1", "SUCCESS", 1, 10, 10, True), ("r2", "SUCCESS", 1, 10, 10, False), ("r3", "FAILED", 0, 0, None, False)]


def test_holdout_errors(spark):
    cutoff, last = D(2025, 1, 14), D(2025, 1, 16)
    train = spark.createDataFrame([(p, cutoff - dt.timedelta(days=i), float(i)) for p in "PQ" for i in range(10)], "product_code string, ds date, y double")
    fit = spark.createDataFrame([("P", D(2025, 1, 14), 50.0, "SUCCESS"), ("P", D(2025, 1, 15), -3.0, "SUCCESS"), ("P", D(2025, 1, 16), 6.0, "SUCCESS"),
                                 ("Q", None, None, "FAILED")], "product_code string, ds date, yhat double, status string")
    sold = spark.createDataFrame([("P", D(2025, 1, 16), Decimal(4)), ("P", D(2025, 1, 14), Decimal(9)), ("N", D(2025, 1, 15), Decimal(9))],
                                 "product_code string, ds date, qty_sold decimal(20,2)")
    rows = {r.product_code: tuple(r)[1:] for r in forecast.holdout_errors(fit, train, sold, cutoff, last).collect()}
    # A week before the two test days, the sales were 6 and 5.
    assert rows == {"P": (4, 1, 6.0, 50.0, 1.0, 3.5), "Q": (0, 0, None, None, None, 5.5)}


def test_sync_windows(spark):
    now, cursor = dt.datetime(2026, 1, 1), dt.datetime(2025, 12, 31, 23)
    state = spark.createDataFrame([("kiotviet", "orders", cursor), ("excel", "products", cursor)],
                                  "source_system string, entity_name string, last_synced_at timestamp_ntz")

    def windows(**options):
        return {r.entity_name: (r.window_from, r.has_state) for r in sync.sync_windows(spark, state, now, **options).collect()}

    month = (now - dt.timedelta(days=30), False)
    first = {"invoices": month, "products": month, "customers": month, "inventory": (now - dt.timedelta(days=1), False)}
    assert windows() == {**first, "orders": (cursor, True)}
    assert windows(full_refresh=True) == {**first, "orders": (now - dt.timedelta(days=365), True)}
