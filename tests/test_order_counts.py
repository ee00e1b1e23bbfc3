"""Orders are counted right whether or not lines share an id, without multiplying the
lines. All lines are made up for the test."""

import datetime as dt
from decimal import Decimal

from storeledger.operators import customers, demand, sales, staging

D = dt.date


def lines(spark, *rows):
    return spark.createDataFrame(
        [(o, c, d, p, Decimal(1), Decimal(r), Decimal(r) / 2, Decimal(50), "retail", "cash") for o, c, d, p, r in rows],
        "order_id string, customer_id string, order_date_day date, product_code string, qty_sold decimal(10,2), revenue decimal(20,4), "
        "gross_profit decimal(20,4), gross_margin_pct decimal(12,2), order_type string, payment_method string")


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_customer_metrics_with_repeated_ids(spark):
    sold = lines(spark, ("a", "K", D(2025, 12, 1), "P", 10), ("a", "K", D(2025, 12, 11), "Q", 20), ("b", "K", D(2025, 12, 11), "Q", 60),
                 ("c", "K", D(2024, 6, 1), "P", 45), ("d", "OLD", D(2024, 6, 1), "P", 5), ("e", "UNKNOWN", D(2025, 12, 1), "P", 5))
    metrics = customers.customer_metrics(sold, D(2025, 12, 31))
    r, = metrics.collect()
    assert (r.customer_id, r.order_count, r.prev_order_count, r.active_days, r.total_revenue, r.prev_total_revenue) == ("K", 2, 1, 2, 90, 45)
    assert (r.avg_order_value, r.max_order_value, r.avg_days_between_orders, r.stddev_days_between_orders) == (30, 60, 10, None)
    assert (r.recency_days, r.customer_lifetime_days, r.revenue_yoy_pct, r.favorite_product) == (20, 11, 100, "Q")
    assert "Expand" not in plan(metrics)


def test_ids_are_compared_once(spark):
    rows = [("a", "K", D(2025, 12, 1), "P", 10), ("b", "K", D(2025, 12, 1), "P", 20), ("c", "L", D(2025, 12, 2), "P", 30)]
    sold = lines(spark, *rows)
    assert staging.has_unique_ids(sold) and not staging.has_unique_ids(lines(spark, *rows, rows[0]))
    daily = sales.mart_sales_daily(sold, unique_ids=True)
    assert "Expand" not in plan(daily) and sorted(daily.collect()) == sorted(sales.mart_sales_daily(sold).collect())
    assert sorted(demand.daily_demand(sold, unique_ids=True).collect()) == sorted(demand.daily_demand(sold).collect())
    fast, full = (customers.customer_metrics(sold, D(2025, 12, 31), unique) for unique in (True, False))
    assert sorted(fast.collect()) == sorted(full.collect())
