"""Dashboard cards: sales, products, stock, customers and B2B."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import reports as R
from storeledger.plans import REPORT_DATE
from storeledger.plans import marts
from storeledger.plans.reference_sql import (
    WITH_STAGED, WITH_SALES_DAILY, WITH_PRODUCT_PERFORMANCE, WITH_INVENTORY_HEALTH,
    WITH_CUSTOMER_MARTS, rounded_div_sql,
)


def latest_day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_day_revenue(marts.sales_daily_mart(spark, tables_dir))


LATEST_DAY_REVENUE_SQL = WITH_SALES_DAILY + ("SELECT date, CAST(sum(total_revenue) AS DECIMAL(30,4)) AS revenue FROM sales_daily "
    "WHERE date = (SELECT max(date) FROM sales_daily) GROUP BY date")


def latest_day_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_day_orders(marts.sales_daily_mart(spark, tables_dir))


LATEST_DAY_ORDERS_SQL = WITH_SALES_DAILY + ("SELECT date, CAST(sum(total_orders) AS BIGINT) AS orders FROM sales_daily "
    "WHERE date = (SELECT max(date) FROM sales_daily) GROUP BY date")


def revenue_trend_30d(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.revenue_trend(marts.sales_daily_mart(spark, tables_dir), as_of, 30)


REVENUE_TREND_30D_SQL = WITH_SALES_DAILY + ("SELECT date, CAST(sum(total_revenue) AS DECIMAL(30,4)) AS revenue FROM sales_daily "
    "WHERE date >= DATE '2025-12-31' - INTERVAL 30 DAY GROUP BY date ORDER BY date")


def revenue_by_channel_30d(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.revenue_by_channel(marts.sales_daily_mart(spark, tables_dir), as_of, 30)


REVENUE_BY_CHANNEL_30D_SQL = WITH_SALES_DAILY + ("SELECT CASE WHEN order_type = 'retail' THEN 'B2C lẻ' ELSE 'B2B sỉ/contractor' END AS channel, "
    "CAST(sum(total_revenue) AS DECIMAL(30,4)) AS revenue FROM sales_daily "
    "WHERE date >= DATE '2025-12-31' - INTERVAL 30 DAY GROUP BY 1")


def top_revenue_days_90d(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.top_revenue_days(marts.sales_daily_mart(spark, tables_dir), as_of, 90)


TOP_REVENUE_DAYS_90D_SQL = WITH_SALES_DAILY + ("SELECT date, CAST(sum(total_revenue) AS DECIMAL(30,4)) AS revenue, CAST(sum(total_orders) AS BIGINT) AS orders "
    "FROM sales_daily WHERE date >= DATE '2025-12-31' - INTERVAL 90 DAY GROUP BY date "
    "ORDER BY revenue DESC, date DESC LIMIT 10")


def b2b_revenue_30d(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.b2b_revenue(marts.sales_daily_mart(spark, tables_dir), as_of, 30)


B2B_REVENUE_30D_SQL = WITH_SALES_DAILY + ("SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(30,4)) AS revenue FROM sales_daily "
    "WHERE order_type IN ('wholesale', 'contractor') AND date >= DATE '2025-12-31' - INTERVAL 30 DAY")


def b2b_orders_30d(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.b2b_orders(marts.sales_daily_mart(spark, tables_dir), as_of, 30)


B2B_ORDERS_30D_SQL = WITH_SALES_DAILY + ("SELECT CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS orders FROM sales_daily "
    "WHERE order_type IN ('wholesale', 'contractor') AND date >= DATE '2025-12-31' - INTERVAL 30 DAY")


def channel_trend_90d(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.channel_trend(marts.sales_daily_mart(spark, tables_dir), as_of, 90)


CHANNEL_TREND_90D_SQL = WITH_SALES_DAILY + ("SELECT date, CASE WHEN order_type = 'retail' THEN 'B2C' ELSE 'B2B' END AS channel, "
    "CAST(sum(total_revenue) AS DECIMAL(30,4)) AS revenue FROM sales_daily "
    "WHERE date >= DATE '2025-12-31' - INTERVAL 90 DAY GROUP BY 1, 2 ORDER BY 1, 2")


def top_b2b_customers_90d(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.top_b2b_customers(marts.staged_lines(spark, tables_dir), as_of, 90)


TOP_B2B_CUSTOMERS_90D_SQL = WITH_STAGED + ("SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(qty_sold) AS DECIMAL(20,2)) AS qty, "
    "CAST(round(sum(revenue), 0) AS DECIMAL(30,0)) AS spend, "
    f"{rounded_div_sql('sum(revenue)', 'count(revenue)', 0, 4, 0, 'DECIMAL(30,0)')} AS avg_line_revenue, "
    "max(order_date_day) AS last_order FROM stg WHERE order_type IN ('wholesale', 'contractor') "
    "AND customer_id <> 'UNKNOWN' AND order_date_day >= DATE '2025-12-31' - INTERVAL 90 DAY "
    "GROUP BY customer_id ORDER BY spend DESC, customer_id LIMIT 20")


def _perf(spark, tables_dir, as_of):
    return marts.product_performance_mart(spark, tables_dir, as_of)


def top_products_by_revenue(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.top_products_by_revenue(_perf(spark, tables_dir, as_of))


TOP_PRODUCTS_BY_REVENUE_SQL = WITH_PRODUCT_PERFORMANCE + ("SELECT product_code, product_name, total_revenue, revenue_rank FROM pp WHERE revenue_rank <= 10 "
    "ORDER BY revenue_rank, product_code NULLS LAST")


def top_products_by_quantity(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.top_products_by_quantity(_perf(spark, tables_dir, as_of))


TOP_PRODUCTS_BY_QUANTITY_SQL = WITH_PRODUCT_PERFORMANCE + ("SELECT product_code, product_name, total_qty_sold, qty_rank FROM pp WHERE qty_rank <= 10 "
    "ORDER BY qty_rank, product_code NULLS LAST")


def revenue_by_category(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.revenue_by_category(_perf(spark, tables_dir, as_of))


REVENUE_BY_CATEGORY_SQL = WITH_PRODUCT_PERFORMANCE + ("SELECT coalesce(category_l1, 'Khác') AS category, CAST(sum(total_revenue) AS DECIMAL(30,4)) AS revenue "
    "FROM pp GROUP BY 1 ORDER BY revenue DESC, category")


def top_brands(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.top_brands(_perf(spark, tables_dir, as_of))


TOP_BRANDS_SQL = WITH_PRODUCT_PERFORMANCE + ("SELECT coalesce(brand, 'Không rõ') AS brand, revenue FROM (SELECT brand, CAST(sum(total_revenue) AS DECIMAL(30,4)) AS revenue "
    "FROM pp GROUP BY brand ORDER BY revenue DESC, brand NULLS LAST LIMIT 10) t ORDER BY revenue DESC, t.brand NULLS LAST")


def slow_movers(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.slow_movers(_perf(spark, tables_dir, as_of))


SLOW_MOVERS_SQL = WITH_PRODUCT_PERFORMANCE + ("SELECT product_code, product_name, category_l1, sales_velocity, total_qty_sold, days_since_last_sale, total_revenue "
    "FROM pp WHERE sales_velocity IN ('CHẬM', 'CHẬM BÁN') ORDER BY days_since_last_sale DESC, product_code NULLS LAST LIMIT 20")


def _health(spark, tables_dir, as_of):
    return marts.inventory_health_mart(spark, tables_dir, as_of)


def out_of_stock_count(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.out_of_stock_count(_health(spark, tables_dir, as_of))


OUT_OF_STOCK_COUNT_SQL = WITH_INVENTORY_HEALTH + "SELECT count(*) FILTER (WHERE stock_status = 'HẾT HÀNG') AS products FROM health"


def low_stock_count(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.low_stock_count(_health(spark, tables_dir, as_of))


LOW_STOCK_COUNT_SQL = WITH_INVENTORY_HEALTH + "SELECT count(*) FILTER (WHERE stock_status IN ('SẮP HẾT', 'CẦN NHẬP')) AS products FROM health"


def reorder_count(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.reorder_count(_health(spark, tables_dir, as_of))


REORDER_COUNT_SQL = WITH_INVENTORY_HEALTH + "SELECT count(*) FILTER (WHERE need_reorder) AS products FROM health"


def stock_status_distribution(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.stock_status_distribution(_health(spark, tables_dir, as_of))


STOCK_STATUS_DISTRIBUTION_SQL = WITH_INVENTORY_HEALTH + "SELECT stock_status, count(*) AS products FROM health GROUP BY 1 ORDER BY products DESC, stock_status"


def urgent_reorders(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.urgent_reorders(_health(spark, tables_dir, as_of))


URGENT_REORDERS_SQL = WITH_INVENTORY_HEALTH + ("SELECT product_code, product_name, qty_on_hand, days_of_stock, avg_daily_sales_30d, stock_status FROM health "
    "WHERE need_reorder ORDER BY days_of_stock ASC NULLS FIRST, product_code LIMIT 20")


def slow_stock_count(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.slow_stock_count(_health(spark, tables_dir, as_of))


SLOW_STOCK_COUNT_SQL = WITH_INVENTORY_HEALTH + "SELECT count(*) FILTER (WHERE stock_status IN ('CHẬM BÁN', 'HÀNG CHẾT')) AS products FROM health"


def slow_stock_quantity(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.slow_stock_quantity(_health(spark, tables_dir, as_of))


SLOW_STOCK_QUANTITY_SQL = WITH_INVENTORY_HEALTH + ("SELECT CAST(coalesce(sum(qty_on_hand), 0) AS DECIMAL(20,2)) AS units FROM health "
    "WHERE stock_status IN ('CHẬM BÁN', 'HÀNG CHẾT')")


def dead_stock(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.dead_stock(_health(spark, tables_dir, as_of))


DEAD_STOCK_SQL = WITH_INVENTORY_HEALTH + ("SELECT product_code, product_name, category_l1, qty_on_hand, days_since_last_sale, last_sale_date FROM health "
    "WHERE stock_status = 'HÀNG CHẾT' ORDER BY qty_on_hand DESC, product_code LIMIT 20")


def _rfm(spark, tables_dir, as_of):
    return marts.rfm_mart(spark, tables_dir, as_of)


def vip_count(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.vip_count(_rfm(spark, tables_dir, as_of))


VIP_COUNT_SQL = WITH_CUSTOMER_MARTS + "SELECT count(*) FILTER (WHERE is_vip) AS customers FROM rfm"


def vip_revenue(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.vip_revenue(_rfm(spark, tables_dir, as_of))


VIP_REVENUE_SQL = WITH_CUSTOMER_MARTS + "SELECT CAST(sum(total_revenue) AS DECIMAL(30,0)) AS revenue FROM rfm WHERE is_vip"


def at_risk_count(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.at_risk_count(_rfm(spark, tables_dir, as_of))


AT_RISK_COUNT_SQL = WITH_CUSTOMER_MARTS + "SELECT count(*) FILTER (WHERE segment = 'AT_RISK') AS customers FROM rfm"


def segment_distribution(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.segment_distribution(_rfm(spark, tables_dir, as_of))


SEGMENT_DISTRIBUTION_SQL = WITH_CUSTOMER_MARTS + "SELECT segment, count(*) AS customers FROM rfm GROUP BY segment ORDER BY customers DESC, segment"


def top_vips(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return R.top_vips(_rfm(spark, tables_dir, as_of))


TOP_VIPS_SQL = WITH_CUSTOMER_MARTS + ("SELECT customer_id, segment, order_count, total_revenue, recency_days, last_order_date FROM rfm "
    "WHERE is_vip ORDER BY total_revenue DESC, customer_id LIMIT 20")
