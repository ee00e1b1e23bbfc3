"""Sales, customer, stock, demand and calendar tables as published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import baskets, branches, churn, customers, holidays, identities, inventory, receivables
from storeledger.operators.staging import STAGED_LINE_COLUMNS
from storeledger.plans import REPORT_DATE
from storeledger.plans import marts
from storeledger.plans.reference_sql import (
    STG_COLS, WITH_STAGED, WITH_SALES_DAILY, WITH_PRODUCT_PERFORMANCE,
    WITH_INVENTORY_HEALTH, WITH_CUSTOMER_MARTS,
)
from storeledger.sources.api_pages import page_records
from storeledger.sources.tables import read_table


def staged_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid loaded order lines, typed, with revenue, profit, margin and a line key."""
    return marts.staged_lines(spark, tables_dir).select(*STAGED_LINE_COLUMNS)


STAGED_ORDER_LINES_SQL = WITH_STAGED + f"SELECT {STG_COLS} FROM stg"


def staged_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalogue with label defaults and catalogue margin."""
    return marts.staged_catalog(spark, tables_dir)


STAGED_PRODUCTS_SQL = WITH_STAGED + "SELECT * FROM sp"


def sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per order type with growth over the previous selling day."""
    return marts.sales_daily_mart(spark, tables_dir)


SALES_DAILY_SQL = WITH_SALES_DAILY + "SELECT * FROM sales_daily"


def product_performance(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """90-day product totals, ranks and velocity label."""
    return marts.product_performance_mart(spark, tables_dir, as_of).select(
        "product_code", "product_name", "category_l1", "category_l2", "brand", "total_orders",
        "total_qty_sold", "total_revenue", "total_gross_profit", "avg_margin_pct", "first_sale_date",
        "last_sale_date", "days_since_last_sale", "avg_daily_qty", "revenue_rank", "qty_rank",
        "profit_rank", "sales_velocity",
    )


PRODUCT_PERFORMANCE_SQL = WITH_PRODUCT_PERFORMANCE + "SELECT * FROM pp"


def cross_sell_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought in one order, and how much more often than by chance."""
    return baskets.cross_sell_pairs(marts.staged_lines(spark, tables_dir))


def customer_metrics(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Yearly activity, value, gaps, preferences and YoY change per known customer."""
    return marts.customer_metrics_mart(spark, tables_dir, as_of)


CUSTOMER_METRICS_SQL = WITH_CUSTOMER_MARTS + "SELECT * FROM cm"


def customer_rfm(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """RFM scores, segment, action, two-year value and flags per customer."""
    return marts.rfm_mart(spark, tables_dir, as_of).select(
        "customer_id", "segment", "rfm_code", "r_score", "f_score", "m_score", "rfm_total", "order_count",
        "total_revenue", "recency_days", "avg_days_between_orders", "predicted_clv_2y", "next_best_action",
        "is_vip", "needs_winback", "is_new",
    )


CUSTOMER_RFM_SQL = WITH_CUSTOMER_MARTS + ("SELECT customer_id, segment, rfm_code, r_score, f_score, m_score, rfm_total, order_count, total_revenue, "
    "recency_days, avg_days_between_orders, predicted_clv_2y, next_best_action, is_vip, needs_winback, is_new FROM rfm")


def customer_360(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Churn risk, health, engagement, next expected order and contact priority."""
    return marts.customer_360_mart(spark, tables_dir, as_of).select(
        "customer_id", "segment", "health_status", "engagement_score", "churn_probability",
        "crm_priority_score", "expected_interval_days", "days_overdue", "expected_next_order_date",
        "stddev_days_between_orders", "is_vip", "m_score",
    )


def inventory_health(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Stock health per product at the latest snapshot."""
    return marts.inventory_health_mart(spark, tables_dir, as_of)


INVENTORY_HEALTH_SQL = WITH_INVENTORY_HEALTH + ("SELECT product_code, product_name, category_l1, brand, snapshot_date, qty_on_hand, qty_reserved, "
    "qty_available, avg_daily_sales_30d, avg_daily_sales_90d, last_sale_date, days_since_last_sale, "
    "days_of_stock, stock_status, need_reorder FROM health")


def demand_history(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Dense daily demand per eligible product with calendar features."""
    return marts.demand_history_table(spark, tables_dir, as_of)


def product_seasonality(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Monthly seasonal index, status, years seen and YoY growth per product."""
    return marts.seasonality_table(spark, tables_dir, as_of)


def _selling_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.staged_lines(spark, tables_dir).select(F.col("order_date_day").alias("ds")).distinct()


def holiday_day_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selling days tagged with every holiday window covering them."""
    cal = holidays.holiday_calendar(spark)
    return holidays.holiday_features(_selling_days(spark, tables_dir), cal).select(
        "ds", "holiday", "holiday_date", "day_offset"
    )


def retail_season_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selling days with the high-season flag, season name and in-Tết flag."""
    return holidays.retail_season(_selling_days(spark, tables_dir))


def lost_sales(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Sales of the last year that products missed while they were out of stock."""
    return inventory.lost_sales(read_table(spark, tables_dir, "stock_snapshots"), marts.staged_lines(spark, tables_dir), as_of)


def receivables_aging(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """What each customer owes on invoices, by age."""
    return receivables.receivables_aging(page_records(read_table(spark, tables_dir, "invoice_pages")), as_of)


def branch_season_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, rank and local strength of each product by branch and calendar month."""
    return branches.branch_season_sales(branches.branch_sales(page_records(read_table(spark, tables_dir, "invoice_pages"))))


def branch_transfer_plan(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Stock to move to branches that are about to run out."""
    stock = branches.branch_stock(page_records(read_table(spark, tables_dir, "product_pages")))
    return branches.transfer_plan(stock, branches.branch_sales(page_records(read_table(spark, tables_dir, "invoice_pages"))), as_of)


def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that belong to the same customer."""
    return identities.customer_identities(page_records(read_table(spark, tables_dir, "customer_pages")), read_table(spark, tables_dir, "order_lines"))


def churn_model(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Learned chance of each customer to stay away for 90 days, beside the fixed rule's.

    Customers are scored at ``as_of`` and 90 days before it, where ``churned`` tells what
    they did. A customer without a learned chance gets that of the rule.
    """
    lines, earlier = marts.staged_lines(spark, tables_dir), as_of - dt.timedelta(days=churn.AWAY_DAYS)
    rule = None
    for date in (earlier, as_of):
        metrics = customers.customer_metrics(lines.where(F.col("order_date_day") <= F.lit(date)), date)
        view = customers.mart_customer_360(customers.mart_rfm(metrics)).select(
            F.lit(date).alias("score_date"), "customer_id", F.col("churn_probability").alias("rule_probability"))
        rule = view if rule is None else rule.unionByName(view)
    return rule.join(churn.churn_chances(lines, [earlier, as_of]), ["score_date", "customer_id"], "left").select(
        "score_date", "customer_id", F.coalesce("churn_probability", F.col("rule_probability").cast("double")).alias("churn_probability"),
        "rule_probability", F.when(F.col("score_date") < F.lit(as_of), F.col("churned")).alias("churned"))
