"""Staging models and marts built from a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import customers, demand, inventory, sales, staging
from storeledger.plans import REPORT_DATE
from storeledger.sources.tables import read_table


def staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_orders(read_table(spark, tables_dir, "order_lines"))


def staged_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_products(read_table(spark, tables_dir, "product_catalog"))


def sales_daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.mart_sales_daily(staged_lines(spark, tables_dir))


def product_performance_mart(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return sales.mart_product_performance(staged_lines(spark, tables_dir), staged_catalog(spark, tables_dir), as_of)


def customer_metrics_mart(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return customers.customer_metrics(staged_lines(spark, tables_dir), as_of)


def rfm_mart(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return customers.mart_rfm(customer_metrics_mart(spark, tables_dir, as_of))


def customer_360_mart(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return customers.mart_customer_360(rfm_mart(spark, tables_dir, as_of))


def inventory_health_mart(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return inventory.mart_inventory_health(
        read_table(spark, tables_dir, "stock_snapshots"), staged_catalog(spark, tables_dir),
        staged_lines(spark, tables_dir), as_of,
    )


def demand_history_table(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                         start: dt.date | None = None) -> DataFrame:
    return demand.demand_history(staged_lines(spark, tables_dir), as_of, start=start)


def seasonality_table(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    start = as_of - dt.timedelta(days=730)
    return demand.product_seasonality(demand_history_table(spark, tables_dir, as_of, start=start), as_of)
