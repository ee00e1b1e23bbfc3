"""Data-quality jobs over the stored tables, staging models and marts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions import rules as L
from storeledger.operators import customers as customer_marts
from storeledger.operators import demand, inventory, normalize, sales, staging
from storeledger.operators import quality as Q
from storeledger.plans import REPORT_DATE, forecasting, marts
from storeledger.sources import api_pages
from storeledger.session import new_work_dir
from storeledger.sources.tables import read_table, write_table
from storeledger.plans.reference_sql import WITH_STAGED, WITH_CUSTOMER_MARTS

FRESHNESS_DATE = dt.date(2026, 1, 20)


def raw_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing ids, dates, quantities or prices and repeated ids in order_lines."""
    lines = read_table(spark, tables_dir, "order_lines")
    parts = [
        Q.check_not_null(lines, c).select(F.lit(f"{c}_not_null").alias("rule"), "order_id",
                                           F.lit(1).cast("long").alias("occurrences"))
        for c in ("order_id", "order_date", "qty_sold", "selling_price")
    ]
    parts.append(Q.check_unique(lines, ["order_id"]).select(F.lit("order_id_unique").alias("rule"), "order_id", "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RAW_ORDER_VIOLATIONS_SQL = ("SELECT 'order_id_not_null' AS rule, order_id, CAST(1 AS BIGINT) AS occurrences FROM order_lines WHERE order_id IS NULL UNION ALL "
    "SELECT 'order_date_not_null', order_id, 1 FROM order_lines WHERE order_date IS NULL UNION ALL "
    "SELECT 'qty_sold_not_null', order_id, 1 FROM order_lines WHERE qty_sold IS NULL UNION ALL "
    "SELECT 'selling_price_not_null', order_id, 1 FROM order_lines WHERE selling_price IS NULL UNION ALL "
    "SELECT 'order_id_unique', order_id, count(*) FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1")


def _keys(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
    parts = [F.date_format(F.col(c), "yyyy-MM-dd") if dict(df.dtypes)[c] == "date" else F.col(c).cast("string")
             for c in cols]
    return Q.check_unique(df, cols).select(F.lit(name).alias("check_name"),
                                           F.concat_ws("|", *parts).alias("key_value"), "occurrences")


def unique_key_violations(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Repeated keys of the catalogue, forecast runs, marts and demand history."""
    lines = marts.staged_lines(spark, tables_dir)
    catalog = marts.staged_catalog(spark, tables_dir)
    metrics = customer_marts.customer_metrics(lines, as_of)
    stock = read_table(spark, tables_dir, "stock_snapshots")
    checks = [
        (read_table(spark, tables_dir, "product_catalog"), "product_catalog.product_code", ["product_code"]),
        (catalog, "staged_products.product_code", ["product_code"]),
        (read_table(spark, tables_dir, "forecast_runs"), "forecast_runs.run_id", ["run_id"]),
        (metrics, "customer_metrics.customer_id", ["customer_id"]),
        (customer_marts.mart_rfm(metrics), "customer_rfm.customer_id", ["customer_id"]),
        (sales.mart_product_performance(lines, catalog, as_of), "product_performance.product_code", ["product_code"]),
        (inventory.mart_inventory_health(stock, catalog, lines, as_of), "inventory_health.product_code", ["product_code"]),
        (demand.demand_history(lines, as_of), "demand_history.product_code|ds", ["product_code", "ds"]),
    ]
    out = None
    for df, name, cols in checks:
        part = _keys(df, name, cols)
        out = part if out is None else out.unionByName(part)
    return out


def accepted_value_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unexpected order types, payment labels and run statuses with row counts."""
    lines = marts.staged_lines(spark, tables_dir)
    runs = read_table(spark, tables_dir, "forecast_runs")
    parts = [
        Q.check_accepted_values(lines, "order_type", L.ORDER_TYPES).select(F.lit("order_type").alias("check_name"), "value", "rows"),
        Q.check_accepted_values(lines, "payment_method", L.PAYMENT_LABELS).select(F.lit("payment_method").alias("check_name"), "value", "rows"),
        Q.check_accepted_values(runs, "status", L.RUN_STATUSES).select(F.lit("run_status").alias("check_name"), "value", "rows"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ACCEPTED_VALUE_VIOLATIONS_SQL = WITH_STAGED + (
    "SELECT 'order_type' AS check_name, order_type AS value, count(*) AS rows FROM stg WHERE order_type NOT IN "
    "('retail', 'wholesale', 'contractor', 'unknown') GROUP BY 2 UNION ALL "
    "SELECT 'payment_method', payment_method, count(*) FROM stg WHERE payment_method NOT IN ('Tiền mặt', 'Chuyển khoản', "
    "'Trả góp', 'unknown', 'cash', 'card', 'transfer', 'voucher', 'debt') GROUP BY 2 UNION ALL "
    "SELECT 'run_status', status, count(*) FROM forecast_runs WHERE status NOT IN ('RUNNING', 'SUCCESS', 'FAILED') GROUP BY 2")


def forecast_result_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result run ids missing from the run log, with their row counts."""
    orphans = Q.check_relationship(read_table(spark, tables_dir, "forecast_results"), "run_id",
                                   read_table(spark, tables_dir, "forecast_runs"), "run_id")
    return orphans.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))


FORECAST_RESULT_ORPHANS_SQL = ("SELECT run_id, count(*) AS rows FROM forecast_results WHERE run_id IS NOT NULL AND run_id NOT IN "
    "(SELECT run_id FROM forecast_runs WHERE run_id IS NOT NULL) GROUP BY run_id")


def negative_revenue_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines whose discount exceeds quantity x price."""
    return Q.check_revenue_non_negative(marts.staged_lines(spark, tables_dir)).select(
        "order_id", "product_code", "revenue", "discount_amount")


NEGATIVE_REVENUE_LINES_SQL = WITH_STAGED + "SELECT order_id, product_code, revenue, discount_amount FROM stg WHERE revenue < 0"


def margin_outlier_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines with margin above 80% or below -10%."""
    return Q.check_margin_range(marts.staged_lines(spark, tables_dir)).select("order_id", "product_code", "gross_margin_pct")


MARGIN_OUTLIER_LINES_SQL = WITH_STAGED + "SELECT order_id, product_code, gross_margin_pct FROM stg WHERE gross_margin_pct > 80 OR gross_margin_pct < -10"


def rfm_score_violations(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """RFM rows with a score outside 1..5."""
    return Q.check_rfm_scores(marts.rfm_mart(spark, tables_dir, as_of)).select("customer_id", "r_score", "f_score", "m_score")


RFM_SCORE_VIOLATIONS_SQL = WITH_CUSTOMER_MARTS + ("SELECT customer_id, r_score, f_score, m_score FROM rfm WHERE r_score IS NULL OR f_score IS NULL "
    "OR m_score IS NULL OR r_score NOT BETWEEN 1 AND 5 OR f_score NOT BETWEEN 1 AND 5 OR m_score NOT BETWEEN 1 AND 5")


def forecast_freshness(spark: SparkSession, tables_dir: str, as_of: dt.date = FRESHNESS_DATE, days: int = 14) -> DataFrame:
    """An alert row when the last successful forecast is over ``days`` old."""
    return Q.check_forecast_fresh(spark, read_table(spark, tables_dir, "forecast_runs"), as_of, days)


FORECAST_FRESHNESS_SQL = ("SELECT last_successful_run, CAST(DATE '2026-01-20' - CAST(last_successful_run AS DATE) AS INT) AS days_ago FROM "
    "(SELECT max(run_finished_at) AS last_successful_run FROM forecast_runs WHERE status = 'SUCCESS') t "
    "WHERE last_successful_run IS NOT NULL AND DATE '2026-01-20' - CAST(last_successful_run AS DATE) > 14")


def mart_expression_violations(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Churn probabilities outside [0, 1] and negative reorder quantities."""
    c360 = marts.customer_360_mart(spark, tables_dir, as_of)
    fc = forecasting.demand_forecast_mart(spark, tables_dir, as_of)
    churn = Q.check_expression(c360, F.col("churn_probability").between(0, 1)).select(
        F.lit("churn_range").alias("check_name"), F.col("customer_id").alias("key_value"))
    reorder = Q.check_expression(fc, F.col("suggested_reorder_qty") >= 0).select(
        F.lit("reorder_non_negative").alias("check_name"), F.col("product_code").alias("key_value"))
    return churn.unionByName(reorder)


def _u(model, col):
    return [Q.Rule(f"unique_{model}_{col}", model, "unique", (col,)), Q.Rule(f"not_null_{model}_{col}", model, "not_null", (col,))]


def _nn(model, *cols):
    return [Q.Rule(f"not_null_{model}_{c}", model, "not_null", (c,)) for c in cols]


def _av(model, col, values):
    return Q.Rule(f"accepted_values_{model}_{col}", model, "accepted_values", (col,), tuple(values))


def declared_rules() -> list[Q.Rule]:
    """The 86 rules: 82 declarative ones per model and 4 SQL assertions."""
    r = []
    r += _u("raw_orders", "order_id") + _nn("raw_orders", "order_date", "qty_sold", "selling_price")
    r += _u("raw_products", "product_code")
    r += _u("raw_customers", "customer_id")
    r += _u("raw_forecast_runs", "run_id") + [_av("raw_forecast_runs", "status", L.RUN_STATUSES)]
    r += _nn("raw_forecast_results", "run_id", "product_code", "ds")
    r += [Q.Rule("relationships_raw_forecast_results_run_id", "raw_forecast_results", "relationship", ("run_id",),
                 parent=("raw_forecast_runs", "run_id"))]
    r += _u("stg_orders", "order_line_key") + _nn("stg_orders", "order_id", "order_date", "product_code", "qty_sold", "revenue")
    r += [_av("stg_orders", "order_type", L.ORDER_TYPES), _av("stg_orders", "payment_method", L.PAYMENT_LABELS)]
    r += _u("stg_products", "product_code") + _nn("stg_products", "list_price", "cost_price")
    r += _u("int_customer_metrics", "customer_id") + _nn("int_customer_metrics", "order_count", "total_revenue", "recency_days")
    r += [_av("int_customer_metrics", "customer_segment_b2b_b2c", ["B2B", "B2C"])]
    r += _nn("int_demand_history", "product_code", "ds", "qty_sold")
    r += [Q.Rule("unique_combination_int_demand_history_product_code_ds", "int_demand_history", "unique_combination",
                 ("product_code", "ds"))]
    r += _nn("int_product_seasonality", "product_code", "month", "seasonal_index")
    r += [_av("int_product_seasonality", "month", list(range(1, 13))), _av("int_product_seasonality", "season_status", L.SEASON_LABELS)]
    r += _nn("mart_sales_daily", "date", "total_revenue", "total_orders")
    r += _u("mart_rfm", "customer_id") + _nn("mart_rfm", "segment", "r_score", "f_score", "m_score", "predicted_clv_2y")
    r += [_av("mart_rfm", "segment", L.RFM_SEGMENT_NAMES)] + [_av("mart_rfm", c, [1, 2, 3, 4, 5]) for c in ("r_score", "f_score", "m_score")]
    r += _u("mart_customer_360", "customer_id") + _nn("mart_customer_360", "health_status", "engagement_score",
                                                      "churn_probability", "crm_priority_score")
    r += [_av("mart_customer_360", "health_status", L.HEALTH_LABELS),
          Q.Rule("expression_mart_customer_360_churn_probability", "mart_customer_360", "expression",
                 ("churn_probability",), predicate="churn_probability >= 0 and churn_probability <= 1")]
    r += _u("mart_product_performance", "product_code") + [_av("mart_product_performance", "sales_velocity",
        [L.VELOCITY_STALLED, L.VELOCITY_FAST, L.VELOCITY_NORMAL, L.VELOCITY_SLOW])]
    r += _u("mart_demand_forecast", "product_code") + _nn("mart_demand_forecast", "forecast_qty_30d", "forecast_qty_90d",
                                                          "suggested_reorder_qty")
    r += [_av("mart_demand_forecast", "forecast_trust", L.TRUST_LABELS), _av("mart_demand_forecast", "stock_alert", L.ALERT_LABELS),
          Q.Rule("expression_mart_demand_forecast_suggested_reorder_qty", "mart_demand_forecast", "expression",
                 ("suggested_reorder_qty",), predicate="suggested_reorder_qty >= 0")]
    r += _u("mart_inventory_health", "product_code") + _nn("mart_inventory_health", "stock_status", "qty_on_hand")
    r += [_av("mart_inventory_health", "stock_status", L.STOCK_STATUS_ORDER)]
    r += [Q.Rule("assert_revenue_positive", "stg_orders", "sql"), Q.Rule("assert_margin_realistic", "stg_orders", "sql"),
          Q.Rule("assert_rfm_scores_valid", "mart_rfm", "sql"), Q.Rule("assert_forecast_recent", "raw_forecast_runs", "sql")]
    return r


def customer_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the customer table, built from all landed pages in one batch, to
    ``customers`` under ``out_dir``; returns it."""
    path = f"{out_dir or new_work_dir(spark, 'customers')}/customers"
    write_table(landed_customers(spark, tables_dir), path)
    return spark.read.parquet(path)


def landed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table the customer sync keeps: the latest landed version
    of every customer record, keyed by customer code."""
    recs = api_pages.page_records(read_table(spark, tables_dir, "customer_pages"))
    return normalize.last_per_key(normalize.normalize_customers(recs), ["customer_id"],
                                  normalize.CUSTOMER_COLUMNS)


def model_tables(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, customers: DataFrame | None = None,
                 store: Callable[[str, DataFrame], DataFrame] = lambda name, model: model) -> dict[str, DataFrame]:
    """Every checked table and model by name. The customer table is ``customers`` when
    given, else the one built from the landed customer pages. ``store`` gets each model
    as soon as it is built; what it returns is used by the models that follow."""
    lines = store("stg_orders", marts.staged_lines(spark, tables_dir))
    unique_ids = staging.has_unique_ids(lines)
    catalog = store("stg_products", marts.staged_catalog(spark, tables_dir))
    metrics = store("int_customer_metrics", customer_marts.customer_metrics(lines, as_of, unique_ids))
    rfm = store("mart_rfm", customer_marts.mart_rfm(metrics))
    history = store("int_demand_history", demand.demand_history(lines, as_of, unique_ids=unique_ids))
    recent_history = history.filter(F.col("ds") >= F.lit(as_of - dt.timedelta(days=730)))
    stock = read_table(spark, tables_dir, "stock_snapshots")
    return {
        "raw_orders": read_table(spark, tables_dir, "order_lines"),
        "raw_products": read_table(spark, tables_dir, "product_catalog"),
        "raw_forecast_runs": read_table(spark, tables_dir, "forecast_runs"),
        "raw_forecast_results": read_table(spark, tables_dir, "forecast_results"),
        "stg_orders": lines,
        "stg_products": catalog,
        "int_customer_metrics": metrics,
        "int_demand_history": history,
        "int_product_seasonality": store("int_product_seasonality", demand.product_seasonality(recent_history, as_of)),
        "mart_sales_daily": store("mart_sales_daily", sales.mart_sales_daily(lines, unique_ids)),
        "mart_rfm": rfm,
        "mart_customer_360": store("mart_customer_360", customer_marts.mart_customer_360(rfm)),
        "mart_product_performance": store("mart_product_performance", sales.mart_product_performance(lines, catalog, as_of)),
        "mart_demand_forecast": store("mart_demand_forecast", forecasting.demand_forecast_mart(spark, tables_dir, as_of)),
        "mart_inventory_health": store("mart_inventory_health", inventory.mart_inventory_health(stock, catalog, lines, as_of)),
        "raw_customers": store("raw_customers", customers if customers is not None else landed_customers(spark, tables_dir)),
    }


def write_models(spark: SparkSession, tables_dir: str, as_of: dt.date, out_dir: str, customers: DataFrame | None = None,
                 leave_out: Collection[str] = ()) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write every derived model once, each from those written before it. Returns all
    models, and the failures of their row-level rules, which are counted on the way."""
    rules, failures = Q.row_rules(declared_rules()), {}

    def store(name: str, model: DataFrame) -> DataFrame:
        if name in leave_out:
            return model
        checked, seen = Q.counting(model, rules[name]) if name in rules else (model, None)
        write_table(checked, f"{out_dir}/{name}")
        failures.update(seen.get if seen else {})
        return spark.read.parquet(f"{out_dir}/{name}")

    return model_tables(spark, tables_dir, as_of, customers, store), failures


def failures_by_column(spark: SparkSession, models: dict[str, DataFrame], counted: dict[str, int], as_of: dt.date) -> DataFrame:
    """Check all declared rules on ``models``, but for those ``counted`` already: the
    failures of each rule, by table and column. Forecasts must be fresh on ``as_of``."""
    rules = declared_rules()
    named = spark.createDataFrame(
        [(r.name, ", ".join(r.cols), r.name.removeprefix("assert_") if r.kind == "sql" else r.kind.removesuffix("_combination"))
         for r in rules], "rule string, column_name string, _kind string")
    report = Q.quality_report(spark, models, rules, as_of, counted)
    return report.join(F.broadcast(named), "rule").select(
        F.col("model").alias("table_name"), "column_name", F.col("_kind").alias("rule"), "failures")


def quality_report(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Failure count of each of the 86 declared rules. Models are written once under
    ``out_dir``, so rules and models that share one don't build it again."""
    return failures_by_column(spark, *write_models(spark, tables_dir, as_of, out_dir or new_work_dir(spark, "quality")), as_of)
