"""Every job with reference SQL returns exactly the rows that SQL states."""

import pytest

from storeledger.plans import analytics, forecasting, ingestion, operations, quality, reports
from storeledger.plans.reference_sql import reference_statements
from tests.compare import diff, duckdb_rows, spark_rows

MODULES = [analytics, reports, forecasting, ingestion, operations, quality]
ORDERED = {
    "revenue_trend_30d", "top_revenue_days_90d", "channel_trend_90d", "top_b2b_customers_90d", "top_products_by_revenue",
    "top_products_by_quantity", "revenue_by_category", "top_brands", "slow_movers", "stock_status_distribution",
    "urgent_reorders", "dead_stock", "segment_distribution", "top_vips", "recent_syncs", "sync_status", "sync_throughput",
}


STATEMENTS = reference_statements(MODULES)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_root, scale, name):
    tables = f"{data_root}/{scale}"
    cols, want = duckdb_rows(tables, STATEMENTS[name])
    got_cols, got = spark_rows(job(name)(spark, tables))
    assert got_cols == cols
    same, missing, extra = diff(want, got, name in ORDERED)
    assert same, f"missing {missing} extra {extra}"
