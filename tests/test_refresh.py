"""The daily refresh: a loaded table may stand in for the stored one,
every declared rule is reported, and the quality gate raises on failures."""

import tempfile

import pytest

from storeledger.plans import quality, refresh
from storeledger.sources.tables import TableSet, table_path


def test_table_set_reads_replaced_tables_elsewhere():
    tables = TableSet("/data/shop", (("order_lines", "/work/load/order_lines"),))
    assert table_path(tables, "order_lines") == "/work/load/order_lines"
    assert table_path(tables, "product_catalog") == "/data/shop/product_catalog.parquet"
    assert table_path("/data/shop/", "sync_log") == "/data/shop/sync_log.parquet"


def test_daily_refresh_reports_every_rule_and_gates(spark, data_root):
    tables = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    report = refresh.daily_refresh(spark, tables, out_dir=out, fail_on_violations=False)
    rows = report.collect()
    assert len(rows) == 86 and len({(r["table_name"], r["column_name"], r["rule"]) for r in rows}) == 86
    # What was written fails the same rules as the stored tables do.
    assert sorted(rows) == sorted(quality.quality_report(spark, tables).collect())
    assert any(r["failures"] for r in rows)
    with pytest.raises(refresh.QualityGateError, match="stg_orders.payment_method accepted_values"):
        refresh.daily_refresh(spark, tables, out_dir=tempfile.mkdtemp(prefix="refresh-", dir="/tmp"))
