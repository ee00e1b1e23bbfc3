"""The invoice stream equals one batch merge, across a restart and a replay."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from storeledger.operators import merge, normalize, sync
from storeledger.sources.api_pages import page_records, page_schema
from storeledger.streaming import sync_jobs


def _inv(code, qty, fetched_day):
    return {"id": 1, "code": code, "purchaseDate": "2025-01-15T10:30:00", "modifiedDate": None, "branchId": 1, "status": 1,
            "customerId": None, "customerCode": "KH1", "customerName": None, "customerPhone": None, "customerType": 0,
            "soldById": None, "total": Decimal("100"), "totalPayment": None, "description": None,
            "invoiceDetails": [{"productId": 1, "productCode": "P1", "productName": "p", "quantity": Decimal(qty),
                                "price": Decimal("10"), "discount": None, "costPrice": None, "note": None}],
            "payments": []}


def _land(spark, folder, name, day, records):
    row = {"file_name": name, "fetched_at": dt.datetime(2025, 1, day), "page_no": 1, "total": len(records),
           "page_size": 100, "data": records}
    spark.createDataFrame([row], page_schema("invoices")).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_stream_restart_matches_batch(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, "p1", 1, [_inv("HD1", "1", 1), _inv("HD2", "2", 1)])
    first = sync_jobs.run_entity_sync(spark, "invoices", f"{landing}/*", None, out)
    assert first.count() == 2
    _land(spark, landing, "p2", 2, [_inv("HD1", "5", 2), _inv("HD3", "3", 2)])
    second = sync_jobs.run_entity_sync(spark, "invoices", f"{landing}/*", None, out)
    again = sync_jobs.run_entity_sync(spark, "invoices", f"{landing}/*", None, out)
    got = {r.order_id: r.qty_sold for r in second.collect()}
    assert got == {"HD1_001": Decimal("5.00"), "HD2_001": Decimal("2.00"), "HD3_001": Decimal("3.00")}
    assert sorted(r.order_id for r in again.collect()) == sorted(got)
    pages = spark.read.schema(page_schema("invoices")).parquet(f"{landing}/*")
    lines = normalize.invoice_lines(page_records(pages))
    empty = sync_jobs.empty_table(spark, "invoices")
    batch = merge.upsert(empty, lines, ["order_id"], [c for c in normalize.LINE_COLUMNS if c != "order_id"], "_seq",
                         hash_col=None, time_col=None)
    assert {r.order_id: r.qty_sold for r in batch.collect()} == got
    log = sync_jobs.sync_log(spark, out).collect()
    assert len(log) == 2 and {r.status for r in log} == {"SUCCESS"}


def test_older_page_landing_later_changes_nothing(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, "new", 5, [_inv("HD1", "7", 5), _inv("HD2", "1", 5)])
    sync_jobs.run_entity_sync(spark, "invoices", f"{landing}/*", None, out)
    _land(spark, landing, "old", 2, [_inv("HD1", "3", 2), _inv("HD3", "4", 2)])
    table = sync_jobs.run_entity_sync(spark, "invoices", f"{landing}/*", None, out)
    assert {r.order_id: int(r.qty_sold) for r in table.collect()} == {"HD1_001": 7, "HD2_001": 1, "HD3_001": 4}
    # The second batch changed its one new row and nothing else.
    assert spark.read.parquet(f"{out}/table").groupBy("_load").count().orderBy("count").toPandas()["count"].tolist() == [1, 2]
    assert sorted(r.rows_upserted for r in sync_jobs.sync_log(spark, out).collect()) == [1, 2]


def test_failed_attempt_stays_in_the_log(spark, tmp_path, monkeypatch):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, "p1", 1, [_inv("HD1", "1", 1)])
    with monkeypatch.context() as broken, pytest.raises(StreamingQueryException):
        broken.setattr(sync_jobs, "load_pages", lambda *args: 1 / 0)
        sync_jobs.run_entity_sync(spark, "invoices", f"{landing}/*", None, out)
    assert sync_jobs.run_entity_sync(spark, "invoices", f"{landing}/*", None, out).count() == 1
    log = sync_jobs.sync_log(spark, out)
    assert [r.status for r in log.orderBy("started_at").collect()] == ["FAILED", "SUCCESS"]
    assert sync.sync_state(log).first().last_synced_at == dt.datetime(2025, 1, 1)
