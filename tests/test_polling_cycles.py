"""Polling cycles continue from the last one and share their tables."""

import datetime as dt
import glob
import os
import shutil

from storeledger.plans import refresh
from storeledger.sources.api_pages import page_schema
from storeledger.streaming import sync_jobs
from tests.test_streaming_sync import _inv


def test_cycles_load_only_what_is_new(spark, data_root, tmp_path, monkeypatch):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    # The test data may be read-only, and copies must not be.
    os.mkdir(tables)
    for file in glob.glob(f"{data_root}/sf0.001/*.parquet"):
        if not file.endswith("invoice_pages.parquet"):
            shutil.copyfile(file, f"{tables}/{os.path.basename(file)}")
    days = [dt.datetime(2030, 1, day) for day in (2, 3, 4)]
    # Invoices made up for this test: one before the first cycle, one before the second.
    pages = [{"file_name": f"p{i}", "fetched_at": day - dt.timedelta(hours=1), "page_no": 1, "total": 1, "page_size": 1,
              "data": [_inv(f"MADEUP{i}", "2", 1)]} for i, day in enumerate(days[:2])]
    spark.createDataFrame(pages, page_schema("invoices")).write.parquet(f"{tables}/invoice_pages.parquet")
    rebuilt = []
    monkeypatch.setattr(refresh, "rebuild_models", lambda spark, folder, current, *rest: rebuilt.append(current["order_lines"]))

    first = {a["entity_name"]: a for a in refresh.run_cycle(spark, tables, days[0], out)}
    assert first["invoices"]["rows_upserted"] == 1 and {a["status"] for a in first.values()} == {"SUCCESS"}
    second = {a["entity_name"]: a for a in refresh.run_cycle(spark, tables, days[1], out)}
    assert second["invoices"]["sync_window_from"] == days[0] and second["invoices"]["rows_upserted"] == 1
    assert rebuilt[-1].current().where("order_id like 'MADEUP%'").count() == 2

    # The same cycle again finds nothing new, so no model is rebuilt.
    before = len(rebuilt)
    assert [a["rows_upserted"] for a in refresh.run_cycle(spark, tables, days[1], out)] == [0] * 5
    assert len(rebuilt) == before

    load_stock = sync_jobs.load_stock
    monkeypatch.setattr(sync_jobs, "load_stock", lambda *args: 1 / 0)
    third = {a["entity_name"]: a for a in refresh.run_cycle(spark, tables, days[2], out)}
    assert third["inventory"]["status"] == "FAILED" and third["invoices"]["status"] == "SUCCESS"
    monkeypatch.setattr(sync_jobs, "load_stock", load_stock)
    fourth = {a["entity_name"]: a for a in refresh.run_cycle(spark, tables, days[2], out)}
    assert fourth["inventory"]["sync_window_from"] == days[1]
    assert sync_jobs.sync_log(spark, out).count() == 25 and os.path.isdir(f"{out}/order_lines")
