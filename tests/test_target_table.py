"""Loads change the partitions that hold their keys, and leave all other files alone.
All rows here are made up for the tests."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeledger.operators import merge
from storeledger.plans import ingestion
from storeledger.sources.target_table import TargetTable, number_block
from storeledger.streaming import sync_jobs
from tests.test_load_jobs import ORDER_LINES, STOCK, order_line
from tests.test_sheets import sheet_table
from tests.test_streaming_sync import _inv, _land
from tests.test_transformers import _pages, _product

LOADED = dt.datetime(2025, 1, 1)


def files(table):
    """The data files of each partition."""
    found = {}
    for file in glob.glob(f"{table}/_part=*/*.parquet"):
        found.setdefault(os.path.basename(os.path.dirname(file)).removeprefix("_part="), set()).add(os.path.basename(file))
    return found


def test_blocks_of_numbered_keys(spark):
    keys = ["HD0000053008_003", "HD0000050000_001", "HD0000049999", "KH00014742", "AC0001271", "12", "", "x_1", None]
    rows = spark.createDataFrame([(k,) for k in keys], "key string").select("key", number_block("key").alias("part")).collect()
    found = {r.key: r.part for r in rows}
    assert [found[k] for k in keys[:5]] == ["HD000005", "HD000005", "HD000004", "KH0001", "AC000"]
    assert all(found[k].startswith("other-") for k in keys[5:])


def test_first_load_merges_the_touched_partitions_and_copies_the_others(spark, tmp_path):
    stored = spark.createDataFrame([("A1", 1, "x"), ("A2", 2, "x"), ("B1", 3, "x"), (None, 4, None)], "id string, n int, part string")
    table, merged = TargetTable(stored, str(tmp_path / "table"), ["id"], F.col("part")), []
    batch = spark.createDataFrame([("A1", 9, "x"), ("C1", 9, "new")], "id string, n int, part string")
    assert sorted(r.n for r in table.near(batch).collect()) == [1, 2, 3]
    batch = batch.where("part = 'new'")

    def change(rows):
        merged.extend(rows.collect())
        return rows.unionByName(batch, allowMissingColumns=True)

    assert sorted(r.n for r in table.rewrite(batch, change).collect()) == [1, 2, 3, 4, 9]
    assert merged == [] and table.current().count() == 5


def test_invoice_batch_rewrites_its_blocks_only(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    stored = spark.createDataFrame([order_line(f"HD{i}0000_001", notes="stored") for i in range(1, 9)] + [order_line("BL90000")], ORDER_LINES)
    _land(spark, landing, "p1", 1, [_inv("HD20000", "1", 1), _inv("HD20001", "2", 1)])
    assert sync_jobs.run_entity_sync(spark, "invoices", f"{landing}/*", stored, out).count() == 10
    before = files(f"{out}/table")
    assert set(before) == {*(f"HD{i}" for i in range(1, 9)), "BL9"}
    _land(spark, landing, "p2", 2, [_inv("HD20001", "5", 2), _inv("HD50007", "3", 2)])
    table = sync_jobs.run_entity_sync(spark, "invoices", f"{landing}/*", stored, out)
    after = files(f"{out}/table")
    assert {part for part in before if before[part] != after[part]} == {"HD2", "HD5"} and set(after) == set(before)
    rows = {r.order_id: r for r in table.collect()}
    assert len(rows) == 11 and rows["HD20001_001"].qty_sold == 5 and rows["HD50007_001"].qty_sold == 3
    assert tuple(rows["HD50000_001"]) == order_line("HD50000_001", notes="stored")


def test_stock_load_rewrites_its_day_only(spark, tmp_path):
    days = [dt.date(2025, 12, d) for d in (29, 30, 31)]
    stock = spark.createDataFrame([(d, "SP01", Decimal(1), Decimal(0), "main", "old", LOADED) for d in days[:2]], STOCK)
    pages = _pages(spark, "products", [_product(inventories=[{"branchId": 1, "branchName": "A", "onHand": Decimal(7), "reserved": None, "actualReserved": None}])])
    sync_jobs.run_inventory_sync(spark, pages, stock, days[1], str(tmp_path))
    before = files(f"{tmp_path}/table")
    table = sync_jobs.run_inventory_sync(spark, pages, stock, days[2], str(tmp_path))
    after = files(f"{tmp_path}/table")
    assert set(after) == set(map(str, days)) and all(after[str(d)] == before[str(d)] for d in days[:2])
    assert {r.snapshot_date: r.qty_on_hand for r in table.collect()} == {days[0]: 1, days[1]: 7, days[2]: 7}


def test_second_sheet_load_goes_on_from_the_first(spark, tmp_path):
    spark.createDataFrame([order_line("HD10000_001"), order_line("BL1")], ORDER_LINES).write.parquet(f"{tmp_path}/order_lines.parquet")
    sheet_table(spark).write.parquet(f"{tmp_path}/sheet_rows.parquet")
    first = ingestion.sheet_order_load(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()
    before = files(f"{tmp_path}/out/order_lines")
    again = ingestion.sheet_order_load(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()
    assert sorted(first) == sorted(again) and files(f"{tmp_path}/out/order_lines")["HD1"] == before["HD1"]
    assert spark.read.parquet(f"{tmp_path}/out/load_counts").first().inserted == 0


def test_retried_forecast_rewrites_its_run_only(spark, tmp_path):
    schema = "run_id string, product_code string, ds date, yhat double, yhat_lower double, yhat_upper double, is_actual boolean, actual_qty double"
    day = dt.date(2025, 1, 1)
    table = merge.forecast_table(spark.createDataFrame([(r, "P1", day, 1.0, 0.0, 2.0, True, None) for r in ("r1", "r2")], schema), f"{tmp_path}/results")
    batch = spark.createDataFrame([("r2", "P1", day, 5.0, 4.0, 6.0, False, 3.0), ("r2", "P2", day, 7.0, 6.0, 8.0, False, None)], schema)
    merge.store_forecast(table, batch.limit(0))
    before = files(f"{tmp_path}/results")
    merge.store_forecast(table, batch)
    assert files(f"{tmp_path}/results")["r1"] == before["r1"]
    assert {(r.run_id, r.product_code, r.yhat, r.is_actual) for r in table.current().collect()} == {("r1", "P1", 1.0, True), ("r2", "P1", 5.0, True), ("r2", "P2", 7.0, False)}


@pytest.mark.parametrize("first", [True, False])
def test_failed_write_leaves_the_table(spark, tmp_path, first):
    stored = spark.createDataFrame([("A10000", 1)], "id string, n int")
    table = TargetTable(stored, f"{tmp_path}/t", ["id"], number_block("id"), "int")
    if not first:
        table.rewrite(stored, lambda rows: rows)
    with pytest.raises(Exception, match="made up"):
        table.rewrite(stored, lambda rows: rows.withColumn("n", F.raise_error(F.lit("made up")).cast("int")))
    assert table.current().collect() == stored.collect()
