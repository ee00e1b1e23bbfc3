"""Whole load jobs on small stored tables made up for the test."""

import datetime as dt
from decimal import Decimal

from storeledger.plans import ingestion
from tests.test_sheets import sheet_table
from tests.test_transformers import _pages, _product

ORDER_LINES = ("order_id string, order_date timestamp_ntz, customer_id string, customer_phone string, product_code string, "
               "product_name string, qty_sold decimal(10,2), selling_price decimal(15,2), cost_price decimal(15,2), "
               "discount_amount decimal(15,2), payment_method string, order_type string, staff_id string, notes string, "
               "source_system string, _row_hash string, ingested_at timestamp_ntz")
STOCK = ("snapshot_date date, product_code string, qty_on_hand decimal(10,2), qty_reserved decimal(10,2), "
         "warehouse_loc string, _row_hash string, ingested_at timestamp_ntz")
LOADED, NOW = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)


def order_line(order_id, **values):
    names = [column.split()[0] for column in ORDER_LINES.split(", ")]
    return tuple({**dict.fromkeys(names), "order_id": order_id, "ingested_at": LOADED, "_row_hash": "old", **values}[n] for n in names)


def test_sheet_load_updates_and_inserts(spark, tmp_path):
    def load(name, *lines):
        folder = tmp_path / name
        spark.createDataFrame(list(lines), ORDER_LINES).write.parquet(f"{folder}/order_lines.parquet")
        sheet_table(spark).write.parquet(f"{folder}/sheet_rows.parquet")
        table = ingestion.sheet_order_load(spark, str(folder), out_dir=f"{folder}/out", load_time=NOW)
        return {r.order_id: r for r in table.collect()}

    updated = load("updated", order_line("BL1", notes="keep", qty_sold=Decimal(1)), order_line("X", notes="other"))
    assert set(updated) == {"BL1", "X"} and tuple(updated["X"]) == order_line("X", notes="other")
    line = updated["BL1"]
    assert (line.qty_sold, line.notes, line.source_system, line.ingested_at) == (Decimal("2.01"), "keep", "excel", LOADED)
    assert line._row_hash != "old"
    inserted = load("inserted", order_line("X"))["BL1"]
    assert (inserted.product_code, inserted.notes, inserted.order_type, inserted.ingested_at) == ("P1", None, "retail", NOW)


def test_stock_of_the_day_is_replaced(spark, tmp_path):
    day, earlier = dt.date(2025, 12, 31), dt.date(2025, 12, 30)
    rows = [(d, p, Decimal(1), Decimal(0), "main", "old", LOADED) for d in (day, earlier) for p in ("SP01", "SP02")]
    spark.createDataFrame(rows, STOCK).write.parquet(f"{tmp_path}/stock_snapshots.parquet")
    branches = [{"branchId": i, "branchName": name, "onHand": Decimal(q), "reserved": None, "actualReserved": None}
                for i, (name, q) in enumerate([("A", 5), ("B", 8)])]
    _pages(spark, "products", [_product(inventories=branches)]).write.parquet(f"{tmp_path}/product_pages.parquet")
    table = ingestion.inventory_sync(spark, str(tmp_path), day, out_dir=f"{tmp_path}/out")
    found = {(r.snapshot_date, r.product_code): (r.qty_on_hand, r.warehouse_loc) for r in table.collect()}
    assert found == {(day, "SP01"): (8, "B"), (day, "SP02"): (1, "main"), (earlier, "SP01"): (1, "main"), (earlier, "SP02"): (1, "main")}
    assert table.count() == 4
