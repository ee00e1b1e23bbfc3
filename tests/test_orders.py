"""Invoice reconciliation, baskets, digests and record filters on made-up orders."""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from storeledger.functions.columns import row_digest
from storeledger.operators.baskets import cross_sell_pairs
from storeledger.operators.normalize import flatten_inventory, stock_summed
from storeledger.operators.reconcile import invoice_differences
from storeledger.sources.api_pages import changed_since, invoice_record_summary, page_records
from tests.test_transformers import _invoice, _line, _pages, _product

LOADED = ("order_id string, product_code string, qty_sold decimal(10,2), selling_price decimal(15,2), "
          "discount_amount decimal(15,2)")


def loaded(spark, *rows):
    return spark.createDataFrame([(i, p, Decimal(q), Decimal(s), d and Decimal(d)) for i, p, q, s, d in rows], LOADED)


def test_invoice_differences(spark):
    two = [_line("A", "1", "100", "5"), _line("B", "2", "50")]
    records = page_records(_pages(spark, "invoices", [
        _invoice(code="H1", invoiceDetails=[_line("OLD", "9", "9")]),
        _invoice(code=" H1 ", invoiceDetails=two),   # the later version counts
        _invoice(code="H2", invoiceDetails=two),
        _invoice(code="H2", status=2),               # cancelled later
    ]))
    lines = loaded(spark, ("H1_001", "A", "1", "100", "5"), ("H1_002", "B", "3", "50", "0"), ("H1_003", "C", "1", "7", None),
                   ("H2_001", "A", "1", "100", "5"), ("H9_001", "A", "1", "1", "0"), ("h1_001", "A", "1", "1", "0"), ("H1", "A", "1", "1", "0"))
    found = {tuple(r) for r in invoice_differences(records, lines).collect()}
    assert found == {("H1_002", "H1", "changed", Decimal(100), Decimal(150)), ("H1_003", "H1", "outdated", None, Decimal(7)),
                     ("H2_001", "H2", "outdated", None, Decimal(95))}
    missing = invoice_differences(records, lines.where("order_id = 'H9_001'")).collect()
    assert {(r.order_id, r.issue, r.landed_revenue) for r in missing} == {
        ("H1_001", "missing", Decimal(95)), ("H1_002", "missing", Decimal(100))}


def test_cross_sell_pairs(spark):
    lines = spark.createDataFrame([("o1_1", "a"), ("o1_2", "b"), ("o1_3", "b"), ("o2_1", "a"), ("o2_2", "b"), ("o2_3", "B"),
                                   ("o3_1", "a"), ("o4", "c"), ("o5_1", None)], "order_id string, product_code string")
    pairs = {tuple(r) for r in cross_sell_pairs(lines).collect()}
    assert pairs == {("a", "b", 2, 3, 2, 2 * 4 / 6), ("B", "a", 1, 1, 3, 4 / 3), ("B", "b", 1, 1, 2, 2.0)}
    assert cross_sell_pairs(lines.limit(0)).count() == 0


def test_row_digest(spark):
    df = spark.createDataFrame([("a ", Decimal("-1.5"), dt.datetime(2025, 1, 2, 3, 4, 5, 60), None)],
                               "s string, d decimal(10,2), t timestamp_ntz, n string")
    want = hashlib.md5("a |-1.50|2025-01-02 03:04:05.000060|\\N".encode()).hexdigest()
    assert df.select(row_digest(df, ["s", "d", "t", "n"])).first()[0] == want


def test_records_keep_their_origin(spark):
    pages = _pages(spark, "invoices", [_invoice(code=" x ", payments=None), _invoice(invoiceDetails=[])])
    first, second = invoice_record_summary(pages).orderBy("record_pos").collect()
    assert (first.record_pos, first.code, first.line_count, first.payment_count) == (0, " x ", 2, None)
    assert (second.record_pos, second.line_count, second.payment_count) == (1, 0, 1)
    assert invoice_record_summary(pages.withColumn("data", F.lit(None).cast(pages.schema["data"].dataType))).count() == 0


def test_changed_since(spark):
    times = ["2025-11-30 23:59:59.9999999", "2025-12-01T00:00:00", "01/12/2025", "soon", None]
    pages = _pages(spark, "invoices", [_invoice(id=i, modifiedDate=t) for i, t in enumerate(times)]
                   + [_invoice(id=7, branchId=None, modifiedDate=None), _invoice(id=8, branchId=102, modifiedDate=None)])
    kept = changed_since(page_records(pages), dt.datetime(2025, 12, 1), [101, 103])
    assert {r.id for r in kept.collect()} == {1, 2, 3, 4}


def test_branch_stock(spark):
    def stock(branch, on_hand, reserved=None):
        return {"branchId": branch, "branchName": None, "onHand": on_hand and Decimal(on_hand),
                "reserved": reserved and Decimal(reserved), "actualReserved": None}

    records = page_records(_pages(spark, "products", [
        _product(inventories=[stock(1, "9")]), _product(code=" SP01 ", inventories=[stock(1, "2", "1"), stock(2, None), stock(3, "4")]),
        _product(code="SP02"), _product(code=" ", inventories=[stock(1, "5")])]))
    rows = {(r.record_pos, r.stock_pos): (r.product_code, r.branch_id, r.qty_on_hand) for r in flatten_inventory(records).collect()}
    assert rows == {(0, 0): ("SP01", 1, 9), (1, 0): ("SP01", 1, 2), (1, 1): ("SP01", 2, 0), (1, 2): ("SP01", 3, 4)}
    assert {tuple(r) for r in stock_summed(records).collect()} == {("SP01", 6, 1, 3), ("SP02", 0, 0, 0)}
