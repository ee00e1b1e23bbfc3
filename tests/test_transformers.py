"""POS record normalisation on small inline records (made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest

from storeledger.operators import normalize
from storeledger.sources.api_pages import page_records, page_schema


def _pages(spark, entity, records):
    row = {"file_name": "p1.json", "fetched_at": dt.datetime(2025, 1, 1), "page_no": 1, "total": len(records),
           "page_size": 100, "data": records}
    return spark.createDataFrame([row], page_schema(entity))


def _line(code, qty, price, discount=None, cost=None, note=None):
    return {"productId": 1, "productCode": code, "productName": code, "quantity": Decimal(qty), "price": Decimal(price),
            "discount": None if discount is None else Decimal(discount), "costPrice": None if cost is None else Decimal(cost),
            "note": note}


def _invoice(**over):
    inv = {"id": 1, "code": "HD000001", "purchaseDate": "2025-01-15T10:30:00", "modifiedDate": "2025-01-15T11:00:00",
           "branchId": 101, "status": 1, "customerId": "9", "customerCode": "KH001", "customerName": "A",
           "customerPhone": None, "customerType": 0, "soldById": "7", "total": Decimal("5500000"),
           "totalPayment": Decimal("5500000"), "description": None,
           "invoiceDetails": [_line("AC001", "1", "5000000", "500000", "3500000"), _line("FAN001", "2", "500000", None, "300000")],
           "payments": [{"method": "Cash", "amount": Decimal("5500000")}]}
    inv.update(over)
    return inv


def lines_of(spark, *invoices):
    return normalize.invoice_lines(page_records(_pages(spark, "invoices", list(invoices)))).orderBy("order_id").collect()


def test_base_invoice(spark):
    rows = lines_of(spark, _invoice())
    assert [r.order_id for r in rows] == ["HD000001_001", "HD000001_002"]
    assert {r.payment_method for r in rows} == {"cash"}
    assert {r.order_type for r in rows} == {"retail"}
    assert {r.source_system for r in rows} == {"kiotviet"}
    assert rows[0].discount_amount == Decimal("500000.00") and rows[1].discount_amount == Decimal("0.00")
    assert rows[0].order_date == dt.datetime(2025, 1, 15, 10, 30)


@pytest.mark.parametrize("over", [{"status": 2}, {"invoiceDetails": []}, {"invoiceDetails": None}, {"code": "  "}])
def test_skipped_invoices(spark, over):
    assert lines_of(spark, _invoice(**over)) == []


def test_zero_quantity_line_keeps_numbering(spark):
    inv = _invoice(invoiceDetails=[_line("AC001", "0", "5000000"), _line("FAN001", "2", "500000")])
    assert [r.order_id for r in lines_of(spark, inv)] == ["HD000001_002"]


def test_order_type_rules(spark):
    assert lines_of(spark, _invoice(total=Decimal("60000000")))[0].order_type == "contractor"
    assert lines_of(spark, _invoice(customerType=1, total=Decimal("60000000")))[0].order_type == "wholesale"


@pytest.mark.parametrize("payments,expected", [(None, "unknown"), ([], "unknown"),
                                               ([{"method": "CASH", "amount": None}], "unknown"),
                                               ([{"method": "Transfer", "amount": None}, {"method": "Cash", "amount": None}], "transfer")])
def test_payment_mapping(spark, payments, expected):
    assert lines_of(spark, _invoice(payments=payments))[0].payment_method == expected


def test_line_numbers_past_999(spark):
    details = [_line(f"P{i}", "1", "10") for i in range(1001)]
    ids = [r.order_id for r in lines_of(spark, _invoice(invoiceDetails=details))]
    assert "HD000001_1001" in ids and "HD000001_001" in ids


def test_preorder_uses_created_date(spark):
    order = _invoice(code="DH000001", purchaseDate=None, createdDate="2025-02-01 08:00:00")
    order["orderDetails"] = order.pop("invoiceDetails")
    recs = page_records(_pages(spark, "orders", [order]))
    rows = normalize.preorder_lines(recs).collect()
    assert len(rows) == 2 and {r.source_system for r in rows} == {"kiotviet_order"}
    assert rows[0].order_date == dt.datetime(2025, 2, 1, 8, 0)


def _product(**over):
    p = {"id": 1, "code": "SP01", "name": "Quạt", "categoryName": "Điện gia dụng > Quạt > Quạt đứng",
         "tradeMarkName": "Hãng", "unit": None, "basePrice": Decimal("100000"), "orderTemplate": None,
         "isActive": None, "modifiedDate": None, "inventories": None}
    p.update(over)
    return p


def products_of(spark, *records):
    return normalize.normalize_products(page_records(_pages(spark, "products", list(records)))).collect()


def test_product_mapping(spark):
    (r,) = products_of(spark, _product())
    assert (r.product_code, r.brand, r.category_l1, r.category_l2, r.unit, r.is_active) == (
        "SP01", "Hãng", "Điện gia dụng", "Quạt", "cái", True)
    assert r.cost_price == Decimal("100000.00") and r.list_price == Decimal("100000.00")


@pytest.mark.parametrize("template,expected", [("120000", "120000.00"), ("0", "100000.00"), ("giá sỉ", "100000.00"), (" ", "100000.00")])
def test_list_price_from_template(spark, template, expected):
    assert products_of(spark, _product(orderTemplate=template))[0].list_price == Decimal(expected)


def test_product_edge_cases(spark):
    assert products_of(spark, _product(code=None)) == []
    (r,) = products_of(spark, _product(categoryName="A>>B", basePrice=None))
    assert (r.category_l1, r.category_l2, r.list_price, r.cost_price) == ("A", "B", None, Decimal("0.00"))
    assert products_of(spark, _product(categoryName="Chiếu sáng"))[0].category_l2 is None


def test_customers(spark):
    base = {"id": 1, "code": "KH1", "name": "B", "contactNumber": " 0901 ", "address": None, "type": 0,
            "createdDate": "15/03/2024", "modifiedDate": None}
    recs = page_records(_pages(spark, "customers", [base, dict(base, code="KH2", type=1), dict(base, code=None)]))
    rows = {r.customer_id: r for r in normalize.normalize_customers(recs).collect()}
    assert set(rows) == {"KH1", "KH2"}
    assert rows["KH1"].customer_type == "individual" and rows["KH2"].customer_type == "company"
    assert rows["KH1"].phone == "0901" and rows["KH1"].first_order_date == dt.date(2024, 3, 15)


def test_inventory_snapshot_last_branch_wins(spark):
    inv = [{"branchId": 1, "branchName": "A", "onHand": Decimal("5"), "reserved": None, "actualReserved": None},
           {"branchId": 2, "branchName": None, "onHand": None, "reserved": Decimal("1"), "actualReserved": None}]
    recs = page_records(_pages(spark, "products", [_product(inventories=inv), _product(code=None, inventories=inv)]))
    flat = normalize.flatten_inventory(recs)
    assert flat.count() == 2
    (snap,) = normalize.inventory_snapshot(flat, dt.date(2025, 12, 31)).collect()
    assert (snap.qty_on_hand, snap.qty_reserved, snap.warehouse_loc) == (Decimal("0.00"), Decimal("1.00"), "main")


def test_empty_input_keeps_columns(spark):
    rows = normalize.invoice_lines(page_records(_pages(spark, "invoices", [])))
    assert rows.count() == 0 and "order_id" in rows.columns
