"""Branch sales and transfers, receivables, product versions, identities, lost sales and
the invoice repair on rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from storeledger.operators import branches
from storeledger.operators.identities import customer_identities
from storeledger.operators.inventory import lost_sales
from storeledger.operators.product_versions import product_versions
from storeledger.operators.receivables import receivables_aging
from storeledger.operators.reconcile import invoice_differences, repair_lines
from storeledger.sources.api_pages import page_records
from storeledger.streaming.sync_jobs import empty_table, entity_table
from tests.test_transformers import _invoice, _line, _pages, _product

AS_OF = dt.date(2025, 12, 31)


def test_branch_season_sales(spark):
    def sale(code, branch, *lines, day="2024-03-05T10:00:00", **over):
        return _invoice(code=code, branchId=branch, purchaseDate=day, invoiceDetails=[_line(p, q, "10") for p, q in lines], **over)

    records = page_records(_pages(spark, "invoices", [
        sale("a", 1, ("X", "99")), sale("a", 1, ("X", "6"), ("Y", "2")),       # the later version counts
        sale("b", 1, ("Z", "2"), day="2025-03-09T10:00:00"), sale("c", 2, ("X", "2"), ("Y", "8")),
        sale("d", None, ("X", "1"), day="01/04/2025"), sale("e", 2, ("X", "50"), status=2), sale("f", 2, ("X", "5"), day="soon")]))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in branches.branch_season_sales(branches.branch_sales(records)).collect()}
    assert {k: (int(v[0]), int(v[1]), v[2]) for k, v in found.items()} == {
        (1, 3, "X"): (6, 60, 1), (1, 3, "Y"): (2, 20, 2), (1, 3, "Z"): (2, 20, 2), (2, 3, "X"): (2, 20, 2), (2, 3, "Y"): (8, 80, 1), (None, 4, "X"): (1, 10, 1)}
    assert found[1, 3, "X"][3] == pytest.approx((6 / 10) / (8 / 20)) and found[None, 4, "X"][3] == 1


def test_transfer_plan_equals_sending_one_branch_at_a_time(spark):
    draw = random.Random(2)
    stock = {(p, b): draw.choice([0, 0, 3, 10, 40]) for p in "ABCDEFGH" for b in range(draw.randint(1, 7))}
    sold = {(p, b): draw.choice([0, 5, 15, 60]) for p in "ABCDEFGH" for b in range(7)}
    want = {}
    for p in "ABCDEFGH":
        extra = {b: stock.get((p, b), 0) - -(-sold[p, b] * 14 // 30) for b in range(7)}
        for sender in range(7):
            for receiver in range(7):
                move = min(extra[sender], -extra[receiver])
                if move > 0:
                    want[p, sender, receiver] = move
                    extra[sender] -= move
                    extra[receiver] += move
    stock_rows = spark.createDataFrame([(p, b, Decimal(q)) for (p, b), q in stock.items()], "product_code string, branch_id long, stock decimal(20,2)")
    day = dt.datetime(2025, 12, 1, 9)
    sales = spark.createDataFrame([*[(p, b, day, Decimal(q)) for (p, b), q in sold.items()],
                                   ("A", 0, dt.datetime(2025, 11, 30), Decimal(900)), ("A", None, day, Decimal(900))],
                                  "product_code string, branch_id long, order_date timestamp_ntz, qty_sold decimal(10,2)")
    found = {tuple(r)[:3]: int(r.qty) for r in branches.transfer_plan(stock_rows, sales, AS_OF).collect()}
    assert found == want and len(want) > 5


def test_receivables_aging(spark):
    def owes(code, total, paid, day, customer="K1", **over):
        return _invoice(code=code, total=total and Decimal(total), totalPayment=paid and Decimal(paid), purchaseDate=day, customerCode=customer, **over)

    records = page_records(_pages(spark, "invoices", [
        owes("a", "100", "0", "2025-12-01T00:00:00"), owes("a", "100", "40", "2025-12-01T00:00:00"),   # 30 days, partly paid later
        owes("b", "10", None, "30/11/2025"), owes("c", "5", "0", "2025-10-31 08:00:00"), owes("d", "3", "0", "2025-01-01T00:00:00"),
        owes("e", "2", "0", "soon"), owes("f", "1", "9", "2025-12-01T00:00:00"), owes("g", None, "0", "2025-12-01T00:00:00"),
        owes("h", "7", "0", "2025-12-01T00:00:00", status=2), owes("i", "8", "0", "2026-01-01T00:00:00", customer=" ", customerId=None)]))
    found = {r.customer_id: tuple(map(int, r[1:])) for r in receivables_aging(records, AS_OF).collect()}
    assert found == {"K1": (5, 80, 60, 10, 5, 3, 2), "UNKNOWN": (1, 8, 8, 0, 0, 0, 0)}


def test_product_versions(spark):
    def at(day, name, **over):
        return _product(code=" P1 ", name=name, modifiedDate=day and f"2024-01-{day:02}T00:00:00", **over)

    records = page_records(_pages(spark, "products", [
        at(3, "new"), at(1, "old"), at(2, "old", inventories=[]), at(4, "lost"), at(4, "new"), at(5, "old"), at(5, "old"), at(None, "last"),
        _product(code="P2", modifiedDate=None)]))
    found = [(r.product_name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in
             product_versions(records).where("product_code = 'P1'").orderBy("valid_from").collect()]
    assert found == [("old", 1, 3), ("new", 3, 5), ("old", 5, 1), ("last", 1, None)]   # the last one is dated by its fetch in 2025
    assert product_versions(records).where("product_code = 'P2' and valid_to is null").count() == 1


def test_customer_identities(spark):
    people = [{"id": i, "code": c, "name": None, "contactNumber": p, "address": None, "type": 0, "createdDate": None, "modifiedDate": None}
              for i, c, p in [(1, "K1", "+84 912 345 678"), (2, "K2", "0912.345.678"), (3, " ", None), (4, "K4", "12345"), (5, "K5", "12345"), (None, None, "0912345678")]]
    many = [(f"M{i}", "0900000000") for i in range(11)]
    chain = [(f"C{i + k}", f"07000{i:05}") for i in range(40) for k in (0, 1)]
    lines = spark.createDataFrame([("K2", "0988888888"), ("K9 ", "0988888888"), ("K9", None), (None, "0988888888"), *many, *chain], "customer_id string, customer_phone string")
    found = {r.account: (r.customer_id, r.accounts) for r in customer_identities(page_records(_pages(spark, "customers", people)), lines).collect()}
    one = {a: ("K1", 5) for a in ("1", "2", "K1", "K2", "K9")}
    rest = {"3": ("3", 1), "4": ("K4", 2), "K4": ("K4", 2), "5": ("K5", 2), "K5": ("K5", 2)}
    assert found == one | rest | {m: (m, 1) for m, _ in many} | {f"C{i}": ("C0", 41) for i in range(41)}


def test_lost_sales_equals_counting_day_by_day(spark):
    draw, start = random.Random(8), AS_OF - dt.timedelta(days=364)
    stock = {(p, AS_OF - dt.timedelta(days=draw.randint(-5, 500))): draw.choice([None, 0, 0, -1, 7]) for p in "ABCDEF" for _ in range(12)}
    sales = [(p, AS_OF - dt.timedelta(days=draw.randint(-5, 400)), draw.randint(1, 9)) for p in "ABCDEF" for _ in range(60)]
    stock |= {("G", start - dt.timedelta(days=9)): 0}
    want = {}
    for p in "ABCDEFG":
        days, sold = [0, 0], [0, 0]
        for day in (start + dt.timedelta(days=i) for i in range(365)):
            known = [(d, q) for (code, d), q in stock.items() if code == p and d <= day and q is not None]
            if known:
                out = max(known)[1] <= 0
                days[out] += 1
                sold[out] += sum(q for code, d, q in sales if code == p and d == day)
        if days[1]:
            rate = sold[0] / days[0] if days[0] else None
            lost = None if rate is None else max(rate * days[1] - sold[1], 0)
            want[p] = (days[1], days[0], rate, lost, None if rate is None else lost * 10)
    stock_rows = spark.createDataFrame([(p, d, q if q is None else Decimal(q)) for (p, d), q in stock.items()], "product_code string, snapshot_date date, qty_on_hand decimal(10,2)")
    lines = spark.createDataFrame([(p, d, Decimal(q), Decimal(10 * q)) for p, d, q in sales], "product_code string, order_date_day date, qty_sold decimal(10,2), revenue decimal(20,4)")
    found = {r.product_code: tuple(r)[1:] for r in lost_sales(stock_rows, lines, AS_OF).collect()}
    assert found.keys() == want.keys() and found["G"] == (365, 0, None, None, None) == want.pop("G")
    for p, values in want.items():
        assert found[p] == pytest.approx(values)


def test_repair_makes_lines_agree_with_invoices(spark, tmp_path):
    records = page_records(_pages(spark, "invoices", [
        _invoice(code="H1", invoiceDetails=[_line("A", "1", "100"), _line("B", "2", "50")]), _invoice(code="H2", status=2)]))
    loaded, now = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    rows = [("H1_002", "B", Decimal(3)), ("H2_001", "A", Decimal(1)), ("H9_001", "A", Decimal(1)), ("other", "A", None)]
    columns = empty_table(spark, "invoices")
    stored = columns.unionByName(spark.createDataFrame([(*r, loaded) for r in rows], "order_id string, product_code string, qty_sold decimal(10,2), ingested_at timestamp_ntz"), allowMissingColumns=True)
    table = entity_table("invoices", stored, str(tmp_path / "lines"))
    for _ in range(2):   # the second repair changes nothing
        repair_lines(records, table, str(tmp_path / "deleted"), now)
        found = {r.order_id: (r.product_code, r.qty_sold, r.ingested_at) for r in table.current().collect()}
        assert found == {"H1_001": ("A", 1, now), "H1_002": ("B", 2, loaded), "H9_001": ("A", 1, loaded), "other": ("A", None, loaded)}
        assert [r.order_id for r in spark.read.parquet(str(tmp_path / "deleted")).collect()] == ["H2_001"]
    assert invoice_differences(records, table.current()).count() == 0
