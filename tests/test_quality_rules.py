"""Each quality check catches violations planted in small tables, and the
report's counts equal a brute-force count in plain Python."""

import datetime as dt
from decimal import Decimal

from storeledger.operators import quality as Q
from storeledger.plans import quality as QP


def _lines(spark):
    rows = [
        ("A1", "P1", Decimal("10.0000"), Decimal("20.00"), "retail"),
        ("A1", "P2", Decimal("-5.0000"), Decimal("90.00"), "retail"),  # repeated id, negative revenue, high margin
        ("A2", None, Decimal("7.0000"), Decimal("-20.00"), "wholesale"),  # NULL product, low margin
        (None, "P3", None, Decimal("10.00"), "gift"),  # NULL id and revenue, odd order type
        ("A3", "P3", Decimal("0.0000"), None, None),  # NULL margin and type pass
        ("A4", "P4", Decimal("3.0000"), Decimal("80.00"), "gift"),  # margin on the bound passes
    ]
    return spark.createDataFrame(rows, "order_id string, product_code string, revenue decimal(20,4), "
                                       "gross_margin_pct decimal(12,2), order_type string")


def _brute(rows, rule):
    name = rule.name
    if rule.kind == "not_null":
        return sum(1 for r in rows if r[rule.cols[0]] is None)
    if rule.kind == "unique":
        seen = {}
        for r in rows:
            if r[rule.cols[0]] is not None:
                seen[r[rule.cols[0]]] = seen.get(r[rule.cols[0]], 0) + 1
        return sum(1 for v in seen.values() if v > 1)
    if rule.kind == "accepted_values":
        return len({r[rule.cols[0]] for r in rows if r[rule.cols[0]] is not None and r[rule.cols[0]] not in rule.values})
    if name == "assert_revenue_positive":
        return sum(1 for r in rows if r["revenue"] is not None and r["revenue"] < 0)
    if name == "assert_margin_realistic":
        return sum(1 for r in rows if r["gross_margin_pct"] is not None
                   and (r["gross_margin_pct"] > 80 or r["gross_margin_pct"] < -10))
    raise AssertionError(name)


def test_row_and_group_rules_match_brute_force(spark):
    lines = _lines(spark)
    rules = [
        Q.Rule("unique_l_order_id", "l", "unique", ("order_id",)),
        Q.Rule("not_null_l_order_id", "l", "not_null", ("order_id",)),
        Q.Rule("not_null_l_product_code", "l", "not_null", ("product_code",)),
        Q.Rule("not_null_l_revenue", "l", "not_null", ("revenue",)),
        Q.Rule("accepted_values_l_order_type", "l", "accepted_values", ("order_type",), ("retail", "wholesale")),
        Q.Rule("assert_revenue_positive", "l", "sql"),
        Q.Rule("assert_margin_realistic", "l", "sql"),
    ]
    got = {r["rule"]: r["failures"] for r in Q.quality_report(spark, {"l": lines}, rules, dt.date(2026, 1, 1)).collect()}
    rows = [r.asDict() for r in lines.collect()]
    assert got == {rule.name: _brute(rows, rule) for rule in rules}
    assert got["unique_l_order_id"] == 1 and got["assert_margin_realistic"] == 2


def test_relationship_expression_and_absent_model(spark):
    runs = spark.createDataFrame([(1, "SUCCESS"), (2, "FAILED")], "run_id int, status string")
    results = spark.createDataFrame([(1, 0.5), (3, 1.5), (3, -0.1), (None, 2.0)], "run_id int, p double")
    rules = [
        Q.Rule("rel", "res", "relationship", ("run_id",), parent=("runs", "run_id")),
        Q.Rule("expr", "res", "expression", predicate="p >= 0 and p <= 1"),
        Q.Rule("missing", "nowhere", "not_null", ("x",)),
    ]
    rep = {r["rule"]: (r["failures"], r["passed"])
           for r in Q.quality_report(spark, {"runs": runs, "res": results}, rules, dt.date(2026, 1, 1)).collect()}
    # run 3 twice has no parent; the NULL key is not checked
    assert rep["rel"] == (2, False)
    assert rep["expr"] == (3, False)  # 1.5, -0.1 and 2.0 lie outside [0, 1]
    assert rep["missing"] == (None, None)


def test_forecast_freshness(spark):
    runs = spark.createDataFrame(
        [("SUCCESS", dt.datetime(2026, 1, 1, 8)), ("FAILED", dt.datetime(2026, 1, 19, 8))],
        "status string, run_finished_at timestamp")
    assert Q.check_forecast_fresh(spark, runs, dt.date(2026, 1, 15)).count() == 0
    stale = Q.check_forecast_fresh(spark, runs, dt.date(2026, 1, 16)).collect()
    assert len(stale) == 1 and stale[0]["days_ago"] == 15
    assert Q.check_forecast_fresh(spark, runs.filter("status = 'FAILED'"), dt.date(2027, 1, 1)).count() == 0


def test_declared_rules_are_86_and_named_once():
    rules = QP.declared_rules()
    assert len(rules) == 86
    assert len({r.name for r in rules}) == 86
