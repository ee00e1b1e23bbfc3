"""Data-quality checks. Each check returns its violating rows (none means
pass), and ``quality_report`` counts the failures of every declared rule.

Failure counts follow the usual declarative-test conventions: ``not_null``
counts NULL rows, ``unique`` counts values seen more than once (NULL never
fails), ``accepted_values`` counts distinct unexpected values (NULL passes),
``relationship`` counts child rows whose non-NULL key has no parent, and an
expression rule counts rows where the predicate is false.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values (no part NULL) seen more than once, with their count."""
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    keyed = df.filter(present)
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Distinct values outside ``values`` (exact match; NULL passes) with their row count."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(key).alias(col)).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false (NULL passes)."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))


def check_revenue_non_negative(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("revenue") < 0)


def check_margin_range(lines: DataFrame, high: int = 80, low: int = -10) -> DataFrame:
    return lines.filter((F.col("gross_margin_pct") > high) | (F.col("gross_margin_pct") < low))


def check_rfm_scores(rfm: DataFrame) -> DataFrame:
    bad = F.lit(False)
    for c in ("r_score", "f_score", "m_score"):
        bad = bad | F.col(c).isNull() | ~F.col(c).between(1, 5)
    return rfm.filter(bad)


def check_forecast_fresh(spark: SparkSession, runs: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """One row when the last successful run finished more than ``days``
    before ``as_of``; none when it is fresh or nothing ever succeeded."""
    last = runs.filter(F.col("status") == "SUCCESS").agg(F.max("run_finished_at").alias("last_successful_run"))
    ago = F.datediff(F.lit(as_of), F.to_date(F.col("last_successful_run")))
    return last.filter(F.col("last_successful_run").isNotNull() & (ago > days)).select(
        "last_successful_run", ago.alias("days_ago"))


@dataclass(frozen=True)
class Rule:
    """A declared rule on a model: ``kind`` is not_null, unique,
    unique_combination, accepted_values, relationship, expression or sql."""
    name: str
    model: str
    kind: str
    cols: tuple = ()
    values: tuple = ()
    predicate: str | None = None
    parent: tuple | None = None


def _row_predicate(rule: Rule) -> Column | None:
    """The failing-row test of a rule judged one row at a time, else None."""
    if rule.kind == "not_null":
        return F.col(rule.cols[0]).isNull()
    if rule.kind == "expression":
        return ~F.coalesce(F.expr(rule.predicate), F.lit(True))
    if rule.name == "assert_revenue_positive":
        return F.col("revenue") < 0
    if rule.name == "assert_margin_realistic":
        return (F.col("gross_margin_pct") > 80) | (F.col("gross_margin_pct") < -10)
    if rule.name == "assert_rfm_scores_valid":
        bad = F.lit(False)
        for c in ("r_score", "f_score", "m_score"):
            bad = bad | F.col(c).isNull() | ~F.col(c).between(1, 5)
        return bad
    return None


def row_rules(rules: list[Rule]) -> dict[str, list[tuple[Rule, Column]]]:
    """Per model, its rules that are judged row by row, with their failing-row tests."""
    found: dict[str, list[tuple[Rule, Column]]] = {}
    for r in rules:
        test = _row_predicate(r)
        if test is not None:
            found.setdefault(r.model, []).append((r, test))
    return found


def counting(df: DataFrame, rules: list[tuple[Rule, Column]]) -> tuple[DataFrame, Observation]:
    """``df``, and the failures of its row rules, by name, once it has been written."""
    seen = Observation()
    return df.observe(seen, *[F.count_if(test).alias(r.name) for r, test in rules]), seen


def _other_failures(rule: Rule, models: dict[str, DataFrame], spark: SparkSession, as_of: dt.date) -> DataFrame:
    df = models[rule.model]
    if rule.kind == "relationship":
        parent_model, key = rule.parent
        n = check_relationship(df, rule.cols[0], models[parent_model], key)
    elif rule.name == "assert_forecast_recent":
        n = check_forecast_fresh(spark, df, as_of)
    else:
        raise ValueError(f"unknown rule {rule.name}")
    return _by_rule(n.agg(F.count(F.lit(1)).alias("_f0")), [rule])


def _by_rule(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row for each rule from a single row of their failures (``_f0``, ``_f1``, ...)."""
    entries = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.model).alias("model"), F.lit(r.kind).alias("kind"),
                        F.col(f"_f{i}").cast("long").alias("failures")) for i, r in enumerate(rules)]
    return counts.select(F.explode(F.array(*entries)).alias("_r")).select("_r.*")


def _row_failures(rules: list[tuple[Rule, Column]], df: DataFrame) -> DataFrame:
    """All row-level rules of one model in a single aggregate over it."""
    return _by_rule(df.agg(*[F.count_if(test).alias(f"_f{i}") for i, (_, test) in enumerate(rules)]), [r for r, _ in rules])


def _key_failures(rules: list[Rule], df: DataFrame) -> DataFrame:
    """All uniqueness and accepted-value rules of one model in a single aggregate over
    it, with a grouping set for each list of columns."""
    sets = list(dict.fromkeys(r.cols for r in rules))
    columns = list(dict.fromkeys(c for s in sets for c in s))
    groups = df.select(*columns).groupingSets([list(map(F.col, s)) for s in sets], *columns).agg(
        F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("_n"))
    fails = []
    for r in rules:
        # A bit is set for each column that a grouping set leaves out, the last column's being the lowest.
        left_out = sum(1 << i for i, c in enumerate(reversed(columns)) if c not in r.cols)
        wrong = ~F.col(r.cols[0]).isin(*r.values) if r.kind == "accepted_values" else F.col("_n") > 1
        fails.append(reduce(lambda a, c: a & F.col(c).isNotNull(), r.cols, F.col("_set") == left_out) & wrong)
    return _by_rule(groups.agg(*[F.count_if(f).alias(f"_f{i}") for i, f in enumerate(fails)]), rules)


def quality_report(spark: SparkSession, models: dict[str, DataFrame], rules: list[Rule], as_of: dt.date,
                   counted: dict[str, int] | None = None) -> DataFrame:
    """Failure count of every rule. ``counted`` holds failures of row-level rules that
    are known already, by rule name. The other row-level rules of a model share one
    aggregate over it, and so do its key and value-set rules. A rule whose model is
    not given is reported with NULL failures and NULL ``passed``."""
    counted, by_key, parts = counted or {}, {}, []
    present = [r for r in rules if r.model in models and not (r.parent and r.parent[0] not in models)]
    known = [(r.name, r.model, r.kind, counted.get(r.name)) for r in rules if r not in present or r.name in counted]
    rest = [r for r in present if r.name not in counted]
    by_row = row_rules(rest)
    judged = {r.name for found in by_row.values() for r, _ in found}
    for r in rest:
        if r.kind in ("unique", "unique_combination", "accepted_values"):
            by_key.setdefault(r.model, []).append(r)
        elif r.name not in judged:
            parts.append(_other_failures(r, models, spark, as_of))
    parts += [_row_failures(found, models[m]) for m, found in by_row.items()]
    parts += [_key_failures(found, models[m]) for m, found in by_key.items()]
    parts.append(spark.createDataFrame(known, "rule string, model string, kind string, failures bigint"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.when(F.col("failures").isNotNull(), F.col("failures") == 0))
