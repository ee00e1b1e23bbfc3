"""Merge semantics and exact distributed ranking, on small built rows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from storeledger.operators import merge
from storeledger.operators.ranking import add_places

COLS = ["a", "b"]


def _target(spark):
    return spark.createDataFrame([("k1", "x", 1, "h1", dt.datetime(2024, 1, 1)), ("k2", "y", 2, "h2", dt.datetime(2024, 1, 1))],
                                 "k string, a string, b int, _row_hash string, ingested_at timestamp_ntz")


def test_upsert_insert_update_keep(spark):
    batch = spark.createDataFrame([("k1", "x", 1, 1), ("k2", "z", 2, 2), ("k3", "n", 3, 3), ("k3", "m", 4, 4)],
                                  "k string, a string, b int, seq int")
    out = {r.k: r for r in merge.upsert(_target(spark), batch, ["k"], COLS, "seq", load_time=dt.datetime(2025, 1, 1)).collect()}
    assert out["k1"]._row_hash == "h1"
    assert out["k2"].a == "z" and out["k2"]._row_hash != "h2" and out["k2"].ingested_at == dt.datetime(2024, 1, 1)
    assert (out["k3"].a, out["k3"].b, out["k3"].ingested_at) == ("m", 4, dt.datetime(2025, 1, 1))


def test_upsert_is_idempotent(spark):
    batch = spark.createDataFrame([("k2", "z", 5, 1), ("k9", "q", 9, 2)], "k string, a string, b int, seq int")
    once = merge.upsert(_target(spark), batch, ["k"], COLS, "seq", load_time=dt.datetime(2025, 1, 1))
    twice = merge.upsert(once, batch, ["k"], COLS, "seq", load_time=dt.datetime(2026, 1, 1))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_empty_batch_is_noop(spark):
    batch = spark.createDataFrame([], "k string, a string, b int, seq int")
    assert sorted(merge.upsert(_target(spark), batch, ["k"], COLS, "seq").collect()) == sorted(_target(spark).collect())


def test_missing_columns_keep_old_values(spark):
    batch = spark.createDataFrame([("k1", None, 7, 1, ["b"])], "k string, a string, b int, seq int, sup array<string>")
    (r,) = [x for x in merge.upsert(_target(spark), batch, ["k"], COLS, "seq", "sup").collect() if x.k == "k1"]
    assert (r.a, r.b) == ("x", 7)


def test_outcome_counts(spark):
    batch = spark.createDataFrame([("k1", "x", 1, 1), ("k2", "z", 2, 2), ("k3", "n", 3, 3), ("k3", "n", 3, 4), ("k3", "m", 3, 5)],
                                  "k string, a string, b int, seq int")
    (c,) = merge.outcome_counts(merge.upsert_outcomes(_target(spark), batch, ["k"], COLS, "seq")).collect()
    assert (c.inserted, c.updated, c.skipped) == (1, 2, 2)


def test_rank_and_ntile_equal_builtin_windows(spark):
    rnd = random.Random(7)
    rows = [(f"c{i:04d}", rnd.choice([1, 2, 2, 3, 5, 8, 8, 8]), rnd.randint(0, 50)) for i in range(997)]
    df = spark.createDataFrame(rows, "id string, m int, r int")
    ours = add_places(df, "id", {"rk": "m"}, {"nt": "r"}, partitions=7)
    ref = df.select("id", F.rank().over(Window.orderBy(F.col("m").desc())).alias("rk"),
                    F.ntile(5).over(Window.orderBy("r", "id")).alias("nt"))
    assert sorted(ours.select("id", "rk", "nt").collect()) == sorted(ref.collect())


def test_ntile_with_fewer_rows_than_buckets(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "id string, v int")
    got = {r.id: r.nt for r in add_places(df, "id", tiles={"nt": "v"}).collect()}
    assert got == {"a": 1, "b": 2, "c": 3}


def test_rank_and_ntile_agree_with_the_built_in_windows(spark):
    rnd = random.Random(11)
    rows = [(f"k{i:03d}", rnd.choice([None, 1, 4, 4, 9]), rnd.randint(0, 9)) for i in range(301)]
    df = spark.createDataFrame(rows, "id string, m int, r int")
    order = [F.col("r").asc(), F.col("id").asc()]
    ours = add_places(df, "id", {"rk": "m"}, {"nt": "r"}, partitions=4)
    built_in = df.select("id", F.rank().over(Window.orderBy(F.col("m").desc_nulls_last())).alias("rk"),
                         F.ntile(5).over(Window.orderBy(*order)).alias("nt"))
    assert sorted(ours.select("id", "rk", "nt").collect()) == sorted(built_in.collect())


def test_rank_with_one_hot_metric_value_spanning_partitions(spark):
    # a third of the rows share one metric value, plus NULLs
    rows = [(f"h{i:04d}", 0) for i in range(400)] + [(f"o{i:04d}", i % 37) for i in range(800)] \
        + [(f"n{i:02d}", None) for i in range(20)]
    df = spark.createDataFrame(rows, "id string, m int")
    ours = add_places(df, "id", {"rk": "m"}, partitions=9)
    ref = df.select("id", F.rank().over(Window.orderBy(F.col("m").desc_nulls_last())).alias("rk"))
    assert sorted(ours.select("id", "rk").collect()) == sorted(ref.collect())


def _brute_outcomes(target_rows, batch_rows):
    """Plain-Python classification: previous batch row of the key in seq
    order, else the target row, else an insert."""
    tgt = {r[0]: r[1:3] for r in target_rows}
    out, last = {}, {}
    for k, a, b, seq in sorted(batch_rows, key=lambda r: (r[0] is None, r[0] or "", r[3])):
        base = last.get(k, tgt.get(k))
        if k not in last and k not in tgt:
            out[(k, seq)] = "inserted"
        elif base != (a, b):
            out[(k, seq)] = "updated"
        else:
            out[(k, seq)] = "skipped"
        last[k] = (a, b)
    return out


def test_outcomes_with_a_hot_key_across_partitions(spark):
    rnd = random.Random(5)
    # a third of the rows repeat key k1; NULL keys and repeated values are included
    batch_rows = [("k1", rnd.choice(["x", "y"]), rnd.choice([1, 2]), i) for i in range(300)]
    batch_rows += [(f"k{rnd.randint(2, 60)}", rnd.choice(["x", "z"]), rnd.choice([1, 2, 3]), 300 + i) for i in range(550)]
    batch_rows += [(None, "x", 1, 900 + i) for i in range(50)]
    rnd.shuffle(batch_rows)
    target_rows = [("k1", "x", 1), ("k2", "y", 2), ("k7", "x", 1)]
    target = spark.createDataFrame([(k, a, b, "h", dt.datetime(2024, 1, 1)) for k, a, b in target_rows],
                                   "k string, a string, b int, _row_hash string, ingested_at timestamp_ntz")
    batch = spark.createDataFrame(batch_rows, "k string, a string, b int, seq int")
    want = _brute_outcomes(target_rows, batch_rows)
    got = {(r.k, r.seq): r.outcome for r in merge.upsert_outcomes(
        target, batch, ["k"], COLS, "seq", partitions=7).collect()}
    assert got == want
