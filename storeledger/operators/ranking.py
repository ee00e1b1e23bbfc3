"""Exact global ranking without a single-partition window.

``Window.orderBy`` with no partition key moves every row to one task. Here the
rows are range-partitioned on the sort key, sorted inside each partition and
numbered locally; the result is checkpointed so that every later action sees
the same partition boundaries; per-partition counts (one small row per
partition) give each partition's offset, joined back through a broadcast of
exactly that many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def with_positions(df: DataFrame, order: list[Column], pos_col: str,
                   partitions: int | None = None, keep_partition: bool = False) -> tuple[DataFrame, int]:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key). Returns the
    frame and the row count; with ``keep_partition`` the frame keeps the
    range partition id as ``_rk_pid``.
    """
    spark = df.sparkSession
    n_parts = _partitions(df, partitions)
    tagged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rk_pid", F.spark_partition_id())
        .withColumn("_rk_mid", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged)
    counts = {r["_rk_pid"]: r["n"] for r in tagged.groupBy("_rk_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for pid in sorted(counts):
        offsets.append((int(pid), int(total)))
        total += counts[pid]
    offsets_df = spark.createDataFrame(offsets or [(0, 0)], "_rk_pid int, _rk_off long")
    local = F.col("_rk_mid") - F.shiftleft(F.col("_rk_pid").cast("long"), _LOCAL_BITS)
    out = (
        tagged.join(F.broadcast(offsets_df), "_rk_pid")
        .withColumn(pos_col, F.col("_rk_off") + local + F.lit(1))
        .drop("_rk_mid", "_rk_off")
    )
    return (out if keep_partition else out.drop("_rk_pid")), total


def ntile_from_position(pos: Column, n: int, k: int) -> Column:
    """Bucket of row ``pos`` of ``n`` in ``k`` buckets as SQL ``ntile`` assigns
    them: the first ``n mod k`` buckets hold one extra row."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    head = F.ceil(pos / F.lit(q + 1))
    tail = F.lit(r) + F.ceil((pos - F.lit(big)) / F.lit(q)) if q > 0 else F.lit(None)
    return F.when(pos <= big, head).otherwise(tail).cast("int")


def add_places(df: DataFrame, key: str, ranks: dict[str, str] | None = None, tiles: dict[str, str] | None = None,
               buckets: int = 5, partitions: int | None = None) -> DataFrame:
    """Add several ranks and ntiles to ``df``, whose ``key`` names each row.

    ``ranks`` gives the metric of each new column with SQL ``rank()``, highest first and
    NULLs last. ``tiles`` gives that of each ``ntile(buckets)``, lowest first with NULLs
    before all, ties by ``key``. ``df`` should be stored, since it is read twice.

    All metrics are laid below each other and sorted together, once. A range partition
    numbers its own rows. The driver adds up one row for each partition and metric, and
    carries on the rank of a value that began in an earlier partition.
    """
    ranks, tiles = ranks or {}, tiles or {}
    exact = all(dict(df.dtypes)[m] not in ("double", "float") for m in (*ranks.values(), *tiles.values()))
    metrics = [(name, F.col(m).cast("decimal(38,6)" if exact else "double")) for name, m in (*ranks.items(), *tiles.items())]
    entries = [F.struct(F.lit(i).alias("_m"), (value.isNull() if name in ranks else value.isNotNull()).alias("_last"),
                        (-value if name in ranks else value).alias("_v")) for i, (name, value) in enumerate(metrics)]
    long = df.select(key, F.inline(F.array(*entries)))
    ranged = cut_lineage(long.repartitionByRange(_partitions(df, partitions), "_m", "_last", "_v", key).withColumn("_pid", F.spark_partition_id()))
    part = Window.partitionBy("_pid", "_m")
    local = ranged.select(key, "_pid", "_m", "_last", "_v", F.row_number().over(part.orderBy("_last", "_v", key)).alias("_at"),
                          F.rank().over(part.orderBy("_last", "_v")).alias("_rank"))
    value = F.struct("_last", "_v")
    edges = local.groupBy("_m", "_pid").agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"), F.max("_rank").alias("top"))
    before, totals, last = [], [0] * len(metrics), None
    for e in sorted(edges.collect(), key=lambda e: (e["_m"], e["_pid"])):
        done = totals[e["_m"]]
        carried = last[2] if last and last[:2] == (e["_m"], e["low"]) else None
        # The highest value may have begun in an earlier partition and fill this one.
        last = (e["_m"], e["high"], carried if carried and e["top"] == 1 else done + e["top"])
        before.append((e["_m"], e["_pid"], done, carried))
        totals[e["_m"]] += e["n"]
    before = df.sparkSession.createDataFrame(before, "_m int, _pid int, _done long, _carried long")
    placed = local.join(F.broadcast(before), ["_m", "_pid"])
    rank = F.when(F.col("_rank") == 1, F.coalesce("_carried", F.col("_done") + 1)).otherwise(F.col("_done") + F.col("_rank")).cast("int")
    found = [F.max(F.when(F.col("_m") == i, rank if name in ranks else ntile_from_position(F.col("_done") + F.col("_at"), totals[i], buckets))).alias(name)
             for i, (name, _) in enumerate(metrics)]
    return df.join(placed.groupBy(key).agg(*found), key)
