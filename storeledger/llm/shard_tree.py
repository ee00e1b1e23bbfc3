"""Placement of documents on shards by a hierarchical weighted hash tree.

A document descends from region to rack to shard. At each level every child
draws a number from the hash of the document id and the child's name, scaled by
the child's weight, and the smallest draw wins. A child wins in proportion to its
weight, and when a weight grows, documents only move into that child's subtree.
A shard that joins as a region of its own therefore takes documents only into
itself.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.session import cut_lineage


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def topology(n_shards: int, founding: int = 16, racks: int = 2, per_rack: int = 4) -> list[Shard]:
    """The layout of a cluster with ``n_shards`` equal shards.

    The first ``founding`` shards fill racks and regions in turn. Each later
    shard joins as a region of its own, so it takes rows only into itself.
    """
    shards = []
    for n in range(n_shards):
        if n < founding:
            rack = n // per_rack
            shards.append(Shard(f"region{rack // racks}", f"rack{rack}", n))
        else:
            shards.append(Shard(f"region-of-shard{n}", f"rack-of-shard{n}", n))
    return shards


def place(key: Column, shards: list[Shard]) -> Column:
    """The shard number that ``key`` descends to. Shards of weight 0 get nothing."""
    weights: dict[tuple[str, str], float] = defaultdict(float)
    number: dict[str, int] = {}
    for s in shards:
        if s.weight <= 0:
            continue
        rack, leaf = f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.shard}"
        for parent, child in (("", s.region), (s.region, rack), (rack, leaf)):
            weights[parent, child] += s.weight
        number[leaf] = s.shard
    if not number:
        raise ValueError("a topology needs a shard with a positive weight")
    below: dict[str, list[Column]] = defaultdict(list)
    for (parent, child), weight in weights.items():
        below[parent].append(F.struct(F.lit(child).alias("name"), F.lit(float(weight)).alias("weight")))
    children = F.create_map(*[x for parent, nodes in below.items() for x in (F.lit(parent), F.array(*nodes))])

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.element_at(children, node), draw))["name"]
    return F.element_at(F.create_map(*[F.lit(x) for pair in number.items() for x in pair]), node)


def shard_documents(docs: DataFrame, shards: list[Shard], grown: list[Shard]) -> DataFrame:
    """Place every row of ``docs`` (``doc_id``, ``text``) on a shard.

    Returns per row: ``size`` (UTF-8 bytes plus 1; a null text has none),
    ``text_crc32``, ``shard``, ``slot`` (position in the shard in ``doc_id``
    order, gapless from 0) and ``grown_shard``, the place under ``grown``. Rows
    with equal or null ids land on one shard and get slots of their own. Only
    these narrow rows are shuffled, and a shard's rows are numbered in several
    tasks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), place(F.col("doc_id").cast("long"), shards).alias("shard"),
        place(F.col("doc_id").cast("long"), grown).alias("grown_shard"),
    )
    order = ["shard", "doc_id", "text_crc32", "size"]
    # The id holds the task in its upper bits and counts rows in the lower ones.
    numbered = cut_lineage(placed.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33).alias("part")
    runs = numbered.groupBy(part, "shard").agg(F.min("row").alias("first_row"), F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("part", "shard", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first_row")).alias("shift"))
    # At most one run for each task and one more for each shard.
    return (numbered.withColumn("part", part).join(F.broadcast(runs), ["part", "shard"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") + F.col("shift")).alias("slot"), "grown_shard"))
