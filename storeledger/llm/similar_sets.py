"""Exact similarity join of texts over their word n-grams, by a token-group matrix.

A text is the set of its word shingles. Similar texts are put into groups, and a
group stores its members' tokens with their owners. How many of a text's tokens occur
in a group bounds the overlap with every member, so a group is opened only if that
bound reaches the threshold. Opening it counts the overlap with all members at once.

Which groups may hold a partner follows from an exact rule. Two sets that link differ
in few tokens. If their tokens are dealt into more parts than that, by hash, then at
least one part is equal in both. Texts without an equal part are never compared, and
no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.batches import map_batches, slices
from storeledger.llm.near_duplicates import components
from storeledger.session import new_work_dir

FACTOR = np.uint64(0x9E3779B97F4A7C15)
ROW = ["doc_id", "text_hash"]
UNIT = ["left", "right"]


@dataclass(frozen=True)
class Link:
    """Texts link if their sets of ``width``-word shingles share ``percent`` percent of
    their union. A group holds about ``group_tokens`` tokens."""
    percent: int = 90
    width: int = 3
    group_tokens: int = 1 << 18

    def bands(self) -> Iterator[tuple[int, int, int]]:
        """Ranges of set sizes, ascending: (first, end, most tokens by which two linked
        sets of the range differ). A set links only within its range and the next."""
        first = 1
        for _ in count():
            end = max(first + 1, -(-first * 13 // 10))
            yield first, end, 2 * (end - 1) * (100 - self.percent) // (100 + self.percent)
            first = end

    def part_keys(self, items: np.ndarray) -> np.ndarray:
        """Keys of which two linked but unequal sets have one in common at least."""
        keys, n, reach = [], len(items), 100 * len(items) // self.percent
        total = np.cumsum(np.concatenate([[np.uint64(0)], mixed(items)]), dtype=np.uint64)
        for number, (first, end, differ) in enumerate(self.bands()):
            if first > reach:
                return np.concatenate([np.zeros(0, np.uint64), *keys])
            if n >= end or not differ:
                continue
            # Some parts may be empty in both sets, which tells nothing, so there are a few more parts.
            spare = 2 + differ // 200
            parts = differ + 1 + spare
            edges = np.searchsorted(items >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64) * np.uint64(1 << 32) // np.uint64(parts))
            filled = np.flatnonzero(np.diff(edges))
            keys.append(mixed(total[edges[filled + 1]] - total[edges[filled]] + (filled + (number << 32)).astype(np.uint64) * FACTOR))
            if parts - len(filled) > spare:
                # Very rarely more are empty. Such sets share a key of their range.
                keys.append(np.array([number], np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; fewer words form one shingle."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = mixed((out ^ hashes[i:len(words) - width + 1 + i]) * FACTOR)
    return np.unique(out)


def described(docs: DataFrame, link: Link) -> DataFrame:
    """Per row: the size and digest of its set, and its part keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t, link.width) for t in batch.column("text").to_pylist()]
            keys = [link.part_keys(s).view(np.int64) for s in sets]
            columns = [
                *map(batch.column, ROW), pa.array(list(map(len, sets)), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(np.concatenate(keys))),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*ROW, "n_shingles", "digest", "keys"])

    return map_batches(docs, run, "doc_id long, text_hash long, n_shingles long, digest binary, keys array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame, link: Link) -> DataFrame:
    """The full set of each wanted node, from one of its texts, with the node's group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            items = [shingle_set(t, link.width).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("group"), pa.array(items, pa.binary())], ["node", "group", "items"])

    key, place = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))), ["doc_key", "text_hash"]
    texts = docs.withColumn("doc_key", key).select(*place, "text")
    # The wanted rows grow with the texts. A merge join leaves repeated rows side by side, so they go without a shuffle.
    chosen = texts.join(wanted.withColumn("doc_key", key).drop("doc_id").hint("merge"), place).dropDuplicates(place)
    return map_batches(chosen.select("node", "group", "text"), run, "node long, group long, items binary")


class TokenGroup:
    """The tokens of a group of sets, each with the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)))
        tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.owners = owners[order]
        self.union, first = np.unique(tokens[order], return_index=True)
        self.edges = np.append(first, len(tokens))

    def partners(self, items: np.ndarray, percent: int) -> np.ndarray:
        """The members that link with a set."""
        place = np.minimum(np.searchsorted(self.union, items), len(self.union) - 1)
        place = place[self.union[place] == items]
        # Linked sets share at least this part of either one.
        if 100 * len(place) < percent * len(items):
            return np.zeros(0, np.int64)
        first, n = self.edges[place], self.edges[place + 1] - self.edges[place]
        at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        both = np.bincount(self.owners[at], minlength=len(self.sizes))
        return np.flatnonzero(100 * both >= percent * (len(items) + self.sizes - both))


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each pair of groups; they arrive one pair after another."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        pair = np.stack([batch.column(c).to_numpy() for c in UNIT], axis=1)
        for start, end in pairwise([0, *(np.flatnonzero((pair[1:] != pair[:-1]).any(axis=1)) + 1).tolist(), len(pair)]):
            if end > start:
                if held and tuple(pair[start]) != last:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
                last = tuple(pair[start])
    if held:
        yield pa.Table.from_batches(held)


def open_groups(pairs: DataFrame, sets: DataFrame, link: Link) -> DataFrame:
    """Links between the two groups of each pair. ``sets`` has the component of each
    node as its ``root``. Only links that join two components are returned, so they are
    never more than the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            node, root, group = (unit.column(c).to_numpy() for c in ("node", "root", "group"))
            root, found = root.copy(), []
            sets = [np.frombuffer(x, np.uint64) for x in unit.column("items").to_pylist()]
            members = np.flatnonzero(group == unit.column("right")[0].as_py())
            matrix = TokenGroup([sets[i] for i in members])
            for i in np.flatnonzero(group == unit.column("left")[0].as_py()):
                for j in members[matrix.partners(sets[i], link.percent)]:
                    if root[i] != root[j]:
                        found.append((node[i], node[j]))
                        root[root == root[j]] = root[i]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    rows = sets.join(pairs.withColumn("group", F.explode(F.array_distinct(F.array(*UNIT)))), "group")
    return map_batches(rows.repartition(*UNIT).sortWithinPartitions(*UNIT), run, "a long, b long")


def similar_groups(docs: DataFrame, link: Link = Link()) -> DataFrame:
    """The component of linked texts of every row of ``docs`` (``doc_id``, ``text``).

    Words are runs of anything but ASCII white space, with A-Z in lower case. Returns
    ``doc_id``, ``n_shingles`` (the size of the set) and ``component_id``, the smallest
    id that links lead to. A null text, or one without words, has an empty set and is
    linked with nothing. Rows with null ids are linked like others, but never name a
    component unless all its ids are null. Other columns are not read.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "similar-sets")

    def stored(df: DataFrame, name: str) -> DataFrame:
        # Spark knows the size of a written table, so it broadcasts only small ones.
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    rows = stored(described(source, link), "rows")
    # Equal sets have equal keys, so any row of a class will do.
    classes = stored(rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct(*ROW)).alias("row"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys"),
    ).withColumn("node", F.monotonically_increasing_id()), "classes")

    keyed = classes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").select("key", "hub")
    members = stored(keyed.join(shared, "key").select("hub", "node").distinct(), "members")

    # A text's group is led by the first text that it shares a part with. Large groups are cut, so that any two fit into a task.
    leaders = members.groupBy("node").agg(F.min("hub").alias("leader")).join(classes.select("node", "size", "row"), "node")
    pieces = leaders.groupBy("leader").agg(F.ceil(F.sum("size") / link.group_tokens).alias("pieces"))
    piece = F.pmod(F.xxhash64("node"), "pieces")
    grouped = stored(leaders.join(pieces, "leader").select(
        "node", F.xxhash64("leader", piece).alias("group"), F.xxhash64("leader", F.lit(0).cast("long")).alias("first"), "row"), "groups")
    sets = stored(full_sets(source, grouped.select("node", "group", "row.*"), link), "sets")

    # Most texts link with a text in the first piece of their group. After that, only groups that are still apart are opened.
    pairs = stored(grouped.select(F.col("first").alias("left"), F.col("group").alias("right")).distinct(), "first-pairs")
    close = stored(open_groups(pairs, sets.withColumn("root", F.col("node")), link), "first-links")
    roots = components(close)
    rooted = grouped.select("node", "group").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    met = members.join(rooted, "node").groupBy("hub", "group").agg(F.min("root").alias("least"), F.max("root").alias("most"))
    other = met.select("hub", F.col("group").alias("right"), F.col("least").alias("other_least"), F.col("most").alias("other_most"))
    apart = met.withColumnRenamed("group", "left").join(other, "hub").where("left <= right and (least != other_most or most != other_least)")
    apart = stored(apart.select(*UNIT).distinct().join(pairs, UNIT, "left_anti"), "pairs")
    more = stored(open_groups(apart, sets.join(rooted.select("node", "root"), "node"), link), "links")

    roots = components(close.unionByName(more))
    named = classes.select("digest", "node", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = stored(named.join(least, "root").select("digest", "component_id"), "labels")
    return rows.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
