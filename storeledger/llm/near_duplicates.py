"""Groups of near-duplicate texts, by MinHash with sequential Bayesian checks.

A text is the set of its 5-word shingles. Texts with equal sets are one class, and
only classes are compared. Classes that share a band of their MinHash signature are
candidates. Their signatures are compared batch by batch, and after each batch a
pair is dropped when, by the matches so far, its similarity reaches the threshold
with less than the chosen miss probability. The pairs that remain are confirmed on
their full sets.

A band can be shared by a large part of all texts, so the pairs of a bucket are
never listed. Each member is first compared with the bucket's hub, the member that
meets most others. Members that are still in different groups are then compared
inside Spark tasks, a block of members against another, and only links that join
two groups leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.batches import map_batches, slices
from storeledger.session import cut_lineage

WORDS = 5
ROW = ["doc_id", "text_hash"]
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PAIR = "a long, b long"


@dataclass(frozen=True)
class Search:
    """``percent`` is the least similarity; ``bands`` of ``band_rows`` hashes pick the
    candidates, and ``batch`` hashes are compared at a time. ``miss`` bounds the
    chance that a pair at the threshold is dropped after a batch."""
    percent: int = 85
    bands: int = 36
    band_rows: int = 5
    batch: int = 45
    miss: float = 1e-5
    block: int = 1000

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def least_matches(self) -> list[tuple[int, int]]:
        """(hashes compared, fewest matches with which a pair goes on)."""
        # Signatures keep one byte for each hash, so 1 in 256 unequal hashes agrees as well.
        t = self.percent / 100
        t += (1 - t) / 256
        out = []
        for n in range(self.batch, self.hashes + 1, self.batch):
            # With a flat prior, P(similarity >= t | m of n match) = P(Binomial(n + 1, t) <= m).
            below, m = 0.0, -1
            while below < self.miss:
                m += 1
                below += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
            out.append((n, m))
        return out


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct 5-word shingles; fewer words form one shingle."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    if not width:
        return hashes
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(words) - width + 1 + i]) * FACTOR
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def hash_family(n: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20)
    return (draw.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1))[:, None], draw.integers(0, 1 << 63, n, np.uint64)[:, None]


def min_hashes(items: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    factor, shift = family
    parts = [(items[i:i + 1024] * factor + shift).min(axis=1) for i in range(0, len(items), 1024)]
    return reduce(np.minimum, parts)


def signatures(docs: DataFrame, search: Search) -> DataFrame:
    """Per row: the size and digest of its shingle set, its band keys and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = hash_family(search.hashes)
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                items = shingle_set(text or b"")
                if not len(items):
                    rows.append((0, None, None, None))
                    continue
                least = min_hashes(items, family)
                bands = [xxhash.xxh3_64_intdigest(x.tobytes(), i) - (1 << 63) for i, x in enumerate(least.reshape(search.bands, -1))]
                rows.append((len(items), xxhash.xxh3_128_digest(items.tobytes()), bands, (least >> np.uint64(40)).astype(np.uint8).tobytes()))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ROW], *columns], [*ROW, "n_shingles", "digest", "bands", "signature"])

    source = docs.select(*ROW, F.col("text").cast("binary").alias("text"))
    return map_batches(source, run, "doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>, signature binary")


def likely(left: np.ndarray, right: np.ndarray, steps: list[tuple[int, int]]) -> np.ndarray:
    """Which rows of two signature matrices go on after all batches."""
    alive, matches, done = np.arange(len(left)), np.zeros(len(left), np.int64), 0
    for n, least in steps:
        matches = matches + (left[alive, done:n] == right[alive, done:n]).sum(axis=1)
        alive, matches, done = alive[matches >= least], matches[matches >= least], n
    return alive


def likely_pairs(pairs: DataFrame, classes: DataFrame, search: Search) -> DataFrame:
    """The pairs (``a``, ``b``) whose signatures may belong to linked classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = search.least_matches()
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, search.hashes) for c in ("left", "right"))
            yield batch.select(["a", "b"]).take(pa.array(likely(left, right, steps)))

    left, right = (classes.select(F.col("node").alias(n), F.col("signature").alias(s)) for n, s in (("a", "left"), ("b", "right")))
    return map_batches(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right"), run, PAIR)


def confirmed(pairs: DataFrame, sets: DataFrame, search: Search) -> DataFrame:
    """The pairs whose full sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "left"):
            keep = []
            for i, (x, y) in enumerate(zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True)):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * both >= search.percent * (len(x) + len(y) - both):
                    keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    left, right = (sets.select(F.col("node").alias(n), F.col("items").alias(s)) for n, s in (("a", "left"), ("b", "right")))
    return map_batches(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right"), run, PAIR)


def components(links: DataFrame) -> DataFrame:
    """The root of every node that has links: the nodes of a component share one.

    Each round moves every node to its smallest neighbour and keeps the links
    between different targets, until none is left.
    """
    moves, edges = [], links.where("a != b").select("a", "b")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = cut_lineage(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("root")))
        moves.append(move)
        to_a, to_b = move.toDF("a", "root_a"), move.toDF("b", "root_b")
        edges = cut_lineage(edges.join(to_a, "a").join(to_b, "b").where("root_a != root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
        if edges.isEmpty():
            break
    roots = moves[0]
    for move in moves[1:]:
        later = move.toDF("root", "next")
        roots = roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return cut_lineage(roots)


def open_links(members: DataFrame, roots: DataFrame, classes: DataFrame, sets: DataFrame, search: Search) -> DataFrame:
    """Links between members of different groups that share a bucket.

    Buckets with one hub have much the same members, so they are searched as one. A
    large one is cut into blocks, and each pair of blocks is a task's unit of work.
    Signatures are compared first, then full sets. A task reports only links that
    join two groups it did not join before, so they are never more than its rows.
    """

    def compare(rows: list[pa.RecordBatch], steps: list[tuple[int, int]]) -> pa.RecordBatch:
        t = pa.Table.from_batches(rows)
        node, root, block = (t.column(c).to_numpy() for c in ("node", "root", "block"))
        root, low, high = root.copy(), t.column("low")[0].as_py(), t.column("high")[0].as_py()
        marks = np.frombuffer(b"".join(t.column("signature").to_pylist()), np.uint8).reshape(-1, search.hashes)
        items = [np.frombuffer(x, np.uint64) for x in t.column("items").to_pylist()]
        sizes, found = np.array(list(map(len, items))), []
        for i in np.flatnonzero(block == low):
            others = np.flatnonzero((root != root[i]) & (block == high))
            if low == high:
                others = others[others > i]
            good = others[likely(np.broadcast_to(marks[i], (len(others), search.hashes)), marks[others], steps)]
            for start in range(0, len(good), 256):
                some = good[start:start + 256]
                first = np.cumsum(sizes[some]) - sizes[some]
                both = np.add.reduceat(np.isin(np.concatenate([items[j] for j in some]), items[i]), first, dtype=np.int64)
                for j in some[100 * both >= search.percent * (sizes[i] + sizes[some] - both)]:
                    if root[i] != root[j]:
                        found.append((node[i], node[j]))
                        root[root == root[j]] = root[i]
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, held, last = search.least_matches(), [], None
        for batch in batches:
            group = np.stack([batch.column(c).to_numpy() for c in ("hub", "low", "high")], axis=1)
            cuts = [0, *(np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1).tolist(), len(group)]
            for start, end in pairwise(cuts):
                if end > start:
                    if held and tuple(group[start]) != last:
                        yield compare(held, steps)
                        held = []
                    held.append(batch.slice(start, end - start))
                    last = tuple(group[start])
        if held:
            yield compare(held, steps)

    # Pairs with the hub were compared before, and a bucket of two has no others.
    rows = (members.where("node != hub and n > 2").select("hub", "node").distinct().join(roots, "node", "left")
            .select("hub", "node", F.coalesce("root", "node").alias("root")))
    mixed = rows.groupBy("hub").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n"))
    mixed = mixed.where("least != most").select("hub", F.ceil(F.col("n") / search.block).cast("int").alias("blocks"))
    full = classes.select("node", "signature").join(sets, "node")
    rows = (rows.join(mixed, "hub").join(full, "node")
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "root", "signature", "items"))
    unit = ["hub", "low", "high"]
    return map_batches(rows.repartition(*unit).sortWithinPartitions(*unit), run, PAIR)


def near_duplicate_groups(docs: DataFrame, search: Search = Search()) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (``doc_id``, ``text``).

    Words are runs of anything but ASCII white space, with A-Z in lower case. Texts
    link if their shingle sets share ``search.percent`` percent of their union, and
    groups are the connected components. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id of the group), ``kept`` (whether the row has
    that id), ``text_hash`` and ``group_id``, a number of the group itself, which is null
    for a text without words. A null text, or one without words, is a group of its own. Rows with
    null ids are grouped like others, but are kept only if no row of their group has
    an id. Other columns are not read.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("text_hash", F.xxhash64("text"))
    rows = cut_lineage(signatures(source, search))
    found = rows.where("n_shingles > 0")
    # Equal sets have equal signatures, so any row of a class will do.
    classes = cut_lineage(found.groupBy("digest").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct(*ROW)).alias("row"), F.first("bands").alias("bands"), F.first("signature").alias("signature"),
    ).withColumn("node", F.monotonically_increasing_id()))

    banded = classes.select("node", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = cut_lineage(banded.join(shared, "key"))
    weight = members.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = members.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    members = cut_lineage(members.join(hubs, "key"))

    # Full sets are built again for the classes that have candidates.
    wanted = members.select("node").distinct().join(classes.select("node", "row"), "node").select("node", "row.*")
    sets = cut_lineage(shingle_sets(source, wanted))

    stars = members.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = cut_lineage(confirmed(likely_pairs(stars, classes, search), sets, search))
    more = cut_lineage(open_links(members, components(links), classes, sets, search))
    roots = components(links.unionByName(more))

    labelled = classes.select("digest", "node", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = labelled.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = cut_lineage(labelled.join(least, "root").select("digest", "component_id", F.col("root").alias("group_id")))
    return rows.select("doc_id", "text_hash", "n_shingles", "digest").join(labels, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_hash", "group_id",
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def shingle_sets(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle set of each wanted class, from one of its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            items = [shingle_set(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(items, pa.binary())], ["node", "items"])

    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    texts = source.withColumn("doc_key", key).select("doc_key", "text_hash", F.col("text").cast("binary").alias("text"))
    chosen = texts.join(wanted.withColumn("doc_key", key).drop("doc_id"), ["doc_key", "text_hash"]).select("node", "text")
    return map_batches(chosen, run, "node long, items binary").dropDuplicates(["node"])
