"""Removal of line runs that repeat earlier ones, within a text or across texts.

Every line gets a number, so that a text is a sequence of line numbers. All
suffixes of these sequences are then ranked by prefix doubling: the rank by the
first 2n lines follows from the ranks by the first n lines at a position and n
lines further on. Ranks keep the sort order of a suffix array, and suffixes that
share a rank form one interval of it with a common prefix. A line, or a longer
prefix, that occurs once is in no repeated run and drops out of the later steps.

A run counts from ``min_words`` words. Two kinds of runs are looked up: the shortest
one with so many words from each line on, and the shortest one up to each line. If
the interval of a run holds an earlier position, its lines are a later copy. Every
line of a longer repeated run is in a repeated run of one of these kinds, so whole
maximal repeated runs go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from storeledger.llm.batches import map_batches, slices
from storeledger.session import cut_lineage

DOC = ["doc_key", "text_hash"]
NULL_ID = -(1 << 63)
RUNS = pa.list_(pa.struct([("pos", pa.int32()), ("size", pa.int32())]))
LINES = "doc_key long, text_hash long, pos int, line binary, size int, longest int"


def numbered_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Each line's digest and the runs to look up from it on, of ``size`` to ``longest``
    lines. ``size`` lines are the fewest that hold ``min_words`` words; with more lines,
    up to ``longest``, the run would have too few words without its first line. Both are
    0 if the rest of the text has too few words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t.split("\n") for t in batch.column("text").to_pylist()]
            digests = [hashlib.blake2b(x.encode(), digest_size=16).digest() for lines in texts for x in lines]
            sizes, longest, places = [], [], []
            for lines in texts:
                total = np.cumsum([0, *[len(x.split()) for x in lines]])
                at = np.arange(len(lines))
                end = np.searchsorted(total, total[:-1] + min_words)
                sizes.append(np.where(end < len(total), np.maximum(end - at, 1), 0))
                longest.append(np.where(end < len(total), np.maximum(np.append(end[1:], len(total)) - 1 - at, sizes[-1]), 0))
                places.append(at)
            owner = pa.array(np.repeat(np.arange(len(texts)), [len(x) for x in texts]))
            kinds = [pa.array(np.concatenate(places), pa.int32()), pa.array(digests, pa.binary()), *[pa.array(np.concatenate(x), pa.int32()) for x in (sizes, longest)]]
            names = [*DOC, "pos", "line", "size", "longest"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c).take(owner) for c in DOC], *kinds], names)

    return map_batches(docs.select(*DOC, "text"), run, LINES)


def ranked(rows: DataFrame, by: list[str]) -> DataFrame:
    """Replace the columns ``by`` with their common rank; rows whose values occur
    once are left out. The rank follows the sort order but has gaps."""
    names = (rows.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1").drop("n")
             .orderBy(*by).withColumn("number", F.monotonically_increasing_id()))
    return cut_lineage(rows.join(names, by).select(*DOC, "pos", "size", "longest", F.col("number").alias("rank")).distinct())


def later_copies(docs: DataFrame, min_words: int) -> DataFrame:
    """Positions from which ``size`` lines repeat an earlier run; one position can have
    several sizes."""
    ranks, length, windows = ranked(numbered_lines(docs, min_words), ["line"]), 1, []
    longest = ranks.agg(F.max("longest")).first()[0] or 0
    while length <= longest:
        # A run of n lines is known by its first and its last lines, as many as the largest power of 2 within n.
        sizes = F.sequence(F.greatest("size", F.lit(length)), F.least("longest", F.lit(2 * length - 1)))
        here = (ranks.where((F.col("size") > 0) & (F.col("size") < 2 * length) & (F.col("longest") >= length))
                .select(*DOC, "pos", "rank", F.explode(sizes).alias("size")))
        last = ranks.select(*DOC, F.col("pos").alias("last_pos"), F.col("rank").alias("last"))
        if length > 1:
            here = here.withColumn("last_pos", F.col("pos") + F.col("size") - length).join(last, [*DOC, "last_pos"])
        else:
            here = here.withColumn("last", F.col("rank"))
        windows.append(here.select("rank", "last", "size", *DOC, "pos"))
        if 2 * length <= longest:
            ahead = last.withColumn("pos", F.col("last_pos") - length).drop("last_pos")
            ranks = ranked(ranks.join(ahead, [*DOC, "pos"]), ["rank", "last"])
        length *= 2
    if not windows:
        return ranks.select(*DOC, "pos", "size").limit(0)
    place = F.struct(*DOC, "pos")
    found = windows[0]
    for more in windows[1:]:
        found = found.unionByName(more)
    interval = ["size", "rank", "last"]
    first = found.groupBy(*interval).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Both sides of the join come from storage, so Spark can split a frequent run's rows.
    return found.join(cut_lineage(first), interval).where(place != F.col("first")).select(*DOC, "pos", "size")


def remove_repeated_runs(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) without line runs of at
    least ``min_words`` words that also start earlier.

    Earlier means a smaller ``doc_id`` (null is smallest), or a place further up in
    the text. ``text`` keeps the other lines as they are; ``removed_runs`` lists the
    removed runs as first line and line count. Rows with the same id and text count
    as one document and are treated alike. Null and empty texts stay. A column
    called ``removed_runs``, ``spans``, ``doc_key`` or ``text_hash`` is dropped.
    """
    texts = docs.drop("removed_runs", "spans", *DOC).withColumns(
        {"doc_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)), "text_hash": F.xxhash64("text")})
    copies = later_copies(texts.select(*DOC, "text").where("text is not null"), min_words)
    spans = copies.groupBy(*DOC).agg(F.collect_list(F.struct("pos", "size")).alias("spans"))
    joined = texts.join(spans, DOC, "left").select(*[c for c in texts.columns if c not in DOC], "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, runs = batch.column("text").to_pylist(), []
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                runs.append([])
                if spans:
                    lines = texts[i].split("\n")
                    runs[-1] = merged(spans)
                    for r in reversed(runs[-1]):
                        del lines[r["pos"]:r["pos"] + r["size"]]
                    texts[i] = "\n".join(lines)
            text = batch.schema.get_field_index("text")
            batch = batch.set_column(text, "text", pa.array(texts, batch.schema.field(text).type)).drop_columns(["spans"])
            yield batch.append_column("removed_runs", pa.array(runs, RUNS))

    fields = [f for f in joined.schema if f.name != "spans"]
    run = ArrayType(StructType([StructField("pos", IntegerType()), StructField("size", IntegerType())]))
    return map_batches(joined, cut, StructType([*fields, StructField("removed_runs", run)]))


def merged(spans: list[dict]) -> list[dict]:
    """Join overlapping and touching runs."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["pos"]):
        if out and span["pos"] <= out[-1]["pos"] + out[-1]["size"]:
            out[-1]["size"] = max(out[-1]["size"], span["pos"] + span["size"] - out[-1]["pos"])
        else:
            out.append(dict(span))
    return out
