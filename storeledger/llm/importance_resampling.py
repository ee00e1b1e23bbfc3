"""Resampling of documents towards the word usage of a target corpus.

A document is a bag of word n-grams, each counted in the bucket of its CRC-32. A
bucket's gain is the logarithm of how much more often the target uses it than all
documents do, and a document's weight is the mean gain of its n-grams. Adding Gumbel
noise to the weights and keeping the highest sums draws documents without
replacement, in proportion to their importance for the target.

The text of each document is brought to words with single spaces, and is scanned
once. The scan stores the running CRC at the end of each word. The CRC of any n-gram
then follows from two of them: the CRC of what lies before is shifted over the
n-gram's length in GF(2) and cancelled, so no n-gram is put together or hashed.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.batches import map_batches, slices
from storeledger.operators.ranking import with_positions
from storeledger.session import new_work_dir

#: A-Z in lower case, and a space for every other ASCII character but letters and digits.
NORMAL = bytes(ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))
POLYNOMIAL = 0xEDB88320
SCORED = "doc_id long, n_words long, n_features long, weight long, score long"


@dataclass(frozen=True)
class Resampling:
    """``percent`` of the documents with ``least_words`` words or more are drawn.
    N-grams have up to ``longest`` words and are counted in ``buckets``."""
    longest: int = 2
    buckets: int = 10_000
    percent: int = 25
    least_words: int = 20
    seed: int = 7


def _shift_tables() -> np.ndarray:
    """[j, p, v]: what byte ``p`` of a CRC adds, if it is ``v``, once 2**j zero bytes follow."""
    after_byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        after_byte = np.where(after_byte & 1, after_byte >> 1 ^ np.uint32(POLYNOMIAL), after_byte >> 1)
    crcs = np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]])
    tables = [after_byte[crcs & 255] ^ crcs >> 8]
    while len(tables) < 31:
        tables.append(_look_up(tables[-1], tables[-1]))
    return np.stack(tables)


def _look_up(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0, crcs & 255] ^ table[1, crcs >> 8 & 255] ^ table[2, crcs >> 16 & 255] ^ table[3, crcs >> 24]


SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC multiplied by x**(8 * length) in GF(2), modulo the CRC's polynomial."""
    out = crcs.copy()
    for j in range(int(lengths.max(initial=0)).bit_length()):
        some = np.flatnonzero(lengths >> j & 1)
        out[some] = _look_up(SHIFTS[j], out[some])
    return out


def ngram_crcs(texts: list[bytes | None], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every run of 1 to ``longest`` words and the number of its text,
    and the number of words of each text.

    The texts are scanned as one stream; what lies before an n-gram cancels out.
    """
    split = [t.translate(NORMAL).split() if t else [] for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words = [w for ws in split for w in ws]
    owner = np.repeat(np.arange(len(split)), counts)
    ends = np.fromiter(accumulate((b" " + w for w in words), lambda crc, w: zlib.crc32(w, crc), initial=0), np.uint32, len(words) + 1)
    places = np.cumsum([0, *(len(w) + 1 for w in words)])
    # A word starts one space after the end of the last one.
    space = ends[:-1] ^ np.uint32(0xFFFFFFFF) ^ np.uint32(32)
    starts = SHIFTS[0, 0, space & 255] ^ space >> 8 ^ np.uint32(0xFFFFFFFF)
    crcs, owners = [], []
    for width in range(1, longest + 1):
        first = np.arange(len(words) - width + 1)
        first = first[owner[first] == owner[first + width - 1]]
        crcs.append(ends[first + width] ^ shifted(starts[first], places[first + width] - places[first] - 1))
        owners.append(owner[first])
    return np.concatenate(crcs), np.concatenate(owners), counts


def bucket_counts(docs: DataFrame, rule: Resampling = Resampling()) -> np.ndarray:
    """How many n-grams of all texts of ``docs`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(rule.buckets, np.int64)
        for batch in slices(batches):
            crcs, *_ = ngram_crcs(batch.column("text").to_pylist(), rule.longest)
            total += np.bincount(crcs % rule.buckets, minlength=rule.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = map_batches(docs.select(F.col("text").cast("binary").alias("text")), run, "bucket long, n long")
    out = np.zeros(rule.buckets, np.int64)
    # One row for each bucket.
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its smoothed share in ``target`` over that in
    ``source``, rounded down."""
    n = len(source)
    all_source, all_target = int(source.sum()) + n, int(target.sum()) + n
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise times 1000, from a hash of the seed and the id."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    draw = (int(hashlib.sha256(name.encode()).hexdigest()[:8], 16) + 0.5) / (1 << 32)
    return math.floor(-1000 * math.log(-math.log(draw)))


def importance(docs: DataFrame, gains: np.ndarray, rule: Resampling = Resampling()) -> DataFrame:
    """Per row of ``docs``: its words, n-grams, mean gain and noisy score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            crcs, owners, words = ngram_crcs(batch.column("text").to_pylist(), rule.longest)
            features = np.bincount(owners, minlength=len(words))
            total = np.bincount(owners, gains[crcs % rule.buckets], len(words)).astype(np.int64)
            weight = total // np.maximum(features, 1)
            score = weight + np.array([noise(i, rule.seed) for i in batch.column("doc_id").to_pylist()])
            columns = [batch.column("doc_id"), *map(pa.array, (words, features, weight, score))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")), run, SCORED)


def resample(docs: DataFrame, target: DataFrame, rule: Resampling = Resampling()) -> DataFrame:
    """Draw the documents of ``docs`` (``doc_id``, ``text``) that suit the texts of ``target``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower
    case. Returns every row's ``doc_id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``: 1, 2, 3, ... for the drawn ones from the highest score
    down, ties by id, and null for the others. A null text, or one without words, has
    weight 0 and is never drawn unless ``least_words`` is 0. Rows with a null id draw
    as if it were empty. Repeated rows are drawn apart. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, rule), bucket_counts(target, rule))
    folder = new_work_dir(docs.sparkSession, "importance")
    importance(docs, gains, rule).write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder)
    eligible = F.col("n_words") >= rule.least_words
    drawn = scored.where(eligible).count() * rule.percent // 100
    # Rows that can be drawn come first, so the place of a drawn row is its rank.
    placed, _ = with_positions(scored, [eligible.desc(), F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    return placed.select(*scored.columns, F.when(F.col("place") <= drawn, F.col("place")).cast("long").alias("rank"))
