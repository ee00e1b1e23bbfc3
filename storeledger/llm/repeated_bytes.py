"""Removal of byte strings that repeat an earlier one, within a text or across texts.

A byte goes if a string of ``LENGTH`` bytes over it also starts earlier. Polynomial
hashes of all prefixes give the hash of any substring at once, and the suffixes of
the texts are sorted by the hash of their first ``LENGTH`` bytes, earliest first
among equals. Every match is verified on the bytes, so a hash collision removes
nothing.

Only suffixes that can repeat are sorted. Each is filed under the smallest hash of
the short grams in its first ``LENGTH`` bytes, its anchor. Equal strings have equal
anchors, and neighbouring suffixes mostly share one. A first pass finds the anchors
that occur more than once; the text around the others is left out of the sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.batches import map_batches, slices

LENGTH = 100
GRAM = 36
#: Bits of a position within a piece of text, and suffixes in a piece.
PLACE = 15
PIECE = (1 << PLACE) - LENGTH
SORT_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
NULL_ID = -(1 << 63)
DOC = ["doc_key", "text_hash"]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each position on."""
    up, down = powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=prefix[1:])
    found = (prefix[size:] - prefix[:-size]) * down[:len(data) - size + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(32)


def anchored(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of suffixes with one anchor: the anchors, first and end positions.

    The leftmost of equal grams is the anchor, so that in a periodic text each
    repetition has an anchor of its own. Long texts are cut into pieces that overlap
    by one string."""
    for base in range(0, len(text) - LENGTH + 1, PIECE):
        least = window_hashes(np.frombuffer(text[base:base + PIECE + LENGTH - 1], np.uint8), GRAM)
        # The place in the low bits tells equal grams apart.
        least = least >> np.uint64(PLACE) << np.uint64(PLACE) | np.arange(len(least), dtype=np.uint64)
        width, goal = 1, LENGTH - GRAM + 1
        while width < goal:
            step = min(width, goal - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
        first = np.concatenate([[0], cuts])
        yield least[first] >> np.uint64(PLACE), first + base, np.concatenate([cuts, [len(least)]]) + base


def repeated_anchors(texts: DataFrame, parts: int) -> DataFrame:
    """For each document its anchors that occur more than once anywhere."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for doc, text in zip(batch.column("doc_key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for anchors, _, _ in anchored(text):
                    keys.append(anchors)
                    owners.append(np.full(len(anchors), doc, np.int64))
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            part = (keys % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            names, first = np.unique(part[order], return_index=True)
            groups = np.split(order, first[1:])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array([keys[g].tobytes() for g in groups[:len(names)]], pa.binary()),
                                              pa.array([owners[g].tobytes() for g in groups[:len(names)]], pa.binary())], ["part", "keys", "owners"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches]
        keys, owners = (np.frombuffer(b"".join(x for b in rows for x in b.column(c).to_pylist()), t) for c, t in (("keys", np.uint64), ("owners", np.int64)))
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        twice = same[1:] | same[:-1] if len(keys) else np.empty(0, bool)
        keys, owners = keys[twice], owners[twice]
        order = np.argsort(owners, kind="stable")
        keys, owners = keys[order], owners[order]
        docs, first = np.unique(owners, return_index=True)
        ends = np.append(first[1:], len(owners))
        for i in range(0, len(docs), 10_000):
            packed = [keys[a:b].tobytes() for a, b in zip(first[i:i + 10_000], ends[i:i + 10_000], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(docs[i:i + 10_000], pa.int64()), pa.array(packed, pa.binary())], ["doc_key", "keys"])

    found = map_batches(texts.select("doc_key", "text"), collect, "part int, keys binary, owners binary")
    found = map_batches(found.repartition(parts, "part"), repeated, "doc_key long, keys binary")
    return found.groupBy("doc_key").agg(F.collect_list("keys").alias("keys"))


def later_copies(texts: DataFrame, parts: int) -> DataFrame:
    """Spans of ``texts`` (with ``keys``, their repeated anchors) that repeat earlier bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of bytes around repeated anchors, packed by the anchor's part."""
        names = ["part", "places", "bytes"]
        for batch in slices(batches):
            places, blocks = [], []
            for row in batch.to_pylist():
                text, known = row["text"], np.unique(np.frombuffer(b"".join(row["keys"]), np.uint64))
                for anchors, first, end in anchored(text):
                    at = np.minimum(np.searchsorted(known, anchors), len(known) - 1)
                    some = np.flatnonzero(known[at] == anchors)
                    for anchor, a, b in zip(anchors[some].tolist(), first[some].tolist(), end[some].tolist(), strict=True):
                        places.append((row["doc_key"], row["text_hash"], a, b - a + LENGTH - 1, anchor))
                        blocks.append(text[a:b + LENGTH - 1])
            fresh, copies = first_blocks(places, blocks)
            packed: dict[int, tuple[list, list]] = {}
            for i in fresh:
                rows = packed.setdefault(places[i][4] % parts, ([], []))
                rows[0].append(places[i])
                rows[1].append(blocks[i])
            for i in copies:
                # A copy goes without its bytes, which a negative length tells.
                packed.setdefault(places[i][4] % parts, ([], []))[0].append((*places[i][:3], -places[i][3], places[i][4]))
            values = [[k, np.array(p, np.int64).tobytes(), b"".join(b)] for k, (p, b) in packed.items()]
            columns = [pa.array([v[i] for v in values], kind) for i, kind in enumerate((pa.int32(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b.column("places").to_pylist(), b.column("bytes").to_pylist(), strict=True)]
        if not rows:
            return
        places = np.frombuffer(b"".join(p for p, _ in rows), np.int64).reshape(-1, 5)
        data = b"".join(d for _, d in rows)
        del rows
        copies, places = places[places[:, 3] < 0], places[places[:, 3] > 0]
        yield spans_batch(np.column_stack([copies[:, :3], copies[:, 2] - copies[:, 3]]))
        # Whole anchors are sorted at a time, about SORT_BYTES of text.
        offset = np.cumsum(places[:, 3]) - places[:, 3]
        order = np.argsort(places[:, 4], kind="stable")
        anchors, total = places[order, 4], np.cumsum(places[order, 3])
        fresh = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        share = total[fresh] // SORT_BYTES
        cuts = [*fresh[np.concatenate([[True], share[1:] != share[:-1]])].tolist(), len(order)]
        for start, end in pairwise(cuts):
            some = order[start:end]
            blocks = [data[a:a + n] for a, n in zip(offset[some].tolist(), places[some, 3].tolist(), strict=True)]
            fresh, again = first_blocks(list(map(tuple, places[some].tolist())), blocks)
            same = places[some[again]]
            yield spans_batch(np.column_stack([same[:, :3], same[:, 2] + same[:, 3]]))
            yield spans_batch(repeats(places[some[fresh], :4], np.frombuffer(b"".join([blocks[i] for i in fresh]), np.uint8)))

    blocks = map_batches(texts, cut, "part int, places binary, bytes binary").repartition(parts, "part")
    return map_batches(blocks, sort, "doc_key long, text_hash long, start long, end long")


def spans_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(spans[:, k], pa.int64()) for k in range(4)], [*DOC, "start", "end"])


def first_blocks(places: list[tuple], blocks: list[bytes]) -> tuple[list[int], list[int]]:
    """Tell the earliest of equal blocks from its later copies, which repeat in full."""
    seen: dict[bytes, int] = {}
    fresh, copies = [], []
    for i in sorted(range(len(places)), key=places.__getitem__):
        first = seen.setdefault(blocks[i], i)
        if first == i:
            fresh.append(i)
        elif places[first][:3] != places[i][:3]:
            copies.append(i)
    return fresh, copies


def repeats(places: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Spans (document key, text hash, start, end) of ``data`` that repeat earlier bytes.

    ``places`` has the document key, text hash, start and length of each block that
    ``data`` holds in turn.
    """
    size = places[:, 3]
    offset = np.cumsum(size) - size
    order = np.lexsort((places[:, 2], places[:, 1], places[:, 0]))
    places, offset, count = places[order], offset[order], size[order] - LENGTH + 1
    # Every suffix in corpus order: its block and its position in the data.
    block = np.repeat(np.arange(len(places)), count)
    inner = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
    at = offset[block] + inner
    names = window_hashes(data, LENGTH)[at]
    sort = np.argsort(names, kind="stable")
    fresh = np.concatenate([[True], names[sort[1:]] != names[sort[:-1]]])
    first = np.empty(len(at), np.int64)
    first[sort] = sort[np.maximum.accumulate(np.where(fresh, np.arange(len(sort)), 0))]
    start = places[block, 2] + inner
    later = np.flatnonzero((first != np.arange(len(at))) & ((places[block, :2] != places[block[first], :2]).any(axis=1) | (start != start[first])))
    later = later[verified(data, at[later], at[first[later]])]
    # Neighbouring suffixes of a document cover one span.
    owner, start = places[block[later], :2], start[later]
    if not len(later):
        return np.empty((0, 4), np.int64)
    new = np.concatenate([[True], (owner[1:] != owner[:-1]).any(axis=1) | (start[1:] > start[:-1] + LENGTH)])
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(start)) - 1
    return np.column_stack([owner[head], start[head], start[tail] + LENGTH])


def verified(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of positions start ``LENGTH`` equal bytes.

    A pair that moves the pair before it on by one byte shares all but its last
    byte, so whole strings are compared only where such a chain begins.
    """
    if not len(left):
        return np.empty(0, bool)
    good = data[left + LENGTH - 1] == data[right + LENGTH - 1]
    goes_on = np.concatenate([[False], (left[1:] == left[:-1] + 1) & (right[1:] == right[:-1] + 1) & good[:-1]])
    span = np.arange(LENGTH)
    # After a collision the chain argument fails, so then every pair is compared in full.
    for heads in (np.flatnonzero(~goes_on), np.arange(len(left))):
        for i in range(0, len(heads), 20_000):
            pair = heads[i:i + 20_000]
            good[pair] = (data[left[pair][:, None] + span] == data[right[pair][:, None] + span]).all(axis=1)
        if good.all():
            break
    return good


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """What is left of every row of ``docs`` (``doc_id``, ``text``) as UTF-8 bytes.

    A byte is removed if it lies in a string of 100 bytes that also starts earlier:
    in a smaller ``doc_id`` (null is smallest) or further up in the text. Strings are
    judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``rest``, the other bytes. A null text is empty. Rows
    with the same id and text count as one document. Other columns are not read.
    """
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_key"), F.xxhash64(data).alias("text_hash"), data.alias("text"))
    # Later copies of a whole text go in full and need no sort.
    digests = texts.where(F.octet_length("text") >= LENGTH).select(*DOC, F.md5("text").alias("digest"))
    originals = digests.groupBy("digest").agg(F.min(F.struct(*DOC)).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = (digests.join(originals, "digest").where(F.struct(*DOC) != F.col("first")).select(*DOC).distinct()
              .groupBy("doc_key").agg(F.collect_list("text_hash").alias("copied")))

    single = texts.join(copies, "doc_key", "left").where(~F.coalesce(F.array_contains("copied", F.col("text_hash")), F.lit(False))).drop("copied")
    spans = later_copies(single.join(repeated_anchors(single, parts), "doc_key"), parts)
    spans = spans.groupBy("doc_key").agg(F.collect_list(F.struct("text_hash", "start", "end")).alias("spans"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for row in batch.to_pylist():
                text, gone = row["text"], []
                if row["text_hash"] in (row["copied"] or ()):
                    gone = [[0, len(text)]]
                for a, b in sorted((s["start"], s["end"]) for s in row["spans"] or () if s["text_hash"] == row["text_hash"]):
                    if gone and a <= gone[-1][1]:
                        gone[-1][1] = max(b, gone[-1][1])
                    else:
                        gone.append([a, b])
                edges = [0, *(x for span in gone for x in span), len(text)]
                rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((None if row["doc_key"] == NULL_ID else row["doc_key"], len(text), len(text) - len(rest), len(gone), rest, hashlib.sha256(rest).hexdigest()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "rest", "kept_sha256"])

    joined = texts.join(copies, "doc_key", "left").join(spans, "doc_key", "left")
    return map_batches(joined, finish, "doc_id long, n_bytes long, n_removed long, n_spans long, rest binary, kept_sha256 string")
