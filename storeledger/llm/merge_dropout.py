"""SentencePiece encoding with seeded merge-dropout, and its exact decoding.

A byte-pair model joins neighbouring pieces in the order of its merge scores.
With dropout, some candidate merges are skipped, so the same text gets varied
segmentations, which makes a language model robust to how words are cut. Here a
keyed hash of the seed, the document, the word's position and the candidate's number
decides which merges are skipped, so each occurrence of a word is cut anew. A run can
still be repeated exactly, also when an executor is lost.

Pieces never join across a word start, so words are encoded apart, many at a time:
each step takes the best candidate of every word, and merges or skips it. Distinct
words are cut once without skips. Only occurrences with a skip are cut again.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from storeledger.llm.batches import map_batches, slices

SPACE = "▁"
WORD = re.compile(" *[^ ]+| +$")
SCHEMA = "doc_id long, token_ids array<int>, n_tokens long, lossless boolean"
#: The rank of a pair that no merge joins, and the symbol after the end of a word.
NEVER, END = np.int32(2 ** 31 - 1), np.int32(-1)
#: Words are cut together with others of up to so many characters; longer ones one by one.
WIDTHS = (4, 8, 12, 20, 40)
#: Bytes of text that are encoded at a time.
TEXT_BYTES = 4 << 20
_coders: dict[tuple, MergeDropout] = {}


class MergeDropout:
    """Encoder and decoder over a SentencePiece byte-pair model with byte fallback.

    A symbol is the id of a piece or, for a character without one, its code point
    plus the number of pieces. Such characters are written as bytes in the end.
    """

    def __init__(self, model_file: str, dropout: float, seed: int):
        model = SentencePieceProcessor(model_file=model_file)
        self.size = size = model.get_piece_size()
        self.seed = np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        self.dropped = np.uint64(min(int(dropout * 2 ** 64), 2 ** 64 - 1))
        self.pieces, self.byte_ids, ids = [b""] * size, np.zeros(256, np.int32), {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.pieces[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                ids[piece] = i
                self.pieces[i] = piece.replace(SPACE, " ").encode()
        self.symbols = np.arange(size, size + 0x110000, dtype=np.int32)
        self.symbols[[ord(p) for p in ids if len(p) == 1]] = [i for p, i in ids.items() if len(p) == 1]
        # A space is written as U+2581. A literal U+2581 would decode as a space, so it goes to its bytes.
        self.symbols[ord(" ")], self.symbols[ord(SPACE)] = self.symbols[ord(SPACE)], size + ord(SPACE)

        # Pieces with equal scores have equal ranks, and of equal ranks the leftmost in a word comes first.
        _, rank = np.unique([-model.get_score(i) for i in range(size)], return_inverse=True)
        pairs = {(ids[p[:k]] * (size + 1) + ids[p[k:]]): i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        keys = np.fromiter(pairs, np.int64, len(pairs))
        slot = self.slot(keys)
        order = np.argsort(slot, kind="stable")
        # Pairs lie side by side by slot; the last entry is no pair, and stands after the end.
        self.pair_keys = np.append(keys[order], -1)
        self.joined = np.append(np.fromiter(pairs.values(), np.int32, len(pairs))[order], END)
        self.pair_ranks = np.append(rank[self.joined[:-1]].astype(np.int32), NEVER)
        self.first = np.searchsorted(slot[order], np.arange((1 << 20) + 1)).astype(np.int32)
        self.deepest = int(np.diff(self.first).max(initial=0))

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each two symbols stand among the pairs that can be joined."""
        left, right = (np.minimum(x.view(np.uint32), np.uint32(self.size)).astype(np.int64) for x in (left, right))
        keys, last = (left * (self.size + 1) + right).ravel(), len(self.pair_keys) - 1
        slot = self.slot(keys)
        at = self.first[slot]
        found = np.where(self.pair_keys[at] == keys, at, last)
        # Few slots hold more than one pair.
        more = np.flatnonzero(self.first[slot + 1] - at > 1)
        for step in range(1, self.deepest):
            place = np.minimum(at[more] + step, last)
            hit = self.pair_keys[place] == keys[more]
            found[more[hit]] = place[hit]
        return found.reshape(left.shape)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[self.find(left, right)]

    def skips(self, places: np.ndarray, candidate: int | np.ndarray) -> np.ndarray:
        """Whether a candidate merge, by its number, is skipped in the word at each place."""
        x = places + np.asarray(candidate, np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return (x ^ x >> np.uint64(31)) < self.dropped

    def merge(self, words: np.ndarray, places: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Cut words that lie in the rows of ``words``, filled up with ``END``. Without
        ``places`` nothing is skipped. Returns the cuts in the same form, and how many
        candidates came up in each word."""
        agenda, out = self.ranks(words[:, :-1], words[:, 1:]), np.full_like(words, END)
        alive, seen, step = np.arange(len(words)), np.zeros(len(words), np.int64), np.arange(words.shape[1])
        number = 0
        while len(alive):
            best = agenda.argmin(axis=1)
            done = agenda[np.arange(len(alive)), best] == NEVER
            if done.any():
                out[alive[done], :words.shape[1]], seen[alive[done]] = words[done], number
                words, agenda, alive, best = (x[~done] for x in (words, agenda, alive, best))
                if not len(alive):
                    break
            merged = np.arange(len(alive))
            if places is not None:
                skipped = self.skips(places[alive], number)
                agenda[skipped, best[skipped]] = NEVER
                merged = np.flatnonzero(~skipped)
            at = best[merged]
            # The right one of two merged symbols leaves its row, and with it its place in the agenda.
            moved = step[:-1] > at[:, None]
            rows, row = words[merged], np.arange(len(at))
            rows[row, at] = self.joined[self.find(rows[row, at], rows[row, at + 1])]
            rows[:, :-1] = np.where(moved, rows[:, 1:], rows[:, :-1])
            rows[:, -1] = END
            turns = agenda[merged]
            turns[:, :-1] = np.where(moved[:, :-1], turns[:, 1:], turns[:, :-1])
            turns[:, -1] = NEVER
            turns[row, at] = self.ranks(rows[row, at], rows[row, at + 1])
            inner = np.flatnonzero(at)
            before = at[inner] - 1
            turns[inner, before] = self.ranks(rows[inner, before], rows[inner, before + 1])
            words[merged], agenda[merged] = rows, turns
            number += 1
        return out, seen

    def merge_long(self, word: np.ndarray, place: np.uint64) -> np.ndarray:
        """The same for one long word, with a heap as the agenda."""
        n, number, symbols = len(word), 0, word.tolist()
        # Each merge takes a symbol away and brings up two candidates at most.
        skips = self.skips(place, np.arange(3 * n)).tolist()
        after, before, ends = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.ranks(word[:-1], word[1:])
        heap = [(int(r), i, i + 1, i + 2) for i, r in enumerate(ranks) if r != NEVER]
        heapq.heapify(heap)

        def pair(i: int, j: int) -> int:
            return int(self.find(*np.array([[symbols[i]], [symbols[j]]], np.int32))[0])

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < n:
                rank = int(self.pair_ranks[pair(i, j)])
                if rank != NEVER:
                    heapq.heappush(heap, (rank, i, j, ends[j]))

        while heap:
            _, i, j, end = heapq.heappop(heap)
            if symbols[i] is None or after[i] != j or ends[j] != end:
                continue
            number += 1
            if skips[number - 1]:
                continue
            symbols[i], symbols[j], ends[i], after[i] = int(self.joined[pair(i, j)]), None, end, after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return np.array([s for s in symbols if s is not None], np.int32)

    def cut(self, symbols: np.ndarray, first: np.ndarray, sizes: np.ndarray, places: np.ndarray | None) -> tuple[np.ndarray, ...]:
        """Cut the words that start at ``first`` in ``symbols``. Returns all cuts in a
        row, where each word's starts, how long it is and its number of candidates.
        Words over the last of ``WIDTHS`` are left out without ``places``."""
        start, length, seen = (np.zeros(len(first), np.int64) for _ in range(3))
        pool, held, least = [np.zeros(0, np.int32)], 0, 0
        for width in WIDTHS:
            some = np.flatnonzero((sizes > least) & (sizes <= width))
            least = width
            if len(some):
                step = np.arange(width)
                inside = step < sizes[some, None]
                words = np.where(inside, symbols[np.minimum(first[some, None] + step, len(symbols) - 1)], END)
                out, seen[some] = self.merge(words, None if places is None else places[some])
                length[some] = n = (out != END).sum(axis=1)
                start[some] = held + np.cumsum(n) - n
                pool.append(out[out != END])
                held += len(pool[-1])
        if places is not None:
            for i in np.flatnonzero(sizes > least).tolist():
                pool.append(self.merge_long(symbols[first[i]:first[i] + sizes[i]], places[i]))
                start[i], length[i] = held, len(pool[-1])
                held += len(pool[-1])
        return np.concatenate(pool), start, length, seen

    def encode_all(self, texts: list[str], documents: np.ndarray) -> list[np.ndarray]:
        """Ids of each text. The model's leading space is added, as it is in training.
        What is skipped follows from the seed, the text's number in ``documents`` and
        the word's position."""
        split = [words_of(t) for t in texts]
        counts = np.array(list(map(len, split)))
        position = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        places = np.repeat(documents.astype(np.uint64) ^ self.seed, counts) + position.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        coded = pa.array([w for ws in split for w in ws], pa.string()).dictionary_encode()
        word, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        symbols = self.symbols[np.frombuffer("".join(distinct).encode("utf-32-le"), np.uint32)]
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
        first = np.cumsum(sizes) - sizes

        pool, start, length, seen = self.cut(symbols, first, sizes, None)
        start, length, again, seen = start[word], length[word], sizes[word] > WIDTHS[-1], seen[word]
        left = np.flatnonzero(seen)
        for number in range(int(seen.max(initial=0))):
            skipped = self.skips(places[left], number)
            again[left[skipped]] = True
            left = left[~skipped & (seen[left] > number + 1)]
        anew = np.flatnonzero(again)
        more, start[anew], length[anew], _ = self.cut(symbols, first[word[anew]], sizes[word[anew]], places[anew])
        start[anew] += len(pool)
        at = np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())
        ids, wide = self.with_bytes(np.concatenate([pool, more])[at])
        ends = np.cumsum(np.concatenate([[0], wide]))[np.cumsum(np.concatenate([[0], length]))[np.cumsum(np.concatenate([[0], counts]))]]
        return [ids[a:b] for a, b in pairwise(ends.tolist())]

    def with_bytes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols as ids, characters without a piece as those of their bytes, and how
        many ids each symbol has."""
        wide, odd = np.ones(len(symbols), np.int64), np.flatnonzero(symbols >= self.size)
        points, number = np.unique(symbols[odd] - self.size, return_inverse=True)
        raw = [chr(p).encode() for p in points.tolist()]
        wide[odd] = np.array(list(map(len, raw)), np.int64)[number]
        ids, first = np.repeat(symbols, wide), (np.cumsum(wide) - wide)[odd]
        for k in range(4):
            some = np.flatnonzero(wide[odd] > k)
            ids[first[some] + k] = self.byte_ids[np.array([r[k] if len(r) > k else 0 for r in raw], np.int64)[number[some]]]
        return ids, wide

    def encode(self, text: str, document: int = 0) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all([text], np.array([document]))[0]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode()[1:]


def words_of(text: str) -> list[str]:
    """Words with the spaces before them, after the leading space is added."""
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return WORD.findall(" " + text)
    return [" " + w for w in text.split(" ")]


def encode_documents(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Encode every row of ``docs`` (``doc_id``, ``text``) with merge-dropout.

    Every occurrence of a word is cut by draws of its own, which follow from ``seed``,
    the document's id and text, and the position. ``lossless`` tells whether the ids
    decode to the very text. A null or empty text has no ids; null and repeated ids
    pass through; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coders.setdefault((model_file, dropout, seed), None) or MergeDropout(model_file, dropout, seed)
        _coders[model_file, dropout, seed] = coder
        for batch in slices(batches, size=TEXT_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = coder.encode_all(texts, batch.column("document").to_numpy())
            exact = [coder.decode(x) == t for x, t in zip(ids, texts, strict=True)]
            sizes = np.array(list(map(len, ids)))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.concatenate(ids)))
            columns = [batch.column("doc_id"), lists, pa.array(sizes, pa.int64()), pa.array(exact)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "n_tokens", "lossless"])

    doc_id = F.col("doc_id").cast("long")
    return map_batches(docs.select(doc_id.alias("doc_id"), "text", F.xxhash64(doc_id, "text").alias("document")), run, SCHEMA)
