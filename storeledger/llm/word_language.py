"""Language of each word in code-switched text, by a linear-chain conditional
random field.

Each word has features: its prefixes and suffixes, its letter n-grams, the word
itself, and for each language whether the word is in that language's lexicon of
frequent words. Learned weights turn them into a score for each language, and
learned transitions say how likely the next word changes the language.
Forward-backward gives each word's language probabilities within its text, and
their mean gives the language of the text.

The model is trained on whole-text labels. Runs of words from texts in different
languages are spliced into training sequences, so that changes of language occur.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.batches import map_batches, slices

BUCKETS = 1 << 18
UNKNOWN = "und"
#: A word of more bytes is labelled in pieces of a quarter as many characters.
WORD_BYTES = 64
#: Most bytes of text that a task labels at a time. The probabilities of its words take
#: many times that.
LABEL_BYTES = 2 << 20
SCHEMA = "doc_id long, lang_pred string, score double, n_words long, n_switches long"


def features(word: str, lexicon: dict[str, list[int]]) -> list[int]:
    """Hashed feature numbers of a word; the first numbers are the lexicons'."""
    w = word.casefold().strip(".,;:!?\"'()[]|").encode()
    marked = b"^" + w + b"$"
    parts = [b"w" + w]
    parts += [b"p" + marked[:n] for n in (2, 3, 4)] + [b"s" + marked[-n:] for n in (2, 3, 4)]
    parts += [marked[i:i + n] for n in (2, 3) for i in range(len(marked) - n + 1)]
    crc = zlib.crc32
    return lexicon.get(w.decode(errors="ignore"), []) + [1024 + crc(p) % (BUCKETS - 1024) for p in parts]


def letters(text: str | None) -> list[str]:
    """The words of a text that hold a letter. Very long ones, as in scripts without
    spaces, are cut into pieces that count as words."""
    words, size = (text or "").split(), WORD_BYTES // 4
    if max(map(len, words), default=0) > size:
        words = [p for w in words for p in ([w[i:i + size] for i in range(0, len(w), size)] if len(w.encode()) > WORD_BYTES else [w])]
    return [w for w in words if w.isalpha() or any(map(str.isalpha, w))]


@dataclass
class WordModel:
    """Learned weights, and the scores of words seen so far by this process."""
    languages: list[str]
    lexicon: dict[str, list[int]]
    weights: np.ndarray
    transitions: np.ndarray
    rows: dict[str, int] = field(default_factory=dict)
    table: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"rows": {}, "table": None}

    def emissions(self, words: list[str], most: int = 1_000_000) -> np.ndarray:
        """A score for each word and language."""
        new = [w for w in dict.fromkeys(words) if w not in self.rows]
        if len(self.rows) + len(new) > most:
            self.rows, self.table = {}, None
            new = list(dict.fromkeys(words))
        if new:
            scores = np.empty((len(new), len(self.languages)), np.float32)
            for start in range(0, len(new), 50_000):
                found = [features(w, self.lexicon) for w in new[start:start + 50_000]]
                flat = np.fromiter((i for f in found for i in f), np.int64)
                first = np.cumsum([0, *map(len, found)][:-1])
                scores[start:start + len(found)] = np.add.reduceat(self.weights[flat], first)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.table = scores if self.table is None else np.concatenate([self.table, scores])
        return self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]


def forward_backward(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word of several sequences that lie one after
    another in ``emissions``, and the expected number of each transition.

    All sequences advance together, longest first, so that a step works on those
    that still have words.
    """
    order = np.argsort(-lengths, kind="stable")
    first, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
    local = np.exp(emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64) + 1e-30
    move = np.exp(transitions)
    ahead, back = np.empty_like(local), np.empty_like(local)
    active = np.searchsorted(-size, -np.arange(1, size[0] + 1), side="right")
    for t, n in enumerate(active):
        at = first[:n] + t
        state = local[at] if t == 0 else (ahead[at - 1] @ move) * local[at]
        ahead[at] = state / state.sum(axis=1, keepdims=True)
    pairs = np.zeros_like(move)
    for t in range(size[0] - 1, -1, -1):
        n, more = active[t], active[t + 1] if t + 1 < size[0] else 0
        at = first[:n] + t
        back[at[more:]] = 1.0
        if more:
            later = local[at[:more] + 1] * back[at[:more] + 1]
            state = later @ move.T
            back[at[:more]] = state / state.sum(axis=1, keepdims=True)
            norm = (ahead[at[:more]] * state).sum(axis=1, keepdims=True)
            pairs += (ahead[at[:more]] / norm).T @ later * move
    ahead *= back
    ahead /= ahead.sum(axis=1, keepdims=True)
    return ahead, pairs


def fit(texts: list[tuple[str, str]], words_per_language: int = 60_000, epochs: int = 4, seed: int = 0) -> WordModel:
    """Train on (text, language) pairs by AdaGrad on the sequence likelihood.

    At most ``words_per_language`` words of each language are used.
    """
    streams: dict[str, list[str]] = {}
    for text, lang in texts:
        streams.setdefault(lang, []).extend(letters(text))
    streams = {k: v[:words_per_language] for k, v in sorted(streams.items()) if v}
    languages = list(streams)
    if not languages:
        return WordModel([], {}, np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)))
    lexicon: dict[str, list[int]] = {}
    for number, words in enumerate(streams.values()):
        frequent = Counter(w.casefold().strip(".,;:!?\"'()[]|") for w in words).most_common(200)
        for w, _ in frequent:
            lexicon.setdefault(w, []).append(number % 1024)
    k, draw = len(languages), np.random.default_rng(seed)
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for ws in streams.values() for w in ws))}
    found = [features(w, lexicon) for w in vocabulary]
    flat = np.fromiter((i for f in found for i in f), np.int64)
    first = np.cumsum([0, *map(len, found)])
    numbers = [np.fromiter((vocabulary[w] for w in ws), np.int64, len(ws)) for ws in streams.values()]
    weights, seen = np.zeros((BUCKETS, k), np.float32), np.full((BUCKETS, k), 1e-6, np.float32)
    moves, moves_seen = np.zeros((k, k)), np.full((k, k), 1e-6)
    for _ in range(epochs):
        # Runs of 1 to 40 words of each language, in random order, cut into sequences of 50.
        runs = []
        for lang, ids in enumerate(numbers):
            cuts = np.cumsum(draw.integers(1, 41, len(ids) // 10 + 1))
            runs += [(lang, r) for r in np.split(ids, cuts[cuts < len(ids)])]
        runs = [runs[i] for i in draw.permutation(len(runs))]
        words = np.concatenate([r for _, r in runs])
        truth = np.concatenate([np.full(len(r), lang) for lang, r in runs])
        for start in range(0, len(words), 6400):
            w, y = words[start:start + 6400], truth[start:start + 6400]
            lengths = np.array([min(50, len(w) - i) for i in range(0, len(w), 50)])
            used, place = np.unique(w, return_inverse=True)
            spans = first[used + 1] - first[used]
            at = np.repeat(first[used] - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
            scores = np.add.reduceat(weights[flat[at]], np.cumsum(spans) - spans)
            chance, pairs = forward_backward(scores[place], lengths, moves)
            error = chance
            error[np.arange(len(y)), y] -= 1
            by_word = np.stack([np.bincount(place, error[:, j], len(used)) for j in range(k)], axis=1)
            owner = np.repeat(np.arange(len(used)), spans)
            touched, slot = np.unique(flat[at], return_inverse=True)
            slope = np.stack([np.bincount(slot, by_word[owner, j], len(touched)) for j in range(k)], axis=1)
            slope += 1e-3 * weights[touched]
            seen[touched] += slope ** 2
            weights[touched] -= 0.2 * slope / np.sqrt(seen[touched])
            same = np.arange(1, len(y)) % 50 != 0
            np.subtract.at(pairs, (y[:-1][same], y[1:][same]), 1)
            moves_seen += pairs ** 2
            moves -= 0.2 * pairs / np.sqrt(moves_seen)
    return WordModel(languages, lexicon, weights, moves)


def train(labelled: DataFrame, texts_per_language: int = 300, seed: int = 0) -> WordModel:
    """Learn the languages of ``labelled`` (``text``, ``lang``).

    The fit uses a bounded sample: about ``texts_per_language`` texts of each
    language, picked by hash, and never over that many times the number of
    languages. Rows without a text or label are left out.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return fit([])
    pick = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30))
    least = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(int(min(1, texts_per_language / n) * (1 << 30))))])
    sample = (known.withColumn("pick", pick).where(F.col("pick") <= least[F.col("lang")])
              .orderBy("pick", "lang").limit(texts_per_language * len(counts)))
    return fit([(r["text"], r["lang"]) for r in sample.select("text", "lang").toLocalIterator()], seed=seed)


def label(texts: list[str | None], model: WordModel) -> tuple[np.ndarray, ...]:
    """Per text: its language's number (one past the last for ``und``), the score,
    the number of words with a letter and the changes of language between them."""
    words = [letters(t) if model.languages else [] for t in texts]
    lengths = np.array(list(map(len, words)))
    number, score = np.full(len(words), len(model.languages)), np.zeros(len(words))
    switches, some = np.zeros(len(words), np.int64), np.flatnonzero(lengths)
    if len(some):
        size = lengths[some]
        chance, _ = forward_backward(model.emissions([w for ws in words for w in ws]), size, model.transitions)
        first = np.cumsum(size) - size
        mean = np.add.reduceat(chance, first) / size[:, None]
        number[some], score[some] = mean.argmax(axis=1), np.clip(mean.max(axis=1), 0, 1)
        best = chance.argmax(axis=1)
        change = np.concatenate([[0], best[1:] != best[:-1]])
        change[first] = 0
        switches[some] = np.add.reduceat(change, first)
    return number, score, lengths, switches


def identify(docs: DataFrame, model: WordModel) -> DataFrame:
    """The language of every row of ``docs`` (``doc_id``, ``text``).

    ``lang_pred`` has the largest mean probability over the text's words with a
    letter, and ``score`` is that mean; ``n_switches`` counts neighbouring words
    with different languages. A null text, or one without letters, is ``und``
    with score 0. Ids pass through as they are, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in slices(batches, size=LABEL_BYTES):
            number, *measures = label(batch.column("text").to_pylist(), shared.value)
            columns = [batch.column("doc_id"), pa.array(names[number].tolist(), pa.string()), *map(pa.array, measures)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "n_words", "n_switches"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, SCHEMA)


def with_known_language(docs: DataFrame, model: WordModel, least_score: float = 0.4) -> DataFrame:
    """``docs`` with all their columns, without rows of unknown language: those with
    no letters, or whose best language has a score under ``least_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=LABEL_BYTES):
            number, score, *_ = label(batch.column("text").to_pylist(), shared.value)
            yield batch.filter(pa.array((number < len(shared.value.languages)) & (score >= least_score)))

    return map_batches(docs, run, docs.schema)
