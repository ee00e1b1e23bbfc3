"""Text quality by compression: repetitive text compresses far better than
prose, and random or encoded text hardly at all.

A text is compressed as a whole and in fixed chunks. The whole-text ratio must
lie in a band that depends on the text's length, since longer texts give the
compressor more to refer back to. The chunks find a repetitive or random part
that the rest of a long text hides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.batches import map_batches, slices

WHITESPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
WINDOW = 5


@dataclass(frozen=True)
class Bands:
    """Limits of the compression ratio (bytes before / bytes after).

    ``whole`` lists (least bytes, lowest ratio, highest ratio); a text takes the
    last entry that its length reaches. A text also fails when more than
    ``bad_chunk_share`` of its ``chunk_bytes`` chunks leave ``chunk_band``. A
    last chunk under a quarter of that size is judged with the whole text only.
    """
    whole: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 4.0), (256, 1.1, 4.0), (1024, 1.2, 5.0), (4096, 1.3, 6.0), (65536, 1.3, 8.0),
    )
    chunk_bytes: int = 4096
    chunk_band: tuple[float, float] = (1.2, 6.0)
    bad_chunk_share: float = 0.25
    level: int = 3


SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunks long, n_chunks long"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside 5-word windows that the text holds at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    # Name windows of 2, 4 and 5 words in turn; each name stands for one exact word sequence.
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    fours = np.unique(pairs[:-2] * len(pairs) + pairs[2:], return_inverse=True)[1]
    _, window, count = np.unique(fours[:n] * len(number) + ids[4:], return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(count[window] > 1)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def measure(text: bytes, bands: Bands, compressor: zstandard.ZstdCompressor) -> tuple:
    """The measures and verdicts of one UTF-8 text, in the order of ``SCHEMA``."""
    words = text.split()
    packed = text.translate(None, WHITESPACE + CONTINUATION_BYTES)
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)

    def ratio(part: bytes) -> float:
        return len(part) / len(compressor.compress(part))

    low, high = [band[1:] for band in bands.whole if len(text) >= band[0]][-1]
    whole = ratio(text) if text else 0.0
    size = bands.chunk_bytes
    chunks = [ratio(text[i:i + size]) for i in range(0, len(text), size) if len(text) - i >= size // 4]
    bad = sum(not bands.chunk_band[0] <= r <= bands.chunk_band[1] for r in chunks) if len(text) > size else 0
    good = low <= whole <= high and bad <= bands.bad_chunk_share * len(chunks)
    return (len(words), len(packed), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeats, failed, good and not failed, whole, bad, len(chunks))


def compression_quality(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """One row of measures and verdicts per row of ``docs`` (``doc_id``, ``text``).

    Words are runs of anything but ASCII white space. ``base_failed`` marks texts
    of under 10 words, or with over a fifth of their words in repeated 5-word
    windows; ``kept`` is the compression verdict on the others. A null text counts
    as empty: no words, not kept. Null and repeated ids pass through, and other
    columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=bands.level)
        names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                 "kept", "ratio", "bad_chunks", "n_chunks"]
        for batch in slices(batches):
            rows = [measure(t or b"", bands, compressor) for t in batch.column("text").to_pylist()]
            columns = [pa.array(list(c)) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return map_batches(source, run, SCHEMA)
