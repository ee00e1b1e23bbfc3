"""Tokenized documents as length-delimited binary records.

A data file is a run of records, one per document: the payload length (8 bytes,
little-endian), the masked CRC-32 of those 8 bytes, the payload, and the masked
CRC-32 of the payload. The payload holds the token ids as little-endian unsigned
integers of 2 bytes where every id fits, else 4. A separate index file holds the
byte offset of each record (8 bytes each), so that a shuffling reader can seek to
any record without a scan. CRCs are masked (rotated, plus a constant) because a
checksum over data that holds its own checksums is weak.

A manifest table names the files with their first document and counts. Only a
task that Spark commits gets into the manifest, so the files of lost or repeated
attempts are never read.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeledger.llm.batches import map_batches, slices, spread

HEADER = struct.Struct("<QI")
MASK_DELTA = 0xA282EAD8
MANIFEST = "part int, path string, first_id long, n_docs long, n_tokens long, width int"
#: A single space before a visible character always starts a new word for a byte-level tokenizer.
WORD_AFTER_SPACE = r" ([^\s\x0b\x1c-\x1f\x{85}\pZ])"
#: Stands for the space before a word while texts are cut.
CUT = "\0"
#: Words that are encoded together, and bytes of text in which each distinct word is encoded once.
CHUNK, TEXT_BYTES = 5000, 32 << 20
#: Most words that a Python worker remembers between tasks; each takes about 30 bytes.
KNOWN = 1_000_000

_encoders: dict[str, TextEncoder] = {}


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around ``payload``."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def read_record(file) -> bytes:
    """The payload of the record at the file's position; raises on damaged data."""
    head = file.read(HEADER.size)
    if len(head) != HEADER.size:
        raise ValueError("the file ends inside a record header")
    length, crc = HEADER.unpack(head)
    if masked_crc(head[:8]) != crc:
        raise ValueError("damaged record length")
    body = file.read(length + 4)
    if len(body) != length + 4 or masked_crc(body[:length]) != struct.unpack("<I", body[length:])[0]:
        raise ValueError("damaged record payload")
    return body[:length]


class TextEncoder:
    """Token ids of texts by a byte-level tokenizer. Each distinct word of a call is
    encoded once, a chunk of words at a time. Words that a text repeats are remembered
    for later calls, up to ``KNOWN`` of them."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        #: A token such as an end mark may span words, so texts that hold one are encoded whole.
        self.whole = [CUT, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        # A byte-level token is written with one character for each of its bytes.
        self.sizes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.known, self.known_ids, self.known_edges = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, with a space before each, and where each word's begin."""
        chunks = pa.ListArray.from_arrays(pa.array([*range(0, len(words), CHUNK), len(words)], pa.int32()), words)
        ids = [np.zeros(0, np.uint32)]
        for text in pc.binary_join(chunks, " ").to_pylist():
            encoded, = self.tokenizer.encode_batch_fast([" " + text], add_special_tokens=False)
            ids.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(ids)
        # No token reaches over the end of a word, so the bytes tell where the words end.
        ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1)
        return ids, np.searchsorted(np.cumsum(self.sizes[ids]), np.append(0, ends), side="right")

    def look_up(self, words: pa.StringArray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of known and new words in a row, and where each of ``words`` starts and how
        many it has. ``counts`` tells how often each word occurs."""
        place = pc.index_in(words, value_set=self.known)
        new, old = place.is_null().to_numpy(zero_copy_only=False), place.drop_null().to_numpy()
        fresh = words.filter(pa.array(new))
        ids, edges = self.encode_words(fresh)
        start, length = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        start[~new], length[~new] = self.known_edges[old], np.diff(self.known_edges)[old]
        start[new], length[new] = edges[:-1] + len(self.known_ids), np.diff(edges)
        pool, again = np.concatenate([self.known_ids, ids]), counts[new] > 1
        if len(self.known) + again.sum() <= KNOWN:
            self.known = pa.concat_arrays([self.known, fresh.filter(pa.array(again))])
            self.known_ids = np.concatenate([self.known_ids, ids[np.repeat(again, np.diff(edges))]])
            self.known_edges = np.concatenate([self.known_edges, self.known_edges[-1] + np.cumsum(np.diff(edges)[again])])
        return pool, start, length

    def encode(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """Ids of each text."""
        texts = texts.fill_null("")
        whole = reduce(pc.or_, [pc.match_substring(texts, mark) for mark in self.whole])
        split = pc.split_pattern(pc.if_else(whole, "", pc.replace_substring_regex(texts, WORD_AFTER_SPACE, CUT + r"\1")), CUT)
        coded, ends = split.flatten().dictionary_encode(), np.cumsum(pc.list_value_length(split).to_numpy())
        words = coded.indices.to_numpy()
        ids, first, size = self.look_up(coded.dictionary, np.bincount(words, minlength=len(coded.dictionary)))
        starts = self.tokenizer.encode_batch_fast(pc.if_else(whole, texts, pc.list_element(split, 0)).to_pylist(), add_special_tokens=False)
        for start, begin, end in zip(starts, np.append(0, ends), ends):
            rest = words[begin + 1:end]
            length = size[rest]
            at = np.repeat(first[rest] - (np.cumsum(length) - length), length) + np.arange(length.sum())
            yield np.concatenate([np.array(start.ids, np.uint32), ids[at]])


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) into record files under ``folder``.

    Documents are written in ascending ``doc_id`` order, nulls first; rows that
    repeat an id stay next to each other as records of their own. A null text is
    an empty one, and ``end_id`` closes every document. Returns the manifest,
    read back from ``folder``.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    width = 2 if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    end = int(end_id).to_bytes(width, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        part, coder = TaskContext.get().partitionId(), _encoders.get(tokenizer_file) or TextEncoder(tokenizer_file)
        _encoders[tokenizer_file] = coder
        store, root = open_folder(folder)
        name = f"{root}/data/part-{part:06d}-{uuid.uuid4().hex}"
        offsets, first_id, tokens, at, data = [], None, 0, 0, None
        for batch in slices(batches, size=TEXT_BYTES):
            if data is None:
                store.create_dir(f"{root}/data", recursive=True)
                data, first_id = store.open_output_stream(f"{name}.records"), batch.column("doc_id")[0].as_py()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coder.encode(batch.column("text")), strict=True):
                # The document's id leads the payload, so that a record can be used alone.
                record = frame(struct.pack("<?q", doc_id is not None, doc_id or 0) + ids.astype(f"<u{width}").tobytes() + end)
                data.write(record)
                offsets.append(at)
                at += len(record)
                tokens += len(ids) + 1
        if data is not None:
            data.close()
            with store.open_output_stream(f"{name}.index") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            values = [[part], [f"{name}.records"], [first_id], [len(offsets)], [tokens], [width]]
            kinds = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
            columns = [pa.array(v, k) for v, k in zip(values, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "path", "first_id", "n_docs", "n_tokens", "width"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_records(manifest: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """Read every record of ``manifest``: its document, token count, the CRC-32 of
    its ids as 4-byte integers and, if asked for, those ids. ``start`` counts the
    ids of all documents before it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(row["path"], buffer_size=1 << 20) as file:
                    left, start = row["n_docs"], row["start"]
                    while left:
                        rows = []
                        for _ in range(min(left, 2000)):
                            payload = read_record(file)
                            known, doc_id = struct.unpack_from("<?q", payload)
                            ids = np.frombuffer(payload, f"<u{row['width']}", offset=9).astype("<u4").tobytes()
                            rows.append((doc_id if known else None, start, len(ids) // 4, zlib.crc32(ids), ids if with_ids else None))
                            start += len(ids) // 4
                        left -= len(rows)
                        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    # One row per file, so the running total is over a small table.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return map_batches(spread(files, "part"), read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
