"""Web pages as WARC archives with a two-level capture index.

Archives hold one gzip member for each record, so a record can be read with one
range read. A page whose payload was stored before becomes a revisit record,
which names the stored page and holds no payload.

The index lists captures by their URL key, in which the host is reversed so that
the pages of a site and its subdomains are neighbours. Its lines are sorted and
compressed in blocks. A sparse directory keeps each block's first key and place:
a look-up searches the directory in memory, reads one block, or a few that share
the key, and then reads the records.

Archive, index and directory files are named by the attempt that wrote them. A
table names those that count, so files of lost attempts are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.batches import map_batches, slices, spread
from storeledger.llm.token_records import open_folder

CAPTURE = "key string, path string, offset long, length long"
SHARD = "part int, first_key string, last_key string, path string, directory string"
PAGE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
BLOCK_LINES = 500
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """The sort key of a URL: ``com,example,www)/path?query``. A null URL has the
    key ``-``; white space and control characters are escaped."""
    if url is None:
        return "-"
    clean = quote(url.strip(), safe="".join(map(chr, range(33, 127))))
    try:
        parts = urlsplit(clean if "//" in clean else "//" + clean)
        host, port = (parts.hostname or "").rstrip("."), parts.port
    except ValueError:
        return ")" + clean.lower()
    site = ",".join(reversed(host.split("."))) + (f":{port}" if port and port not in (80, 443) else "")
    return f"{site}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record(page: dict, date: str) -> bytes:
    """The WARC record of a page, as a gzip member."""
    payload, first = page["payload"] or b"", page["refers_to"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if first is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if page["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(page['url'], safe=''.join(map(chr, range(33, 127))))}")
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def parse(member: bytes) -> tuple:
    """A record's page, in the order of ``PAGE``; raises if the payload is damaged."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page_id, digest = fields["WARC-Record-ID"][10:-1], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload of page {page_id}")
    first = int(fields["WARC-Refers-To"][10:-1]) if kind == "revisit" else None
    return (int(page_id) if page_id else None, fields.get("WARC-Target-URI"), size, digest, kind, first, payload if kind == "response" else None)


def write_archives(pages: DataFrame, folder: str, date: str, revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``)
    and return the captures: where each record is.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with
    the smallest ``page_id`` holds the payload. A null page is an empty one. Rows
    that repeat an id each get a record, and a null id never holds the payload for
    others.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    again = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    rows = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", again.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        path, file = f"{root}/archive/{uuid.uuid4().hex}.warc.gz", None
        for batch in slices(batches, "payload"):
            if file is None:
                store.create_dir(f"{root}/archive", recursive=True)
                file = store.open_output_stream(path, compression=None)
            found = []
            for page in batch.to_pylist():
                member = record(page, date)
                found.append((url_key(page["url"]), path, file.tell(), len(member)))
                file.write(member)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["key", "path", "offset", "length"])
        if file is not None:
            file.close()

    map_batches(rows, write, CAPTURE).write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.parquet(f"{folder}/captures")


@dataclass(frozen=True)
class CaptureIndex:
    """The shards of an index, in key order: one for each task that wrote it."""
    folder: str
    first_keys: list[str]
    last_keys: list[str]
    paths: list[str]
    directories: list[str]


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort the captures by key into compressed blocks with a sparse directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, root = open_folder(folder)
        lines = (row for batch in batches for row in batch.to_pylist())
        name, directory, file, last = f"{root}/index/{uuid.uuid4().hex}", [], None, ""
        while block := list(islice(lines, BLOCK_LINES)):
            if file is None:
                store.create_dir(f"{root}/index", recursive=True)
                file = store.open_output_stream(f"{name}.cdx.gz", compression=None)
            text = "".join(f"{r['key']} {r['offset']} {r['length']} {r['path']}\n" for r in block)
            member = gzip.compress(text.encode(), 6, mtime=0)
            directory.append((block[0]["key"], file.tell(), len(member)))
            file.write(member)
            last = block[-1]["key"]
        if file is not None:
            file.close()
            with store.open_output_stream(f"{name}.idx") as out:
                out.write("".join(f"{k} {at} {n}\n" for k, at, n in directory).encode())
            values = [[TaskContext.get().partitionId()], [directory[0][0]], [last], [f"{name}.cdx.gz"], [f"{name}.idx"]]
            columns = [pa.array(v, k) for v, k in zip(values, [pa.int32(), *[pa.string()] * 4], strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "first_key", "last_key", "path", "directory"])

    order = ["key", "path", "offset"]
    ordered = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    map_batches(ordered, write, SHARD).write.parquet(f"{folder}/shards")
    # One row for each task of the sort.
    rows = captures.sparkSession.read.parquet(f"{folder}/shards").orderBy("part").collect()
    return CaptureIndex(folder, *[[r[c] for r in rows] for c in ("first_key", "last_key", "path", "directory")])


def look_up(urls: DataFrame, index: CaptureIndex) -> DataFrame:
    """The captures of every distinct URL in ``urls`` (``url``), null included."""

    def shards_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key in sorted({url_key(u) for u in batch.column("url").to_pylist()}):
                # The captures of a frequent key may fill several shards.
                low, high = bisect_left(index.last_keys, key), bisect_right(index.first_keys, key)
                found += [(key, shard) for shard in range(low, high)]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.string()), pa.array([n for _, n in found], pa.int32())], ["key", "shard"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(index.folder)
        shard, blocks, starts, file, at, lines, keys = None, [], [], None, -1, [], []
        for batch in batches:
            found: list[tuple] = []
            for row in batch.to_pylist():
                key = row["key"]
                if row["shard"] != shard:
                    shard, at = row["shard"], -1
                    with store.open_input_stream(index.directories[shard]) as directory:
                        blocks = [x.rsplit(" ", 2) for x in directory.read().decode().splitlines()]
                    starts, file = [b[0] for b in blocks], store.open_input_file(index.paths[shard])
                block = max(0, bisect_left(starts, key) - 1)
                while block < len(blocks) and starts[block] <= key:
                    if block != at:
                        file.seek(int(blocks[block][1]))
                        text = gzip.decompress(file.read(int(blocks[block][2]))).decode()
                        at, lines = block, [x.split(" ", 3) for x in text.splitlines()]
                        keys = [x[0] for x in lines]
                    found += [(x[0], x[3], int(x[1]), int(x[2])) for x in lines[bisect_left(keys, key):bisect_right(keys, key)]]
                    block += 1
                    if len(found) >= 20_000:
                        yield captured(found)
                        found = []
            yield captured(found)

    wanted = map_batches(urls.select("url").distinct(), shards_of, "key string, shard int").distinct()
    return map_batches(wanted.repartitionByRange("shard", "key").sortWithinPartitions("shard", "key"), search, CAPTURE)


def captured(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays(columns, ["key", "path", "offset", "length"])


def read_records(captures: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The pages of ``captures``, by one range read each, in file order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        path, file = None, None
        for batch in batches:
            rows = batch.to_pylist()
            for start in range(0, len(rows), 500):
                pages = []
                for row in rows[start:start + 500]:
                    if row["path"] != path:
                        path, file = row["path"], store.open_input_file(row["path"])
                    file.seek(row["offset"])
                    page = parse(file.read(row["length"]))
                    pages.append(page if with_payload else (*page[:-1], None))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*pages, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PAGE.split(", ")])

    ordered = spread(captures, "path", "offset").sortWithinPartitions("path", "offset")
    return map_batches(ordered, read, PAGE)
