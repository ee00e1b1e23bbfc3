"""Centroid clustering of vectors over a vector approximation file (VA-file).

Each component is stored as the number of a cell, a few bits wide. A block of
vectors has its own cells. Tables give the middle and half the width of each cell,
and from them follows an interval for the distance to every centroid. Where the
intervals of the nearest centroids don't overlap, the cells alone decide. Full
vectors lie in a file of their own, and only the undecided ones are fetched from it,
and those that change their cluster, whose values move from one sum to another.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.batches import map_batches
from storeledger.llm.token_records import open_folder
from storeledger.session import new_work_dir

BLOCKS = "path string, first long, n int, edges binary, cells binary, cluster binary, moved array<long>"
NAMES = [c.split()[0] for c in BLOCKS.split(", ")]
#: Vectors with components of this size or more are left out, so that distances fit into 64 bits.
TOO_LARGE = 1 << 27
#: Vectors in a block, and unwanted ones that are read between two wanted ones to save a request.
BLOCK, GAP = 4096, 64


@dataclass(frozen=True)
class Clustering:
    """``scale`` turns components into integers; cells are ``bits`` wide."""
    clusters: int = 40
    rounds: int = 5
    dimensions: int = 64
    scale: int = 256
    bits: int = 6
    seed: int = 2

    @property
    def record(self) -> np.dtype:
        """A vector in the file of full vectors."""
        return np.dtype([("known", "?"), ("vec_id", "<i8"), ("values", "<i4", (self.dimensions,))])


def whole_vectors(vectors: DataFrame, rule: Clustering) -> DataFrame:
    """``vec_id`` and integer ``values`` of the vectors that are complete and finite."""
    wide = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"))
    usable = (F.size("x") == rule.dimensions) & F.forall("x", lambda x: F.abs(x) < TOO_LARGE / rule.scale)
    return wide.where(usable).select("vec_id", F.transform("x", lambda x: F.floor(F.lit(float(rule.scale)) * x).cast("int")).alias("values"))


def approximate(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell edges of each dimension and the cell of each component. Cell ``j``
    holds the values from edge ``j`` up to, but not including, edge ``j + 1``."""
    edges = np.quantile(values, np.linspace(0, 1, (1 << bits) + 1), axis=0, method="lower").astype(np.int32)
    edges[-1] += 1
    cells = [np.searchsorted(edges[:-1, d], values[:, d], side="right") - 1 for d in range(values.shape[1])]
    return edges, np.stack(cells, axis=1).astype(np.uint8)


def candidates(edges: np.ndarray, cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids (columns) may be the nearest to each vector (row)."""
    # Distances to all centroids are compared, so the part they share is left out: |c|^2 - 2xc remains.
    origin = np.floor(centroids.mean(axis=0))
    c = centroids - origin
    low, high = edges[:-1] - origin, edges[1:] - 1 - origin
    middle, half = np.take_along_axis((low + high) / 2, cells, 0), np.take_along_axis((high - low) / 2, cells, 0)
    norm = (c * c).sum(axis=1)
    distance = norm - 2 * middle @ c.T
    # The small extra width covers the rounding of large sums.
    reach = 2 * (half + 1e-12 * np.abs(middle)) @ np.abs(c).T + 1e-12 * norm
    return distance - reach <= (distance + reach).min(axis=1, keepdims=True)


def fetch(file: pa.NativeFile, first: int, rows: np.ndarray, record: np.dtype) -> np.ndarray:
    """The wanted rows (ascending) of a block, in as few reads as is sensible."""
    found = [np.zeros(0, record)]
    for run in np.split(rows, np.flatnonzero(np.diff(rows) > GAP) + 1):
        if len(run):
            file.seek((first + int(run[0])) * record.itemsize)
            data = np.frombuffer(file.read(int(run[-1] - run[0] + 1) * record.itemsize), record)
            found.append(data[run - run[0]])
    return np.concatenate(found)


def nearest(values: np.ndarray, choice: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of each row's possible centroids, and the squared distance."""
    best, least = np.zeros(len(values), np.int32), np.full(len(values), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        some = np.flatnonzero(choice[:, k])
        distance = ((values[some].astype(np.int64) - centroid) ** 2).sum(axis=1)
        closer = distance < least[some]
        best[some[closer]], least[some[closer]] = k, distance[closer]
    return best, least


def write_vectors(vectors: DataFrame, folder: str, rule: Clustering) -> DataFrame:
    """Write the full vectors and return their blocks of cells, in no cluster yet.
    Only blocks of tasks that Spark commits are listed, whatever else they left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        path, file, first = f"{root}/vectors/{uuid.uuid4().hex}", None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                if file is None:
                    store.create_dir(f"{root}/vectors", recursive=True)
                    file = store.open_output_stream(path)
                data = np.zeros(part.num_rows, rule.record)
                data["known"], data["vec_id"] = part.column("vec_id").is_valid(), part.column("vec_id").fill_null(0)
                data["values"] = part.column("values").flatten().to_numpy().reshape(-1, rule.dimensions)
                file.write(data.tobytes())
                edges, cells = approximate(data["values"], rule.bits)
                none = np.full(len(data), -1, np.int32)
                row = [path, first, len(data), edges.tobytes(), cells.tobytes(), none.tobytes(), None]
                yield pa.RecordBatch.from_pylist([dict(zip(NAMES, row, strict=True))], BLOCK_TYPES)
                first += len(data)
        if file is not None:
            file.close()

    map_batches(vectors, run, BLOCKS).write.parquet(f"{folder}/blocks-0")
    return vectors.sparkSession.read.parquet(f"{folder}/blocks-0")


BLOCK_TYPES = pa.schema([
    ("path", pa.string()), ("first", pa.int64()), ("n", pa.int32()), ("edges", pa.binary()), ("cells", pa.binary()),
    ("cluster", pa.binary()), ("moved", pa.list_(pa.int64())),
])


def assign(blocks: DataFrame, folder: str, centroids: np.ndarray, rule: Clustering) -> DataFrame:
    """``blocks`` with the nearest cluster of each vector, and one row for each task
    with what moved: by cluster, the change of each component's sum and of the count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, _), moved = open_folder(folder), np.zeros((len(centroids), rule.dimensions + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                edges = np.frombuffer(row["edges"], np.int32).reshape(-1, rule.dimensions)
                choice = candidates(edges, np.frombuffer(row["cells"], np.uint8).reshape(-1, rule.dimensions), centroids)
                old, new = np.frombuffer(row["cluster"], np.int32), choice.argmax(axis=1).astype(np.int32)
                wanted = np.flatnonzero((choice.sum(axis=1) > 1) | (new != old))
                with store.open_input_file(row["path"]) as file:
                    values = fetch(file, row["first"], wanted, rule.record)["values"].astype(np.int64)
                new[wanted], _ = nearest(values, choice[wanted], centroids)
                counted = np.column_stack([values, np.ones(len(values), np.int64)])
                changed = new[wanted] != old[wanted]
                np.add.at(moved, new[wanted][changed], counted[changed])
                changed &= old[wanted] >= 0
                np.subtract.at(moved, old[wanted][changed], counted[changed])
                yield pa.RecordBatch.from_pylist([row | {"cluster": new.tobytes()}], BLOCK_TYPES)
        yield pa.RecordBatch.from_pylist([dict.fromkeys(NAMES) | {"moved": moved.ravel().tolist()}], BLOCK_TYPES)

    return map_batches(blocks, run, BLOCKS)


def distances(blocks: DataFrame, folder: str, centroids: np.ndarray, rule: Clustering) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` of every vector. Each full vector is
    read for its exact distance, but is compared only with its candidates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                edges = np.frombuffer(row["edges"], np.int32).reshape(-1, rule.dimensions)
                choice = candidates(edges, np.frombuffer(row["cells"], np.uint8).reshape(-1, rule.dimensions), centroids)
                with store.open_input_file(row["path"]) as file:
                    data = fetch(file, row["first"], np.arange(row["n"]), rule.record)
                columns = [pa.array(data["vec_id"], mask=~data["known"]), *map(pa.array, nearest(data["values"], choice, centroids))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return map_batches(blocks, run, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, rule: Clustering = Clustering()) -> DataFrame:
    """Cluster the rows of ``vectors`` (``vec_id``, ``embedding``) around centroids.

    Components are scaled and rounded down to integers. The first centroids are the
    vectors whose ids have the smallest SHA-256 (with the seed). In each round every
    vector goes to its nearest centroid, ties to the smaller number, and every
    centroid with vectors becomes their mean, rounded down. Returns ``vec_id``,
    ``cluster``, the squared ``distance``, its sum over the cluster
    (``cluster_inertia``) and over all vectors (``inertia``), and ``centroid_sha256``.

    Left out are vectors that are null, have another number of components, or hold
    one that is null, not finite or over 2**27 after scaling. Null ids count as empty
    and repeated ids as rows of their own. With fewer vectors than clusters, there
    are as many clusters as vectors. Other columns are not read.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vector-clusters")
    whole = whole_vectors(vectors, rule)
    draw = F.sha2(F.concat(F.lit(f"{rule.seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(draw, "values").limit(rule.clusters).select("values").collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["values"] for r in first], np.int64)
    blocks = write_vectors(whole, folder, rule)
    sums = np.zeros((len(centroids), rule.dimensions + 1), np.int64)
    for number in range(1, rule.rounds + 1):
        assign(blocks.where("path is not null"), folder, centroids, rule).write.parquet(f"{folder}/blocks-{number}")
        blocks = spark.read.parquet(f"{folder}/blocks-{number}")
        moved = blocks.where("moved is not null").select(F.posexplode("moved").alias("place", "n"))
        # One row for each component of each centroid.
        for row in moved.groupBy("place").agg(F.sum("n").alias("n")).collect():
            sums.flat[row["place"]] += row["n"]
        used = sums[:, -1] > 0
        centroids[used] = sums[used, :-1] // sums[used, -1:]
    distances(blocks.where("path is not null"), folder, centroids, rule).write.parquet(f"{folder}/distances")
    found = spark.read.parquet(f"{folder}/distances")
    inertia = {r["cluster"]: r["n"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = [(k, n, sum(inertia.values()), digests[k]) for k, n in inertia.items()]
    clusters = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster.
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
