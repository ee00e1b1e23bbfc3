"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from storeledger.session import ship_package

#: Most bytes of text that a task holds as Python objects at a time.
SLICE_BYTES = 8 << 20


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for functions that use this package on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes of ``column`` or a
    single row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        step = max(1, int(batch.num_rows * size / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal small rows that stand for much work over all partitions of a shuffle, in the
    order of ``columns``. Without a number, Spark would merge them into one task."""
    return df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
