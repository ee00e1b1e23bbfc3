"""Keyed tables that loads change in place, a few partitions at a time.

A row's partition follows from its key, so a load knows which partitions hold the keys
of its batch. It reads those, merges the batch into them and replaces them (dynamic
partition overwrite). All others keep their files, so the cost of a load depends on its
batch and not on the size of the table or the number of earlier loads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import row_digest
from storeledger.sources.tables import path_exists

PAGE_ORDER = "struct<fetched_at:timestamp_ntz,file_name:string,record_pos:int>"


def number_block(key: str, digits: int = 4) -> Column:
    """The partition of numbered keys (``HD0000012345_001``): the key without its last
    ``digits`` digits. Numbers are given out one after another, so a batch of new keys
    touches few partitions. Keys of another form are dealt out by hash."""
    block = F.regexp_extract(key, rf"^([A-Za-z]+\d*)\d{{{digits}}}(_\d+)?$", 1)
    return F.when(block != "", block).otherwise(F.concat(F.lit("other-"), F.pmod(F.xxhash64(key), F.lit(16))))


class TargetTable:
    """The table at ``path``, with one row per ``key`` for all keys that loads brought.

    Until the first load it is the table ``stored``. ``part`` gives a row's partition
    by its key, and ``order_type`` is the type of ``_seq``, which orders the versions of
    a key. Several loads may share a table, one after another.
    """

    def __init__(self, stored: DataFrame, path: str, key: list[str], part: Column, order_type: str = PAGE_ORDER):
        self.stored, self.path, self.key, self.part = stored, path, key, part
        self.first = stored.withColumns({"_seq": F.lit(None).cast(order_type), "_load": F.lit(None).cast("string"), "_part": part})

    def exists(self) -> bool:
        return path_exists(self.stored.sparkSession, f"{self.path}/_SUCCESS")

    def rows(self) -> DataFrame:
        """The rows with the columns that loads keep for themselves."""
        if not self.exists():
            return self.first
        return self.stored.sparkSession.read.schema(self.first.schema).parquet(self.path)

    def current(self) -> DataFrame:
        """The table as it is now."""
        return self.rows().select(*self.stored.columns)

    def holds(self, batch: DataFrame) -> Column:
        """Whether a row lies in a partition that holds keys of ``batch``."""
        # At most one row for each partition.
        parts = [r["part"] for r in batch.select(self.part.alias("part")).distinct().collect()]
        return F.coalesce(F.col("_part").isin(parts), F.lit(False))

    def near(self, batch: DataFrame) -> DataFrame:
        """The rows of the partitions that hold keys of ``batch``, so all rows with these keys."""
        return self.rows().where(self.holds(batch)).select(*self.stored.columns)

    def rewrite(self, batch: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace the partitions that hold keys of ``batch`` by ``change`` of their rows.
        Returns the new rows of these partitions. The first load writes the whole table,
        and returns it; rows of other partitions are copied as they are."""
        rows, touched, mode = self.rows(), self.holds(batch), "dynamic"
        changed = change(rows.where(touched)).withColumn("_part", self.part).select(*self.first.columns)
        # A first load that failed leaves no mark of success, and starts anew.
        if not self.exists():
            changed, touched, mode = changed.unionByName(rows.where(~touched)), F.lit(True), "static"
        # Old files go once all new ones are written.
        (changed.hint("rebalance", F.col("_part")).write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy("_part").parquet(self.path))
        return self.rows().where(touched)

    def merge(self, rows: DataFrame, load: str, load_time: dt.datetime, restamp: bool = False) -> int:
        """Store the last version of each key of ``rows`` (key, values, ``_seq``) where it
        is newer than the known one, so late and repeated batches change nothing.

        ``load`` names this load. Returns how many keys are new or have other values.
        ``ingested_at`` is the load time of a new key; with ``restamp``, that of every
        stored version. Keys that are not in ``rows`` stay as they are.
        """
        types = {f.name: f.dataType for f in self.stored.schema}
        values = [c for c in types if c not in (*self.key, "_row_hash", "ingested_at")]
        new = rows.select(*[F.col(c).cast(types[c]).alias(c) for c in (*self.key, *values)], F.col("_seq").cast(self.first.schema["_seq"].dataType))
        new = new.groupBy(*self.key).agg(F.max_by(F.struct(*values, "_seq"), "_seq").alias("_new")).select(*self.key, "_new.*").persist()

        def merged(known: DataFrame) -> DataFrame:
            keys, rest = new.select(*self.key), [c for c in known.columns if c not in self.key]
            old = known.join(keys, self.key, "left_semi").groupBy(*self.key).agg(F.min(F.struct(*rest)).alias("_old"))
            joined, old = new.join(old, self.key, "left"), F.col("_old")
            changed = reduce(lambda a, c: a | ~F.col(c).eqNullSafe(old[c]), values, old.isNull())
            extra = {"_load": F.when(changed, F.lit(load)).otherwise(old["_load"]), "_part": self.part}
            if "_row_hash" in types:
                extra["_row_hash"] = F.when(changed, row_digest(joined, [*self.key, *values])).otherwise(old["_row_hash"])
            if "ingested_at" in types:
                now = F.lit(load_time).cast("timestamp_ntz")
                extra["ingested_at"] = now if restamp else F.when(old.isNull(), now).otherwise(old["ingested_at"])
            newer = old["_seq"].isNull() | (F.col("_seq") > old["_seq"])
            latest = joined.withColumns(extra).select(*self.key, F.when(newer, F.struct(*rest)).otherwise(old).alias("_row"))
            return known.join(keys, self.key, "left_anti").unionByName(latest.select(*self.key, "_row.*"))

        try:
            return self.rewrite(new, merged).where(F.col("_load") == load).count()
        finally:
            new.unpersist()
