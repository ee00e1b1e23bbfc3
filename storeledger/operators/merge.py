"""Change-aware merges of a batch into a keyed table (insert new keys,
update changed ones, keep the rest, never delete).

The target is never shuffled whole against a full outer join: existing rows
take a left join with the per-key batch summary (which Spark broadcasts when
its measured size allows), and new keys come from an anti join against the
target's key column only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import row_digest
from storeledger.session import cut_lineage
from storeledger.sources.target_table import TargetTable


def _load_time(load_time: dt.datetime | None) -> Column:
    return F.lit(load_time).cast("timestamp_ntz") if load_time else F.localtimestamp()


def _supplied(col: str, supplied: str | None) -> Column:
    return F.lit(True) if supplied is None else F.array_contains(F.col(supplied), col)


def batch_by_key(batch: DataFrame, key: list[str], columns: list[str], seq: str,
                 supplied: str | None = None) -> DataFrame:
    """Per key, the value each column has after applying the batch's rows in
    ``seq`` order: the last supplied value, and whether any row supplied it.
    Rows without a column (``supplied`` lists what a row carries) leave it as is."""
    aggs = []
    for c in columns:
        order = F.when(_supplied(c, supplied), F.col(seq))
        aggs.append(F.max_by(F.col(c), order).alias(f"_b_{c}"))
        aggs.append(F.max(_supplied(c, supplied)).alias(f"_s_{c}"))
    return batch.groupBy(*key).agg(*aggs)


def upsert(target: DataFrame, batch: DataFrame, key: list[str], columns: list[str], seq: str,
           supplied: str | None = None, load_time: dt.datetime | None = None,
           hash_col: str | None = "_row_hash", time_col: str | None = "ingested_at",
           keep: Sequence[str] = ()) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``key``.

    ``columns`` are the business columns (key excluded). Updated rows take the
    batch's last supplied values and a new digest; unchanged rows are kept as
    they were; new keys are inserted with NULL for columns never supplied and
    ``time_col`` set to the load time. Columns in ``keep`` stay as they are, and are
    NULL in new rows. An empty batch returns the target.
    """
    per_key = batch_by_key(batch, key, columns, seq, supplied)
    joined = target.join(per_key, key, "left")
    matched = F.col(f"_s_{columns[0]}").isNotNull()
    merged_cols = {c: F.when(F.coalesce(F.col(f"_s_{c}"), F.lit(False)), F.col(f"_b_{c}")).otherwise(F.col(c)) for c in columns}
    changed = F.lit(False)
    for c in columns:
        changed = changed | ~merged_cols[c].eqNullSafe(F.col(c))
    existing = joined.select(
        *[F.col(k) for k in key],
        *[merged_cols[c].alias(c) for c in columns],
        (matched & changed).alias("_changed"),
        *([F.col(hash_col)] if hash_col else []),
        *([F.col(time_col)] if time_col else []),
        *keep,
    )
    if hash_col:
        existing = existing.withColumn(
            hash_col, F.when(F.col("_changed"), row_digest(existing, list(key) + columns)).otherwise(F.col(hash_col))
        )
    existing = existing.drop("_changed")
    new_rows = per_key.join(target.select(*key), key, "left_anti").select(
        *[F.col(k) for k in key], *[F.col(f"_b_{c}").alias(c) for c in columns]
    )
    if hash_col:
        new_rows = new_rows.withColumn(hash_col, row_digest(new_rows, list(key) + columns))
    if time_col:
        new_rows = new_rows.withColumn(time_col, _load_time(load_time))
    return existing.unionByName(new_rows, allowMissingColumns=True)


def previous_rows(batch: DataFrame, key: list[str], columns: list[str], seq: str,
                  keep: list[str], partitions: int | None = None) -> DataFrame:
    """Each row's ``keep`` columns, whether its key has an earlier row by ``seq``
    (``_has_prev``), and that row's ``columns`` (``_p_...``). A key with very many rows
    is spread over several tasks."""
    n_parts = partitions or max(int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = cut_lineage(
        batch.select(*keep).repartitionByRange(n_parts, *[F.col(k) for k in key], F.col(seq))
        .withColumn("_pid", F.spark_partition_id())
    )
    w = Window.partitionBy("_pid", *key).orderBy(F.col(seq))
    local = ranged.select(
        *keep, "_pid", F.lag(F.lit(1)).over(w).isNotNull().alias("_local_prev"),
        *[F.lag(F.col(c)).over(w).alias(f"_l_{c}") for c in columns],
    )
    summary = ranged.groupBy("_pid", *key).agg(F.max_by(F.struct(*columns), F.col(seq)).alias("_last"))
    carry = summary.select(
        F.col("_pid").alias("_c_pid"), *[F.col(k).alias(f"_c_{k}") for k in key],
        F.lag("_last").over(Window.partitionBy(*key).orderBy("_pid")).alias("_carry"),
    )
    on = F.col("_pid") == F.col("_c_pid")
    for k in key:
        on = on & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    return local.join(carry, on, "left").select(
        *keep, (F.col("_local_prev") | F.col("_carry").isNotNull()).alias("_has_prev"),
        *[F.when(F.col("_local_prev"), F.col(f"_l_{c}")).otherwise(F.col("_carry").getField(c)).alias(f"_p_{c}")
          for c in columns],
    )


def upsert_outcomes(target: DataFrame, batch: DataFrame, key: list[str], columns: list[str], seq: str,
                    supplied: str | None = None, partitions: int | None = None) -> DataFrame:
    """Classify every batch row as inserted, updated or skipped.

    A row is compared, on the columns it supplies, with the previous row of
    its key in the batch, else with the target row; with neither it is an
    insert.

    One key may fill much of a batch, so the batch is range-partitioned on
    (key, seq) and materialised: a hot key spans several partitions, the
    previous row is taken inside (partition, key) groups, and the first row of
    a group takes the last row of its key in an earlier partition from a
    per-(partition, key) summary.
    """
    keep = [*key, seq, *columns, *([supplied] if supplied else [])]
    tagged = previous_rows(batch, key, columns, seq, keep, partitions)
    tgt = target.select(*key, *[F.col(c).alias(f"_t_{c}") for c in columns], F.lit(True).alias("_in_target"))
    joined = tagged.join(tgt, key, "left")
    differs = F.lit(False)
    for c in columns:
        base = F.when(F.col("_has_prev"), F.col(f"_p_{c}")).otherwise(F.col(f"_t_{c}"))
        differs = differs | (_supplied(c, supplied) & ~F.col(c).eqNullSafe(base))
    outcome = (
        F.when(~F.col("_has_prev") & F.col("_in_target").isNull(), F.lit("inserted"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("skipped"))
    )
    return joined.select(*key, seq, outcome.alias("outcome"))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.agg(
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "updated").alias("updated"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
    )


def upsert_forecast(target: DataFrame, batch: DataFrame,
                    key=("run_id", "product_code", "ds"),
                    update=("yhat", "yhat_lower", "yhat_upper", "actual_qty")) -> DataFrame:
    """Merge forecast rows on (run, product, day): existing keys take the
    batch's forecasts and actuals but keep their actual-day flag, model type
    and creation time; new keys are inserted as given."""
    key = list(key)
    latest = batch.dropDuplicates(key)
    b = latest.select(*key, *[F.col(c).alias(f"_b_{c}") for c in update], F.lit(True).alias("_hit"))
    joined = target.join(b, key, "left")
    existing = joined.select(
        *[F.when(F.col("_hit"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) if c in update else F.col(c)
          for c in target.columns]
    )
    new_rows = latest.join(target.select(*key), key, "left_anti").select(*[c for c in target.columns if c in latest.columns])
    return existing.unionByName(new_rows, allowMissingColumns=True)


def forecast_table(results: DataFrame, path: str) -> TargetTable:
    """Stored forecasts at ``path``, by run; ``results`` until the first write."""
    return TargetTable(results, path, ["run_id", "product_code", "ds"], F.col("run_id"))


def store_forecast(table: TargetTable, batch: DataFrame) -> None:
    """Merge forecast rows into the stored ones; only the runs of ``batch`` are written."""
    table.rewrite(batch, lambda stored: upsert_forecast(stored, batch))
