"""Stored tables: one Parquet dataset per table under a tables folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "order_lines", "product_catalog", "stock_snapshots", "invoice_pages", "preorder_pages",
    "product_pages", "customer_pages", "sheet_rows", "forecast_runs", "forecast_results", "sync_log",
    "workbook_files",
]


@dataclass(frozen=True)
class TableSet:
    """A tables folder in which some tables are read from other locations.

    A rebuild after a load points the loaded table at its new output and reads
    every other table where it is, so nothing unchanged is copied.
    """
    base: str
    replaced: tuple[tuple[str, str], ...] = ()

    def path(self, name: str) -> str:
        for table, location in self.replaced:
            if table == name:
                return location
        return table_path(self.base, name)


def table_path(tables_dir: str | TableSet, name: str) -> str:
    if isinstance(tables_dir, TableSet):
        return tables_dir.path(name)
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str | TableSet, name: str) -> DataFrame:
    """Scan a stored table; filters and projections push into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can reach."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table in full (a model rebuild)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
