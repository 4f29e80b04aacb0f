"""File scans and sinks: Parquet tables, typed and inferred CSV, Parquet output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown: each job names only the
    columns it needs and the scan reads only those.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType,
                   header: bool = False, options: dict[str, str] | None = None) -> DataFrame:
    """Read comma-separated text by position into a fixed, nullable schema.

    No inference pass: the schema is applied as the file is split and read in
    parallel. Empty fields are NULL.
    """
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("mode", "PERMISSIVE")
            .option("enforceSchema", "true")
            .option("escape", '"')
            .options(**(options or {}))
            .csv(path))


def csv_scan_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV with a header, quoted fields and doubled quotes, inferring types.

    ``multiline`` lets quoted fields hold newlines; it stops Spark from
    splitting a file, so use it only for files that need it.
    """
    return (spark.read
            .option("header", "true")
            .option("inferSchema", "true")
            .option("escape", '"')
            .option("multiLine", str(multiline).lower())
            .csv(path))


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "error",
              options: dict[str, str] | None = None) -> None:
    """Write comma-separated text; NULL as an empty field, with optional header."""
    (df.write.mode(mode)
     .options(**(options or {}))
     .option("header", str(header).lower())
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def parquet_sink(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 replace_partitions: bool = False) -> None:
    """Save as Snappy Parquet, optionally partitioned.

    By default the path must not exist yet, so nothing already there is
    touched.  With ``partition_by`` and ``replace_partitions=True``, a rerun
    replaces exactly the partition folders present in ``df`` (dynamic
    partition overwrite) and leaves every other partition as it was, so a
    rerun for one month does not disturb the rest.  Rows are first gathered by
    partition, so the number of files follows the size of each one.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.option("compression", "snappy")
    if replace_partitions:
        if not partition_by:
            raise ValueError("replace_partitions needs partition columns")
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
