"""Whole-table reshaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by ``{old: new}``; names not present are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


# The sensor log's time column under the name its messages and tables use.
SENSOR_TIME_RENAME = {"timestamp": "record_datetime"}


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together in as many parts as the session has shuffle partitions.

    For steps that hold most rows of their part in memory, such as removing
    repeats that are rare: on input files they would hold a whole split, and
    after other exchanges whatever adaptive execution has merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
