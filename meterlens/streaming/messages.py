"""Turning table rows into (key, value) topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.text import rows_to_json
from meterlens.operators.sequence import ordered_index
from meterlens.schemas import SENSOR_VALUE_COLUMNS


def key_by_column(df: DataFrame, col: str = "product_id") -> DataFrame:
    """One message per row keyed by ``col`` as text ('' when NULL or absent);
    the value is the row as a JSON object. Repeated rows and keys are kept."""
    key = F.coalesce(F.col(col).cast("string"), F.lit("")) if col in df.columns else F.lit("")
    return df.select(key.alias("key"), rows_to_json(df).alias("value"))


def sensor_messages(sensors: DataFrame, time_col: str = "record_datetime") -> DataFrame:
    """Sensor rows as JSON-ready columns: the time as 'yyyy-MM-dd HH:mm:ss' text."""
    return sensors.select(F.date_format(time_col, "yyyy-MM-dd HH:mm:ss").alias("record_datetime"),
                          *SENSOR_VALUE_COLUMNS)


def key_by_sequence(sensors: DataFrame, time_col: str = "record_datetime", prefix: str = "record_",
                    num_partitions: int | None = None) -> DataFrame:
    """Messages keyed ``record_0``, ``record_1``, ... in time order, with no gaps.

    The order is time (NULLs last), then the measures (NULLs first).  The
    numbering comes from a range-partitioned index, so no single task sees
    the whole log.
    """
    order = [F.col(time_col).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in SENSOR_VALUE_COLUMNS]
    indexed = ordered_index(sensors, order, "_seq", num_partitions)
    numbered = indexed.select("_seq", F.date_format(time_col, "yyyy-MM-dd HH:mm:ss").alias("record_datetime"),
                              *SENSOR_VALUE_COLUMNS)
    return numbered.select(F.concat(F.lit(prefix), F.col("_seq").cast("string")).alias("key"),
                           rows_to_json(numbered, ["record_datetime"] + SENSOR_VALUE_COLUMNS).alias("value"))
