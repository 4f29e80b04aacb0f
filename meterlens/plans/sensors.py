"""Jobs over the room-sensor log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens.operators import sensors as op
from meterlens.operators.tables import SENSOR_TIME_RENAME, rename_columns
from meterlens.schemas import ROOM_LABELS, ROOMS, SENSOR_VALUE_COLUMNS
from meterlens.sources.files import read_table
from meterlens.streaming.messages import key_by_sequence as keyed


def _sensors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_records")


def daily_avg_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Average temperature per calendar day for each room."""
    return op.daily_avg_temperature(_sensors(spark, folder))


DAILY_AVG_TEMPERATURE_SQL = (
    "SELECT CAST(timestamp AS DATE) AS day, "
    + ", ".join(f"avg(temperature_{r}) AS avg_temperature_{r}" for r in ROOMS)
    + " FROM sensor_records WHERE timestamp IS NOT NULL GROUP BY 1")


def worst_air_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The ten worst air readings over all rooms."""
    return op.worst_air_quality(_sensors(spark, folder), 10)


_AIR_READINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT timestamp AS record_datetime, '{ROOM_LABELS[r]}' AS location, air_{r} AS air_quality "
    "FROM sensor_records" for r in ROOMS)
WORST_AIR_QUALITY_SQL = (
    f"SELECT * FROM ({_AIR_READINGS_SQL}) WHERE air_quality IS NOT NULL AND record_datetime IS NOT NULL "
    "ORDER BY air_quality DESC, record_datetime, location LIMIT 10")


def stack_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """The humidity of each room as its own row."""
    return op.stack_rooms(_sensors(spark, folder), "humidity")


STACK_ROOMS_SQL = "\nUNION ALL\n".join(
    f"SELECT timestamp AS record_datetime, '{ROOM_LABELS[r]}' AS location, humidity_{r} AS value "
    "FROM sensor_records" for r in ROOMS)


def humidity_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor row with each room's humidity four rows earlier."""
    return op.humidity_lag(_sensors(spark, folder), 4)


_SERIES_ORDER = "ORDER BY timestamp NULLS FIRST, " + ", ".join(f"{c} NULLS FIRST" for c in SENSOR_VALUE_COLUMNS)
HUMIDITY_LAG_SQL = (
    "SELECT *, " + ", ".join(f"lag(humidity_{r}, 4) OVER ({_SERIES_ORDER}) AS prev_humidity_{r}" for r in ROOMS)
    + " FROM sensor_records WHERE timestamp IS NOT NULL")


def humidity_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Humidity readings that moved by more than ten points in four rows, largest first."""
    return op.humidity_changes(_sensors(spark, folder), 4, 10.0)


HUMIDITY_CHANGES_SQL = (
    f"WITH lagged AS ({HUMIDITY_LAG_SQL}),\nreadings AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT timestamp AS record_datetime, '{ROOM_LABELS[r]}' AS location, humidity_{r} AS current_humidity, "
        f"prev_humidity_{r} AS previous_humidity FROM lagged" for r in ROOMS)
    + ")\nSELECT *, abs(current_humidity - previous_humidity)::FLOAT AS humidity_change FROM readings "
      "WHERE current_humidity IS NOT NULL AND previous_humidity IS NOT NULL "
      "AND NOT isnan(current_humidity) AND NOT isnan(previous_humidity) "
      "AND abs(current_humidity - previous_humidity) > 10 "
      "ORDER BY humidity_change DESC, record_datetime, location")


def key_by_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor rows as messages keyed record_0, record_1, ... in time order."""
    return keyed(rename_columns(_sensors(spark, folder), SENSOR_TIME_RENAME))


def sensor_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of missing 15-minute ticks in the sensor log."""
    return op.tick_gaps(_sensors(spark, folder), 15)


SENSOR_GAP_REPORT_SQL = """
WITH t AS (SELECT DISTINCT timestamp AS t FROM sensor_records WHERE timestamp IS NOT NULL),
n AS (SELECT t, lead(t) OVER (ORDER BY t) AS next_t FROM t)
SELECT t AS gap_start, next_t AS gap_end,
       (ceil(epoch(next_t - t) / 900.0) - 1)::BIGINT AS missing_ticks
FROM n WHERE epoch(next_t - t) > 900
"""
