"""Jobs over half-hourly meter readings, and on unusual and coming days of a household."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens.operators import forecast
from meterlens.operators import readings as op
from meterlens.session import run_folder
from meterlens.sources.files import parquet_sink, read_table


def build_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics from half-hourly readings, saved as a table; faulty readings are saved beside it."""
    work = run_folder(spark, "daily-energy")
    readings = read_table(spark, folder, "half_hourly_readings")
    parquet_sink(readings.filter(op.faulty()), f"{work}/quarantine")
    parquet_sink(op.daily_statistics(op.sound_readings(readings)), f"{work}/daily_energy")
    return spark.read.parquet(f"{work}/daily_energy")


_SOUND_SQL = """SELECT DISTINCT lclid, reading_time, energy_kwh FROM half_hourly_readings
  WHERE lclid IS NOT NULL AND reading_time IS NOT NULL AND energy_kwh >= 0 AND isfinite(energy_kwh)"""

BUILD_DAILY_ENERGY_SQL = f"""
SELECT lclid, reading_time::DATE AS day, median(energy_kwh::DOUBLE)::FLOAT AS energy_median,
       avg(energy_kwh::DOUBLE)::FLOAT AS energy_mean, max(energy_kwh) AS energy_max, count(*)::INT AS energy_count,
       stddev_samp(energy_kwh::DOUBLE)::FLOAT AS energy_std, sum(energy_kwh::DOUBLE)::FLOAT AS energy_sum,
       min(energy_kwh) AS energy_min
FROM ({_SOUND_SQL}) GROUP BY ALL
"""


def fill_missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """A regular half-hourly series per meter, short gaps estimated, as billing and forecasts need it."""
    return op.fill_gaps(op.sound_readings(read_table(spark, folder, "half_hourly_readings")))


FILL_MISSING_READINGS_SQL = f"""
WITH slots AS (
  SELECT lclid, time_bucket(INTERVAL 30 MINUTE, reading_time) AS slot_start, sum(energy_kwh::DOUBLE) AS energy_kwh
  FROM ({_SOUND_SQL}) GROUP BY ALL),
gaps AS (
  SELECT *, lead(energy_kwh) OVER w AS next_energy, date_diff('minute', slot_start, lead(slot_start) OVER w) // 30 AS steps
  FROM slots WINDOW w AS (PARTITION BY lclid ORDER BY slot_start))
SELECT lclid, slot_start, energy_kwh, false AS estimated FROM gaps
UNION ALL
SELECT lclid, slot_start + i * INTERVAL 30 MINUTE, energy_kwh + (next_energy - energy_kwh) * i / steps, true
FROM gaps, range(1, 5) t(i) WHERE steps BETWEEN 2 AND 5 AND i < steps
"""


def tariff_load_shift(spark: SparkSession, folder: str) -> DataFrame:
    """When time-of-use and standard households use their energy, by half hour of the day."""
    return op.load_shift(op.sound_readings(read_table(spark, folder, "half_hourly_readings")),
                         read_table(spark, folder, "households"))


TARIFF_LOAD_SHIFT_SQL = f"""
WITH tariffs AS (SELECT DISTINCT lclid, stdortou FROM households WHERE stdortou IN ('Std', 'ToU')),
sums AS (
  SELECT strftime(time_bucket(INTERVAL 30 MINUTE, reading_time), '%H:%M') AS half_hour,
         sum(energy_kwh::DOUBLE) FILTER (stdortou = 'Std') AS std, sum(energy_kwh::DOUBLE) FILTER (stdortou = 'ToU') AS tou
  FROM ({_SOUND_SQL}) JOIN tariffs USING (lclid) GROUP BY 1),
shares AS (
  SELECT printf('%02d:%02d', i // 2, i % 2 * 30) AS half_hour,
         coalesce(std, 0) / nullif(sum(std) OVER (), 0) AS std_share, coalesce(tou, 0) / nullif(sum(tou) OVER (), 0) AS tou_share
  FROM range(48) t(i) LEFT JOIN sums ON sums.half_hour = printf('%02d:%02d', i // 2, i % 2 * 30))
SELECT *, tou_share - std_share AS shift FROM shares
"""


def unusual_meter_days(spark: SparkSession, folder: str) -> DataFrame:
    """Meter days far from the household's usual consumption: faults, leaks, empty homes."""
    return op.unusual_days(read_table(spark, folder, "daily_energy"))


UNUSUAL_METER_DAYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_energy WHERE lclid IS NOT NULL AND day IS NOT NULL AND isfinite(energy_mean)),
u AS (SELECT lclid, median(energy_mean::DOUBLE) AS usual FROM d GROUP BY lclid HAVING count(*) >= 30),
s AS (SELECT lclid, usual, median(abs(energy_mean::DOUBLE - usual)) AS spread FROM d JOIN u USING (lclid) GROUP BY ALL)
SELECT lclid, day, energy_mean, usual, spread FROM d JOIN s USING (lclid)
WHERE spread > 0 AND abs(energy_mean::DOUBLE - usual) > 6 * spread
"""


def forecast_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Each household's forecast for its last seven days; the errors of model and naive forecast are saved beside it."""
    work = run_folder(spark, "forecast")
    parquet_sink(forecast.forecast(read_table(spark, folder, "daily_energy")), f"{work}/forecasts")
    forecasts = spark.read.parquet(f"{work}/forecasts")
    parquet_sink(forecast.mean_absolute_errors(forecasts), f"{work}/errors")
    return forecasts
