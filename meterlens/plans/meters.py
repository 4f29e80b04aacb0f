"""Jobs over daily smart-meter readings and household attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens.functions.calendar import with_day_type
from meterlens.operators import meters as op
from meterlens.sources.files import read_table

DAILY_COLUMNS = ["lclid", "day", "energy_median", "energy_mean", "energy_max", "energy_count",
                 "energy_std", "energy_sum", "energy_min"]


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_energy")


def _households(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "households")


def tariff_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per tariff, the mean of each of the seven daily statistics."""
    return op.tariff_comparison(_daily(spark, folder), _households(spark, folder))


TARIFF_COMPARISON_SQL = """
SELECT h.stdortou,
       avg(d.energy_count) AS avg_count, avg(d.energy_sum) AS avg_sum,
       avg(d.energy_mean) AS avg_mean, avg(d.energy_median) AS avg_median,
       avg(d.energy_std) AS avg_std, avg(d.energy_max) AS avg_max, avg(d.energy_min) AS avg_min
FROM daily_energy d JOIN households h ON d.lclid = h.lclid
GROUP BY h.stdortou
"""


def avg_consumption_by_tariff(spark: SparkSession, folder: str) -> DataFrame:
    """Mean half-hourly consumption per tariff over joined meter days."""
    return op.avg_by_tariff(_daily(spark, folder), _households(spark, folder))


AVG_CONSUMPTION_BY_TARIFF_SQL = """
SELECT h.stdortou, avg(d.energy_mean) AS avg_consumption
FROM daily_energy d JOIN households h ON d.lclid = h.lclid
GROUP BY h.stdortou
"""


def avg_consumption_by_acorn(spark: SparkSession, folder: str) -> DataFrame:
    """Mean half-hourly consumption per ACORN class over joined meter days."""
    return op.avg_by_acorn(_daily(spark, folder), _households(spark, folder))


AVG_CONSUMPTION_BY_ACORN_SQL = """
SELECT h.acorn, avg(d.energy_mean) AS avg_consumption
FROM daily_energy d JOIN households h ON d.lclid = h.lclid
GROUP BY h.acorn
"""


def median_energy_by_tariff(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median daily energy per tariff, with the exact number of days."""
    return op.median_energy_by_tariff(_daily(spark, folder), _households(spark, folder))


def households_per_acorn(spark: SparkSession, folder: str) -> DataFrame:
    """Household rows per ACORN class."""
    return op.households_per_acorn(_households(spark, folder))


HOUSEHOLDS_PER_ACORN_SQL = """
SELECT acorn, count(*) AS num_houses FROM households GROUP BY acorn
"""


def total_energy_per_household(spark: SparkSession, folder: str) -> DataFrame:
    """Total daily energy per household."""
    return op.total_energy_per_household(_daily(spark, folder))


TOTAL_ENERGY_PER_HOUSEHOLD_SQL = """
SELECT lclid, sum(energy_sum::DOUBLE) AS total_energy_consumption
FROM daily_energy WHERE lclid IS NOT NULL GROUP BY lclid
"""


def first_last_households(spark: SparkSession, folder: str) -> DataFrame:
    """The first and last five households by id with their total energy."""
    return op.first_last_households(_daily(spark, folder))


FIRST_LAST_HOUSEHOLDS_SQL = """
WITH t AS (
  SELECT lclid, sum(energy_sum::DOUBLE) AS total_energy_consumption
  FROM daily_energy WHERE lclid IS NOT NULL GROUP BY lclid)
SELECT * FROM (SELECT 'first' AS position, lclid, total_energy_consumption FROM t ORDER BY lclid LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'last' AS position, lclid, total_energy_consumption FROM t ORDER BY lclid DESC LIMIT 5)
"""


def peak_households(spark: SparkSession, folder: str) -> DataFrame:
    """Households whose largest half-hourly maximum is above 5 kWh."""
    return op.peak_households(_daily(spark, folder), 5.0)


PEAK_HOUSEHOLDS_SQL = """
SELECT lclid, max(energy_max) AS max_consumption
FROM daily_energy WHERE lclid IS NOT NULL GROUP BY lclid HAVING max(energy_max) > 5
"""


def top_households_by_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten households with the most half-hour readings."""
    return op.top_households_by_readings(_daily(spark, folder), 10)


TOP_HOUSEHOLDS_BY_READINGS_SQL = """
SELECT lclid, sum(energy_count)::BIGINT AS num_records
FROM daily_energy WHERE lclid IS NOT NULL GROUP BY lclid
ORDER BY num_records DESC NULLS LAST, lclid LIMIT 10
"""


def weekday_vs_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily energy on weekdays against weekends."""
    return op.weekday_vs_weekend(_daily(spark, folder))


WEEKDAY_VS_WEEKEND_SQL = """
SELECT CASE WHEN dayofweek(day) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       avg(energy_sum) AS avg_energy_consumption
FROM daily_energy GROUP BY 1
"""


def day_type_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily row with its weekday or weekend label."""
    return with_day_type(_daily(spark, folder))


DAY_TYPE_LABELS_SQL = """
SELECT *, CASE WHEN dayofweek(day) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type
FROM daily_energy
"""


def neighbour_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter day with the energy of the household's previous and next row."""
    return op.neighbour_days(_daily(spark, folder))


_NEIGHBOUR_WINDOW = ("PARTITION BY lclid ORDER BY day NULLS FIRST, energy_sum NULLS FIRST, "
                     "energy_mean NULLS FIRST, energy_median NULLS FIRST, energy_max NULLS FIRST, "
                     "energy_min NULLS FIRST, energy_std NULLS FIRST, energy_count NULLS FIRST")

NEIGHBOUR_DAYS_SQL = f"""
SELECT lclid, day, energy_sum,
       lag(energy_sum) OVER ({_NEIGHBOUR_WINDOW}) AS prev_day,
       lead(energy_sum) OVER ({_NEIGHBOUR_WINDOW}) AS next_day
FROM daily_energy WHERE lclid IS NOT NULL
"""


def low_consumption_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per household, rows where the day and both neighbouring rows were below 0.1 kWh."""
    return op.low_consumption_days(_daily(spark, folder), 0.1)


LOW_CONSUMPTION_DAYS_SQL = f"""
WITH n AS ({NEIGHBOUR_DAYS_SQL})
SELECT lclid, count(*) AS consecutive_days_with_low_consumption
FROM n WHERE energy_sum < 0.1 AND prev_day < 0.1 AND next_day < 0.1
GROUP BY lclid
"""


def low_consumption_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of four or more consecutive days below 0.1 kWh per household."""
    return op.low_consumption_streaks(_daily(spark, folder), 0.1, 4)


LOW_CONSUMPTION_STREAKS_SQL = """
WITH low AS (
  SELECT lclid, day FROM daily_energy
  WHERE lclid IS NOT NULL AND day IS NOT NULL AND energy_sum IS NOT NULL
  GROUP BY lclid, day HAVING max(energy_sum) < 0.1),
runs AS (
  SELECT lclid, day, day - (row_number() OVER (PARTITION BY lclid ORDER BY day))::INTEGER AS run
  FROM low)
SELECT lclid, min(day) AS start_day, max(day) AS end_day, count(*)::INTEGER AS n_days
FROM runs GROUP BY lclid, run HAVING count(*) >= 4
"""


def preview_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten daily rows in a fixed order."""
    order = ["lclid", "day", "energy_sum", "energy_mean", "energy_median", "energy_max",
             "energy_min", "energy_std", "energy_count"]
    return op.preview(_daily(spark, folder), 10, order).select(*DAILY_COLUMNS)


PREVIEW_DAILY_ENERGY_SQL = """
SELECT * FROM daily_energy
ORDER BY lclid NULLS FIRST, day NULLS FIRST, energy_sum NULLS FIRST, energy_mean NULLS FIRST,
         energy_median NULLS FIRST, energy_max NULLS FIRST, energy_min NULLS FIRST,
         energy_std NULLS FIRST, energy_count NULLS FIRST
LIMIT 10
"""


def energy_by_acorn_group(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily energy per coarse ACORN group over joined meter days."""
    return op.energy_by_acorn_group(_daily(spark, folder), _households(spark, folder))


ENERGY_BY_ACORN_GROUP_SQL = """
SELECT h.acorn_grouped, avg(d.energy_sum) AS avg_energy_sum
FROM daily_energy d JOIN households h ON d.lclid = h.lclid
GROUP BY h.acorn_grouped
"""


def meter_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter, the span of days with readings and the days missing inside it."""
    return op.meter_day_coverage(_daily(spark, folder))


METER_DAY_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT lclid, day FROM daily_energy WHERE lclid IS NOT NULL AND day IS NOT NULL)
SELECT lclid, min(day) AS first_day, max(day) AS last_day, count(*) AS days_with_readings,
       (max(day) - min(day) + 1 - count(*))::BIGINT AS missing_days
FROM d GROUP BY lclid
"""
