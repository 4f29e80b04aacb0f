"""Jobs over monthly 24-hour load profiles: cleaning, curves, rankings, profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens.operators import profiles as op
from meterlens.operators import quality
from meterlens.schemas import HOURLY_PROFILES, HOURS, PROFILE_DROPPED, PROFILE_KEYS, REACTIVA
from meterlens.sources.catalog import sql_over_view
from meterlens.sources.files import read_table

RAW_COLUMNS = HOURLY_PROFILES.fieldNames()
CLEAN_COLUMNS = [c for c in RAW_COLUMNS if c not in PROFILE_DROPPED]


def raw_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The raw 55-column profile table."""
    return read_table(spark, folder, "hourly_profiles")


def cleaned_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned profile table: 30 columns, no negative hours, no repeated rows."""
    return op.clean_profiles(raw_profiles(spark, folder))


# --- expected-result SQL, generated from the column lists -------------------------------------

_NEGATIVE_SQL = " OR ".join(f"{c} < 0" for c in HOURS)
CLEAN_PROFILES_SQL = (
    f"SELECT DISTINCT {', '.join(CLEAN_COLUMNS)} FROM hourly_profiles "
    f"WHERE NOT coalesce({_NEGATIVE_SQL}, false)")
_CLEAN_CTE = f"WITH clean AS ({CLEAN_PROFILES_SQL})\n"
_SEASON_SQL = """CASE
  WHEN regexp_matches(right(ANOMES, 2), '^[0-9]{2}$') AND right(ANOMES, 2)::INT IN (12, 1, 2) THEN 'winter'
  WHEN regexp_matches(right(ANOMES, 2), '^[0-9]{2}$') AND right(ANOMES, 2)::INT BETWEEN 3 AND 5 THEN 'spring'
  WHEN regexp_matches(right(ANOMES, 2), '^[0-9]{2}$') AND right(ANOMES, 2)::INT BETWEEN 6 AND 8 THEN 'summer'
  WHEN regexp_matches(right(ANOMES, 2), '^[0-9]{2}$') AND right(ANOMES, 2)::INT BETWEEN 9 AND 11 THEN 'autumn'
  ELSE 'unknown' END"""


def _per_column_union(template: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(template.format(c=c, i=i + 1) for i, c in enumerate(columns))


# --- jobs --------------------------------------------------------------------------------


def hourly_sum_by_cnae(spark: SparkSession, folder: str) -> DataFrame:
    """Total load curve per consumer type."""
    return op.hourly_sum_by_cnae(cleaned_profiles(spark, folder))


HOURLY_SUM_BY_CNAE_SQL = (_CLEAN_CTE + f"SELECT CNAE, {', '.join(f'sum({c}) AS {c}' for c in HOURS)} "
                          "FROM clean GROUP BY CNAE")


def hourly_sum_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Total load curve per market."""
    return op.hourly_sum_by_market(cleaned_profiles(spark, folder))


HOURLY_SUM_BY_MARKET_SQL = (_CLEAN_CTE + f"SELECT MERCADO, {', '.join(f'sum({c}) AS {c}' for c in HOURS)} "
                            "FROM clean GROUP BY MERCADO")


def hourly_avg_by_cnae(spark: SparkSession, folder: str) -> DataFrame:
    """Mean load curve per consumer type, ordered by type."""
    return op.hourly_avg_by_cnae(cleaned_profiles(spark, folder))


HOURLY_AVG_BY_CNAE_SQL = (_CLEAN_CTE + "SELECT CNAE, "
                          + ", ".join(f"avg({c}) AS H{i}" for i, c in enumerate(HOURS, start=1))
                          + " FROM clean GROUP BY CNAE ORDER BY CNAE NULLS FIRST")


def season_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned row's id, month and season."""
    return op.season_labels(cleaned_profiles(spark, folder))


SEASON_LABELS_SQL = _CLEAN_CTE + f"SELECT IDENTIFICADOR, ANOMES, {_SEASON_SQL} AS SEASON FROM clean"


def hourly_avg_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Mean load curve per season."""
    return op.hourly_avg_by_season(cleaned_profiles(spark, folder))


HOURLY_AVG_BY_SEASON_SQL = (_CLEAN_CTE + f"SELECT {_SEASON_SQL} AS SEASON, "
                            + ", ".join(f"avg({c}) AS {c}" for c in HOURS) + " FROM clean GROUP BY 1")


def row_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned row with its 24-hour total."""
    return op.row_totals(cleaned_profiles(spark, folder))


ROW_TOTALS_SQL = (_CLEAN_CTE + f"SELECT {', '.join(PROFILE_KEYS)}, " + " + ".join(HOURS)
                  + " AS TOTAL FROM clean")


def top_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten consumers with the largest total active energy."""
    return op.top_consumers(cleaned_profiles(spark, folder), 10)


TOP_CONSUMERS_SQL = (_CLEAN_CTE + "SELECT IDENTIFICADOR, sum(" + " + ".join(HOURS) + ") AS TOTAL "
                     "FROM clean WHERE IDENTIFICADOR IS NOT NULL GROUP BY IDENTIFICADOR "
                     "ORDER BY TOTAL DESC NULLS LAST, IDENTIFICADOR LIMIT 10")


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per consumer type and market."""
    return op.segment_counts(cleaned_profiles(spark, folder))


SEGMENT_COUNTS_SQL = (_CLEAN_CTE + "SELECT CNAE, MERCADO, count(*) AS total FROM clean "
                      "GROUP BY CNAE, MERCADO ORDER BY CNAE NULLS FIRST, MERCADO NULLS FIRST")


def transpose_load_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Mean load curves per consumer type as a chart table, one row per hour."""
    return op.transpose_load_curve(op.hourly_avg_by_cnae(cleaned_profiles(spark, folder)), "CNAE")


TRANSPOSE_LOAD_CURVE_SQL = (
    "WITH curves AS (" + HOURLY_AVG_BY_CNAE_SQL + "),\nlong AS (\n"
    + _per_column_union("SELECT 'H{i}' AS hour, {i} AS h, CNAE, H{i} AS v FROM curves WHERE CNAE IS NOT NULL",
                        [f"H{h}" for h in range(1, 25)])
    + ")\nSELECT hour, max(CASE WHEN CNAE = 'T1' THEN v END) AS T1, "
      "max(CASE WHEN CNAE = 'T2' THEN v END) AS T2 FROM long GROUP BY hour, h ORDER BY h")


def energy_by_time_band(spark: SparkSession, folder: str) -> DataFrame:
    """Total active energy in the morning, afternoon and night bands."""
    return op.energy_by_time_band(cleaned_profiles(spark, folder))


ENERGY_BY_TIME_BAND_SQL = _CLEAN_CTE + "\nUNION ALL\n".join(
    f"SELECT '{band}' AS band, (" + " + ".join(f"coalesce(sum({c}), 0)" for c in cols)
    + f") ::DOUBLE AS total_energy FROM clean" for band, cols in op.TIME_BANDS.items())


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Overview of the raw profile table: position, type and non-NULL count per column."""
    return quality.table_overview(raw_profiles(spark, folder))


TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, {i + 1} AS position, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name}) AS non_null_count, count(*) AS row_count, {len(RAW_COLUMNS)} AS column_count "
    "FROM hourly_profiles" for i, f in enumerate(HOURLY_PROFILES.fields))


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the cleaned numeric columns."""
    return quality.describe_columns(cleaned_profiles(spark, folder))


DESCRIBE_COLUMNS_SQL = _CLEAN_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM clean" for c in CLEAN_COLUMNS if c not in PROFILE_KEYS)


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw profile table."""
    return quality.missing_counts(raw_profiles(spark, folder))


MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, "
    + (f"count_if({f.name} IS NULL OR isnan({f.name}))" if f.dataType.simpleString() == "double"
       else f"count_if({f.name} IS NULL)")
    + " AS missing_count FROM hourly_profiles" for f in HOURLY_PROFILES.fields)


def negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a negative active hour."""
    return op.negative_rows(raw_profiles(spark, folder))


NEGATIVE_ROWS_SQL = f"SELECT * FROM hourly_profiles WHERE coalesce({_NEGATIVE_SQL}, false)"


def subtract_negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table without negative rows and without repeats."""
    return op.subtract_negative_rows(raw_profiles(spark, folder))


SUBTRACT_NEGATIVE_ROWS_SQL = f"SELECT DISTINCT * FROM hourly_profiles WHERE NOT coalesce({_NEGATIVE_SQL}, false)"


def profile_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality profile of the profile table before and after cleaning."""
    raw = raw_profiles(spark, folder)
    return quality.profile_quality_report(raw, op.clean_profiles(raw))


def _quality_sql(stage: str, table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        double = c not in PROFILE_KEYS
        stats = (f"count_if({c} < 0), avg({c}), stddev_samp({c}), min({c})::DOUBLE, max({c})::DOUBLE"
                 if double else "NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE")
        missing_expr = f"count_if({c} IS NULL OR isnan({c}))" if double else f"count_if({c} IS NULL)"
        parts.append(
            f"SELECT '{stage}' AS stage, '{c}' AS column_name, '{'double' if double else 'string'}' AS data_type, "
            f"count(*) AS row_count, count({c}) AS non_null_count, {missing_expr} AS missing_count, "
            f"{stats.split(', ')[0]} AS negative_count, count_if(coalesce({_NEGATIVE_SQL}, false)) AS negative_rows, "
            + ", ".join(f"{s} AS {n}" for s, n in zip(stats.split(", ")[1:], ["mean", "stddev", "min", "max"]))
            + f" FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_QUALITY_REPORT_SQL = (_CLEAN_CTE + _quality_sql("raw", "hourly_profiles", RAW_COLUMNS)
                              + "\nUNION ALL\n" + _quality_sql("clean", "clean", CLEAN_COLUMNS))


def profile_month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer, the span of valid months in the raw profiles and the months missing inside it."""
    return op.month_coverage(raw_profiles(spark, folder))


PROFILE_MONTH_COVERAGE_SQL = """
WITH m AS (
  SELECT DISTINCT IDENTIFICADOR, ANOMES,
         left(ANOMES, 4)::INT * 12 + substr(ANOMES, 5, 2)::INT - 1 AS mi
  FROM hourly_profiles
  WHERE IDENTIFICADOR IS NOT NULL AND regexp_matches(ANOMES, '^[0-9]{6}$')
    AND substr(ANOMES, 5, 2)::INT BETWEEN 1 AND 12)
SELECT IDENTIFICADOR, min(ANOMES) AS first_month, max(ANOMES) AS last_month, count(*) AS months_present,
       (max(mi) - min(mi) + 1 - count(*))::BIGINT AS months_missing
FROM m GROUP BY IDENTIFICADOR
"""


def daily_peak_hour_by_cnae(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer type and season, the hour of the day with the highest mean load."""
    return op.peak_hour_by_type_and_season(cleaned_profiles(spark, folder))


DAILY_PEAK_HOUR_BY_CNAE_SQL = (
    _CLEAN_CTE.rstrip("\n") + f", curves AS (SELECT CNAE, {_SEASON_SQL} AS SEASON, "
    + ", ".join(f"avg({c}) AS H{i}" for i, c in enumerate(HOURS, start=1))
    + " FROM clean GROUP BY ALL),\nlong AS (\n"
    + _per_column_union("SELECT CNAE, SEASON, {i} AS h, H{i} AS v FROM curves", [f"H{h}" for h in range(1, 25)])
    + "),\nranked AS (SELECT *, row_number() OVER (PARTITION BY CNAE, SEASON ORDER BY v DESC, h) AS rn "
      "FROM long WHERE v IS NOT NULL)\n"
      "SELECT CNAE, SEASON, 'H' || h AS peak_hour, v AS peak_load FROM ranked WHERE rn = 1")


# Each consumer's month counts for itself and as the year before of the same month a year on.
_YEAR_ON_YEAR = """
WITH months AS (
  SELECT MERCADO, IDENTIFICADOR, CAST(ANOMES AS INT) AS month, {total} AS energy FROM {view}
  WHERE MERCADO IS NOT NULL AND IDENTIFICADOR IS NOT NULL AND length(ANOMES) = 6 AND {valid_month}),
pairs AS (
  SELECT MERCADO, IDENTIFICADOR, month, energy, CAST(NULL AS DOUBLE) AS before FROM months WHERE energy IS NOT NULL
  UNION ALL
  SELECT MERCADO, IDENTIFICADOR, month + 100, NULL, energy FROM months WHERE energy IS NOT NULL),
consumers AS (
  SELECT MERCADO, month, sum(energy) AS energy, sum(before) AS before FROM pairs GROUP BY MERCADO, IDENTIFICADOR, month
  HAVING count(energy) > 0 AND count(before) > 0)
SELECT MERCADO, lpad(CAST(month AS {text}), 6, '0') AS ANOMES, count(*) AS consumers, sum(energy) AS energy,
       sum(before) AS energy_year_before, sum(energy) / nullif(sum(before), 0) AS ratio
FROM consumers GROUP BY MERCADO, month
"""
_MONTH = "'^[0-9]{4}(0[1-9]|1[0-2])$'"


def year_on_year_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Each market's monthly energy against a year earlier, over consumers present in both months."""
    sql = _YEAR_ON_YEAR.format(view="clean_profiles", total=" + ".join(HOURS), text="STRING", valid_month=f"ANOMES RLIKE {_MONTH}")
    return sql_over_view(cleaned_profiles(spark, folder), "clean_profiles", sql)


YEAR_ON_YEAR_ENERGY_SQL = f"""
WITH c AS ({CLEAN_PROFILES_SQL}),
m AS (SELECT MERCADO, IDENTIFICADOR, ANOMES, sum({" + ".join(HOURS)}) AS energy FROM c
      WHERE {" AND ".join(f"{h} IS NOT NULL" for h in HOURS)} AND MERCADO IS NOT NULL AND IDENTIFICADOR IS NOT NULL
      AND regexp_full_match(ANOMES, '[0-9]{{4}}(0[1-9]|1[0-2])') GROUP BY ALL)
SELECT a.MERCADO, a.ANOMES, count(*) AS consumers, sum(a.energy) AS energy, sum(b.energy) AS energy_year_before,
       sum(a.energy) / nullif(sum(b.energy), 0) AS ratio
FROM m a JOIN m b ON a.MERCADO = b.MERCADO AND a.IDENTIFICADOR = b.IDENTIFICADOR AND a.ANOMES::INT = b.ANOMES::INT + 100
GROUP BY 1, 2
"""


def power_factor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each consumer's monthly power factor, to find those who strain the grid."""
    return op.power_factors(raw_profiles(spark, folder))


POWER_FACTOR_REPORT_SQL = f"""
WITH sound AS (
  SELECT DISTINCT * FROM hourly_profiles
  WHERE IDENTIFICADOR IS NOT NULL AND {" AND ".join(f"{c} >= 0 AND isfinite({c})" for c in [*HOURS, *REACTIVA[:24]])}),
sums AS (
  SELECT IDENTIFICADOR, ANOMES, sum({" + ".join(HOURS)}) AS active_energy, sum({" + ".join(REACTIVA[:24])}) AS reactive_energy
  FROM sound GROUP BY ALL)
SELECT *, active_energy / nullif(sqrt(active_energy ** 2 + reactive_energy ** 2), 0) AS power_factor FROM sums
"""
