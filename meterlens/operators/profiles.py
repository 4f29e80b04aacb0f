"""Monthly 24-hour load profiles: cleaning, load curves, rankings and bands.

A profile row is one consumer's month: five text keys and the active (and
reactive) energy of each hour of the day summed over the month.  Every curve
here is a single aggregation over all 24 hour columns at once, so the table is
read and combined map-side once per report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.functions.calendar import season
from meterlens.functions.measures import row_total
from meterlens.schemas import HOURS, PROFILE_DROPPED, PROFILE_KEYS, REACTIVA
from meterlens.session import run_folder

# Bands of the day by hour column: morning H7-H14, afternoon H15-H22, night H23-H24 and H1-H6.
TIME_BANDS = {
    "morning": [f"ACTIVA_H{h}" for h in range(7, 15)],
    "afternoon": [f"ACTIVA_H{h}" for h in range(15, 23)],
    "night": [f"ACTIVA_H{h}" for h in (23, 24, 1, 2, 3, 4, 5, 6)],
}


def any_negative(cols: Sequence[str] = tuple(HOURS)) -> Column:
    """True when any listed column is below 0; a NULL value is not below 0."""
    return F.expr("coalesce(" + " OR ".join(f"`{c}` < 0" for c in cols) + ", false)")


def drop_columns(df: DataFrame, cols: Sequence[str] = tuple(PROFILE_DROPPED)) -> DataFrame:
    """Drop the 25th active hour and the first 24 reactive hours (30 columns stay)."""
    return df.drop(*cols)


def negative_rows(df: DataFrame, cols: Sequence[str] = tuple(HOURS)) -> DataFrame:
    """Rows with a negative value in any listed hour; repeats stay repeated."""
    return df.filter(any_negative(cols))


def subtract_negative_rows(df: DataFrame, cols: Sequence[str] = tuple(HOURS)) -> DataFrame:
    """The table minus its negative rows, as a set: bad rows and repeats go.

    Written as a filter and a distinct (partial distinct runs map-side), which
    equals ``df.subtract(negative_rows(df))``: rows whose test is NULL stay.
    """
    return df.filter(~any_negative(cols)).distinct()


def clean_profiles(raw: DataFrame) -> DataFrame:
    """The cleaning every profile report starts from: drop columns, then
    remove negative and repeated rows."""
    return subtract_negative_rows(drop_columns(raw))


def hourly_sum_by(profiles: DataFrame, key: str) -> DataFrame:
    """Total load curve per ``key``: the sum of each hour column, same names."""
    return profiles.groupBy(key).agg(*[F.sum(c).alias(c) for c in HOURS])


def hourly_sum_by_cnae(profiles: DataFrame) -> DataFrame:
    """Total load curve per consumer type."""
    return hourly_sum_by(profiles, "CNAE")


def hourly_sum_by_market(profiles: DataFrame) -> DataFrame:
    """Total load curve per market."""
    return hourly_sum_by(profiles, "MERCADO")


def hourly_avg_by_cnae(profiles: DataFrame) -> DataFrame:
    """Mean load curve per consumer type as ``H1..H24``, ordered by type (NULL first)."""
    return (profiles.groupBy("CNAE")
            .agg(*[F.avg(c).alias(f"H{i}") for i, c in enumerate(HOURS, start=1)])
            .orderBy(F.col("CNAE").asc_nulls_first()))


def season_labels(profiles: DataFrame) -> DataFrame:
    """Each row's id, month and season."""
    return profiles.select("IDENTIFICADOR", "ANOMES", season("ANOMES").alias("SEASON"))


def hourly_avg_by_season(profiles: DataFrame) -> DataFrame:
    """Mean load curve per season of ``ANOMES``; hour columns keep their names."""
    return (profiles.groupBy(season("ANOMES").alias("SEASON"))
            .agg(*[F.avg(c).alias(c) for c in HOURS]))


def segment_counts(profiles: DataFrame) -> DataFrame:
    """Rows per consumer type and market, ordered by both (NULL first)."""
    return (profiles.groupBy("CNAE", "MERCADO").agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.col("CNAE").asc_nulls_first(), F.col("MERCADO").asc_nulls_first()))


def row_totals(profiles: DataFrame) -> DataFrame:
    """Each row's five keys and ``TOTAL`` over the 24 hours (NULL if any hour is)."""
    return profiles.select(*PROFILE_KEYS, row_total(HOURS).alias("TOTAL"))


def top_consumers(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` consumers with the largest summed row totals; ties by id."""
    return (row_totals(profiles).filter(F.col("IDENTIFICADOR").isNotNull())
            .groupBy("IDENTIFICADOR").agg(F.sum("TOTAL").alias("TOTAL"))
            .orderBy(F.col("TOTAL").desc_nulls_last(), F.col("IDENTIFICADOR").asc())
            .limit(k))


def transpose_load_curve(curves: DataFrame, key: str, prefix: str = "H") -> DataFrame:
    """Turn one curve per group (columns ``H1..H24``) into one row per hour and
    one column per group value.

    The input is already aggregated (one row per group), so the pivot works on
    24 rows per group; groups with a NULL key are left out.  The curves are
    written to the session's shared folder, as the columns must be known before
    the table can be laid out, and they should be computed only once.
    """
    stored = run_folder(curves.sparkSession, "load-curves")
    curves.write.parquet(stored)
    curves = curves.sparkSession.read.parquet(stored)
    groups = sorted(r[0] for r in curves.select(F.col(key).cast("string")).distinct().collect() if r[0] is not None)
    hour_cols = [f"{prefix}{h}" for h in range(1, 25)]
    long = (curves.filter(F.col(key).isNotNull())
            .select(F.col(key).cast("string").alias("_group"),
                    F.inline(F.array(*[F.struct(F.lit(h).alias("hour"), F.col(h).cast("double").alias("_v"))
                                       for h in hour_cols]))))
    wide = long.groupBy("hour").pivot("_group", groups).agg(F.first("_v"))
    order = F.array_position(F.array(*[F.lit(h) for h in hour_cols]), F.col("hour"))
    return wide.orderBy(order).select("hour", *[c for c in wide.columns if c != "hour"])


def energy_by_time_band(profiles: DataFrame, bands: dict[str, list[str]] | None = None) -> DataFrame:
    """Total active energy per band of the day.

    The 24 column sums are taken in one pass; the bands are then formed from
    that single row, so rows are never multiplied.
    """
    bands = bands or TIME_BANDS
    cols = sorted({c for cs in bands.values() for c in cs})
    sums = profiles.agg(*[F.sum(c).alias(c) for c in cols])
    per_band = F.array(*[
        F.struct(F.lit(name).alias("band"),
                 F.aggregate(F.array(*[F.col(c) for c in cs]), F.lit(None).cast("double"),
                             lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x))
                 .alias("total_energy"))
        for name, cs in bands.items()])
    return sums.select(F.inline(per_band))


def month_coverage(profiles: DataFrame) -> DataFrame:
    """Per consumer: first and last valid month, months present, and months
    missing in between.  Months that are not valid 'yyyyMM' texts are ignored.
    """
    month = F.col("ANOMES")
    valid = month.rlike(r"^[0-9]{6}$") & F.substring(month, 5, 2).try_cast("int").between(1, 12)
    months = (profiles.filter(F.col("IDENTIFICADOR").isNotNull() & valid)
              .select("IDENTIFICADOR", (F.substring(month, 1, 4).try_cast("int") * 12
                                        + F.substring(month, 5, 2).try_cast("int") - 1).alias("_m"), "ANOMES")
              .distinct())
    return (months.groupBy("IDENTIFICADOR")
            .agg(F.min("ANOMES").alias("first_month"), F.max("ANOMES").alias("last_month"),
                 F.count(F.lit(1)).alias("months_present"), F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
            .withColumn("months_missing", (F.col("_hi") - F.col("_lo") + 1 - F.col("months_present")).cast("bigint"))
            .drop("_lo", "_hi"))


def peak_hour_by_type_and_season(profiles: DataFrame) -> DataFrame:
    """Per consumer type and season, the hour with the highest mean load.

    One aggregation gives the 24 hourly means per group; the peak is then
    picked from that small row (the earliest hour wins a tie).  Groups whose
    hours are all NULL are left out.
    """
    curves = profiles.groupBy("CNAE", season("ANOMES").alias("SEASON")).agg(
        *[F.avg(c).alias(f"H{i}") for i, c in enumerate(HOURS, start=1)])
    means = F.array(*[F.col(f"H{i}") for i in range(1, 25)])
    peak = F.array_max(means)
    return (curves.select("CNAE", "SEASON", peak.alias("peak_load"),
                          F.array_position(means, peak).cast("int").alias("_h"))
            .filter(F.col("peak_load").isNotNull())
            .select("CNAE", "SEASON", F.concat(F.lit("H"), F.col("_h").cast("string")).alias("peak_hour"),
                    "peak_load"))


def power_factors(raw: DataFrame) -> DataFrame:
    """Active and reactive energy per consumer and month, and the power factor they give.

    The factor is 1 for a purely active load and falls as the reactive part
    grows; it is NULL without any energy.  Repeated rows count once, and rows
    with a missing, negative or infinite hour are left out; 25th hours don't count.
    """
    hours = [*HOURS, *REACTIVA[:24]]
    sound = F.expr("IDENTIFICADOR IS NOT NULL AND " + " AND ".join(f"{c} >= 0 AND {c} < double('infinity')" for c in hours))
    total = lambda cols: F.sum(F.expr(" + ".join(cols)))
    sums = raw.filter(sound).distinct().groupBy("IDENTIFICADOR", "ANOMES").agg(
        total(HOURS).alias("active_energy"), total(REACTIVA[:24]).alias("reactive_energy"))
    return sums.withColumn("power_factor", F.try_divide("active_energy", F.hypot("active_energy", "reactive_energy")))
