"""Daily smart-meter questions: joins to households, per-household totals,
neighbouring days, low-consumption runs and top-k reports.

``daily`` has the ``daily_energy`` schema (one row per meter and day, seven
statistics) and ``households`` the household attributes.  A single meter id
may hold a large share of all rows, so nothing here gathers one household's
rows in one task: aggregations combine map-side, joins happen after
aggregation where the semantics allow, and row order uses the range-partitioned
helpers of :mod:`meterlens.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.calendar import day_type
from meterlens.operators.sequence import neighbour_values

# The seven daily statistics and the names of their means in the tariff comparison.
TARIFF_STATISTICS = {
    "avg_count": "energy_count", "avg_sum": "energy_sum", "avg_mean": "energy_mean",
    "avg_median": "energy_median", "avg_std": "energy_std", "avg_max": "energy_max",
    "avg_min": "energy_min",
}

# Row order inside a household: day, then the measures, NULLs first.
NEIGHBOUR_ORDER = ["day", "energy_sum", "energy_mean", "energy_median", "energy_max",
                   "energy_min", "energy_std", "energy_count"]


def _means_per_household_group(daily: DataFrame, households: DataFrame, group_col: str,
                               measures: dict[str, str]) -> DataFrame:
    """Means of daily measures per household attribute, as if every daily row
    were joined to every household row with its id.

    Sums and non-NULL counts are first combined per meter id (map-side, so a
    hot meter costs one row per task), then joined to the households, where a
    repeated household row multiplies its meter's sums and counts exactly as
    a row-level join would.  Only then are they summed per group.
    """
    sources = sorted(set(measures.values()))
    per_meter = (daily.filter(F.col("lclid").isNotNull())
                 .groupBy("lclid")
                 .agg(*[F.sum(F.col(c).cast("double")).alias(f"_s_{c}") for c in sources],
                      *[F.count(c).alias(f"_n_{c}") for c in sources]))
    dims = households.filter(F.col("lclid").isNotNull()).select("lclid", group_col)
    joined = per_meter.join(dims, "lclid")
    summed = joined.groupBy(group_col).agg(
        *[F.sum(f"_s_{c}").alias(f"_s_{c}") for c in sources],
        *[F.sum(f"_n_{c}").alias(f"_n_{c}") for c in sources])
    return summed.select(
        group_col,
        *[F.try_divide(F.col(f"_s_{src}"), F.col(f"_n_{src}")).alias(name)
          for name, src in measures.items()])


def avg_by_tariff(daily: DataFrame, households: DataFrame) -> DataFrame:
    """Mean ``energy_mean`` per tariff: ``(stdortou, avg_consumption)``."""
    return _means_per_household_group(daily, households, "stdortou",
                                      {"avg_consumption": "energy_mean"})


def avg_by_acorn(daily: DataFrame, households: DataFrame) -> DataFrame:
    """Mean ``energy_mean`` per ACORN class: ``(acorn, avg_consumption)``."""
    return _means_per_household_group(daily, households, "acorn",
                                      {"avg_consumption": "energy_mean"})


def tariff_comparison(daily: DataFrame, households: DataFrame) -> DataFrame:
    """Per tariff, the mean of each of the seven stored daily statistics.

    ``avg_median`` and ``avg_std`` average the stored columns; they are not
    a median or deviation of the readings.
    """
    return _means_per_household_group(daily, households, "stdortou", TARIFF_STATISTICS)


def median_energy_by_tariff(daily: DataFrame, households: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of ``energy_sum`` per tariff over joined meter days.

    Households are reduced to (meter, tariff, multiplicity) before the join,
    so the dimension stays deduplicated; each reading is then repeated by its
    multiplicity.  The median is a mergeable quantile sketch (rank error about
    ``1/accuracy``), so its memory per group is bounded however large the group.
    ``n_days`` counts the readings that are not NULL and is exact; a tariff
    without any has a NULL median.  Adaptive execution broadcasts the tariffs if they
    are small, and otherwise splits the partitions of meters with very many readings.
    """
    readings = (daily.filter(F.col("lclid").isNotNull())
                .select("lclid", F.col("energy_sum").cast("double").alias("energy_sum")))
    tariffs = (households.filter(F.col("lclid").isNotNull())
               .groupBy("lclid", "stdortou").agg(F.count(F.lit(1)).alias("_mult")))
    joined = readings.join(tariffs, "lclid")
    repeated = joined.select(
        "stdortou", F.explode(F.array_repeat("energy_sum", F.col("_mult").cast("int"))).alias("energy_sum"))
    return (repeated.groupBy("stdortou")
            .agg(F.percentile_approx("energy_sum", 0.5, accuracy).alias("median_energy_sum"),
                 F.count("energy_sum").alias("n_days")))


def households_per_acorn(households: DataFrame) -> DataFrame:
    """Household rows per ACORN class: ``(acorn, num_houses)``; NULL is its own class."""
    return households.groupBy("acorn").agg(F.count(F.lit(1)).alias("num_houses"))


def total_energy_per_household(daily: DataFrame) -> DataFrame:
    """Sum of ``energy_sum`` per meter; NULL for a meter whose sums are all NULL."""
    return (daily.filter(F.col("lclid").isNotNull()).groupBy("lclid")
            .agg(F.sum(F.col("energy_sum").cast("double")).alias("total_energy_consumption")))


def first_last_households(daily: DataFrame, k: int = 5) -> DataFrame:
    """The first and last ``k`` households by id with their total energy.

    Two top-k selections over the per-meter totals; neither sorts the whole table.
    """
    totals = total_energy_per_household(daily)
    first = totals.orderBy(F.col("lclid").asc()).limit(k).withColumn("position", F.lit("first"))
    last = totals.orderBy(F.col("lclid").desc()).limit(k).withColumn("position", F.lit("last"))
    return first.unionByName(last).select("position", "lclid", "total_energy_consumption")


def peak_households(daily: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Meters whose largest ``energy_max`` is strictly above ``threshold``."""
    return (daily.filter(F.col("lclid").isNotNull()).groupBy("lclid")
            .agg(F.max("energy_max").alias("max_consumption"))
            .filter(F.col("max_consumption") > F.lit(threshold)))


def top_households_by_readings(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` meters with the most half-hour readings; ties by id."""
    return (daily.filter(F.col("lclid").isNotNull()).groupBy("lclid")
            .agg(F.sum("energy_count").cast("bigint").alias("num_records"))
            .orderBy(F.col("num_records").desc_nulls_last(), F.col("lclid").asc())
            .limit(k))


def weekday_vs_weekend(daily: DataFrame) -> DataFrame:
    """Mean ``energy_sum`` on weekdays and on weekends."""
    return (daily.groupBy(day_type("day").alias("day_type"))
            .agg(F.avg("energy_sum").alias("avg_energy_consumption")))


def neighbour_days(daily: DataFrame, value: str = "energy_sum", num_partitions: int | None = None) -> DataFrame:
    """Each meter day with the ``value`` of the meter's previous and next row.

    Rows of a meter are ordered by day and then by their measures; neighbours
    are rows, not calendar days.  Implemented over range partitions, so a
    meter with a huge number of rows is spread over many tasks.
    """
    rows = daily.filter(F.col("lclid").isNotNull()).select("lclid", *NEIGHBOUR_ORDER)
    order = [F.col("lclid").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in NEIGHBOUR_ORDER]
    shifted = neighbour_values(rows, order, {"prev_day": (value, 1), "next_day": (value, -1)},
                               partition_cols=["lclid"], num_partitions=num_partitions)
    return shifted.select("lclid", "day", value, "prev_day", "next_day")


def low_consumption_days(daily: DataFrame, threshold: float = 0.1, num_partitions: int | None = None) -> DataFrame:
    """Per meter, the rows whose own and both neighbours' energy are below ``threshold``.

    A run of n low rows counts n-2; calendar gaps are ignored.
    """
    t = F.lit(threshold)
    n = neighbour_days(daily, "energy_sum", num_partitions)
    return (n.filter((F.col("energy_sum") < t) & (F.col("prev_day") < t) & (F.col("next_day") < t))
            .groupBy("lclid")
            .agg(F.count(F.lit(1)).alias("consecutive_days_with_low_consumption")))


def low_consumption_streaks(daily: DataFrame, threshold: float = 0.1, min_days: int = 4) -> DataFrame:
    """Runs of at least ``min_days`` consecutive calendar days below ``threshold``.

    Days are first reduced to one row per meter and day (map-side), so the
    window that numbers a meter's low days holds at most one row per calendar
    day, however many readings the meter has.  Consecutive dates share
    ``day - row_number``.
    """
    low = (daily.filter(F.col("lclid").isNotNull() & F.col("day").isNotNull()
                        & F.col("energy_sum").isNotNull())
           .groupBy("lclid", "day").agg(F.max("energy_sum").alias("_max"))
           .filter(F.col("_max") < F.lit(threshold)))
    numbered = low.withColumn(
        "_run", F.date_sub("day", F.row_number().over(Window.partitionBy("lclid").orderBy("day")).cast("int")))
    return (numbered.groupBy("lclid", "_run")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"),
                 F.count(F.lit(1)).cast("int").alias("n_days"))
            .filter(F.col("n_days") >= min_days)
            .select("lclid", "start_day", "end_day", "n_days"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, NULLs first) when one is given."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def with_month(daily: DataFrame, col: str = "day", name: str = "month") -> DataFrame:
    """Add the 'yyyy-MM' month of a date (NULL for a NULL date)."""
    return daily.withColumn(name, F.date_format(col, "yyyy-MM"))


def energy_by_acorn_group(daily: DataFrame, households: DataFrame) -> DataFrame:
    """Mean daily energy (``energy_sum``) per coarse ACORN group over joined meter days."""
    return _means_per_household_group(daily, households, "acorn_grouped",
                                      {"avg_energy_sum": "energy_sum"})


def meter_day_coverage(daily: DataFrame) -> DataFrame:
    """Per meter: first and last day with a reading, the distinct days with a
    reading, and the calendar days in between without one.

    Days are reduced to distinct (meter, day) pairs map-side before counting,
    so a meter with many rows per day costs one row per task and day.
    """
    days = (daily.filter(F.col("lclid").isNotNull() & F.col("day").isNotNull())
            .select("lclid", "day").distinct())
    return (days.groupBy("lclid")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("days_with_readings"))
            .withColumn("missing_days",
                        (F.datediff("last_day", "first_day") + 1 - F.col("days_with_readings")).cast("bigint")))
