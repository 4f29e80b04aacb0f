"""Room-sensor reports: daily temperatures, worst air, humidity jumps.

The sensor log is one wide row per 15-minute tick with three measures for
each of four rooms.  Reports that look across rooms turn the row into one
row per room with a single generator (no self-union, one scan).  Reports that
compare a reading with an earlier one use the row order helpers, which never
put the whole series in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.measures import with_abs_change
from meterlens.operators.sequence import neighbour_values
from meterlens.schemas import ROOM_LABELS, ROOMS, SENSOR_VALUE_COLUMNS


def daily_avg_temperature(sensors: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """One row per calendar day with the mean temperature of each room."""
    return (sensors.filter(F.col(time_col).isNotNull())
            .groupBy(F.to_date(time_col).alias("day"))
            .agg(*[F.avg(f"temperature_{r}").alias(f"avg_temperature_{r}") for r in ROOMS]))


def stack_rooms(sensors: DataFrame, measure: str, time_col: str = "timestamp",
                value_name: str = "value") -> DataFrame:
    """Four rows per input row, one per room: ``(record_datetime, location, value)``.

    NULL values and repeated rows are kept; the row count is exactly four
    times the input's.
    """
    rooms = F.array(*[F.struct(F.lit(ROOM_LABELS[r]).alias("location"),
                               F.col(f"{measure}_{r}").alias(value_name)) for r in ROOMS])
    return sensors.select(F.col(time_col).alias("record_datetime"), F.inline(rooms))


def worst_air_quality(sensors: DataFrame, k: int = 10, time_col: str = "timestamp") -> DataFrame:
    """The ``k`` highest air readings over all rooms, ties by time then room."""
    readings = stack_rooms(sensors, "air", time_col, "air_quality")
    return (readings.filter(F.col("air_quality").isNotNull() & F.col("record_datetime").isNotNull())
            .orderBy(F.col("air_quality").desc(), F.col("record_datetime").asc(),
                     F.col("location").asc())
            .limit(k))


def series_order(time_col: str = "timestamp") -> list:
    """Total order of the sensor series: time, then the 12 measures, NULLs first."""
    return [F.col(time_col).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in SENSOR_VALUE_COLUMNS]


def humidity_lag(sensors: DataFrame, offset: int = 4, time_col: str = "timestamp",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``prev_humidity_<room>``: the humidity ``offset`` rows earlier in the whole series.

    The offset counts rows (one hour at regular 15-minute ticks). Rows with a
    NULL time are left out.
    """
    rows = sensors.filter(F.col(time_col).isNotNull())
    values = {f"prev_humidity_{r}": (f"humidity_{r}", offset) for r in ROOMS}
    shifted = neighbour_values(rows, series_order(time_col), values,
                               num_partitions=num_partitions)
    return shifted.select(*sensors.columns, *values.keys())


def humidity_changes(sensors: DataFrame, offset: int = 4, threshold: float = 10.0,
                     time_col: str = "timestamp", num_partitions: int | None = None) -> DataFrame:
    """Room readings whose humidity moved by more than ``threshold`` points against
    the reading ``offset`` rows earlier, largest change first."""
    lagged = humidity_lag(sensors, offset, time_col, num_partitions)
    rooms = F.array(*[F.struct(F.lit(ROOM_LABELS[r]).alias("location"),
                               F.col(f"humidity_{r}").alias("current_humidity"),
                               F.col(f"prev_humidity_{r}").alias("previous_humidity"))
                      for r in ROOMS])
    readings = lagged.select(F.col(time_col).alias("record_datetime"), F.inline(rooms))
    kept = readings.filter(
        F.col("current_humidity").isNotNull() & F.col("previous_humidity").isNotNull()
        & ~F.isnan("current_humidity") & ~F.isnan("previous_humidity"))
    return (with_abs_change(kept, "current_humidity", "previous_humidity", "humidity_change")
            .withColumn("humidity_change", F.col("humidity_change").cast("float"))
            .filter(F.col("humidity_change") > F.lit(threshold))
            .orderBy(F.col("humidity_change").desc(), F.col("record_datetime").asc(),
                     F.col("location").asc()))


def tick_gaps(sensors: DataFrame, tick_minutes: int = 15, time_col: str = "timestamp",
              num_partitions: int | None = None) -> DataFrame:
    """Stretches of missing ticks in a regular time series.

    Distinct reading times are put in order with the range-partitioned
    helpers; each time whose next time is more than one tick later starts a
    gap: ``(gap_start, gap_end, missing_ticks)``, where ``gap_start`` and
    ``gap_end`` are the readings on either side.
    """
    times = sensors.filter(F.col(time_col).isNotNull()).select(F.col(time_col).alias("t")).distinct()
    nxt = neighbour_values(times, [F.col("t").asc()], {"next_t": ("t", -1)},
                           num_partitions=num_partitions)
    # Seconds between wall-clock readings from calendar days and clock time, so
    # no time zone (and no daylight-saving shift) is involved.
    clock = "(hour({0}) * 3600 + minute({0}) * 60 + second({0}))"
    seconds = F.expr(f"datediff(to_date(next_t), to_date(t)) * 86400 + {clock.format('next_t')} - {clock.format('t')}")
    step = tick_minutes * 60
    return (nxt.filter(seconds > step)
            .select(F.col("t").alias("gap_start"), F.col("next_t").alias("gap_end"),
                    (F.ceil(seconds / F.lit(step)) - 1).cast("bigint").alias("missing_ticks")))


def outdoor_response(sensors: DataFrame) -> DataFrame:
    """Per indoor room, how its temperature goes with the outdoor one: correlation and slope.

    Columns may be of any type that reads as numbers.  Both figures are NULL
    where the readings do not vary.
    """
    number = lambda room: F.col(f"temperature_{room}").try_cast("double")
    indoor = [r for r in ROOMS if r != "exterieur"]
    pairs = sensors.select(F.inline(F.array(*[
        F.struct(F.lit(ROOM_LABELS[r]).alias("room"), number(r).alias("inside"), number("exterieur").alias("outside"))
        for r in indoor])))
    finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))
    both = finite(F.col("inside")) & finite(F.col("outside"))
    inside, outside = (F.when(both, F.col(c)) for c in ("inside", "outside"))
    varies = lambda c: F.min(c) < F.max(c)
    return pairs.groupBy("room").agg(
        F.count(inside).alias("n_readings"),
        F.when(varies(inside) & varies(outside), F.corr(inside, outside)).alias("correlation"),
        F.when(varies(outside), F.regr_slope(inside, outside)).alias("slope"))
