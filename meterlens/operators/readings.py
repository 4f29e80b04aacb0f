"""Half-hourly meter readings: faulty ones set aside, daily statistics, load by tariff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.operators.tables import deal_out

TARIFFS = {"Std": "std_share", "ToU": "tou_share"}
INFINITE = float("inf")


def faulty() -> Column:
    """A reading without meter, time or finite energy of at least 0."""
    energy = F.col("energy_kwh")
    sound = F.col("lclid").isNotNull() & F.col("reading_time").isNotNull() & energy.isNotNull()
    return ~(sound & F.coalesce((energy >= 0) & (energy < INFINITE), F.lit(False)))


def sound_readings(readings: DataFrame) -> DataFrame:
    """Readings that are not faulty, repeats removed."""
    sound = readings.select("lclid", "reading_time", "energy_kwh").filter(~faulty())
    return deal_out(sound, "lclid", "reading_time").distinct()


def daily_statistics(readings: DataFrame) -> DataFrame:
    """The seven statistics per meter and calendar day over sound readings.

    All of them are combined map-side; the exact median keeps the different
    values of one meter's day.
    """
    energy = F.col("energy_kwh").cast("double")
    stats = readings.groupBy("lclid", F.to_date("reading_time").alias("day")).agg(
        F.median(energy).alias("energy_median"), F.avg(energy).alias("energy_mean"), F.max(energy).alias("energy_max"),
        F.count(F.lit(1)).cast("int").alias("energy_count"), F.stddev_samp(energy).alias("energy_std"),
        F.sum(energy).alias("energy_sum"), F.min(energy).alias("energy_min"))
    return stats.select("lclid", "day", *[
        F.col(c) if c == "energy_count" else F.col(c).cast("float").alias(c) for c in stats.columns[2:]])


def fill_gaps(readings: DataFrame, longest: int = 4) -> DataFrame:
    """The energy of each meter and clock half hour, with gaps of up to ``longest`` half hours estimated.

    Missing half hours lie on the straight line between the energies before and
    after the gap.  Longer gaps stay open.  Readings are summed per half hour
    first, so a meter has at most one row per half hour of its time in the window.
    """
    step = F.expr("INTERVAL '30' MINUTE")
    timed = readings.select("lclid", F.window("reading_time", "30 minutes").alias("_slot"), "energy_kwh").select(
        "lclid", F.col("_slot.start").alias("slot_start"), "energy_kwh")
    slots = deal_out(deal_out(timed, "lclid", "slot_start").groupBy("lclid", "slot_start").agg(
        F.sum(F.col("energy_kwh").cast("double")).alias("energy_kwh")), "lclid")
    by_time = Window.partitionBy("lclid").orderBy("slot_start")
    rows = slots.withColumns({"_time": F.lag("slot_start").over(by_time), "_energy": F.lag("energy_kwh").over(by_time)})
    short = (F.col("slot_start") > F.col("_time") + step) & (F.col("slot_start") <= F.col("_time") + step * (longest + 1))
    # Every half hour after the one before the gap, up to this row's own.
    times = F.when(short, F.sequence(F.col("_time") + step, F.col("slot_start"), step)).otherwise(F.array("slot_start"))
    share = lambda i: (i + 1) / F.size(times)
    filled = F.transform(times, lambda time, i: F.struct(
        time.alias("slot_start"),
        F.when(time == F.col("slot_start"), F.col("energy_kwh")).otherwise(
            F.col("_energy") + (F.col("energy_kwh") - F.col("_energy")) * share(i)).alias("energy_kwh"),
        (time != F.col("slot_start")).alias("estimated")))
    return rows.select("lclid", F.inline(filled))


def load_shift(readings: DataFrame, households: DataFrame) -> DataFrame:
    """Each half hour's share of the energy of standard and of time-of-use households, 48 rows.

    Readings are summed per meter and half hour before the join to tariffs, so
    a meter with many readings is at most 48 rows there.
    """
    half_hour = F.hour("reading_time") * 2 + F.floor(F.minute("reading_time") / 30)
    per_meter = readings.groupBy("lclid", half_hour.cast("int").alias("slot")).agg(
        F.sum(F.col("energy_kwh").cast("double")).alias("energy"))
    tariffs = households.filter(F.col("stdortou").isin(*TARIFFS)).select("lclid", "stdortou").distinct()
    of = lambda tariff: F.sum(F.when(F.col("stdortou") == tariff, F.col("energy")))
    sums = per_meter.join(tariffs, "lclid").groupBy("slot").agg(*[of(t).alias(name) for t, name in TARIFFS.items()])
    # The window spans 48 rows.
    whole = Window.partitionBy()
    shares = readings.sparkSession.range(48).select(F.col("id").cast("int").alias("slot")).join(sums, "slot", "left").withColumns({
        name: F.try_divide(F.coalesce(F.col(name), F.lit(0.0)), F.sum(name).over(whole)) for name in TARIFFS.values()})
    clock = F.format_string("%02d:%02d", F.floor(F.col("slot") / 2), F.col("slot") % 2 * 30)
    return shares.select(clock.alias("half_hour"), *TARIFFS.values(), (F.col("tou_share") - F.col("std_share")).alias("shift"))


def unusual_days(daily: DataFrame, least_rows: int = 30, spreads: float = 6.0) -> DataFrame:
    """Meter days whose mean is more than ``spreads`` median deviations from the household's median.

    Medians are taken over counted values: a meter with very many rows has
    far fewer different means, as readings come in whole watt hours.  Households with
    fewer than ``least_rows`` rows or without spread are left out.
    """
    rows = daily.filter("lclid IS NOT NULL AND day IS NOT NULL AND abs(energy_mean) < double('infinity')").distinct().select(
        "lclid", "day", "energy_mean")
    values = rows.groupBy("lclid", F.col("energy_mean").cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    usual = values.groupBy("lclid").agg(F.percentile("value", 0.5, F.col("n")).alias("usual"), F.sum("n").alias("_rows")).filter(
        F.col("_rows") >= least_rows)
    limits = values.join(usual, "lclid").groupBy("lclid", "usual").agg(
        F.percentile(F.abs(F.col("value") - F.col("usual")), 0.5, F.col("n")).alias("spread")).filter("spread > 0")
    return rows.join(limits, "lclid").filter(
        F.abs(F.col("energy_mean").cast("double") - F.col("usual")) > spreads * F.col("spread"))
