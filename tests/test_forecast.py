"""Forecasts use nothing of the days they are for, and beat repeating the last value."""

import pytest
from pyspark.sql import functions as F

from meterlens.operators.forecast import daily_means, describe_days, forecast, mean_absolute_errors
from meterlens.sources.files import read_table
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def daily(spark, tables):
    return read_table(spark, tables, "daily_energy")


def test_better_than_the_last_value(spark):
    forecasts = forecast(read_table(spark, data_dir("sf0.01"), "daily_energy"))
    assert forecasts.count() >= 300
    assert forecasts.filter("prediction IS NULL OR isnan(prediction)").count() == 0
    errors = mean_absolute_errors(forecasts).first()
    assert errors["prediction_error"] < errors["naive_error"]


def test_held_out_days_do_not_matter(daily):
    before = {(r["lclid"], r["day"]): r["prediction"] for r in forecast(daily).collect()}
    held_out = forecast(daily).select("lclid", "day", F.lit(True).alias("_held"))
    changed = daily.join(held_out, ["lclid", "day"], "left").withColumn(
        "energy_sum", F.when(F.col("_held"), F.col("energy_sum") * 3 + 50).otherwise(F.col("energy_sum"))).drop("_held")
    after = {(r["lclid"], r["day"]): r["prediction"] for r in forecast(changed).collect()}
    assert after == pytest.approx(before, abs=1e-5)


def test_too_few_days_to_learn_from(spark, daily):
    """Made-up households of 14 and of 13 days."""
    rows = spark.range(27).select(
        F.when(F.col("id") < 14, "A").otherwise("B").alias("lclid"),
        F.date_add(F.lit("2012-01-01").cast("date"), F.col("id").cast("int")).alias("day"), F.lit(2.0).alias("energy_sum"))
    found = forecast(rows).collect()
    assert [(r["lclid"], r["prediction"], r["naive"]) for r in found] == [("A", 2.0, 2.0)] * 7


def test_days_are_described_in_many_parts(spark, daily):
    """However small they are when shuffled, adaptive execution must not merge them."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert daily_means(daily).rdd.getNumPartitions() == describe_days(daily_means(daily)).rdd.getNumPartitions() == parts
