"""Round trips that must keep every row and every character."""

from pyspark.sql import functions as F

from meterlens.functions.text import numeric_or_null
from meterlens.operators.meters import median_energy_by_tariff
from meterlens.session import run_folder
from meterlens.sources.files import csv_scan_typed, write_csv


def test_csv_keeps_white_space_quotes_and_commas(spark):
    texts = [" A ", 'say "hi", ok', "back\\slash", "\ttab", "a,b", '"', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    path = run_folder(spark, "csv")
    write_csv(rows, path)
    back = csv_scan_typed(spark, path, rows.schema, header=True).orderBy("i").collect()
    assert [r.t for r in back] == texts


def test_tariff_without_readings_is_kept(spark):
    daily = spark.createDataFrame([("m1", 2.0), ("m2", None)], "lclid string, energy_sum float")
    households = spark.createDataFrame([("m1", "Std"), ("m2", "ToU")], "lclid string, stdortou string")
    assert sorted(map(tuple, median_energy_by_tariff(daily, households).collect())) == [("Std", 2.0, 1), ("ToU", None, 0)]


def test_numbers_between_any_white_space(spark):
    rows = spark.createDataFrame([("\t4.1\n",), (" 5 ",), ("4 1",)], "t string")
    assert [r[0] for r in rows.select(numeric_or_null("t")).collect()] == [4.1, 5.0, None]
