"""Hand-written rows for the semantic traps of each operator."""

import datetime as dt
import math

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.functions.calendar import with_day_type, with_season
from meterlens.functions.text import coerce_and_fill, coerce_numeric, parse_prices, rows_to_json
from meterlens.operators import meters, profiles, quality, sensors
from meterlens.schemas import DAILY_ENERGY, HOUSEHOLDS, HOURLY_PROFILES, SENSOR_RECORDS


def daily(spark, rows):
    full = [{"lclid": r[0], "day": r[1], "energy_sum": r[2], "energy_max": r[3] if len(r) > 3 else None}
            for r in rows]
    return spark.createDataFrame(
        [tuple(d.get(f.name) for f in DAILY_ENERGY.fields) for d in full], DAILY_ENERGY)


def day(n):
    return dt.date(2013, 1, n)


def test_low_run_of_three(spark):
    df = daily(spark, [("A", day(i), 0.05) for i in (1, 2, 3)])
    assert [tuple(r) for r in meters.low_consumption_days(df).collect()] == [("A", 1)]
    assert meters.low_consumption_streaks(df).count() == 0


def test_low_run_of_five(spark):
    df = daily(spark, [("A", day(i), 0.05) for i in (1, 2, 3, 4, 5)])
    assert [tuple(r) for r in meters.low_consumption_days(df).collect()] == [("A", 3)]
    assert [tuple(r) for r in meters.low_consumption_streaks(df).collect()] == [("A", day(1), day(5), 5)]


def test_low_days_with_calendar_gaps(spark):
    df = daily(spark, [("A", day(i), 0.05) for i in (1, 3, 5)])
    assert [tuple(r) for r in meters.low_consumption_days(df).collect()] == [("A", 1)]
    assert meters.low_consumption_streaks(df).count() == 0


def test_streak_needs_every_row_of_a_day_low(spark):
    rows = [("A", day(i), 0.05) for i in (1, 2, 3, 4, 5)] + [("A", day(3), 0.5)]
    assert meters.low_consumption_streaks(daily(spark, rows)).count() == 0


def test_neighbours_over_small_buckets_match_window(spark):
    rows = [("A", day(i % 9 + 1), float(i % 4) / 10) for i in range(40)] + [("B", day(2), None), (None, day(1), 1.0)]
    df = daily(spark, rows)
    small = meters.neighbour_days(df, num_partitions=5)
    from pyspark.sql import Window
    w = Window.partitionBy("lclid").orderBy(*[F.col(c).asc_nulls_first() for c in meters.NEIGHBOUR_ORDER])
    expected = (df.filter(F.col("lclid").isNotNull())
                .select("lclid", "day", "energy_sum", F.lag("energy_sum").over(w).alias("prev_day"),
                        F.lead("energy_sum").over(w).alias("next_day")))
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_all_null_household_total_is_null(spark):
    df = daily(spark, [("A", day(1), None), ("A", day(2), None), ("B", day(1), 1.5)])
    got = {r["lclid"]: r["total_energy_consumption"] for r in meters.total_energy_per_household(df).collect()}
    assert got == {"A": None, "B": 1.5}


def test_peak_threshold_is_strict(spark):
    df = daily(spark, [("A", day(1), 1.0, 5.0), ("B", day(1), 1.0, 5.5)])
    assert [r["lclid"] for r in meters.peak_households(df).collect()] == ["B"]


def test_reading_without_household_is_left_out(spark):
    df = daily(spark, [("A", day(1), 1.0), ("Z", day(1), 100.0)])
    df = df.withColumn("energy_mean", F.col("energy_sum"))
    households = spark.createDataFrame([("A", "Std", "ACORN-A", "Affluent", "block_0")], HOUSEHOLDS)
    assert [tuple(r) for r in meters.avg_by_tariff(df, households).collect()] == [("Std", 1.0)]


def test_repeated_household_rows_count_again(spark):
    df = daily(spark, [("A", day(1), 1.0), ("B", day(1), 3.0)]).withColumn("energy_mean", F.col("energy_sum"))
    households = spark.createDataFrame(
        [("A", "Std", None, None, None), ("A", "Std", None, None, None), ("B", "Std", None, None, None)], HOUSEHOLDS)
    assert [tuple(r) for r in meters.avg_by_tariff(df, households).collect()] == [("Std", 5.0 / 3)]


def test_top_k_tie_keeps_smaller_id(spark):
    rows = [(f"M{i:02d}", day(1), 1.0) for i in range(12)]
    df = daily(spark, rows).withColumn("energy_count", F.lit(48))
    got = [r["lclid"] for r in meters.top_households_by_readings(df, 10).collect()]
    assert got == [f"M{i:02d}" for i in range(10)]


def test_day_types(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),), (None,)],
                               "day date")
    assert [r["day_type"] for r in with_day_type(df).collect()] == ["weekend", "weekend", "weekday", "weekday"]


def sensor_rows(spark, humidities, start=dt.datetime(2023, 3, 6, 23, 0)):
    rows = []
    for i, h in enumerate(humidities):
        values = {c: None for c in SENSOR_RECORDS.fieldNames()}
        values["timestamp"] = start + dt.timedelta(minutes=15 * i)
        values["humidity_salon"] = h
        rows.append(tuple(values[c] for c in SENSOR_RECORDS.fieldNames()))
    return spark.createDataFrame(rows, SENSOR_RECORDS)


def test_humidity_change_over_four_rows(spark):
    df = sensor_rows(spark, [50.0, 50.0, 50.0, 50.0, 60.0, 60.5])
    got = [tuple(r) for r in sensors.humidity_changes(df).collect()]
    assert len(got) == 1
    assert got[0][1] == "Salon" and math.isclose(got[0][4], 10.5)


def test_humidity_lag_over_small_buckets_equals_global_lag(spark):
    values = [float(i * 7 % 13) for i in range(30)]
    df = sensor_rows(spark, values)
    shuffled = df.orderBy(F.rand(3)).union(df.limit(2))
    got = sensors.humidity_lag(shuffled, 4, num_partitions=3)
    from pyspark.sql import Window
    w = Window.orderBy(*sensors.series_order())
    expected = shuffled.select("*", F.lag("humidity_salon", 4).over(w).alias("prev_humidity_salon"))
    assert sorted(((r["timestamp"], r["humidity_salon"], r["prev_humidity_salon"]) for r in got.collect()),
                  key=str) == sorted(((r["timestamp"], r["humidity_salon"], r["prev_humidity_salon"])
                                      for r in expected.collect()), key=str)


def test_stack_rooms_keeps_nulls(spark):
    df = sensor_rows(spark, [None])
    assert sensors.stack_rooms(df, "humidity").count() == 4


def profile_row(**overrides):
    values = {c: 1.0 for c in HOURLY_PROFILES.fieldNames()[5:]}
    values.update({"IDENTIFICADOR": "1", "ANOMES": "201401", "CNAE": "T1", "PRODUCTO": "P1", "MERCADO": "M1"})
    values.update(overrides)
    return tuple(values[c] for c in HOURLY_PROFILES.fieldNames())


def test_subtract_removes_negatives_and_repeats_but_keeps_null_rows(spark):
    rows = [profile_row(), profile_row(), profile_row(ACTIVA_H2=None), profile_row(ACTIVA_H3=-1.0)]
    df = spark.createDataFrame(rows, HOURLY_PROFILES)
    got = profiles.subtract_negative_rows(df)
    assert got.count() == 2
    assert got.filter(F.col("ACTIVA_H2").isNull()).count() == 1
    assert got.exceptAll(df.subtract(profiles.negative_rows(df))).count() == 0


def test_row_with_null_hour_adds_nothing_to_top_consumers(spark):
    rows = [profile_row(IDENTIFICADOR="1"), profile_row(IDENTIFICADOR="1", ANOMES="201402", ACTIVA_H5=None)]
    df = profiles.clean_profiles(spark.createDataFrame(rows, HOURLY_PROFILES))
    assert [tuple(r) for r in profiles.top_consumers(df).collect()] == [("1", 24.0)]


def test_missing_counts_by_type(spark):
    df = spark.createDataFrame([("NaN", None), ("", float("nan")), (None, 1.0)], "s string, d double")
    got = {r["column_name"]: r["missing_count"] for r in quality.missing_counts(df).collect()}
    assert got == {"s": 1, "d": 2}


def test_price_parsing(spark):
    df = spark.createDataFrame([("₹1,099",), ("64%",), ("-5",), ("free",), ("1.2.3",), ("₹1,099.00",), (None,)],
                               "discounted_price string")
    got = [r[0] for r in parse_prices(df, ["discounted_price"]).collect()]
    assert got == [1099.0, 64.0, 5.0, None, None, 1099.0, None]


def test_rating_coercion(spark):
    df = spark.createDataFrame([("4.1",), ("unrated",), ("1d",), ("NaN",), ("|",), (" 3.5 ",), (None,)], "rating string")
    assert [r[0] for r in coerce_numeric(df, "rating").collect()] == [4.1, None, None, None, None, 3.5, None]


def test_rating_count_fill(spark):
    df = spark.createDataFrame([("992",), ("24,269",), (None,), ("",)], "rating_count string")
    assert [r[0] for r in coerce_and_fill(df).collect()] == [992.0, 0.0, 0.0, 0.0]
    assert [r[0] for r in coerce_and_fill(df, strip_commas=True).collect()] == [992.0, 24269.0, 0.0, 0.0]


def test_json_keeps_null_fields(spark):
    import json
    df = spark.createDataFrame([("B01", None, "a \"quote\"\nline é")], "product_id string, rating double, name string")
    value = df.select(rows_to_json(df)).first()[0]
    assert json.loads(value) == {"product_id": "B01", "rating": None, "name": "a \"quote\"\nline é"}


def test_seasons(spark):
    df = spark.createDataFrame([(m,) for m in ["201412", "201503", "201508", "201511", "201513", None, "2014-7"]],
                               "ANOMES string")
    got = [r["SEASON"] for r in with_season(df).collect()]
    assert got == ["winter", "spring", "summer", "autumn", "unknown", "unknown", "unknown"]


def test_season_agrees_with_a_python_rule(spark):
    def rule(text):
        if text is None or len(text) < 2 or not text[-2:].isdigit():
            return "unknown"
        m = int(text[-2:])
        return ("winter" if m in (12, 1, 2) else "spring" if 3 <= m <= 5 else "summer" if 6 <= m <= 8
                else "autumn" if 9 <= m <= 11 else "unknown")
    months = [f"2014{m:02d}" for m in range(0, 100)] + ["x", "", "1", None, "20141a"]
    df = spark.createDataFrame([(m,) for m in months], "ANOMES string")
    assert [r["SEASON"] for r in with_season(df).collect()] == [rule(m) for m in months]


def test_rows_kept_whole_by_describe(spark):
    df = spark.createDataFrame([Row(a=1.0), Row(a=None), Row(a=3.0)])
    got = quality.describe_columns(df).first()
    assert (got["count"], got["mean"], got["min"], got["max"]) == (2, 2.0, 1.0, 3.0)


def test_inferred_csv_reads_quoted_commas_quotes_and_newlines(spark, tmp_path):
    from meterlens.sources.files import csv_scan_inferred
    path = tmp_path / "products.csv"
    # Made-up product rows for the test.
    path.write_text('product_id,product_name,rating\nB01,"Fan, 2 ""speed""\nmodel",4.1\nB02,Plain,3\n',
                    encoding="utf-8")
    rows = csv_scan_inferred(spark, str(path), multiline=True).collect()
    assert [(r["product_id"], r["product_name"]) for r in rows] == [("B01", 'Fan, 2 "speed"\nmodel'), ("B02", "Plain")]


def test_sql_over_a_view(spark):
    from meterlens.sources.catalog import sql_over_view
    df = spark.createDataFrame([("T1", 1.0), ("T1", 3.0), ("T2", 5.0)], "CNAE string, v double")
    got = sql_over_view(df, "profile_values", "SELECT CNAE, avg(v) AS v FROM profile_values GROUP BY CNAE ORDER BY CNAE")
    assert [tuple(r) for r in got.collect()] == [("T1", 2.0), ("T2", 5.0)]


def test_tick_gaps_ignore_daylight_saving(spark):
    base = dt.datetime(2023, 3, 26, 1, 0)
    times = [base + dt.timedelta(minutes=15 * i) for i in range(12) if i != 6]
    df = spark.createDataFrame([(t,) + (None,) * 12 for t in times], SENSOR_RECORDS)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        got = [tuple(r) for r in sensors.tick_gaps(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(dt.datetime(2023, 3, 26, 2, 15), dt.datetime(2023, 3, 26, 2, 45), 1)]


def test_json_table_keeps_objects_with_a_wrong_typed_field(spark, tmp_path):
    from meterlens.sources.catalog import create_database, json_table
    # Made-up lines: the third and the last three are no complete objects.
    lines = ['{"a": 1, "b": "x"}', '{"a": "many", "b": "y"}', '{"a": 3, "b": ', '{"a": "none"}', '{}', '[1]', '7', 'text']
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "part-0.json").write_text("\n".join(lines), encoding="utf-8")
    create_database(spark, "typed_test", str(tmp_path / "db"))
    table = json_table(spark, "typed_test.t", T.StructType.fromDDL("a int, b string"), str(tmp_path / "landed"))
    assert table.count() == 4
    assert sorted(map(repr, map(tuple, table.collect()))) == sorted(map(repr, [(1, "x"), (None, "y"), (None, None), (None, None)]))


def test_product_csv_tells_empty_text_from_null(spark, tmp_path):
    from meterlens.plans.ingest import read_products_csv
    from meterlens.schemas import PRODUCTS_RAW
    from meterlens.sources.files import write_csv
    rows = [tuple("" if i % 2 else None for i in range(len(PRODUCTS_RAW))), tuple("a\n\"b\"," for _ in PRODUCTS_RAW)]
    write_csv(spark.createDataFrame(rows, PRODUCTS_RAW), str(tmp_path / "csv"))
    assert sorted(map(repr, map(tuple, read_products_csv(spark, str(tmp_path / "csv")).collect()))) == sorted(map(repr, rows))
