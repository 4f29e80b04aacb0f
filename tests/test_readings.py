"""Half-hourly series: gaps, and parts that stay small."""

import datetime as dt

from meterlens.operators.readings import fill_gaps, sound_readings


def test_gaps_are_filled_in_many_small_parts(spark):
    time = lambda hour, minute: dt.datetime(2013, 1, 1, hour, minute)
    rows = [("a", time(0, 5), 1.0), ("a", time(0, 5), 1.0), ("a", time(0, 20), 1.0), ("a", time(1, 30), 5.0), ("b", time(9, 0), 2.0),
            (None, time(1, 0), 1.0)]
    sound = sound_readings(spark.createDataFrame(rows, "lclid string, reading_time timestamp_ntz, energy_kwh float"))
    filled = fill_gaps(sound)
    assert sorted(map(tuple, filled.collect())) == [
        ("a", time(0, 0), 2.0, False), ("a", time(0, 30), 3.0, True), ("a", time(1, 0), 4.0, True), ("a", time(1, 30), 5.0, False),
        ("b", time(9, 0), 2.0, False)]
    # However small they are when shuffled, adaptive execution must not merge them.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sound.rdd.getNumPartitions() == filled.rdd.getNumPartitions() == parts
