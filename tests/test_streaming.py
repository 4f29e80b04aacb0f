"""Publishing, landing, restarts and decoding through the file transport."""

import datetime as dt
import glob
import json
import os

import pytest

from meterlens.schemas import SENSOR_RECORDS
from meterlens.session import run_folder
from meterlens.streaming import sensor_stream


def messages(spark, start, n):
    return spark.createDataFrame([(f"k{i % 7}", json.dumps({"n": i})) for i in range(start, start + n)],
                                 "key string, value string")


def _add_to_log(spark, work, start, n):
    rows = [(t, i % 2, i, None if i % 9 == 0 else f"{t} {i} é") for t in "ab" for i in range(start, start + n)]
    spark.createDataFrame(rows, "topic string, partition int, offset long, value string").write.mode("append").parquet(f"{work}/log")
    return {t: [(p, str(v)) for topic, p, _, v in rows if topic == t] for t in "ab"}


def test_streamed_daily_temperature_counts_late_rows(spark):
    work = run_folder(spark, "test-sensor-stream")
    base = dt.datetime(2023, 3, 6, 12, 0)
    def rows(days, temp):
        out = []
        for d in days:
            v = {c: None for c in SENSOR_RECORDS.fieldNames()}
            v["timestamp"] = base + dt.timedelta(days=d)
            v["temperature_salon"] = temp
            out.append(tuple(v[c] for c in SENSOR_RECORDS.fieldNames()))
        return spark.createDataFrame(out, SENSOR_RECORDS)
    source = f"{work}/source"
    rows([0, 1], 10.0).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(SENSOR_RECORDS).option("maxFilesPerTrigger", "1").parquet(source)
    q = sensor_stream.start_daily_temperature(stream, f"{work}/out", f"{work}/ckpt")
    q.awaitTermination()
    rows([0], 20.0).coalesce(1).write.mode("append").parquet(source)
    for _ in range(2):
        q = sensor_stream.start_daily_temperature(stream, f"{work}/out", f"{work}/ckpt")
        q.awaitTermination()
        assert q.exception() is None
    got = {r["day"]: r["avg_temperature_salon"] for r in sensor_stream.daily_temperature(spark, f"{work}/out").collect()}
    assert got == {dt.date(2023, 3, 6): 15.0, dt.date(2023, 3, 7): 10.0}
    assert sensor_stream.late_rows(spark, f"{work}/out") == 1
