"""Operators written for scale equal their plain single-expression definitions."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from meterlens.operators import profiles, sensors
from meterlens.schemas import HOURLY_PROFILES, ROOM_LABELS, ROOMS, SENSOR_RECORDS

small_float = st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 0.5, 2.0]))


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)),
                               st.lists(small_float, min_size=12, max_size=12)), max_size=12))
def test_stack_rooms_equals_union_all(spark, rows):
    base = dt.datetime(2023, 3, 6)
    data = [((base + dt.timedelta(hours=h)) if h is not None else None, *vals) for h, vals in rows]
    df = spark.createDataFrame(data, SENSOR_RECORDS)
    stacked = sensors.stack_rooms(df, "humidity")
    union = None
    for r in ROOMS:
        part = df.selectExpr("timestamp AS record_datetime", f"'{ROOM_LABELS[r]}' AS location",
                             f"humidity_{r} AS value")
        union = part if union is None else union.unionAll(part)
    assert sorted(map(repr, stacked.collect())) == sorted(map(repr, union.collect()))


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["1", "2"]), st.lists(small_float, min_size=3, max_size=3)),
                     max_size=10))
def test_subtract_negative_rows_equals_subtract(spark, rows):
    names = HOURLY_PROFILES.fieldNames()
    data = []
    for ident, (a, b, c) in rows:
        values = {n: 1.0 for n in names[5:]}
        values.update({"IDENTIFICADOR": ident, "ANOMES": "201401", "CNAE": "T1", "PRODUCTO": "P1",
                       "MERCADO": "M1", "ACTIVA_H1": a, "ACTIVA_H12": b, "ACTIVA_H24": c})
        data.append(tuple(values[n] for n in names))
    df = spark.createDataFrame(data, HOURLY_PROFILES)
    ours = profiles.subtract_negative_rows(df)
    plain = df.subtract(profiles.negative_rows(df))
    assert sorted(map(repr, ours.collect())) == sorted(map(repr, plain.collect()))
