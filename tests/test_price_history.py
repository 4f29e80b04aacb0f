"""Price periods from made-up messages that arrive late, twice, broken or without a value."""

import datetime as dt

from meterlens.streaming.price_history import price_periods, start_price_history

SCHEMA = "topic string, partition int, offset bigint, key string, value string, msg_time timestamp"


def at(hour):
    return dt.datetime(2024, 5, 1, hour)


def price(amount):
    return f'{{"product_id": "A", "discounted_price": {amount}}}'


def test_late_messages_deletions_and_restarts(spark, tmp_path):
    deliveries = [
        [(0, 1, "A", price(10), at(1)), (0, 2, "A", price(10), at(5)), (0, 3, "", price(1), at(1)), (0, 4, None, price(1), at(1)),
         (0, 5, "B", price(7), at(1)), (0, 6, "B", None, at(2)), (0, 7, "B", price(7), at(3))],
        # A late price splits the period; of two at one time the later offset counts; broken values change nothing.
        [(0, 8, "A", price(20), at(3)), (0, 9, "C", price(1), at(1)), (0, 10, "C", price("NaN"), at(1)), (0, 11, "B", '{"disc', at(4))],
        [],
    ]
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    for rows in deliveries:
        if rows:
            spark.createDataFrame([("products", *r) for r in rows], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = start_price_history(spark.readStream.schema(SCHEMA).parquet(source), out, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    assert sorted(map(tuple, price_periods(spark, out).collect()), key=str) == sorted([
        ("A", 10.0, at(1), at(3)), ("A", 20.0, at(3), at(5)), ("A", 10.0, at(5), None),
        ("B", 7.0, at(1), at(2)), ("B", 7.0, at(3), None), ("C", None, at(1), None)], key=str)
    assert [r.value for r in spark.read.parquet(f"{out}/quarantine").collect()] == ['{"disc']
