"""Jobs without expected-result SQL, checked by exact round trips against the input rows."""

import json
import math
from collections import Counter

import pytest

from meterlens.plans import products, sensors
from meterlens.schemas import SENSOR_VALUE_COLUMNS
from tests.oracle import duck

CLEAN_SQL = (
    "SELECT product_id, product_name, category, "
    + ", ".join(f"{products.price_number_sql(c)} AS {c}" for c in ("discounted_price", "actual_price",
                                                                  "discount_percentage"))
    + f", {products.plain_number_sql('rating')} AS rating, "
      f"coalesce({products.plain_number_sql('rating_count')}, 0.0) AS rating_count, about_product FROM products")


def _canon(values):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in values)


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_json_rows_parse_back_to_clean_rows(spark, folder):
    expected = Counter(_canon(r) for r in duck(folder).execute(CLEAN_SQL).fetchall())
    got = Counter()
    for r in products.rows_to_json_job(spark, folder).collect():
        obj = json.loads(r["value"])
        assert list(obj) == products.PRODUCT_COLUMNS
        assert obj["product_id"] == r["product_id"]
        got[_canon(obj[c] for c in products.PRODUCT_COLUMNS)] += 1
    assert got == expected


def test_product_messages_keyed_by_id(spark, folder):
    rows = products.product_messages(spark, folder).collect()
    assert len(rows) == duck(folder).execute("SELECT count(*) FROM products").fetchone()[0]
    for r in rows:
        assert r["key"] == (json.loads(r["value"])["product_id"] or "")


def test_publish_twice_gives_every_message_twice(spark, tables):
    sent = Counter((r["key"], r["value"]) for r in products.product_messages(spark, tables).collect())
    back = products.publish_twice(spark, tables).collect()
    assert Counter((r["key"], r["value"]) for r in back) == Counter({k: 2 * n for k, n in sent.items()})
    assert {r["topic"] for r in back} == {"products"}
    parts = {}
    for r in back:
        if r["key"]:
            assert parts.setdefault(r["key"], r["partition"]) == r["partition"]


def test_sequence_keys_number_rows_in_time_order(spark, folder):
    rows = sensors.key_by_sequence(spark, folder).collect()
    source = duck(folder).execute(
        "SELECT strftime(timestamp, '%Y-%m-%d %H:%M:%S'), " + ", ".join(SENSOR_VALUE_COLUMNS)
        + " FROM sensor_records ORDER BY timestamp NULLS LAST, "
        + ", ".join(f"{c} NULLS FIRST" for c in SENSOR_VALUE_COLUMNS)).fetchall()
    numbered = sorted(rows, key=lambda r: int(r["key"].split("_")[1]))
    assert [r["key"] for r in numbered] == [f"record_{i}" for i in range(len(source))]
    for r, want in zip(numbered, source):
        obj = json.loads(r["value"])
        assert list(obj) == ["record_datetime"] + SENSOR_VALUE_COLUMNS
        got = [obj["record_datetime"]] + [obj[c] for c in SENSOR_VALUE_COLUMNS]
        for a, b in zip(got, want):
            assert (a is None and b is None) or a == b or math.isclose(a, b, rel_tol=1e-6)
