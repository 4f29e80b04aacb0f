"""Plan shape: no Python in the plans, one scan where one suffices, no hot windows."""

import inspect
import re

import pytest

from meterlens.plans import meters, products, profiles, sensors


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs(*modules, skip=()):
    found = []
    for module in modules:
        for name in sorted(dir(module)):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and name not in skip and list(inspect.signature(fn).parameters) == ["spark", "folder"]):
                found.append(fn)
    return found


# Every batch job of these modules (publishing writes and titles are compared in Python, so these are left out).
BATCH_JOBS = _jobs(meters, profiles, sensors, products, skip=("publish_twice", "similar_products"))


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plan(spark, tables, job):
    text = plan(job(spark, tables))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_worst_air_reads_the_table_once(spark, tables):
    text = plan(sensors.worst_air_quality(spark, tables))
    assert text.count("FileScan parquet") == 1 or text.count("Scan parquet") == 1
    assert "TakeOrderedAndProject" in text


def test_row_order_needs_no_window_over_rows(spark, tables):
    for df in (meters.neighbour_days(spark, tables), sensors.humidity_lag(spark, tables)):
        text = plan(df)
        assert "lag(" not in text and "lead(" not in text


def test_scan_prunes_and_pushes_filters(spark, tables):
    df = meters.peak_households(spark, tables)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(lclid)" in text
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(n.split(":")[0] for n in read_schema.split(",")) == {"lclid", "energy_max"}
