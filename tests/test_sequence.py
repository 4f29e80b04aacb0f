"""The range-partitioned row index and lag/lead equal their single-task definitions."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterlens.operators.sequence import neighbour_values, ordered_index

rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 6),
                                   st.one_of(st.none(), st.integers(-3, 3))), min_size=0, max_size=40)


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, parts=st.integers(1, 9))
def test_lag_and_lead_match_pandas(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, t int, v int")
    order = [F.col("g").asc_nulls_first(), F.col("t").asc_nulls_first(), F.col("v").asc_nulls_first()]
    got = neighbour_values(df, order, {"prev2": ("v", 2), "next1": ("v", -1)}, ["g"], parts)
    pdf = pd.DataFrame(rows, columns=["g", "t", "v"], dtype=object)
    pdf["_g"] = pdf["g"].fillna("\x00")
    pdf["_t"] = pdf["t"]
    pdf["_v"] = pdf["v"].map(lambda x: -10 if x is None else x)
    pdf = pdf.sort_values(["_g", "_t", "_v"], kind="stable")
    pdf["prev2"] = pdf.groupby("_g")["v"].shift(2)
    pdf["next1"] = pdf.groupby("_g")["v"].shift(-1)
    want = [(r.g, r.t, r.v, None if pd.isna(r.prev2) else int(r.prev2),
             None if pd.isna(r.next1) else int(r.next1)) for r in pdf.itertuples()]
    have = [tuple(r) for r in got.select("g", "t", "v", "prev2", "next1").collect()]
    assert sorted(map(repr, have)) == sorted(map(repr, want))


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.integers(-5, 5), max_size=50), parts=st.integers(1, 6))
def test_index_is_gapless_and_ordered(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = ordered_index(df, [F.col("v").asc()], "i", parts).collect()
    assert sorted(r["i"] for r in got) == list(range(len(values)))
    assert [r["v"] for r in sorted(got, key=lambda r: r["i"])] == sorted(values)


def _partition_sizes(df):
    return [r["n"] for r in df.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]


def test_hot_meter_is_spread_over_ranges(spark):
    rows = spark.range(20000).select(
        F.when(F.col("id") % 10 < 9, F.lit("HOT")).otherwise(F.concat(F.lit("M"), (F.col("id") % 50).cast("string"))).alias("g"),
        (F.col("id") % 1000).alias("t"), (F.col("id") % 7).alias("v"))
    indexed = ordered_index(rows, [F.col("g").asc(), F.col("t").asc(), F.col("v").asc()], "i", 8)
    sizes = _partition_sizes(indexed)
    assert sum(sizes) == 20000 and max(sizes) < 2 * 20000 / 8


def test_copies_are_spread_over_ranges(spark):
    rows = spark.range(18000).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("v"))
    indexed = ordered_index(rows, [F.col("v").asc()], "i", 8)
    sizes = _partition_sizes(indexed)
    assert sum(sizes) == 18000 and max(sizes) < 2 * 18000 / 8


def test_large_table_with_a_column_outside_the_order(spark):
    """More rows than the range sampler reads in full."""
    rows = spark.range(60_000).select((F.col("id") * 7919 % 60_000).alias("t"), F.rand(3).alias("payload"),
                                      (F.col("id") % 3).alias("g"))
    indexed = ordered_index(rows, [F.col("t").asc()], "i", 12)
    assert indexed.where("i = t").count() == 60_000 and indexed.select("i").distinct().count() == 60_000
    order = [F.col("g").asc(), F.col("t").asc()]
    got = neighbour_values(rows, order, {"before": ("payload", 1)}, ["g"], num_partitions=12)
    want = rows.withColumn("before", F.lag("payload").over(Window.partitionBy("g").orderBy("t")))
    assert got.select(*want.columns).exceptAll(want).count() == 0 and got.count() == 60_000


def test_neighbours_need_one_exchange_of_all_rows(spark):
    rows = spark.range(5000).select((F.col("id") % 7).alias("g"), F.col("id").alias("t"))
    found = neighbour_values(rows, [F.col("g").asc(), F.col("t").asc()], {"before": ("t", 2), "after": ("t", -1)}, ["g"])
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert " Window" not in plan.replace("Window [sum(_n", "") and plan.count("Exchange rangepartitioning") - plan.count("ReusedExchange") <= 1
