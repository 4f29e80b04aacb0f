"""Forecasts of household energy for the next days with readings.

A household's days are taken in blocks of seven, counted back from its last
day.  Each day is described only by the blocks before its own and the calendar.
The last block is forecast by a model fitted on all earlier ones.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.operators.tables import deal_out
from meterlens.session import shared_root

AHEAD = 7
FEATURES = ["last", "week", "month", "same_weekday", "weekend", "ahead"]


def daily_means(daily: DataFrame) -> DataFrame:
    """``lclid, day, actual``: the mean energy of a household's rows of one day, repeated rows once."""
    rows = daily.filter("lclid IS NOT NULL AND day IS NOT NULL AND abs(energy_sum) < double('infinity')")
    return deal_out(rows, "lclid", "day").distinct().groupBy("lclid", "day").agg(F.avg(F.col("energy_sum").cast("double")).alias("actual"))


def describe_days(days: DataFrame) -> DataFrame:
    """Each household day with its ``block`` (0 is the last) and what the earlier blocks say about it.

    A household has at most one row per calendar day here, so its windows stay small.
    """
    back = F.row_number().over(Window.partitionBy("lclid").orderBy(F.desc("day"))) - 1
    numbered = deal_out(days, "lclid").withColumns({"_back": back, "n_days": F.count(F.lit(1)).over(Window.partitionBy("lclid"))}).withColumn(
        "block", F.floor(F.col("_back") / AHEAD).cast("int"))
    blocks = Window.partitionBy("lclid").orderBy("block")
    earlier = lambda n: blocks.rangeBetween(1, n)
    weekday = F.dayofweek("day")
    described = numbered.withColumns({
        "last": F.max_by("actual", "day").over(earlier(1)),
        "week": F.avg("actual").over(earlier(1)),
        "month": F.avg("actual").over(earlier(4)),
        "_same": F.avg("actual").over(Window.partitionBy("lclid", weekday).orderBy("block").rangeBetween(1, 4)),
        "ahead": (AHEAD - F.col("_back") % AHEAD).cast("double"),
    })
    return described.withColumns({
        "same_weekday": F.coalesce("_same", "month"),
        "weekend": F.when(weekday.isin(1, 7), F.col("month")).otherwise(0.0),
    }).drop("_back", "_same")


def forecast(daily: DataFrame) -> DataFrame:
    """``lclid, day, actual, prediction, naive`` for the last seven days of each household with 14 or more.

    ``naive`` repeats the last value before them.  Errors weigh less for
    households that use much, which keeps a few of them from deciding the fit.  Where
    no earlier week has one before it to learn from, the last week's mean is the forecast.
    """
    shared_root(daily.sparkSession)  # names the checkpoint folder of a local session
    described = describe_days(daily_means(daily)).filter(F.col("n_days") >= 2 * AHEAD).checkpoint()
    known = described.filter("block > 0 AND week IS NOT NULL").withColumn("_weight", 1 / (F.abs("month") + 1))
    ahead = described.filter("block = 0")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    prediction = F.col("week")
    if not known.isEmpty():
        model = LinearRegression(featuresCol="_features", labelCol="actual", weightCol="_weight", regParam=1e-6,
                                 solver="normal").fit(vectors.transform(known))
        # Sums over rows may differ in their last digits between runs; the forecast should not.
        prediction = F.round(sum((F.col(c) * float(w) for c, w in zip(FEATURES, model.coefficients)),
                                 F.lit(float(model.intercept))), 6)
    return ahead.select("lclid", "day", "actual", prediction.alias("prediction"), F.col("last").alias("naive"))


def mean_absolute_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the mean absolute error of the model and of the naive forecast."""
    return forecasts.agg(*[F.avg(F.abs(F.col(c) - F.col("actual"))).alias(f"{c}_error") for c in ("prediction", "naive")])
