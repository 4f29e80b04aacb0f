"""Daily room temperatures kept up to date while sensor rows stream in.

The running sums and counts per calendar day live in Spark's state store
(checkpointed), with no watermark: a row counts however late it arrives.
After each micro-batch the whole result, one row per day, is written as a
snapshot under ``<out>/snapshots/batch=<id>``; a replayed batch rewrites the
same snapshot.  Each snapshot also records how many rows so far arrived
late, that is, for a day earlier than the latest day already seen in an
earlier micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlens.schemas import ROOMS


def _daily_state(sensors: DataFrame, time_col: str) -> DataFrame:
    return (sensors.filter(F.col(time_col).isNotNull())
            .groupBy(F.to_date(time_col).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[F.sum(F.col(f"temperature_{r}").cast("double")).alias(f"sum_{r}") for r in ROOMS],
                 *[F.count(f"temperature_{r}").alias(f"n_{r}") for r in ROOMS]))


def start_daily_temperature(sensors: DataFrame, out: str, checkpoint: str, time_col: str = "timestamp",
                            interval: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start the streaming aggregation of daily temperatures into ``out``."""
    root = out.rstrip("/")
    spark = sensors.sparkSession

    def write_snapshot(state: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            previous = spark.read.parquet(f"{root}/snapshots/batch={batch_id - 1}")
            prev_rows = previous.select("day", F.col("rows").alias("_old"))
            prev_late = previous.agg(F.max("late_rows")).first()[0] or 0
            prev_max = previous.agg(F.max("day")).first()[0]
        else:
            prev_rows = None
            prev_late, prev_max = 0, None
        snap = state
        if prev_rows is not None and prev_max is not None:
            grown = (state.join(prev_rows, "day", "left")
                     .filter(F.col("day") < F.lit(prev_max))
                     .agg(F.sum(F.col("rows") - F.coalesce(F.col("_old"), F.lit(0)))).first()[0] or 0)
        else:
            grown = 0
        snap = snap.withColumn("late_rows", F.lit(int(prev_late) + int(grown)).cast("bigint"))
        snap.write.mode("overwrite").parquet(f"{root}/snapshots/batch={batch_id}")

    writer = (_daily_state(sensors, time_col).writeStream.outputMode("complete")
              .foreachBatch(write_snapshot).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def _latest(spark: SparkSession, out: str) -> DataFrame:
    snaps = spark.read.parquet(f"{out.rstrip('/')}/snapshots")
    last = snaps.agg(F.max("batch").alias("batch"))
    return snaps.join(F.broadcast(last), "batch").drop("batch")


def daily_temperature(spark: SparkSession, out: str) -> DataFrame:
    """The latest daily averages: ``day`` and ``avg_temperature_<room>``."""
    latest = _latest(spark, out)
    return latest.select("day", *[F.try_divide(F.col(f"sum_{r}"), F.col(f"n_{r}")).alias(f"avg_temperature_{r}")
                                  for r in ROOMS])


def late_rows(spark: SparkSession, out: str) -> int:
    """Rows that arrived for a day earlier than one already seen, so far."""
    return int(_latest(spark, out).agg(F.max("late_rows")).first()[0] or 0)
