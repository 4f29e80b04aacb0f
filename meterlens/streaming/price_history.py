"""The price history of products, kept from a topic of product messages.

Each micro-batch adds the prices that its messages state, and deletions, to the
saved table ``<out>/prices``, in a folder of its own that a replay writes anew.
A message may arrive late and split any period, so every stated price is kept,
without the rest of its message; periods are drawn when the history is read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterlens.operators.sequence import neighbour_values
from meterlens.streaming.topics import decode_value

PRICE = T.StructType([T.StructField("discounted_price", T.DoubleType())])


def last_stated(prices: DataFrame) -> DataFrame:
    """Of the messages of a key with one time only the last by partition and offset."""
    return prices.groupBy("key", "msg_time").agg(F.max_by(F.struct("place", "product"), "place").alias("_last")).select(
        "key", "msg_time", "_last.place", "_last.product")


def start_price_history(messages: DataFrame, out: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Start keeping the prices of a message stream in ``<out>/prices``.

    Messages without a key are left out.  Values that are no JSON object go to
    ``<out>/quarantine`` and change nothing.
    """
    root = out.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        read = batch.filter("key <> ''").withColumn(
            "product", decode_value(F.col("value"), PRICE, nan_is_null=True)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            broken = F.col("value").isNotNull() & F.col("product").isNull()
            read.filter(broken).drop("product").write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
            stated = read.filter(~broken).select("key", "msg_time", F.struct("partition", "offset").alias("place"), "product")
            last_stated(stated).write.mode("overwrite").parquet(f"{root}/prices/batch={batch_id}")
        finally:
            read.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def price_periods(spark: SparkSession, out: str) -> DataFrame:
    """One row per key and period of unchanged price; ``valid_to`` is NULL while the price holds.

    A deletion ends a period, and the next message starts another one, even at
    the same price.
    """
    stated = last_stated(spark.read.parquet(f"{out.rstrip('/')}/prices")).select(
        "key", "msg_time", F.col("product").isNull().alias("deleted"), F.col("product.discounted_price").alias("discounted_price"))
    order = [F.col("key").asc(), F.col("msg_time").asc()]
    before = neighbour_values(stated, order, {"_deleted": ("deleted", 1), "_price": ("discounted_price", 1)}, ["key"])
    goes_on = F.col("deleted").eqNullSafe(F.col("_deleted")) & F.col("discounted_price").eqNullSafe(F.col("_price"))
    changes = before.filter(~goes_on).select(*stated.columns)
    return neighbour_values(changes, order, {"valid_to": ("msg_time", -1)}, ["key"]).filter("NOT deleted").select(
        "key", "discounted_price", F.col("msg_time").alias("valid_from"), "valid_to")
