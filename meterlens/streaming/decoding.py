"""Decoding a topic stream into typed rows with a quarantine for bad values.

One streaming query reads the topic once; each micro-batch is split by
:func:`split_decoded` and written to ``<out>/decoded`` and
``<out>/quarantine`` under a ``batch=<id>`` folder.  A replayed batch
overwrites its own folder, so after a failure and restart every message is
in exactly one of the two outputs, once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterlens.streaming.topics import split_decoded, with_decoded


def start_decoding(messages: DataFrame, schema: T.StructType, out: str, checkpoint: str,
                   interval: str | None = None, query_name: str | None = None,
                   nan_is_null: bool = False) -> StreamingQuery:
    """Start a query that decodes a message stream into ``out``."""
    root = out.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = with_decoded(batch, schema, nan_is_null=nan_is_null).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            decoded, quarantine = split_decoded(rows, schema)
            decoded.write.mode("overwrite").parquet(f"{root}/decoded/batch={batch_id}")
            quarantine.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        finally:
            rows.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def decoded_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every decoded row written so far."""
    return spark.read.parquet(f"{out.rstrip('/')}/decoded").drop("batch")


def quarantined_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every message set aside so far, with its raw value."""
    return spark.read.parquet(f"{out.rstrip('/')}/quarantine").drop("batch")
