"""Whether the records of a source table reached their topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def undelivered(records: DataFrame, record_id: Column, messages: DataFrame, message_id: Column) -> DataFrame:
    """Ids found on one side only: ``record_id``, ``problem`` and how many ``records`` have the id.

    ``problem`` is 'not delivered' for ids without a message and 'unknown' for
    ids without a record.  Rows whose id is NULL are left out.  Both sides are
    counted in one aggregation, so ids that occur often are combined before the shuffle.
    """
    ids = records.select(record_id.alias("record_id"), F.lit(1).alias("_record"), F.lit(0).alias("_message")).union(
        messages.select(message_id, F.lit(0), F.lit(1)))
    counts = ids.filter("record_id IS NOT NULL").groupBy("record_id").agg(
        F.sum("_record").alias("_records"), F.sum("_message").alias("_messages"))
    return counts.filter("_records = 0 OR _messages = 0").select(
        "record_id", F.when(F.col("_messages") == 0, F.lit("not delivered")).otherwise(F.lit("unknown")).alias("problem"),
        (F.col("_records") + F.col("_messages")).alias("records"))
