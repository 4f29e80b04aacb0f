"""A set of hashes as bits, small enough to go along with every task.

It tells most values that are not in the set without a join; those that share
a bit with one of the set pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26  # bits, 8 MB in all


def hash_bits(rows: DataFrame, name: str) -> DataFrame:
    """One row with a bit for each of ``SLOTS`` places, set for those of the 64-bit hashes in column ``name``."""
    place = F.pmod(name, F.lit(SLOTS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    empty = rows.sparkSession.range(SLOTS // 64).select("id", F.lit(0).cast("long").alias("bits"))
    return rows.select(F.floor(place / 64).alias("id"), bit.alias("bits")).union(empty).groupBy("id").agg(
        F.bit_or("bits").alias("bits")).agg(F.sort_array(F.collect_list(F.struct("id", "bits"))).alias("all")).select(
        F.col("all.bits").alias("bits"))


def has_bit(bits: Column, value: Column) -> Column:
    """Whether the bit of a 64-bit hash is set in the array ``bits``."""
    place = F.pmod(value, F.lit(SLOTS))
    word = F.get(bits, F.floor(place / 64).cast("int"))
    return F.call_function("shiftright", word, (place % 64).cast("int")) % 2 != 0
