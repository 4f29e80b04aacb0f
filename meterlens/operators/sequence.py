"""Row order at scale: a gapless global index and lag/lead without hot partitions.

A window with no partition key, or one keyed by a skewed column, sends a
whole group to one task.  These helpers keep every task bounded instead:

1. ``ordered_index`` range-partitions the rows by the full order, sorts each
   range, numbers rows inside it, and adds the row counts of all earlier
   ranges (a table with one row per partition, so its broadcast is bounded by
   the partition count).  The result is the 0-based position of every row in
   the total order, with no gaps.
2. ``neighbour_values`` shifts columns inside each sorted range, as Arrow
   columns, since a window would send all rows through a second exchange.
   Rows whose neighbour is in another range look it up among the first and
   last ``k`` rows of all ranges, which are broadcast: at most ``2k`` rows
   per range, whatever the key distribution.

Rows that tie on the given order are ordered by their other columns, so every
column needs a type that can be sorted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def ordered_index(df: DataFrame, order: Sequence[Column], index_col: str = "_seq",
                  num_partitions: int | None = None, ends: int = 0) -> DataFrame:
    """Add ``index_col``: the row's 0-based position in the total order ``order``.

    With ``ends``, also add ``_end``: whether the row is among so many first or
    last ones of its range.  Rows of a range stay together and in order.

    The per-partition counts and the numbered rows read the same range
    exchange (Spark reuses it within the query), and an exchange with an
    explicit partition count is never coalesced by adaptive execution, so
    both see the same partitions.
    """
    if df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        raise ValueError("ordered_index needs spark.sql.exchange.reuse=true")
    n = _partitions(df, num_partitions)
    # Every column takes part in the order, so neither branch can do without
    # one: with different columns their exchanges would differ, and each would
    # draw its own range borders.  Rows equal in all columns are broken by
    # their input position, which splits a large group of copies over ranges.
    order = [*order, *(F.col(f"`{c}`").asc() for c in df.columns), F.col("_tie").asc()]
    ranged = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(n, *order)
    # One row per range partition: its row count, counted before any sort.
    counts = ranged.groupBy(F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Inside a sorted range partition, monotonically_increasing_id is the
    # partition index (high bits) and the row's position (low bits).
    tagged = ranged.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS).cast("int"))
              .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
              .drop("_mid"))
    placed = (tagged.join(F.broadcast(starts), "_part")
              .withColumn(index_col, F.col("_start") + F.col("_local")))
    if ends:
        placed = placed.withColumn("_end", (F.col("_local") < ends) | (F.col("_local") >= F.col("_n") - ends))
    return placed.drop("_part", "_local", "_start", "_n", "_tie")


def shift_batches(batches: Iterator[pa.RecordBatch], shifts: dict[str, tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Append the values of ``shifts`` to the ordered rows of one range; rows outside the range give NULL.

    Only the rows within reach of the next batch are held back.
    """
    reach = max(abs(offset) for _, offset in shifts.values())
    rows, done = None, 0  # rows at hand, and how many of the first ones have been given out
    for batch in chain(batches, [None]):
        if batch is not None:
            new = pa.Table.from_batches([batch])
            rows = new if rows is None else pa.concat_tables([rows, new]).combine_chunks()
        if rows is None:
            return
        ready = rows.num_rows - (reach if batch is not None else 0)
        if ready <= done:
            continue
        out = rows.slice(done, ready - done)
        for name, (source, offset) in shifts.items():
            place = np.arange(done, ready) - offset
            outside = (place < 0) | (place >= rows.num_rows)
            out = out.append_column(name, rows[source].take(pa.array(place, mask=outside)))
        yield from out.combine_chunks().to_batches()
        first = max(0, ready - reach)
        rows, done = rows.slice(first), ready - first


def neighbour_values(df: DataFrame, order: Sequence[Column], values: dict[str, tuple[str, int]],
                     partition_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add lag/lead columns over a total order, within groups of ``partition_cols``.

    ``values`` maps each new column to ``(source column, offset)``: a positive
    offset looks that many rows back (lag), a negative one forward (lead).
    Rows of another group, or past either end, give NULL.  The order must
    start with ``partition_cols`` so that each group is contiguous.
    """
    if not values:
        return df
    reach = max(abs(offset) for _, offset in values.values())
    indexed = ordered_index(df, order, "_seq", num_partitions, ends=reach)
    needed = sorted({source for source, _ in values.values()} | set(partition_cols))
    offsets = sorted({offset for _, offset in values.values()})
    shifts = {f"_{i}_{c}": (c, offset) for i, offset in enumerate(offsets) for c in ["_seq", *needed]}
    rows = indexed.drop("_end")
    fields = {f.name: f.dataType for f in rows.schema}
    schema = T.StructType([*rows.schema, *(T.StructField(name, fields[source]) for name, (source, _) in shifts.items())])
    out = rows.mapInArrow(lambda batches: shift_batches(batches, shifts), schema)
    added = {}
    for i, offset in enumerate(offsets):
        ends = indexed.where("_end").select((F.col("_seq") + offset).alias("_at"), *(F.col(f"`{c}`").alias(f"_end_{i}_{c}") for c in needed),
                                            F.lit(True).alias(f"_end_{i}"))
        here = F.col(f"_{i}__seq").isNotNull()
        out = out.join(F.broadcast(ends), F.when(~here, F.col("_seq")) == F.col("_at"), "left").drop("_at")
        at = lambda c: F.when(here, F.col(f"`_{i}_{c}`")).otherwise(F.col(f"`_end_{i}_{c}`"))
        same = here | F.col(f"_end_{i}")
        for c in partition_cols:
            same = same & at(c).eqNullSafe(F.col(f"`{c}`"))
        added |= {name: F.when(same, at(source)) for name, (source, o) in values.items() if o == offset}
    return out.select(*(F.col(f"`{c}`") for c in df.columns), *(added[name].alias(name) for name in values))
