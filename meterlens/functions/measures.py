"""Row-wise arithmetic over measure columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.schemas import HOURS


def row_total(cols: Sequence[str] = tuple(HOURS)) -> Column:
    """Sum of the columns of one row; one NULL makes the total NULL."""
    return reduce(add, [F.col(c) for c in cols])


def with_row_total(df: DataFrame, cols: Sequence[str] = tuple(HOURS), name: str = "TOTAL") -> DataFrame:
    """Add ``name``: the row's total over ``cols``."""
    return df.withColumn(name, row_total(cols))


def with_abs_change(df: DataFrame, current: str, previous: str, name: str = "change") -> DataFrame:
    """Absolute difference of two columns, in the columns' own units."""
    return df.withColumn(name, F.abs(F.col(current) - F.col(previous)))
