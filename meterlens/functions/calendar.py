"""Calendar labels: weekday or weekend, and the season of a month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_type(c: Column | str) -> Column:
    """'weekend' for Saturday and Sunday, else 'weekday' (a NULL date is 'weekday')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.dayofweek(col).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def with_day_type(df: DataFrame, col: str = "day", name: str = "day_type") -> DataFrame:
    """Add ``name``: weekday or weekend of ``col``."""
    return df.withColumn(name, day_type(col))


def season(c: Column | str) -> Column:
    """Season of a 'yyyyMM' text from its last two characters as a month number.

    12, 1, 2 winter; 3-5 spring; 6-8 summer; 9-11 autumn; anything else,
    NULL or non-digits included, 'unknown'.
    """
    col = F.col(c) if isinstance(c, str) else c
    tail = F.substring(col, -2, 2)
    month = F.when(tail.rlike(r"^[0-9]{2}$"), tail.cast("int"))
    return (F.when(month.isin(12, 1, 2), "winter")
            .when(month.between(3, 5), "spring")
            .when(month.between(6, 8), "summer")
            .when(month.between(9, 11), "autumn")
            .otherwise("unknown"))


def with_season(df: DataFrame, col: str = "ANOMES", name: str = "SEASON") -> DataFrame:
    """Add ``name``: the season of the month text in ``col``."""
    return df.withColumn(name, season(col))
