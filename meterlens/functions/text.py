"""Cleaning of scraped text fields into numbers, and rows into JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.schemas import PRICE_COLUMNS

# A plain decimal number: optional sign, digits with an optional fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# What is left of a price after removing everything but digits and dots must look like this.
PRICE_REMAINDER_PATTERN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def numeric_or_null(c: Column | str) -> Column:
    """The number a text states after trimming, else NULL.

    Only plain decimals count: 'NaN', 'inf', '1d', '1e3', '24,269' and empty
    text are not numbers (a bare cast would accept several of them).
    """
    text = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def price_number(c: Column | str) -> Column:
    """Keep only ASCII digits and dots of a price text and read the rest as a number.

    Currency signs, separators, percent and minus signs all go. An empty or
    unreadable remainder (such as two dots) gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(col, r"[^0-9.]", "")
    return F.when(digits.rlike(PRICE_REMAINDER_PATTERN), digits.try_cast("double"))


def parse_prices(df: DataFrame, cols: Sequence[str] = tuple(PRICE_COLUMNS)) -> DataFrame:
    """Replace the price and discount texts by their numbers."""
    return df.withColumns({c: price_number(c) for c in cols})


def coerce_numeric(df: DataFrame, col: str = "rating") -> DataFrame:
    """Replace a text column by its number, NULL where it is not one."""
    return df.withColumn(col, numeric_or_null(col))


def coerce_and_fill(df: DataFrame, col: str = "rating_count", fill: float = 0.0,
                    strip_commas: bool = False) -> DataFrame:
    """Replace a text column by its number, ``fill`` where it is missing or not a number.

    Thousands separators are kept by default, so '24,269' is not a number;
    ``strip_commas=True`` removes them first.
    """
    source = F.col(col)
    if strip_commas:
        source = F.regexp_replace(source, ",", "")
    return df.withColumn(col, F.coalesce(numeric_or_null(source), F.lit(float(fill))))


def rows_to_json(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """One flat JSON object per row, keyed by column name, NULL written as null."""
    names = list(cols) if cols is not None else df.columns
    return F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"})
