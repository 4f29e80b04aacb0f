"""Column expressions applied to whole tables; all run inside the JVM."""

from meterlens.functions.calendar import day_type, season, with_day_type, with_season
from meterlens.functions.measures import row_total, with_abs_change, with_row_total
from meterlens.functions.text import (
    coerce_and_fill, coerce_numeric, numeric_or_null, parse_prices, price_number, rows_to_json,
)

__all__ = [
    "day_type", "season", "with_day_type", "with_season", "row_total", "with_abs_change",
    "with_row_total", "coerce_and_fill", "coerce_numeric", "numeric_or_null", "parse_prices",
    "price_number", "rows_to_json",
]
