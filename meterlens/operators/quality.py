"""Table profiling: overview, describe, missing counts and a full quality report.

Every profile reads the table once.  Each input row is unpivoted into one
small row per profiled column (position, value, flags), and the figures are
aggregated per position; only the result rows, one per column, get names and
types.  Partial aggregation runs before the shuffle, so each task sends at most
one row per column, and the plan stays small however many columns the table has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.operators.profiles import any_negative
from meterlens.schemas import HOURS

_FLOATING = (T.DoubleType, T.FloatType)
_NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType,
            T.DecimalType)


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATING)


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _long_form(df: DataFrame, fields: Sequence[T.StructField], extra: dict[str, Column] | None = None,
               numeric_value: bool = True) -> DataFrame:
    """One row per (input row, column): ``position`` (from 1), ``value, is_missing,
    is_present`` plus the ``extra`` per-row columns.

    Each column becomes a struct of the same type, and ``unpivot`` turns the
    structs into rows with a single expand step that stays in generated code.
    The structs are written as one list of SQL expressions, parsed in one call.
    """
    positions = {name: i + 1 for i, name in enumerate(df.columns)}
    cells = []
    for i, f in enumerate(fields):
        c = _sql_name(f.name)
        value = f"CAST({c} AS DOUBLE)" if numeric_value and isinstance(f.dataType, _NUMERIC) else "CAST(NULL AS DOUBLE)"
        miss = f"({c} IS NULL OR isnan({c}))" if _is_floating(f.dataType) else f"({c} IS NULL)"
        cells.append(f"named_struct('position', {positions[f.name]}, 'value', {value}, 'is_missing', {miss}, "
                     f"'is_present', {c} IS NOT NULL) AS _cell{i}")
    extra = extra or {"_row": F.lit(True)}
    slots = [f"_cell{i}" for i in range(len(fields))]
    wide = df.select(*[v.alias(k) for k, v in extra.items()], "*").selectExpr(*extra, *cells)
    return wide.unpivot(list(extra), slots, "_slot", "_cell").selectExpr(*extra, "_cell.*")


def _per_column(values: Sequence[str]) -> Column:
    """The one of the SQL ``values``, listed in column order, that belongs to a result row's ``position``."""
    return F.expr(f"element_at(array({', '.join(values)}), position)")


def _names(df: DataFrame) -> Column:
    return _per_column([_sql_text(name) for name in df.columns]).alias("column_name")


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, type and non-NULL count, with row and column totals."""
    fields = df.schema.fields
    long = _long_form(df, fields, numeric_value=False)
    return (long.groupBy("position")
            .agg(F.count_if("is_present").alias("non_null_count"), F.count(F.lit(1)).alias("row_count"))
            .select(_names(df), "position",
                    _per_column([_sql_text(f.dataType.simpleString()) for f in fields]).alias("data_type"),
                    "non_null_count", "row_count", F.lit(len(fields)).alias("column_count")))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column, the NULL values (and NaN values of floating columns)."""
    long = _long_form(df, df.schema.fields, numeric_value=False)
    return long.groupBy("position").agg(F.count_if("is_missing").alias("missing_count")).select(_names(df), "missing_count")


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column, typed."""
    fields = [f for f in df.schema.fields
              if (cols is None and isinstance(f.dataType, _NUMERIC)) or (cols is not None and f.name in cols)]
    long = _long_form(df, fields)
    v = F.col("value")
    return long.groupBy("position").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"), F.max(v).alias("max")).select(_names(df), "count", "mean", "stddev", "min", "max")


def quality_profile(df: DataFrame, stage: str, hour_cols: Sequence[str] = tuple(HOURS)) -> DataFrame:
    """Per column of one stage: type, counts of rows, non-NULL, missing and
    negative values, rows with a negative hour, and summary statistics for
    floating columns (NULL for other columns)."""
    fields = df.schema.fields
    present = set(df.columns)
    has_hours = all(h in present for h in hour_cols)
    neg_row = any_negative(hour_cols) if has_hours else F.lit(None).cast("boolean")
    long = _long_form(df, fields, {"_neg_row": neg_row})
    v = F.col("value")
    is_float = _per_column(["true" if _is_floating(f.dataType) else "false" for f in fields])
    types = _per_column([_sql_text("double" if _is_floating(f.dataType) else f.dataType.simpleString()) for f in fields])
    agg = long.groupBy("position").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if("is_present").alias("non_null_count"),
        F.count_if("is_missing").alias("missing_count"), F.count_if(v < 0).alias("negative_count"),
        F.count_if("_neg_row").alias("negative_rows"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"), F.max(v).alias("max"))
    return agg.select(
        F.lit(stage).alias("stage"), _names(df), types.alias("data_type"),
        "row_count", "non_null_count", "missing_count",
        F.when(is_float, F.col("negative_count")).alias("negative_count"),
        (F.col("negative_rows") if has_hours else F.lit(None).cast("bigint")).alias("negative_rows"),
        *[F.when(is_float, F.col(c)).alias(c) for c in ("mean", "stddev", "min", "max")])


def profile_quality_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """The quality profile of the raw table and of its cleaned form, stacked."""
    return quality_profile(raw, "raw").unionByName(quality_profile(clean, "clean"))
