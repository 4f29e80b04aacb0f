"""Catalog objects: databases and tables declared over existing folders.

Tables declared with a location are external: dropping them removes only the
catalog entry and never the files, so landed data survives a re-declaration.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


UNREAD = "_unread"  # lines of a JSON table that don't fit its columns


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _options(options: dict[str, str]) -> str:
    def esc(v: str) -> str:
        return str(v).replace("\\", "\\\\").replace("'", "\\'")
    return ", ".join(f"'{k}' '{esc(v)}'" for k, v in options.items())


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist yet; an existing one is kept."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{where}")


def delimited_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                    header: bool = True) -> DataFrame:
    """Declare a typed table over a folder of comma-separated text.

    The header line is skipped, empty fields are NULL, and text is read as is
    (no quote handling is needed for plain exports, but quoted fields work).
    The files stay where they are.
    """
    options = {"path": path, "header": str(header).lower(), "nullValue": "",
               "mode": "PERMISSIVE", "escape": '"'}
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({_ddl(schema)}) USING csv "
              f"OPTIONS ({_options(options)})")
    return spark.table(name)


def load_into_table(spark: SparkSession, path: str, table: str, header: bool = True) -> None:
    """Append the rows of a comma-separated file to an existing table.

    The file is read with the table's own schema and left in place; appending
    twice adds its rows twice.
    """
    schema = spark.table(table).schema
    rows = (spark.read.schema(schema).option("header", str(header).lower())
            .option("nullValue", "").option("escape", '"').csv(path))
    rows.write.insertInto(table)


def json_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
               timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Declare a typed table over a folder of JSON lines.

    Fields match by exact name; a missing field, JSON null or a value of
    another type reads as NULL.  Lines that are not complete JSON objects are
    left out of the returned rows; the table itself keeps them, with every
    line that did not fit in the column ``_unread``.
    """
    options = {"path": path, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": UNREAD, "timestampFormat": timestamp_format,
               "timestampNTZFormat": timestamp_format, "recursiveFileLookup": "true"}
    existed = spark.catalog.tableExists(name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({_ddl(schema)}, {UNREAD} STRING) USING json "
              f"OPTIONS ({_options(options)})")
    if existed:  # a new table has no old list of its files, and making one takes long for many files
        spark.catalog.refreshTable(name)
    # Any field that was read proves an object; Spark also refuses to read the unread lines alone.
    fields = [F.col(f"`{f.name}`").isNotNull() for f in schema]
    parsed = F.try_parse_json(UNREAD)
    is_object = F.col(UNREAD).isNull() | reduce(or_, fields) | (F.schema_of_variant(parsed).startswith("OBJECT"))
    return spark.table(name).where(is_object).drop(UNREAD)


def recreate_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                   fmt: str = "json", **kwargs) -> DataFrame:
    """Drop a table if present and declare it again over the same folder.

    Only the catalog entry goes; the table is external, so its files stay.
    A managed table of that name is refused rather than dropped, because
    dropping it would delete its data.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind and kind.upper() == "MANAGED":
            raise ValueError(f"{name} is a managed table; dropping it would delete its data")
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    if fmt == "json":
        return json_table(spark, name, schema, path, **kwargs)
    if fmt == "csv":
        return delimited_table(spark, name, schema, path, **kwargs)
    raise ValueError(f"unsupported table format: {fmt}")


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
