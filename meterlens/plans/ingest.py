"""End-to-end ingest jobs over files: meter tables, profile cleaning, product and
sensor pipelines from CSV through a topic to landed JSON lines.

These jobs take the paths of their input files and a working folder for
what they write (a shared folder on a cluster, see
:func:`meterlens.session.run_folder`).  Input files are only read, never
moved or rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.operators import sensors as sensor_ops
from meterlens.operators.meters import with_month
from meterlens.operators.profiles import clean_profiles
from meterlens.operators.tables import SENSOR_TIME_RENAME, rename_columns
from meterlens.plans.products import PRODUCT_COLUMNS, PRODUCT_PARTITIONS, clean_products
from meterlens.schemas import DAILY_ENERGY, HOUSEHOLDS, HOURLY_PROFILES, PRODUCTS_RAW, SENSOR_VALUE_COLUMNS
from meterlens.sources.catalog import create_database, delimited_table, json_table, load_into_table
from meterlens.sources.files import csv_scan_inferred, csv_scan_typed, parquet_sink
from meterlens.streaming.landing import land_topic, land_topics, landed_values, topic_folder
from meterlens.streaming.messages import key_by_column, key_by_sequence
from meterlens.streaming.topics import FileTopics, KafkaTopics, publish_topic, read_topic

SENSOR_CSV = T.StructType(
    [T.StructField("timestamp", T.TimestampNTZType())]
    + [T.StructField(c, T.FloatType()) for c in SENSOR_VALUE_COLUMNS])

PRODUCT_ROW = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("product_id", "product_name", "category")]
    + [T.StructField(c, T.DoubleType()) for c in ("discounted_price", "actual_price", "discount_percentage",
                                                   "rating", "rating_count")]
    + [T.StructField("about_product", T.StringType())])

# How reading times are written as text in files and messages.
TIME_TEXT = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "timestampFormat": "yyyy-MM-dd HH:mm:ss"}

SENSOR_LANDED = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("record_datetime", T.TimestampNTZType())]
    + [T.StructField(c, T.FloatType()) for c in SENSOR_VALUE_COLUMNS])


def load_meter_tables(spark: SparkSession, households_dir: str, daily_dir: str, database: str,
                      location: str | None = None) -> DataFrame:
    """Declare the household and daily meter tables over folders of CSV with a header.

    The database is created if absent; each table is external over its own
    folder, header lines are skipped and empty fields are NULL.  Returns the
    daily table read through the catalog.
    """
    create_database(spark, database, location)
    delimited_table(spark, f"{database}.households", HOUSEHOLDS, households_dir)
    return delimited_table(spark, f"{database}.daily_energy", DAILY_ENERGY, daily_dir)


def append_daily_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Append a CSV file of daily rows to an existing table; the file stays in place."""
    load_into_table(spark, path, table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def export_daily_energy(daily: DataFrame, path: str) -> None:
    """Save daily rows as Snappy Parquet partitioned by 'yyyy-MM' month.

    Only the months present in ``daily`` are replaced; other months stay.
    """
    parquet_sink(with_month(daily), path, partition_by=["month"], replace_partitions=True)


def read_daily_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the monthly Parquet export back, with ``month`` as text."""
    schema = T.StructType(DAILY_ENERGY.fields + [T.StructField("month", T.StringType())])
    return spark.read.schema(schema).parquet(path)


def prepare_profiles(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Read the headerless 55-column profile CSV by position, clean it, save it as
    Snappy Parquet and return the saved table."""
    raw = csv_scan_typed(spark, csv_path, HOURLY_PROFILES, header=False)
    parquet_sink(clean_profiles(raw), out_path)
    return spark.read.parquet(out_path)


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """The product CSV: header, quoted fields, doubled quotes and quoted newlines, all text.

    An empty field is NULL, and a quoted empty one is empty text.
    """
    # The marker stands in for empty fields while reading; text cannot hold it by accident.
    return (spark.read.schema(PRODUCTS_RAW).option("header", "true").option("escape", '"').option("nullValue", "\x00")
            .option("multiLine", "true").option("enforceSchema", "false").csv(path))


def _wait(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def product_ingest(spark: SparkSession, csv_path: str, work: str,
                   transport: FileTopics | KafkaTopics | None = None, max_records: int = 10) -> DataFrame:
    """Clean the product CSV, publish one message per row to 'products', land the
    topic as JSON lines and return the landed records with their key."""
    transport = transport or FileTopics(f"{work}/broker", {"products": PRODUCT_PARTITIONS})
    messages = key_by_column(clean_products(read_products_csv(spark, csv_path)), "product_id")
    publish_topic(messages, "products", transport)
    _wait(land_topics(read_topic(spark, "products", transport), f"{work}/sink", f"{work}/checkpoints/products",
                      ["products"], max_records))
    rows = landed_values(spark, f"{work}/sink", "products").select(F.from_json("value", PRODUCT_ROW).alias("row"))
    landed = rows.select("row.*")
    return landed.select(F.coalesce(F.col("product_id"), F.lit("")).alias("key"), *PRODUCT_COLUMNS)


def room_outdoor_response(spark: SparkSession, csv_path: str) -> DataFrame:
    """How closely each room follows the outdoor temperature, from a sensor CSV without a schema."""
    return sensor_ops.outdoor_response(csv_scan_inferred(spark, csv_path))


@dataclass
class SensorReports:
    """The landed sensor table and the three reports computed from it."""

    table: DataFrame
    daily_avg_temperature: DataFrame
    worst_air_quality: DataFrame
    humidity_changes: DataFrame


def sensor_ingest(spark: SparkSession, csv_path: str, work: str, database: str = "sensors",
                  table: str = "records", transport: FileTopics | KafkaTopics | None = None,
                  max_records: int = 100_000) -> SensorReports:
    """Publish the sensor CSV as sequence-keyed messages, land them, declare a
    table over every landed partition and save the three reports below ``<work>/reports``.

    The landing stream is drained before the table is declared, so the
    reports see every published row.
    """
    transport = transport or FileTopics(f"{work}/broker", {"sensors": 1})
    rows = rename_columns(csv_scan_typed(spark, csv_path, SENSOR_CSV, header=True, options=TIME_TEXT),
                          SENSOR_TIME_RENAME)
    publish_topic(key_by_sequence(rows, "record_datetime"), "sensors", transport)
    decode = T.StructType(SENSOR_LANDED.fields[1:])
    decode = T.StructType([T.StructField("record_datetime", T.StringType())] + decode.fields[1:])
    _wait(land_topic(read_topic(spark, "sensors", transport), f"{work}/sink", f"{work}/checkpoints/sensors",
                     "sensors", max_records, decode=decode))
    create_database(spark, database, f"{work}/warehouse")
    name = f"{database}.{table}"
    landed = json_table(spark, name, SENSOR_LANDED, topic_folder(f"{work}/sink", "sensors"))
    reports = {
        "daily_avg_temperature": sensor_ops.daily_avg_temperature(landed, "record_datetime"),
        "worst_air_quality": sensor_ops.worst_air_quality(landed, 10, "record_datetime"),
        "humidity_changes": sensor_ops.humidity_changes(landed.drop("key"), 4, 10.0, "record_datetime"),
    }
    for report, rows in reports.items():
        parquet_sink(rows, f"{work}/reports/{report}")
    return SensorReports(landed, **{report: spark.read.parquet(f"{work}/reports/{report}") for report in reports})
