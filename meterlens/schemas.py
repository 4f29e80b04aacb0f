"""Schemas and column-name constants shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Hour columns of a load profile: active energy per hour of the day.
HOURS = [f"ACTIVA_H{h}" for h in range(1, 25)]
# The 25th (clock-change) active hour and the 25 reactive hours.
ACTIVA_H25 = "ACTIVA_H25"
REACTIVA = [f"REACTIVA_H{h}" for h in range(1, 26)]
# Columns dropped by profile cleaning: ACTIVA_H25 and REACTIVA_H1..H24 (REACTIVA_H25 stays).
PROFILE_DROPPED = [ACTIVA_H25] + REACTIVA[:24]
PROFILE_KEYS = ["IDENTIFICADOR", "ANOMES", "CNAE", "PRODUCTO", "MERCADO"]

# Rooms of the sensor log, in schema order, with their display labels.
ROOMS = ["salon", "chambre", "bureau", "exterieur"]
ROOM_LABELS = {"salon": "Salon", "chambre": "Chambre", "bureau": "Bureau", "exterieur": "Exterieur"}
# Measures per room, in schema order.
SENSOR_MEASURES = ["temperature", "humidity", "air"]
SENSOR_VALUE_COLUMNS = [f"{m}_{r}" for r in ROOMS for m in SENSOR_MEASURES]

# Daily meter statistics, in schema order.
DAILY_MEASURES = [
    "energy_median", "energy_mean", "energy_max", "energy_count",
    "energy_std", "energy_sum", "energy_min",
]

HOUSEHOLDS = T.StructType([
    T.StructField("lclid", T.StringType()),
    T.StructField("stdortou", T.StringType()),
    T.StructField("acorn", T.StringType()),
    T.StructField("acorn_grouped", T.StringType()),
    T.StructField("file", T.StringType()),
])

DAILY_ENERGY = T.StructType([
    T.StructField("lclid", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("energy_median", T.FloatType()),
    T.StructField("energy_mean", T.FloatType()),
    T.StructField("energy_max", T.FloatType()),
    T.StructField("energy_count", T.IntegerType()),
    T.StructField("energy_std", T.FloatType()),
    T.StructField("energy_sum", T.FloatType()),
    T.StructField("energy_min", T.FloatType()),
])

HOURLY_PROFILES = T.StructType(
    [T.StructField(c, T.StringType()) for c in PROFILE_KEYS]
    + [T.StructField(f"ACTIVA_H{h}", T.DoubleType()) for h in range(1, 26)]
    + [T.StructField(c, T.DoubleType()) for c in REACTIVA]
)

SENSOR_RECORDS = T.StructType(
    [T.StructField("timestamp", T.TimestampNTZType())]
    + [T.StructField(c, T.FloatType()) for c in SENSOR_VALUE_COLUMNS]
)

# A sensor message value: the time as 'yyyy-MM-dd HH:mm:ss' text and the 12 measures.
SENSOR_MESSAGE = T.StructType(
    [T.StructField("record_datetime", T.StringType())]
    + [T.StructField(c, T.FloatType()) for c in SENSOR_VALUE_COLUMNS]
)

# The raw product listing, all text.
PRODUCTS_RAW = T.StructType([
    T.StructField(c, T.StringType()) for c in (
        "product_id", "product_name", "category", "discounted_price", "actual_price",
        "discount_percentage", "rating", "rating_count", "about_product",
    )
])

PRICE_COLUMNS = ["discounted_price", "actual_price", "discount_percentage"]

# A product message value as published on the products topic.
PRODUCT_MESSAGE = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("product_id", "product_name", "category")]
    + [T.StructField(c, T.DoubleType()) for c in (
        "discounted_price", "actual_price", "discount_percentage", "rating", "rating_count")]
)

# The envelope of a topic message.
TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("msg_time", T.TimestampType()),
])
