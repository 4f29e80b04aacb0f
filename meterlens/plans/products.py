"""Jobs over the scraped product list and its topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions.text import coerce_and_fill, coerce_numeric, parse_prices, rows_to_json
from meterlens.operators import similarity
from meterlens.session import run_folder
from meterlens.sources.files import read_table
from meterlens.streaming.messages import key_by_column
from meterlens.streaming.topics import FileTopics, delivery_report as count_messages
from meterlens.streaming.topics import publish_topic as publish
from meterlens.streaming.topics import read_topic_batch

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "discounted_price", "actual_price",
                   "discount_percentage", "rating", "rating_count", "about_product"]
PRODUCT_PARTITIONS = 3


def clean_products(products: DataFrame) -> DataFrame:
    """Prices and discount as numbers, rating a number or NULL, rating count a number or 0."""
    cleaned = coerce_and_fill(coerce_numeric(parse_prices(products), "rating"), "rating_count", 0.0)
    return cleaned.select(*PRODUCT_COLUMNS)


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def parse_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product price and discount texts as numbers."""
    return parse_prices(_products(spark, folder)).select(
        "product_id", "discounted_price", "actual_price", "discount_percentage")


_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_PRICE = r"'^([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def price_number_sql(c: str) -> str:
    """DuckDB expression for a price text kept to digits and dots, read as a number."""
    digits = f"regexp_replace({c}, '[^0-9.]', '', 'g')"
    return f"CASE WHEN regexp_matches({digits}, {_PRICE}) THEN {digits}::DOUBLE END"


def plain_number_sql(c: str) -> str:
    """DuckDB expression for a text that states a plain decimal number, else NULL."""
    return f"CASE WHEN regexp_matches(trim({c}), {_NUM}) THEN trim({c})::DOUBLE END"


PARSE_PRICES_SQL = ("SELECT product_id, " + ", ".join(
    f"{price_number_sql(c)} AS {c}" for c in ("discounted_price", "actual_price", "discount_percentage"))
    + " FROM products")


def coerce_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Product ratings as numbers, NULL where the text is not one."""
    return coerce_numeric(_products(spark, folder), "rating").select("product_id", "rating")


COERCE_RATING_SQL = f"SELECT product_id, {plain_number_sql('rating')} AS rating FROM products"


def coerce_rating_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rating counts as numbers, 0 where the text is not one."""
    return coerce_and_fill(_products(spark, folder), "rating_count", 0.0).select("product_id", "rating_count")


COERCE_RATING_COUNT_SQL = (f"SELECT product_id, coalesce({plain_number_sql('rating_count')}, 0.0) AS rating_count "
                           "FROM products")


def rows_to_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned product row as one flat JSON object."""
    cleaned = clean_products(_products(spark, folder))
    return cleaned.select("product_id", rows_to_json(cleaned).alias("value"))


def product_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned product rows as messages keyed by product id."""
    return key_by_column(clean_products(_products(spark, folder)), "product_id")


def publish_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the product messages to a new 'products' topic twice and read the topic back."""
    topics = FileTopics(run_folder(spark, "broker"), {"products": PRODUCT_PARTITIONS})
    messages = product_messages(spark, folder)
    publish(messages, "products", topics)
    publish(messages, "products", topics)
    return read_topic_batch(spark, "products", topics).select("key", "value", "topic", "partition")


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic and partition of the message log."""
    return count_messages(read_table(spark, folder, "topic_messages"))


DELIVERY_REPORT_SQL = """
SELECT topic, "partition", count(*) AS messages FROM topic_messages GROUP BY topic, "partition"
"""


def price_outliers(products_df: DataFrame, tolerance_points: float = 1.0) -> DataFrame:
    """Listings whose prices contradict each other.

    ``issue`` is 'discount_above_price' when the discounted price exceeds the
    actual price, else 'discount_mismatch' when the stated discount differs
    from the one the two prices imply by more than ``tolerance_points``.
    """
    prices = parse_prices(products_df)
    implied = F.try_divide((F.col("actual_price") - F.col("discounted_price")) * 100.0, F.col("actual_price"))
    flagged = prices.select("product_id", "discounted_price", "actual_price", "discount_percentage",
                            implied.alias("implied_discount"))
    issue = (F.when(F.col("discounted_price") > F.col("actual_price"), F.lit("discount_above_price"))
             .when(F.abs(F.col("discount_percentage") - F.col("implied_discount")) > F.lit(tolerance_points),
                   F.lit("discount_mismatch")))
    return flagged.withColumn("issue", issue).filter(F.col("issue").isNotNull())


def product_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Product listings whose discounted price, actual price and discount disagree."""
    return price_outliers(_products(spark, folder))


PRODUCT_PRICE_OUTLIERS_SQL = f"""
WITH p AS (
  SELECT product_id, {price_number_sql('discounted_price')} AS discounted_price,
         {price_number_sql('actual_price')} AS actual_price,
         {price_number_sql('discount_percentage')} AS discount_percentage
  FROM products),
q AS (
  SELECT *, CASE WHEN actual_price <> 0 THEN (actual_price - discounted_price) * 100.0 / actual_price END
         AS implied_discount FROM p)
SELECT *, CASE WHEN discounted_price > actual_price THEN 'discount_above_price'
               WHEN abs(discount_percentage - implied_discount) > 1.0 THEN 'discount_mismatch' END AS issue
FROM q
WHERE discounted_price > actual_price OR abs(discount_percentage - implied_discount) > 1.0
"""


def price_levels(products_df: DataFrame) -> DataFrame:
    """Products, listings and typical price, discount and rating at every level of the category tree.

    A listing counts under each leading part of its category path.  Repeated
    rows count once.
    """
    listings = clean_products(products_df.select(*PRODUCT_COLUMNS).distinct().filter("category IS NOT NULL"))
    names = F.split("category", r"\|", -1)
    levels = F.transform(F.sequence(F.lit(1), F.size(names)), lambda n: F.struct(
        F.array_join(F.slice(names, 1, n), "|").alias("category_path"), n.alias("level")))
    return listings.select("product_id", "discounted_price", "discount_percentage", "rating", F.inline(levels)).groupBy(
        "category_path", "level").agg(
        F.count_distinct("product_id").alias("products"), F.count(F.lit(1)).alias("listings"),
        F.median("discounted_price").alias("median_price"), F.avg("discount_percentage").alias("avg_discount"),
        F.avg("rating").alias("avg_rating"))


def category_price_report(spark: SparkSession, folder: str) -> DataFrame:
    """Prices, discounts and ratings of the product list at every level of the category tree."""
    return price_levels(_products(spark, folder))


CATEGORY_PRICE_REPORT_SQL = f"""
WITH p AS (
  SELECT product_id, string_split(category, '|') AS names, {price_number_sql('discounted_price')} AS price,
         {price_number_sql('discount_percentage')} AS discount, {plain_number_sql('rating')} AS rating
  FROM (SELECT DISTINCT * FROM products WHERE category IS NOT NULL)),
l AS (SELECT *, unnest(range(1, len(names) + 1)) AS level FROM p)
SELECT array_to_string(names[:level], '|') AS category_path, level::INT AS level, count(DISTINCT product_id) AS products,
       count(*) AS listings, median(price) AS median_price, avg(discount) AS avg_discount, avg(rating) AS avg_rating
FROM l GROUP BY 1, 2
"""


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every product the five others with the most similar titles, as a shop shows them beside a listing."""
    return similarity.similar_products(_products(spark, folder))
