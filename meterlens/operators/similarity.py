"""Products with similar titles, found without comparing all pairs.

The products are sorted several times, each time by their title's words in
another random order.  Titles with many words in common often begin alike and so
lie close together in some of the orders.  Each product is compared with its
neighbours there, which takes the same time per product in a table of any size,
however many titles share a word or are equal.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from heapq import nlargest

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def title_words(products: DataFrame) -> DataFrame:
    """One row per product with the ``words`` of all its titles, as hash values.

    Words are lower-cased runs of letters and digits, each once.  Products
    without an id, a title or a word are left out.
    """
    runs = F.regexp_extract_all("product_name", F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return products.filter("product_id IS NOT NULL").select("product_id", F.explode(runs).alias("_word")).groupBy(
        "product_id").agg(F.collect_set(F.xxhash64(F.lower("_word"))).alias("words"))


def compare_neighbours(batches: Iterator[pd.DataFrame], reach: int, best: int) -> Iterator[pd.DataFrame]:
    """Compare each row of a sorted range with the ``reach`` rows before and after it and keep its ``best`` matches."""
    near: deque = deque()  # product, words and matches so far of the last rows

    def matches(row) -> list[tuple]:
        return [(row[0], other, share) for share, other in nlargest(best, row[2])]

    for batch in batches:
        found = []
        for product, words in zip(batch["product_id"], batch["words"]):
            row = (product, frozenset(words.tolist()), [])
            for other in near:
                # A product can follow itself where one order ends and the next begins.
                shared = len(row[1] & other[1]) if other[0] != product else 0
                if shared:
                    share = shared / (len(row[1]) + len(other[1]) - shared)
                    row[2].append((share, other[0]))
                    other[2].append((share, product))
            near.append(row)
            if len(near) > reach:
                found += matches(near.popleft())
        yield pd.DataFrame(found, columns=["product_id", "similar_id", "similarity"])
    yield pd.DataFrame([m for row in near for m in matches(row)], columns=["product_id", "similar_id", "similarity"])


def similar_products(products: DataFrame, best: int = 5, orders: int = 16, reach: int = 20) -> DataFrame:
    """The ``best`` other products by shared title words, ranked from 1.

    ``similarity`` is exact: shared words by words of either product.  More
    ``orders`` or a longer ``reach`` miss fewer of the best and take longer.
    """
    begins = F.slice(F.array_sort(F.transform("words", lambda word: F.xxhash64(word, F.col("_order")))), 1, 8)
    rows = title_words(products).withColumn("_order", F.explode(F.sequence(F.lit(1), F.lit(orders)))).withColumn("_begin", begins)
    # Equal titles are mixed anew in each order.
    place = ["_order", "_begin", F.xxhash64("product_id", "_order")]
    parts = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = rows.repartitionByRange(parts, *place).sortWithinPartitions(*place).select("product_id", "words").mapInPandas(
        lambda batches: compare_neighbours(batches, reach, best), "product_id string, similar_id string, similarity double")
    # At most orders * best rows per product.
    ranked = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "similar_id")
    return pairs.distinct().withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= best).select(
        "product_id", "rank", "similar_id", "similarity")
