"""Jobs that land a topic and read it back: what they leave in its folder."""

import os

import pyarrow as pa

from meterlens.plans.ingest import product_ingest
from meterlens.schemas import PRODUCTS_RAW
from meterlens.session import run_folder
from meterlens.sources.files import write_csv


def files_below(path):
    return [f"{at}/{f}" for at, _, names in os.walk(path.removeprefix("file://").removeprefix("file:")) for f in names]


def test_products_land_ten_to_a_file(spark):
    """Made-up products, one with a quoted line break."""
    work = run_folder(spark, "products")
    rows = [tuple(f"{i}\n{name}" if name == "product_name" and not i else str(i) for name in PRODUCTS_RAW.fieldNames()) for i in range(30)]
    write_csv(spark.createDataFrame(rows, PRODUCTS_RAW), f"{work}/input")
    found = product_ingest(spark, f"{work}/input", work).collect()
    assert sorted((r.key, r.product_name) for r in found) == sorted((str(i), str(i) if i else "0\nproduct_name") for i in range(30))
    landed = files_below(f"{work}/sink/topics/products")
    assert all(f.endswith(".txt") and "/partition=" in f and len(open(f).readlines()) <= 10 for f in landed)
