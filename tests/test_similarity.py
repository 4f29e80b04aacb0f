"""Similar titles against a comparison of all pairs, on made-up and on given products."""

import re

import duckdb

from meterlens.operators.similarity import similar_products
from meterlens.plans import products


def best_five(titles):
    """Each product's five greatest similarities, by comparing it with all others."""
    words = {}
    for product, title in titles:
        if product is not None and title is not None:
            words.setdefault(product, set()).update(w.lower() for w in re.findall(r"[^\W_]+", title))
    share = lambda a, b: len(words[a] & words[b]) / len(words[a] | words[b]) if words[a] | words[b] else 0
    exact = {(a, b): share(a, b) for a in words for b in words if a != b}
    return exact, sum(sum(sorted((exact[a, b] for b in words if a != b), reverse=True)[:5]) for a in words)


def check(rows, titles):
    exact, most = best_five(titles)
    ranks = {}
    for product, rank, other, similarity in sorted(map(tuple, rows)):
        assert abs(exact[product, other] - similarity) < 1e-12 and similarity > 0
        ranks.setdefault(product, []).append((rank, other, similarity))
    for found in ranks.values():
        assert [r for r, _, _ in found] == list(range(1, len(found) + 1)) and len(found) <= 5
        assert len({other for _, other, _ in found}) == len(found)
        assert [s for _, _, s in found] == sorted((s for _, _, s in found), reverse=True)
    assert sum(r[3] for r in rows) >= 0.9 * most


def test_given_products(spark, tables):
    titles = duckdb.sql(f"SELECT product_id, product_name FROM '{tables}/products.parquet'").fetchall()
    check(products.similar_products(spark, tables).collect(), titles)


def test_equal_titles_repeats_and_missing_values(spark):
    titles = [(f"P{i}", "Red kettle, 2 l") for i in range(60)] + [
        ("Q1", "RED Kettle"), ("Q1", "steel"), ("Q1", "steel"), ("Q2", "Ünique"), ("Q3", ""), ("Q4", None), (None, "Red kettle")]
    rows = similar_products(spark.createDataFrame(titles, "product_id string, product_name string")).collect()
    check(rows, titles)
    assert {r.product_id for r in rows} == {f"P{i}" for i in range(60)} | {"Q1"}


def test_no_products(spark):
    assert similar_products(spark.createDataFrame([], "product_id string, product_name string")).count() == 0
