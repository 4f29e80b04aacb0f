import math
import random
from collections import defaultdict

import pytest

from meterlens.llm.mixing import copies_per_document, mix_sources, mixture_report


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share by weight, and share again what capped sources leave, until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left = {}, share * sum(sizes.values())
    while True:
        still = [s for s in order if s not in targets]
        total = sum(weight[s] for s in still)
        full = [s for s in still if left * weight[s] / total >= most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in still}
        for s in full:
            targets[s] = most * sizes[s]
        left -= sum(targets[s] for s in full)


def check(rows, documents):
    """Targets are met within 5%, or within half of the source's longest text, which is taken whole or not."""
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, source, text in documents:
        sizes[source] += len((text or "").split())
    targets = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        # Systematic sampling takes a document as often as expected, rounded down or up.
        rate = targets[r.source] / sizes[r.source] if sizes[r.source] else 0
        assert math.floor(rate - 1e-9) <= r.copies <= math.ceil(rate - 1e-9)
        taken[r.source] += r.copies * r.size
        longest[r.source] = max(longest[r.source], r.size)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(0.05 * target, 0.5 * longest[source])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_every_source_comes_near_its_target(spark, tables, scale):
    folder = tables.replace("sf0.001", scale)
    documents = [(r.doc_id, r.source, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    rows = mixture_report(spark, folder).collect()
    assert len(rows) == len(documents)
    check(rows, documents)


def test_odd_rows_and_layouts(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "b", None]), "w " * draw.randrange(1, 60)) for i in range(600)]
    rows += [(1, "a", "x y"), (1, "a", "x y"), (1, "a", "other"), (None, "b", "z"), (None, "b", None), (9, "empty", ""), (9, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = copies_per_document(documents).collect()
    check(found, rows)
    again = copies_per_document(documents.repartition(5)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))
    mixed = mix_sources(documents.withColumn("size", documents["doc_id"]))
    assert mixed.columns == ["doc_id", "source", "text", "size"]
    assert {r.text for r in mixed.collect()} <= {r[2] for r in rows}
    assert copies_per_document(documents.limit(0)).count() == 0 == mix_sources(documents.limit(0)).count()
