import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from meterlens.llm import context_mixing
from meterlens.llm.language_model import score_documents


def held_out(doc_id):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 10 == 0


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


def base_scores(rows):
    """Counts of single words, by definition."""
    counts = Counter(t for i, text in rows if not held_out(i) for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    return [(i, held_out(i), len(tokens(t)), sum(w in counts for w in tokens(t)), total,
             sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens(t))) for i, t in rows]


def check(found, rows):
    key = lambda r: (r[0] is None, r[0] or 0, r[5])
    expected = sorted(base_scores(rows), key=key)
    found = sorted(found, key=key)
    assert [tuple(r)[:5] for r in found] == [r[:5] for r in expected]
    assert [r.base_score for r in found] == pytest.approx([r[5] for r in expected])


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "One two x two"), (3, "one TWO É"), (3, "one TWO É"), (None, "one"), (None, None), (5, "a " * 20000), (6, "x" * 9000)]
    documents = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double")
    found = score_documents(documents).collect()
    check(found, rows)
    assert all(r.score <= 0 and math.isfinite(r.score) for r in found)
    assert score_documents(documents.limit(0)).count() == 0


def test_held_out_texts_are_predicted(spark, tables):
    documents = spark.read.parquet(f"{tables.replace('sf0.001', 'sf0.01')}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    found = score_documents(documents).collect()
    check(found, rows)
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert np.median([r.bits_per_byte for r in unseen]) < 3.5


def test_bits_spell_every_byte():
    data = bytes(range(1, 256)) * 9
    places, bits, size = context_mixing.spell(list(context_mixing.pieces(data)))
    whole, steps = data + b"\0", iter(bits.tolist())
    codes = {}
    for b in whole:
        code = tuple(next(steps) for _ in range(context_mixing.SIZE[b]))
        assert codes.setdefault(code, b) == b
    assert len(codes) == 256 and next(steps, None) is None and size.sum() == len(bits) == len(places)


def test_probabilities_of_all_next_bytes_sum_to_one():
    # Made-up votes: every context has an opinion on every bit.
    table = np.random.default_rng(1).integers(-60, 60, (context_mixing.CONTEXTS, context_mixing.SLOTS)).astype(np.int8)
    before = b"\0" * context_mixing.BEFORE
    chances = context_mixing.log_probability([before + bytes([b]) for b in range(256)], table)
    assert np.exp(chances).sum() == pytest.approx(1, abs=1e-4)
