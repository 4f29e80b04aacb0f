import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

from meterlens.llm.collocations import collocation_report, collocations, count_phrases
from meterlens.session import shared_root


def expected(rows, longest=3, least=10, inside=50, most=2000):
    """The same phrases, by counting every phrase of every length."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i:i + size]] = max(held[p[i:i + size]], a)
        found = []
        for p, a in phrases.items():
            score, _, left, right = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * held[p] < inside * a:
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("options", [{}, {"longest": 4, "least": 3, "most": 7}, {"longest": 2, "inside": 100}])
def test_phrases_equal_counting_each_length(spark, options):
    draw = random.Random(3)
    words = ["New", "york", "city", "of", "the", "é", "ÉA", " ", "\U0001f600", "ﬁx"]
    signs = [" ", " ", " ", "  ", "\t", ". ", "\n", "\r", ",", "!?"]
    rows = [("".join(draw.choice(words) + draw.choice(signs) for _ in range(draw.randrange(90))), draw.choice(["en", "fr", None]))
            for _ in range(150)] + [(None, "en"), ("", "xx"), (" . ", None), ("One day " * 3000, "de")]
    documents = spark.createDataFrame([(*r, "a") for r in rows], "text string, lang string, words string")
    assert sorted(map(tuple, collocations(documents, **options).collect())) == expected(rows, **options)


def test_phrases_of_the_corpus(spark, tables):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    found = sorted(map(tuple, collocation_report(spark, tables).collect()))
    assert found and found == expected(rows)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_rare_phrases_of_frequent_pairs_are_not_stored(spark):
    """Pairs of these words are frequent, but hardly any three of them: only what is frequent goes to files."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=3)) for _ in range(60)]
    texts = [" ".join(draw.choices(words, k=2000)) for _ in range(100)]
    root = Path(shared_root(spark).removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in root.rglob("*.parquet"))
    before = stored()
    assert collocations(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")).count() > 1000
    assert stored() - before < sum(map(len, texts)) / 4


def test_phrases_are_packed_in_little_memory():
    """All phrases written out at once would take many times the room of their text."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefgh", k=7)) for _ in range(20_000)]
    texts = pa.array([" ".join(draw.choices(words, k=2000)) for _ in range(100)])
    usual, counted = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(counted)
    try:
        for _ in count_phrases(texts, 3, 64):
            pass
    finally:
        pa.set_memory_pool(usual)
    assert counted.max_memory() < 6 * texts.nbytes
