import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterlens.llm.near_duplicates import Text, WordHashes, components, drop_duplicates, duplicate_classes, duplicate_report, similar, verify
from meterlens.session import run_folder


def aligned(a, b):
    """Length of the longest common subsequence of two lists of words."""
    codes = {}
    a, b = ([codes.setdefault(w, len(codes)) for w in words] for words in (a, b))
    row, b = np.zeros(len(b) + 1, int), np.array(b, int)
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == x)))
    return int(row[-1])


def joined(pairs, ids):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("seed", range(40))
def test_texts_are_compared_by_their_best_alignment(seed):
    draw, words = random.Random(seed), WordHashes()
    vocabulary = [f"w{i}" for i in range(draw.choice([300, 3000]))]
    a = draw.choices(vocabulary, k=draw.randrange(60, 300))
    b = list(a)
    for _ in range(int(len(a) * draw.uniform(0, 0.3))):
        at = draw.randrange(len(b))
        b[at:at + draw.randrange(2)] = draw.choices(vocabulary, k=draw.randrange(2))
    share = aligned(a, b) / max(len(a), len(b))
    found = similar(Text(" ".join(a), words), Text(" ".join(b), words))
    assert found or share < 0.9  # the count may miss a few words between many changes
    assert not found or share >= 0.8


def test_components_equal_union_find(spark):
    draw = random.Random(4)
    pairs = {tuple(sorted(draw.sample(range(400), 2))) for _ in range(180)} | {(i, i + 1) for i in range(500, 540)}
    got = dict(map(tuple, components(spark.createDataFrame(list(pairs), "hub long, doc_id long")).collect()))
    expected = joined(pairs, {i for p in pairs for i in p})
    assert got == {i: c for i, c in expected.items() if i != c}
    assert components(spark.createDataFrame([], "hub long, doc_id long")).count() == 0


def test_near_copies_of_the_corpus_are_found(spark, tables):
    """Pairs are measured by the best alignment of their words, whatever the operator computes."""
    folder = tables.replace("sf0.001", "sf0.01")
    documents = {r.doc_id: (r.text or "").lower().split() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    having = defaultdict(set)
    for i, words in documents.items():
        for k in range(max(1, len(words) - 2)):
            having[tuple(words[k:k + 3])].add(i)
    shared = Counter((a, b) for ids in having.values() if len(ids) < 60 for a in ids for b in ids if a < b)
    pairs = []
    for (a, b), n in shared.items():
        longer = max(len(documents[a]), len(documents[b]))
        both = sum((Counter(documents[a]) & Counter(documents[b])).values()) if n > longer / 10 else 0
        if both >= 0.8 * longer and (documents[a] == documents[b] or aligned(documents[a], documents[b]) >= 0.8 * longer):
            pairs.append((a, b))
    classes = dict(map(tuple, duplicate_report(spark, folder).collect()))
    near = [p for p in pairs if documents[p[0]] != documents[p[1]]]
    found = sum(classes[a] == classes[b] for a, b in near)
    print(f"near copies found: {found} of {len(near)}")
    assert len(near) > 50 and found >= 0.9 * len(near)
    assert all(classes[a] == classes[b] for a, b in pairs if documents[a] == documents[b])
    best = joined(pairs, documents)
    wrong = [(i, c) for i, c in classes.items() if documents[i] and best[i] != best[c]]
    assert not wrong, [(i, c, len(documents[i]), len(documents[c]), aligned(documents[i], documents[c])) for i, c in wrong[:5]]


def test_copies_that_only_resemble_their_original_are_one_class(spark):
    # Made-up texts: 300 edited copies, each like the original but less like each other.
    draw = random.Random(8)
    original = [f"w{i}" for i in range(400)]
    texts = [original]
    for copy in range(300):
        texts.append(list(original))
        at = draw.randrange(355)
        texts[-1][at:at + 45] = [f"own{copy}x{k}" for k in range(45)]
    words = WordHashes()
    found = [Text(" ".join(t), words) for t in texts]
    assert all(similar(found[0], f) for f in found) and sum(similar(found[1], f) for f in found) < 100
    documents = spark.createDataFrame([((i * 78 + 150) % 301, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.class_id for r in duplicate_classes(documents).collect()} == {0}


def test_odd_rows(spark):
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, "one two"), (6, "one  Two"), (7, "one three"), (7, "one three"), (8, "x " * 30000), (9, "x " * 29000)]
    documents = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id long, text string, hub string")
    got = dict(map(tuple, duplicate_classes(documents).collect()))
    assert got == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 8, 9: 8}
    kept = drop_duplicates(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5, 7, 8]
    assert duplicate_classes(documents.limit(0)).count() == 0


def test_texts_without_an_id_of_their_own_stay(spark):
    rows = [(None, "one two three"), (None, "four five six"), (None, "four five six"), (7, "seven eight"), (7, "nine ten"), (None, None)]
    kept = drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, {*rows}))


def test_only_texts_in_pairs_are_exchanged(spark):
    path = run_folder(spark, "test-pairs")
    documents = spark.range(20000).selectExpr("id AS doc_id", "concat_ws(' ', 'one two three four five six', id div 2) AS text")
    pairs = spark.createDataFrame([(2, 3), (4, 5), (6, 900)], "hub long, doc_id long")
    assert sorted(map(tuple, verify(pairs, documents, path).collect())) == [(2, 3), (4, 5), (6, 900)]
    written = {r.doc_id for r in spark.read.parquet(f"{path}/texts").collect()}
    assert {2, 3, 4, 5, 6, 900} <= written and len(written) < 20
