import random

import pyarrow as pa
import pytest

from meterlens.llm import decontamination
from meterlens.llm.decontamination import WINDOW, Windows, cut, drop_contaminated, find_passages, search, words_of


def by_brute_force(text, benchmark):
    """(words, hit words, items) from comparing every window with every place."""
    words, hit, items = words_of(text), set(), set()
    for item, body in benchmark:
        wanted = words_of(body)
        size = min(WINDOW, len(wanted))
        for i in range(len(wanted) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == wanted[i:i + size]:
                    hit.update(range(at, at + size))
                    items.add(item)
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("seed", range(12))
def test_search_equals_brute_force(seed):
    draw = random.Random(seed)
    words = "the of And é über x1 tion on".split()[: 2 + seed % 7]
    say = lambda n: " ".join(draw.choice(words) for _ in range(n))
    benchmark = [(str(i), say(draw.choice([0, 1, 3, 5, 13, 14, 30])) if i else None) for i in range(6 if seed % 3 else 1)]
    if seed % 2:
        benchmark = [b for b in benchmark if len(words_of(b[1])) != 1]
    texts = [None, "", "?!", say(200)]
    for _ in range(30):
        whole = draw.choice(benchmark)[1] or ""
        texts.append(f"{say(draw.randrange(9))} NEW {whole.upper() if draw.random() < .3 else whole}, {say(draw.randrange(40))}")
    hits = search(texts, Windows.of(benchmark))
    got = list(zip(hits.n_words.tolist(), hits.n_hit.tolist(), hits.items))
    assert got == [by_brute_force(t, benchmark) for t in texts]
    for ranges, n in zip(hits.ranges, hits.n_hit):
        assert sum(b - a for a, b in ranges) == n


def test_spans_and_filter(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"Ää, {passage}! end", "x"), (2, None, "x"), (3, "", None), (4, "clean text", "x"), (4, "clean text", "x"),
            (5, passage + " other" * 400, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame([(7, passage), (8, None)], "item_id long, text string")
    found = {r.doc_id: r for r in find_passages(documents, benchmark).collect()}
    (span,) = found[1].spans
    assert rows[0][1][span.start:span.end] == passage
    assert found[1]["items"] == ["7"] and found[2].n_words == 0 and found[5].n_hit == 20
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 4, 5]
    # What little benchmark text a kept document has is cut out; other texts stay as they are.
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts == {2: None, 3: "", 4: "clean text", 5: " other" * 400}
    assert find_passages(documents.limit(0), benchmark).count() == 0
    assert all(r.n_hit == 0 for r in find_passages(documents, benchmark.limit(0)).collect())


def test_benchmark_text_without_id_hits_words_only():
    hits = search(["before one two three after"], Windows.of([(None, "one two three"), ("b", "two three")]))
    assert hits.n_hit.tolist() == [3] and hits.items == [["b"]]
    assert search(["one two three"], Windows.of([(None, "one two three")])).items == [[]]


@pytest.mark.parametrize("most", [1, 3000, 1 << 25])
def test_one_index_per_shard_finds_the_same(monkeypatch, most):
    draw = random.Random(most)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", most)
    batches = [pa.record_batch({"text": [str(draw.random()) * draw.randrange(9) for _ in range(20)]}) for _ in range(30)]
    joined = list(decontamination.shards(iter(batches)))
    assert pa.concat_tables(joined).equals(pa.Table.from_batches(batches))
    assert all(t.nbytes <= most or t.num_rows == 20 for t in joined)
    assert len(joined) == {1: 30, 1 << 25: 1}.get(most, len(joined))
    assert not list(decontamination.shards(iter([])))


def test_cut_spans():
    assert cut("a bc d ef", [(2, 4), (7, 9)]) == "a  d "
    assert cut("abc", [(0, 3)]) == "" and cut("abc", []) == "abc" and cut(None, []) is None
