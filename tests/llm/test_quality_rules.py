import random
import re
from collections import Counter

from meterlens.llm.quality_rules import MEASURES, fit_votes, keep_good, measure_texts


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(spark):
    draw = random.Random(1)
    texts = [None, "", " \n\t ", "a", "a b", "a a a a", "🙂 ü\x0b|x|\x1f y", "   b c", "a b c\na b c\n a b c\n"]
    texts += ["".join(draw.choice(["a", "b", "cd", "ü"]) + draw.choice("  \n\t") for _ in range(draw.randrange(300))) for _ in range(60)]
    texts += [" ".join(draw.choices([f"w{i}" for i in range(30)], k=20_000))]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").drop("n_words")
    for row in measure_texts(documents).select("doc_id", *MEASURES[:5]).collect():
        assert tuple(row)[1:] == by_hand(texts[row.doc_id]), texts[row.doc_id]


def test_junk_goes_and_clean_text_stays(spark):
    draw = random.Random(2)
    say = lambda n: " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(n))
    texts = [say(100) for _ in range(300)] + [say(100).replace(" ", "### ") for _ in range(20)] + [say(100).upper() for _ in range(20)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, say(10)])], "doc_id long, text string, n_words string")
    kept = keep_good(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == list(range(300))
    assert keep_good(documents.limit(0)).count() == 0


def test_no_votes_leave_the_start(spark):
    assert fit_votes(spark.createDataFrame([], "a int, b int")).share[0] > 0.7
