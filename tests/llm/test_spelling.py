import random
import re
from collections import Counter, defaultdict

from meterlens.llm.spelling import neighbours, spelling_variants


def one_edit(word, letters):
    """All strings that one edit makes of a word."""
    for i in range(len(word) + 1):
        yield word[:i] + word[i + 1:]
        for c in letters:
            yield word[:i] + c + word[i:]
            yield word[:i] + c + word[i + 1:]


def expected(texts, least_letters=7, least_count=2, ratio=10):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= least_letters and n >= least_count}
    letters = sorted({c for w in words for c in w})
    near = {w: ({*one_edit(w, letters)} & words.keys()) - {w} for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best is not None and words[best] >= ratio * words[w]:
            form[w] = best
    out = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return sorted(out)


def found(documents, **options):
    return sorted(map(tuple, spelling_variants(documents, **options).collect()))


def test_variants_equal_brute_force(spark):
    draw = random.Random(5)
    bases = ["aaaaaaa", "aabbaabb", "Ménager", "electricity", "reading", "b" * 63, "b" * 64, "b" * 65, "ab" * 40, "×÷abcdef"]
    words = []
    for _ in range(700):
        word = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 1, 2])):
            at = draw.randrange(len(word))
            word[at:at + draw.randrange(2)] = draw.choices("abé", k=draw.randrange(2))
        words += ["".join(word)] * draw.choice([1, 2, 2, 30])
    draw.shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "short words", "Ménager " * 3000]
    documents = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert found(documents) == expected(texts)
    assert found(documents, least_letters=2, least_count=1, ratio=2) == expected(texts, 2, 1, 2)


def test_words_of_the_corpus(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    assert found(documents) == expected([r.text for r in documents.collect()])


def test_very_long_words(spark):
    word = "ab" * 100_000
    pairs = neighbours(spark.createDataFrame([(w,) for w in (word, word[1:], word[:-2] + "cb", word[2:])], "word string"))
    assert Counter(r.word for r in pairs.collect()) == {word: 2, word[1:]: 2, word[:-2] + "cb": 1, word[2:]: 1}


def test_no_documents(spark):
    assert found(spark.createDataFrame([], "text string")) == []
