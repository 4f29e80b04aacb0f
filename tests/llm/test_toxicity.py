import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens.llm.toxicity import corpus_speller, held_out, learn_words, score_texts, toxicity_report

# Texts and disguised words here are made up for the test.
WORDS = "the stupid idiot loser answer to a letter moron from clown better address see apple good".split()


@pytest.fixture(scope="module")
def speller(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(WORDS, k=30))) for i in range(200)]
    return corpus_speller(spark.createDataFrame(rows, "doc_id long, text string"))


@pytest.mark.parametrize("disguised, word", [
    ("l0ser", "loser"), ("$tup1d", "stupid"), ("s t u p i d", "stupid"), ("i.d.i.o.t", "idiot"), ("idiooooot", "idiot"),
    ("cl0wn", "clown"), ("m0r0n", "moron"), ("letttter", "letter"), ("loser,", "loser"), ("bett3r!", "better"), ("the&&&", "the"), ("2024", "2024"), ("...", ""),
])
def test_disguised_words_are_restored(speller, disguised, word):
    assert speller.word(disguised) == word


def test_scores_catch_disguised_words(spark, speller):
    draw = random.Random(2)
    say = lambda words: " ".join(draw.choices(words, k=20))
    clean = [w for w in WORDS if w not in ("stupid", "idiot", "loser", "moron", "clown")]
    rows = [(say(clean) + (" loser idiot" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)] + [(None, 1), ("x", None)]
    learned = learn_words(spark.createDataFrame(rows, "text string, label int"), speller)
    texts = [say(clean), say(clean) + " you l0ser " + say(clean), "i d i o t", "", None]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    scores = [r.score for r in score_texts(documents, speller, learned).orderBy("doc_id").collect()]
    assert [s >= 0.3 for s in scores] == [False, True, True, False, False] and min(scores) >= 0 and max(scores) <= 1


def test_short_words_count(spark):
    draw = random.Random(3)
    say = lambda: " ".join(draw.choices([w for w in WORDS if len(w) > 3], k=20))
    rows = [(say() + (" you git" if i % 5 == 0 else " you see"), int(i % 5 == 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    speller = corpus_speller(labelled)
    texts = ["you see", "you git", "you g1t", "g i t"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = score_texts(documents, speller, learn_words(labelled, speller)).orderBy("doc_id").collect()
    assert [r.score >= 0.3 for r in scores] == [False, True, True, True]


def test_rare_words_are_learned_from_many_labels(spark, speller):
    # One text in nine has label 1, and nine of 20,000 texts have the made-up word.
    rows = [(f"text{i} of{i} many{i}" + (" blorgat" if i % 2223 == 0 else ""), int(i % 9 == 0)) for i in range(20_000)]
    assert "blorgat$" in learn_words(spark.createDataFrame(rows, "text string, label int"), speller)[0]


def test_held_out_accuracy(spark, tables):
    labels = spark.read.parquet(f"{tables.replace('sf0.001', 'sf0.1')}/labels.parquet")
    report = toxicity_report(spark, tables.replace("sf0.001", "sf0.1")).where("held_out").join(labels, "doc_id")
    right = report.select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, label int")
    speller = corpus_speller(nothing)
    assert score_texts(nothing, speller, learn_words(nothing, speller)).count() == 0
