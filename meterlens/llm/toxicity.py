"""Score documents for toxicity after undoing disguised spelling.

Writers hide words as ``l0ser``, ``s t u p i d`` or ``idiooot``.  Every
disguised word is a lattice of the letters each sign may stand for; the
Viterbi path under a character model of the whole corpus restores the word.
The restored words are scored by their beginnings whose link to the label
was learned from labelled documents, so inflected forms count too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.char_model import Alphabet, count_grams, log_chances

LETTERS = Alphabet("abcdefghijklmnopqrstuvwxyz")

# Letters that a sign may stand for.
SIGNS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
FILLERS = " .-_*"
# What the channel charges for a sign in place of a letter and for dropping a repeated letter.
SIGN_COST, REPEAT_COST = 1.0, 0.5

SIGNED = re.compile(r"[^\W\d_]*[0-9@$!|+(€£*][\w@$!|+(€£*.\-]*")  # a word with signs among its letters
REPEATED = re.compile(r"([^\W\d_])\1\1")
SPACED = re.compile(r"(?<!\w)[^\W\d_](?:[ .\-_*]{1,2}[^\W\d_](?!\w)){2,}")  # three or more letters set apart
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?[\\]^_`{}~«»„“”’…"

STEMS = (4, 5, 6, 7)
MOST_LABELLED = 20_000  # labelled documents to learn from
# How sure the link of a word beginning to the label must be, as a likelihood
# ratio: among a million beginnings none should get there by chance.
LEAST_EVIDENCE = 28.0
LEAST_SHARE = 0.9  # of the documents with a telling word beginning, how many have label 1
MOST_WORDS = 500_000  # distinct words a task remembers; with more it starts anew


class Speller:
    """Restores disguised words under a character model of three letters."""

    def __init__(self, chances: np.ndarray):
        self.chances = chances
        self.restore = lru_cache(100_000)(self._restore)

    def _restore(self, word: str) -> str:
        columns: list[list[tuple[str, float]]] = []
        letters = [c for c in word if c not in FILLERS]
        at = 0
        while at < len(letters):
            sign, run = letters[at], 1
            while at + run < len(letters) and letters[at + run] == sign:
                run += 1
            options = [(c, SIGN_COST) for c in SIGNS.get(sign, "")] or [(sign, 0.0)]
            columns.append(options)
            if run > 1:  # a run stands for one letter or two
                columns.append([("", REPEAT_COST * (run > 2)), *((c, cost) for c, cost in options)])
            at += run
        # Best way to each pair of last letters: their codes, cost and text.
        paths = {(0, 0): (0.0, "")}
        for options in [*columns, [("\n", 0.0)]]:
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in paths.items():
                for letter, extra in options:
                    if not letter:
                        key, new = (a, b), (cost + extra, text)
                    elif extra and text and letter != text[-1] and options[0][0] == "":
                        continue  # the second of two equal letters
                    else:
                        code = LETTERS.table[ord(letter)] if letter < "\u0100" else 0
                        key, new = (b, code), (cost + extra - self.chances[a, b, code], text + letter)
                    if key not in ahead or new < ahead[key]:
                        ahead[key] = new
            paths = ahead
        return min(paths.values())[1].rstrip("\n")

    def word(self, token: str) -> str:
        """The word a token stands for, without punctuation around it."""
        bare = token.strip(EDGES)
        if bare.isalpha() and not REPEATED.search(bare):
            return bare
        token = token.rstrip(EDGES)  # a sign in front may be a letter
        if SIGNED.fullmatch(token) and any(map(str.isalpha, token)) or SPACED.fullmatch(token) or REPEATED.search(token):
            return self.restore(token)
        return bare


def tokens(text: str | None) -> set[str]:
    """Distinct lower-case tokens of a text, letters set apart taken together."""
    text = (text or "").lower()
    return {*text.split(), *(m[0] for m in SPACED.finditer(text))}


def stems(word: str) -> list[str]:
    """The beginnings of a word, if it is long enough, and the word itself with ``$`` at its end."""
    return [*(word[:k] for k in STEMS if len(word) >= k), word + "$"] if word else []


class Evidence(dict):
    """Of each token, the log-probability that the label is 0 in spite of it."""

    def __init__(self, speller: Speller, weights: dict[str, float]):
        super().__init__()
        self.speller, self.weights = speller, weights

    def __missing__(self, token: str) -> float:
        if len(self) > MOST_WORDS:
            self.clear()
        most = max((self.weights.get(s, 0.0) for s in stems(self.speller.word(token))), default=0.0)
        self[token] = found = math.log1p(-most)
        return found


def corpus_speller(documents: DataFrame) -> Speller:
    """A speller whose character model is counted over all texts."""
    counts = count_grams(documents, F.col("text"), LETTERS, 3).get("all", np.ones((LETTERS.size,) * 3))
    return Speller(log_chances(counts))


def learn_words(labelled: DataFrame, speller: Speller, most: int = MOST_LABELLED) -> tuple[dict[str, float], float]:
    """Learn from ``text, label``, at most ``most`` rows, which word beginnings go with label 1.

    Returns how telling each one is, from 0 to 1, and the score of a text
    without any.  Copies and near copies, told by their three word pairs of
    least hash, count once, or each rare word of a much copied text would seem
    telling.  What is kept is a small part of the words of a bounded number of
    texts.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(speller.chances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, seen = Speller(shared.value), (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                seen[label].update({*(s for t in tokens(text) for s in stems(speller.word(t)))})
        for label in (0, 1):
            yield pa.RecordBatch.from_arrays([
                pa.array(list(seen[label]), pa.string()), pa.array([label] * len(seen[label]), pa.int32()),
                pa.array(list(seen[label].values()), pa.int64())], names=["stem", "label", "n"])

    pairs = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1)))
    sample = labelled.dropna(subset=["text", "label"]).withColumn("_words", F.split("text", r"\s+")).withColumn(
        "_least", F.slice(F.sort_array(F.array_distinct(pairs)), 1, 3)).dropDuplicates(["_least"]).select(
        "text", "label").orderBy(F.xxhash64("text"), "label").limit(most)
    sample = sample.repartition(24, F.xxhash64("text")).persist()
    size, ones = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (ones + 1) / (size + 2)
    toxic, clean = (F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)) for k in (1, 0))
    part = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    ratio = 2 * (F.col("toxic") * F.log(part / share)
                 + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - share))).otherwise(0.0))
    telling = sample.mapInArrow(run, "stem string, label int, n bigint").groupBy("stem").agg(
        toxic.alias("toxic"), clean.alias("clean")).where((part >= LEAST_SHARE) & (ratio >= LEAST_EVIDENCE)).collect()
    sample.unpersist()
    # Shrunk towards the share of label 1 by one imaginary document, and taken as evidence beyond it.
    chance = {r["stem"]: (r["toxic"] + share) / (r["toxic"] + r["clean"] + 1) for r in telling}
    return {w: (p - share) / (1 - share) for w, p in chance.items() if p > share}, share / 10


def score_texts(documents: DataFrame, speller: Speller, learned: tuple[dict[str, float], float]) -> DataFrame:
    """``doc_id`` and ``score`` of every row; a missing or empty text gets the base score."""
    shared = documents.sparkSession.sparkContext.broadcast((speller.chances, *learned))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances, weights, base = shared.value
        evidence = Evidence(Speller(chances), weights)
        for batch in batches:
            scores = [1 - (1 - base) * math.exp(sum(map(evidence.__getitem__, tokens(t)))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring: a quarter, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_report(spark: SparkSession, folder: str, limit: float = 0.3) -> DataFrame:
    """Toxicity of every document of ``documents``, learned from those ``labels`` that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("label")).orderBy(
        F.xxhash64("_labelled")).limit(2 * MOST_LABELLED)
    speller = corpus_speller(documents)
    # The labels are at most 40,000 pairs of numbers by now.
    learned = learn_words(documents.join(F.broadcast(labels), F.col("doc_id") == F.col("_labelled")).select("text", "label"), speller)
    return score_texts(documents, speller, learned).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))
