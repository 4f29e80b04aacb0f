"""Judge document quality by rules that vote, weighed by weak supervision.

No rule has to be right.  Each votes for good or bad text or abstains.
Expectation-maximisation over the counts of vote patterns estimates how often
each rule's votes are right, and a document is kept when the posterior
probability that it is good is high enough.  Two base rules, for very short
and for mostly repeated texts, reject a document whatever the votes.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.mixing import WORD

SYMBOLS = r"[#*$%&|<>]"

# Rule: (measure, divided by, good up to, bad from); between the two the rule abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.1),
    "repeats": ("n_repeat_words", "n_words", 0.2, 0.5),
    "lines": ("n_dup_lines", "n_lines", 0.2, 0.5),
    "capitals": ("n_capitals", "word_chars", 0.15, 0.4),
    "shouting": ("n_shouts", "n_words", 0.02, 0.1),
    "word_length": ("word_chars", "n_words", 9.0, 12.0),
}

# A rule trips on at most one good text in a hundred, by design.  Without this
# bound a frequent kind of bad text can pass for good.
PRECISE = 0.99

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_capitals", "n_shouts")


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def measure_texts(documents: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """Add the measures the rules use, named ``prefix`` plus each of ``MEASURES``.

    Words in repeated three-word windows are found inside each row: a window's
    hash keeps its high bits and carries its position in the low bits, so one
    sort of plain numbers brings equal windows together.  A missing text has
    no words, and all its measures are 0.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = documents.withColumn("_words", F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), ""))
    # As many low bits as the largest position needs.
    words = words.withColumn("_bits", F.length(F.bin(F.size("_words"))))
    windows = words.withColumn("_windows", F.expr("""
        sort_array(transform(_words, (word, i) -> coalesce(
            shiftleft(xxhash64(word, get(_words, i + 1), get(_words, i + 2)), _bits) | i, 0L)))"""))
    # Where two neighbours are equal windows, both positions in one number.
    pairs = windows.withColumn("_pairs", F.expr("""
        array_compact(zip_with(_windows, slice(_windows, 2, size(_windows)), (a, b) ->
            if(shiftrightunsigned(a ^ b, _bits) = 0L,
               shiftleft(a & ~shiftleft(-1L, _bits), 32) | (b & ~shiftleft(-1L, _bits)), null)))"""))
    repeated = pairs.withColumn("_repeated", F.expr("""
        sort_array(array_distinct(concat(
            transform(_pairs, p -> shiftright(p, 32)), transform(_pairs, p -> p & 4294967295L))))"""))
    lines = repeated.withColumn("_lines", F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD)))
    found = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _count(body, SYMBOLS),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # A repeated window covers three words, less those the next one covers too.
        "n_repeat_words": F.expr("""
            aggregate(transform(_repeated, (p, i) -> least(3L, coalesce(get(_repeated, i + 1) - p, 3L))),
                      0L, (total, n) -> total + n)"""),
        "n_lines": F.size("_lines").cast("long"),
        "n_capitals": _count(body, r"\p{Lu}"),
        "n_shouts": _count(body, "!!"),
    }
    return lines.withColumns({prefix + k: v for k, v in found.items()}).drop(
        "_words", "_bits", "_windows", "_pairs", "_repeated", "_lines")


def votes(prefix: str = "") -> dict[str, Column]:
    """One column per rule: 1 for good, -1 for bad, 0 for no vote (also where a measure is undefined)."""
    def vote(part: str, whole: str, good: float, bad: float) -> Column:
        ratio = F.try_divide(F.col(prefix + part), F.col(prefix + whole))
        return F.when(ratio <= good, 1).when(ratio >= bad, -1).otherwise(0)

    return {name: vote(*rule) for name, rule in RULES.items()}


@dataclass(frozen=True)
class VoteModel:
    """Kinds of documents: first good ones, then one kind of bad ones per rule.

    ``share[k]`` is the part of all documents that is of kind k, and
    ``says_good[k][r]`` the chance that a vote of rule r on such a document
    says good.  Bad text comes in kinds because junk that one rule finds is
    mostly fine by the other rules.
    """

    share: list[float]
    says_good: list[dict[str, float]]

    def weights(self, vote: dict[str, int]) -> list[float]:
        """Probability of each kind, given votes of 1, -1 or 0."""
        joint = [share * math.prod(p[r] if v == 1 else 1 - p[r] for r, v in vote.items() if v)
                 for share, p in zip(self.share, self.says_good)]
        return [x / sum(joint) for x in joint]

    def posterior(self, vote: dict[str, Column]) -> Column:
        """Probability that a document with these votes is good."""
        def joint(k: int) -> Column:
            chances = (F.when(v == 1, self.says_good[k][r]).when(v == -1, 1 - self.says_good[k][r]).otherwise(1.0)
                       for r, v in vote.items())
            return reduce(operator.mul, chances, F.lit(self.share[k]))

        return joint(0) / reduce(operator.add, map(joint, range(len(self.share))))


def fit_votes(voted: DataFrame, rounds: int = 100, tolerance: float = 1e-6) -> VoteModel:
    """Estimate from all rows of ``voted`` (one column per rule) how far each rule can be trusted.

    Spark reduces the rows to counts per vote pattern, at most 3 to the number
    of rules, and expectation-maximisation runs over those counts.  An
    imaginary document per kind keeps the estimates inside (0, 1); for an
    empty table they stay at their start.
    """
    rules = voted.columns
    patterns = [(row.asDict(), row["_n"]) for row in voted.groupBy(*rules).agg(F.count(F.lit(1)).alias("_n")).collect()]
    start = [dict.fromkeys(rules, PRECISE)] + [dict.fromkeys(rules, 0.9) | {r: 0.1} for r in rules]
    model = first_model = VoteModel([0.8] + [0.2 / len(rules)] * len(rules), start)
    for _ in range(rounds):
        seen = [(n, vote, model.weights({r: vote[r] for r in rules})) for vote, n in patterns]
        total = sum(n for n, _, _ in seen) + len(start)
        share, says_good = [], []
        for k, first in enumerate(start):
            share.append((len(start) * first_model.share[k] + sum(n * w[k] for n, _, w in seen)) / total)
            chance = {}
            for r in rules:
                up = sum(n * w[k] for n, vote, w in seen if vote[r] == 1)
                down = sum(n * w[k] for n, vote, w in seen if vote[r] == -1)
                chance[r] = (up + first[r]) / (up + down + 1)
            says_good.append(chance)
        says_good[0] = {r: max(p, PRECISE) for r, p in says_good[0].items()}
        moved = max(abs(x - y) for x, y in zip(share, model.share))
        model = VoteModel(share, says_good)
        if moved < tolerance:
            break
    return model


def base_failed(prefix: str = "") -> Column:
    """Under 50 words, or more than half of the words in repeated three-word windows."""
    n, repeats = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (n < 50) | (100 * repeats > 50 * n)


def judge(measured: DataFrame, model: VoteModel, prefix: str = "", least: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``p_good`` and ``kept`` (names begin with ``prefix``)."""
    return measured.withColumns({
        f"{prefix}base_failed": base_failed(prefix),
        f"{prefix}p_good": model.posterior(votes(prefix)),
    }).withColumn(f"{prefix}kept", ~F.col(f"{prefix}base_failed") & (F.col(f"{prefix}p_good") >= least))


def keep_good(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose text the rules accept, columns unchanged.

    The texts are measured once to fit the model and once to filter, which
    costs less than moving them through a join.
    """
    # A filter is not moved below a row number, so each text is measured once and
    # not anew in every place where the condition uses a measure.
    measured = measure_texts(documents, prefix="_q_").withColumn("_row", F.monotonically_increasing_id())
    model = fit_votes(measure_texts(documents.select("text")).select(
        *(v.alias(k) for k, v in votes().items())))
    return judge(measured, model, "_q_", least).where("_q_kept and _row >= 0").select(*documents.columns)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, probability of being good and verdict for every document of ``documents``."""
    from meterlens.session import run_folder

    path = run_folder(spark, "text-measures")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    measure_texts(documents).drop("text").write.parquet(path)
    measured = spark.read.parquet(path)
    model = fit_votes(measured.select(*(v.alias(k) for k, v in votes().items())))
    return judge(measured, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "p_good")
