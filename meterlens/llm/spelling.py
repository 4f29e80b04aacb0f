"""Group the spelling variants of words: words one letter apart, the rare ones led back to the frequent ones.

All words stand in a trie, kept as a table of edges.  States of a word, its
place in the trie and the edits made so far walk down that trie one level at a
time, each level a join with the edges.  A word and its neighbour have one half
in common, so words start at the end of their first half, and once more, read
backwards, at the end of their last half: there the trie branches little.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from meterlens.session import run_folder

LETTERS = r"[A-Za-zÀ-ÿ]"
BACK = "<"  # begins the trie nodes of words read backwards

# Nodes are spelled out, so words of more letters are compared by their halves.
LONGEST = 64


def lower_ascii(word: Column) -> Column:
    """Lower-case only A to Z; most words have none and are left as they are."""
    return F.when(word.rlike("[A-Z]"), F.translate(word, ascii_uppercase, ascii_lowercase)).otherwise(word)


def word_counts(documents: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n`` of the words in ``text``, runs of letters with only A to Z lower-cased.

    Words of fewer letters or occurrences are left out; a missing text has none.
    """
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))).alias("word"))
    return runs.groupBy(lower_ascii(F.col("word")).alias("word")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def both_ways(words: DataFrame) -> DataFrame:
    """``word, spelled, start``: each word as it is read, with the length of its first half; then backwards."""
    size = F.length("word")
    ways = F.array(F.struct(F.col("word").alias("spelled"), F.floor(size / 2).cast("int").alias("start")),
                   F.struct(F.concat(F.lit(BACK), F.reverse("word")).alias("spelled"), (F.ceil(size / 2) + 1).cast("int").alias("start")))
    return words.select("word", F.explode(ways).alias("way")).select("word", "way.*")


def signature(rest: Column) -> Column:
    """One of 64 bits for the end of a word."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(rest), F.lit(64)).cast("int"))


def trie_edges(words: DataFrame) -> DataFrame:
    """``node, letter, words, tail, tails``: the trie's edges below the words' halves.

    An edge with the letter ``''`` ends a word.  ``words`` counts the words
    below an edge, ``tail`` is what follows it in the first of them, and
    ``tails`` has the bits of what follows in all.
    """
    steps = both_ways(words).withColumn("at", F.explode(F.sequence("start", F.length("spelled"))))
    return steps.select(
        F.substring("spelled", F.lit(1), F.col("at")).alias("node"), F.substring("spelled", F.col("at") + 1, F.lit(1)).alias("letter"),
        F.substring("spelled", F.col("at") + 2, F.length("spelled")).alias("tail")).groupBy("node", "letter").agg(
        F.count(F.lit(1)).alias("words"), F.min("tail").alias("tail"), F.bit_or(signature(F.col("tail"))).alias("tails"))


def walk(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Move all states ``word, node, rest, edits`` one edge down; ``near`` is set where one has ended in a word.

    ``rest`` are the letters still to come.  A state without an edit may follow
    its next letter, follow another one instead, or skip its next letter; after
    that edit it follows its letters only.  States end early where a single
    word is below the edge, and where no word below ends as they do.
    """
    first, second, letter = F.substring("rest", 1, 1), F.substring("rest", 2, 1), F.col("letter")
    after = lambda used: F.substring("rest", F.lit(used + 1), F.length("rest"))
    move = lambda condition, edits, used: F.when(condition, F.struct(F.lit(edits).alias("edits"), after(used).alias("rest")))
    exact, inner = F.col("edits") == 0, first != ""
    moves = F.array_compact(F.array(
        move(exact & inner & (letter == first) & (F.col("words") > 1), 0, 1),
        move(exact & inner & (letter != first) & (letter != ""), 1, 1),
        move(exact & inner & (letter == second) & (second != first), 1, 2),
        move(~exact & (letter == first), 1, 1)))
    moved = states.join(edges, "node").select(
        "word", "node", "letter", "words", "tail", "tails", F.explode(moves).alias("move")).select("*", "move.*").where(
        (F.col("edits") == 0) | (F.col("tails").bitwiseAND(signature(F.col("rest"))) != 0))
    node = F.concat("node", "letter")
    found = F.when(F.col("words") == 1, F.concat(node, "tail"))
    return moved.where("words > 1 or rest = tail").select("word", node.alias("node"), "rest", "edits", found.alias("near"))


def trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``word, near`` of words one edit apart, ``near`` the shorter or an equally long one."""
    spark = words.sparkSession
    path = run_folder(spark, "trie")
    trie_edges(words).write.parquet(f"{path}/edges")
    edges = spark.read.parquet(f"{path}/edges")
    states = both_ways(words).select(
        "word", F.substring("spelled", F.lit(1), F.col("start")).alias("node"),
        F.substring("spelled", F.col("start") + 1, F.length("spelled")).alias("rest"), F.lit(0).alias("edits"))
    level = 0
    while level == 0 or not states.isEmpty():
        walk(states, edges).write.parquet(f"{path}/level={level}")
        states = spark.read.parquet(f"{path}/level={level}").where("near is null").drop("near")
        level += 1
    near = F.when(F.col("near").startswith(BACK), F.reverse(F.substring("near", F.lit(2), F.length("near")))).otherwise(F.col("near"))
    return spark.read.option("basePath", path).parquet(*(f"{path}/level={i}" for i in range(level))).where(
        "near is not null").select("word", near.alias("near"))


def one_edit(word: str, near: str) -> bool:
    """Whether one edit makes ``near`` of ``word``, which has as many letters or one more."""
    same, end = 0, len(near)
    while same < end:
        middle = (same + end + 1) // 2
        if word[same:middle] == near[same:middle]:
            same = middle
        else:
            end = middle - 1
    return word != near and word[same + 1:] == near[same + len(near) + 1 - len(word):]


@F.pandas_udf(BooleanType())
def one_edit_apart(word: pd.Series, near: pd.Series) -> pd.Series:
    return pd.Series(map(one_edit, word, near))


def half_neighbours(words: DataFrame) -> DataFrame:
    """As :func:`trie_neighbours` for ``word`` of more than ``LONGEST`` letters: compares those with an equal half."""
    def halves(size: Column) -> Column:
        """Each word's ends as long as the halves of a word with ``size`` letters."""
        first = F.floor(size / 2).cast("int")
        last = F.length("word") - size + first + 1
        return F.array(F.struct(F.lit(1).alias("side"), size.alias("size"), F.substring("word", F.lit(1), first).alias("half")),
                       F.struct(F.lit(2).alias("side"), size.alias("size"), F.substring("word", last, F.length("word")).alias("half")))

    size = F.length("word")
    longer = words.where(size > LONGEST).select("word", F.explode(halves(size)).alias("key"))
    near = words.where(size >= LONGEST).select(F.col("word").alias("near"), F.explode(F.concat(halves(size), halves(size + 1))).alias("key"))
    return longer.join(near, "key").where(one_edit_apart("word", "near")).select("word", "near")


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs ``word, near`` of distinct ``words`` that one inserted, deleted or replaced letter tells apart."""
    found = trie_neighbours(words.where(F.length("word") <= LONGEST)).union(half_neighbours(words))
    return found.union(found.select("near", "word")).distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``word, root`` for pairs ``word, form``: the last word reached through the forms."""
    roots, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return roots


def spelling_variants(documents: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of ``documents`` (``text``) with the word that it is probably a variant of.

    A word's ``form`` is its most frequent neighbour, the first in code-point
    order of equally frequent ones, if it occurs ``ratio`` times as often or
    more.  Returns ``word, form, root, n, n_near, form_n``: ``root`` is reached
    by following forms, ``n`` counts occurrences and ``n_near`` neighbours.  A
    word without a form is its own root.  A missing text has no words; repeated
    rows count each time.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    spark = documents.sparkSession
    path = run_folder(spark, "spelling")
    word_counts(documents, least_letters, least_count).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    best = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    form = -F.col("best.col1") >= ratio * F.col("n")
    words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form, F.col("best.near")).alias("form"),
        F.when(form, -F.col("best.col1")).alias("form_n")).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    return forms.join(follow(forms.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
