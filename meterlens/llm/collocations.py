"""Find phrases whose words stand together more often than each of their parts would suggest.

Tasks count the phrases of some megabytes of text at a time and pass them on
packed together, many phrases to a row, so that the exchange stays about as
large as the text however many phrases are frequent.  Each part of the phrases
is then added up on its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.text_batches import even_parts
from meterlens.session import run_folder

BREAKS = ".,;:!?\n\v\f\r"  # phrases don't reach across these
PLAIN = bytes.maketrans((ascii_uppercase + BREAKS + "\t").encode(), (ascii_lowercase + "\n" * len(BREAKS) + " ").encode())

COUNTED = 8 << 20  # bytes of text whose phrases a task counts at a time
PACKED = 16  # so many times it packs some of them
ADDED = 8 << 20  # bytes of text for each part of the phrases that is added up on its own
LEAST_PARTS = 64

# A language's phrases are first ranked in so many parts.
PARTS = 16


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one after another, and for each word the number of the piece of text it stands in."""
    joined = b"\n".join(t or b"" for t in texts.cast(pa.binary()).to_pylist())
    signs = np.frombuffer(b"\n" + joined.translate(PLAIN) + b"\n", np.uint8)
    inside = (signs != ord(" ")) & (signs != ord("\n"))
    borders = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = borders[::2], borders[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(signs[inside]))
    return words, np.searchsorted(np.flatnonzero(signs == ord("\n")), starts)


def count_phrases(texts: pa.Array, longest: int, parts: int) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
    """All phrases of up to ``longest`` words and how often each occurs, packed by part, which a hash tells.

    The empty phrase has the number of all words.  Phrases are numbers until
    they are packed, some parts at a time, as their text takes several times
    the room of ``texts``.
    """
    words, piece = split_words(texts)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    hashes = np.array([zlib.crc32(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    firsts, sizes, counts, owner = [np.zeros(1, np.int32)], [np.zeros(1, np.int8)], [np.array([len(words)])], [np.zeros(1, np.int32)]
    piece = np.append(piece, np.full(longest, -1))
    at, ids = np.arange(len(words)), codes  # where phrases begin, and equal numbers for equal ones
    for size in range(1, longest + 1):
        if size > 1:
            fits = piece[at] == piece[at + size - 1]
            at = at[fits]
            ids, _ = pd.factorize(ids[fits] * len(hashes) + codes[at + size - 1])
        counts.append(np.bincount(ids))
        example = np.zeros(len(counts[-1]), np.int32)
        example[ids] = at
        firsts.append(example)
        sizes.append(np.full(len(example), size, np.int8))
        mixed = np.zeros(len(example), np.uint64)
        for i in range(size):
            mixed = (mixed + hashes[codes[example + i]] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        owner.append(((mixed >> np.uint64(24)) % np.uint64(parts)).astype(np.int32))
    first, size, n, part = map(np.concatenate, (firsts, sizes, counts, owner))
    del piece, at, ids, codes, coded, firsts, sizes, counts, owner
    order = np.argsort(part, kind="stable")
    edges = np.append(np.flatnonzero(np.diff(part[order], prepend=-1)), len(order))
    for some in np.array_split(np.arange(len(edges) - 1), PACKED):
        if len(some):
            bounds = edges[some[0]:some[-1] + 2]
            rows = order[bounds[0]:bounds[-1]]
            one, *others = (words.take(pa.array(first[rows] + i, mask=size[rows] <= i)) for i in range(longest))
            phrases = pc.binary_join_element_wise(one.fill_null(""), *others, " ", null_handling="skip")
            lists = pa.array(bounds - bounds[0], pa.int32())
            yield (pa.array(part[order[bounds[:-1]]], pa.int64()), pc.binary_join(pa.ListArray.from_arrays(lists, phrases), "\n"),
                   pa.ListArray.from_arrays(lists, pa.array(n[rows], pa.int64())))


def phrase_counts(documents: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang, words, n`` of all phrases of up to ``longest`` words that occur ``least`` times or more.

    ``words`` is an array; the empty one has the number of all words of the
    language.
    """
    parts = LEAST_PARTS + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ADDED

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in even_parts(batches, COUNTED):
            for lang in batch.column("lang").unique():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                for part, phrases, counts in count_phrases(texts, longest, parts):
                    yield pa.RecordBatch.from_arrays([part, pa.repeat(lang, len(part)), phrases, counts],
                                                     names=["part", "lang", "phrases", "counts"])

    def add(packed: pa.Table) -> pa.Table:
        lang, packed = packed["lang"][0], packed.combine_chunks()
        coded = pc.list_flatten(pc.split_pattern(packed["phrases"], "\n")).combine_chunks().dictionary_encode()
        sums = np.zeros(len(coded.dictionary), np.int64)
        np.add.at(sums, coded.indices.to_numpy(), pc.list_flatten(packed["counts"]).to_numpy())
        often = sums >= least
        return pa.table({"lang": pa.repeat(lang, int(often.sum())), "phrase": coded.dictionary.filter(pa.array(often)), "n": sums[often]})

    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = rows.mapInArrow(count, "part bigint, lang string, phrases string, counts array<bigint>")
    return counted.groupBy("part", "lang").applyInArrow(add, "lang string, phrase string, n bigint").select(
        "lang", F.array_remove(F.split("phrase", " "), "").alias("words"), "n")


def contiguous(words: Column, least: int) -> Column:
    """All contiguous parts of ``words`` with ``least`` words or more, but not all of them."""
    return F.flatten(F.transform(F.sequence(F.lit(least), F.size(words) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda start: F.slice(words, start, size))))


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words per language of ``documents`` (``text, lang``).

    A phrase that occurs ``a`` times and is cut into parts that occur ``l`` and
    ``r`` times scores ``1000000 * a * a / (l * r)``, rounded down; its worst cut
    counts.  Phrases are left out if they occur fewer than ``least`` times, or
    if ``inside`` percent of their occurrences or more lie in one longer phrase.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts the words of
    the language.  Only A to Z are lower-cased.  A missing text has no words, a
    missing language is ``und``, and repeated rows count each time.
    """
    spark = documents.sparkSession
    path = run_folder(spark, "phrases")
    phrase_counts(documents, longest, least).write.parquet(f"{path}/phrases")
    counts = spark.read.parquet(f"{path}/phrases")
    phrases = counts.where(F.size("words") > 1)
    known = lambda words, n: counts.select("lang", F.col("words").alias(words), F.col("n").alias(n))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).withColumns({
        "left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))})
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"]).withColumn(
        "score", F.call_function("div", exact("n") * exact("n") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r")))
    worst = scored.groupBy("lang", "words").agg(
        F.first("n").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    holding = phrases.where(F.size("words") > 2).select(
        "lang", F.explode(contiguous(F.col("words"), 2)).alias("words"), "n").groupBy("lang", "words").agg(
        F.max("n").alias("held"))
    kept = worst.join(holding, ["lang", "words"], "left").where(
        F.col("held").isNull() | (100 * F.col("held") < inside * F.col("a"))).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*best)
    ranked = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language of ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
