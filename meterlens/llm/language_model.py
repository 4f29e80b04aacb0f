"""Score texts by a language model learned from the corpus, beside a plain model of single words.

The model mixes bit predictors (see ``context_mixing``).  Every task counts
bits by context over its texts; the counts are added up by range of the hash
tables, and the finished tables, of a fixed size, go to the tasks that score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import context_mixing
from meterlens.llm.spelling import lower_ascii
from meterlens.session import run_folder

RANGES = 64  # parts of each context's table that are added up on their own
AT_ONCE = 256, 256  # pieces of text counted and scored together

# Words that make up this share of all tokens are looked up in a broadcast table, which
# so has at most this many rows; no other word is frequent enough to burden one task.
FREQUENT_SHARE = 1 << 17


def batches_of(pieces: Iterator, size: int) -> Iterator[list]:
    while part := list(islice(pieces, size)):
        yield part


def text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def count_bits(documents: DataFrame) -> DataFrame:
    """``part, counts``: bit counts of all texts, added up; a part is a range of a context's table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = context_mixing.Counts()
        texts = (t for batch in batches for t in batch.column("text").to_pylist())
        for rows in batches_of((p for t in texts for p in context_mixing.pieces(text_bytes(t))), AT_ONCE[0]):
            counts.add(rows)
        for part, values in enumerate(counts.table.reshape(context_mixing.CONTEXTS * RANGES, -1)):
            if values.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [zlib.compress(values.tobytes(), 1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("counts")):
                values = np.frombuffer(zlib.decompress(packed.as_buffer()), np.uint32)
                sums[part] = sums[part] + values if part in sums else values.astype(np.uint64)
        for part, values in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [context_mixing.votes(values).tobytes()]})

    kind = "part int, counts binary"
    return documents.select("text").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind)


def learn(documents: DataFrame) -> np.ndarray:
    """The votes of every context after every bit of ``documents``; 10 MB whatever the corpus."""
    table = np.zeros((context_mixing.CONTEXTS * RANGES, context_mixing.SLOTS // RANGES), np.int8)
    for part, votes in count_bits(documents).collect():
        table[part] = np.frombuffer(votes, np.int8)
    return table.reshape(context_mixing.CONTEXTS, -1)


def score_texts(documents: DataFrame, table: np.ndarray) -> DataFrame:
    """``doc_id, digest, score, bits_per_byte``: the logarithm (base 10) of each text's probability, its end included."""
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, texts = np.zeros(batch.num_rows), list(map(text_bytes, batch.column("text").to_pylist()))
            owned = ((i, p) for i, t in enumerate(texts) for p in context_mixing.pieces(t))
            for part in batches_of(owned, AT_ONCE[1]):
                owner, rows = zip(*part)
                np.add.at(score, list(owner), context_mixing.log_probability(list(rows), shared.value) / np.log(10))
            bits = -score * np.log2(10) / (np.array(list(map(len, texts))) + 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), pa.array(score), pa.array(bits)],
                                             names=["doc_id", "digest", "score", "bits_per_byte"])

    rows = documents.select("doc_id", digest(), "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, digest bigint, score double, bits_per_byte double")


def digest() -> Column:
    """Tells texts apart that share an id."""
    return F.xxhash64("text").alias("digest")


def word_scores(documents: DataFrame, training: Column, path: str) -> DataFrame:
    """``doc_id, digest, n_tokens, n_known, train_tokens, base_score`` by counts of single words.

    Tokens are the words between white space and one end per text, ``''``.
    Rows alike in id and text are one row here.
    """
    spark = documents.sparkSession
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    tokens = lambda rows: rows.select("doc_id", digest(), F.explode(F.concat(words, F.array(F.lit("")))).alias("token")).withColumn(
        "token", lower_ascii(F.col("token")))
    tokens(documents.where(training)).groupBy("token").agg(F.count(F.lit(1)).alias("c")).write.parquet(f"{path}/words")
    counts = spark.read.parquet(f"{path}/words")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = F.col("c") * FREQUENT_SHARE >= total
    log = F.log10((F.coalesce("c", F.lit(0)) + 0.1) / F.lit(total + 0.1 * (distinct + 1)))
    sums = F.count(F.lit(1)).alias("n"), F.count("c").alias("known"), F.sum(log).alias("sum"), F.count_if(F.col("token") == "").alias("rows")
    common = F.broadcast(counts.where(frequent))
    found = tokens(documents).join(common, "token").groupBy("doc_id", "digest").agg(*sums)
    rare = tokens(documents).join(common, "token", "left_anti").join(counts.where(~frequent), "token", "left").groupBy(
        "doc_id", "digest").agg(*sums)
    each = lambda name: F.sum(name) / F.sum("rows")
    return found.union(rare).groupBy("doc_id", "digest").agg(
        each("n").cast("long").alias("n_tokens"), each("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), each("sum").alias("base_score"))


def score_documents(documents: DataFrame, folds: int = 10) -> DataFrame:
    """Scores of every row of ``documents`` (``doc_id, text``) by a model learned from most of them.

    One document in ``folds``, chosen by a hash of its id, is held out of the
    learning.  Returns ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score, bits_per_byte``: ``score`` and ``base_score`` are
    logarithms (base 10) of the text's probability, by the mixed predictors and
    by counts of single words.  A missing text is an empty one, a missing id
    hashes like an empty one, and repeated rows are scored alike.
    """
    path = run_folder(documents.sparkSession, "language-model")
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == 0
    base = word_scores(documents, ~held_out, path)
    scored = score_texts(documents, learn(documents.where(~held_out)))
    both = scored.alias("s").join(base.alias("b"), F.col("s.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("s.digest") == F.col("b.digest")))
    return both.select("s.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of ``documents``."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
