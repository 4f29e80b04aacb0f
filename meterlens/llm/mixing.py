"""Mix text sources to target weights by systematic sampling.

Every source gets a target number of words.  Documents of a source are lined
up by size, each one ``target / source size`` expected copies long, and one
random offset per source is added, the best of a few; a document is emitted once for every whole
number its stretch of the line crosses.  Lining up by size makes the words
taken land close to the target, however uneven the sizes are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"

# Documents of one source and size class are spread over this many cells, so
# that a source or size holding most of the rows is ranked by many tasks.
CELLS = 64

# So many random offsets are tried for each source.  A source with few documents may miss
# its target by one long document with one offset and not with another.
OFFSETS = 16


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources of ``sizes``, in code-point order with NULL last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (place - 1) % len(weights) + 1))


def source_targets(sizes: DataFrame, share: float = 1.5, most_copies: float = 2.0) -> DataFrame:
    """Add ``target`` words to one row per source with ``source_size`` and ``weight``.

    The targets share ``share`` times all words by weight.  None is above
    ``most_copies`` times its source's size; what a capped source leaves is
    shared again by weight among the others.  In the order of cap per weight
    the sources that reach their cap come first, so running sums find them
    without repeating the sharing.  The table has one row per source.
    """
    everything = Window.partitionBy()
    before = Window.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    cap = F.col("source_size") * F.lit(float(most_copies))
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / (
        F.col("_weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    capped = (
        sizes.withColumn("_cap", cap)
        .withColumn("_full_at", F.col("_cap") / F.col("weight"))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_weights", F.sum("weight").over(everything))
        .withColumn("_full", F.col("_full_at") <= level))
    left = F.col("_total") - F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("_full"), F.col("_cap")).otherwise(
        left * F.col("weight") / F.nullif(open_weight, F.lit(0.0)))
    return capped.select("source", "source_size", "weight", target.alias("target"))


def copies_per_document(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                        share: float = 1.5, most_copies: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, digest, source, size, source_size, target, copies``, one
    row per input row; ``digest`` tells texts apart that share an id.  A NULL source is a source of its own; an empty or missing text
    has size 0 and takes part in the sampling without adding words.  Repeated
    rows are documents of their own.  The same rows and seed give the same
    copies, however the input is partitioned.
    """
    spark = documents.sparkSession
    path = run_folder(spark, "sizes")
    documents.select("doc_id", digest(), "source", word_count(F.col("text")).alias("size")).write.parquet(path)
    sized = spark.read.parquet(path).withColumns({
        "_class": F.floor(F.log2(F.col("size") + 1) * 4).cast("int"),
        "_cell": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(CELLS)).cast("int"),
    })
    cells = sized.groupBy("source", "_class", "_cell").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_size"))
    sizes = cells.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = source_targets(cyclic_weights(sizes, weights), share, most_copies)
    earlier = Window.partitionBy("source").orderBy("_class", "_cell").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = cells.select("source", "_class", "_cell",
                          F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    # At most 64 cells for each of some 250 size classes of a source.
    plan = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).select(
        starts["source"].alias("_source"), F.col("_class").alias("_c"), F.col("_cell").alias("_b"),
        "_start", "source_size", "target")
    in_cell = Window.partitionBy("source", "_class", "_cell").orderBy("size", F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "digest")
    ranked = sized.withColumn("_rank", F.row_number().over(in_cell)).join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_c"))
        & (F.col("_cell") == F.col("_b")))
    rate = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    place = F.col("_start") + F.col("_rank")

    def copies(offset: Column) -> Column:
        """Whole numbers crossed by the document's stretch of the line, which begins at ``offset``."""
        return F.least(F.floor(offset + rate * place) - F.floor(offset + rate * (place - 1)), F.ceil(rate))

    offsets = [F.pmod(F.xxhash64("source", F.lit(seed + 2 + i)), F.lit(1_000_003)) / F.lit(1_000_003.0) for i in range(OFFSETS)]
    missed = [F.struct(F.abs(F.sum(copies(o) * F.col("size")) - F.first("target")).alias("words"), F.first(o).alias("offset")) for o in offsets]
    best = ranked.groupBy("source").agg(F.array_min(F.array(*missed))["offset"].alias("_offset")).select(
        F.col("source").alias("_best"), "_offset")
    return ranked.join(best, F.col("source").eqNullSafe(F.col("_best"))).select(
        "doc_id", "digest", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce(copies(F.col("_offset")), F.lit(0)).cast("int").alias("copies"))


def digest() -> Column:
    return F.xxhash64("text").alias("digest")


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as :func:`copies_per_document` says.

    Keeps the columns of ``documents``; a document taken twice is in two rows.
    Rows alike in ``doc_id`` and text are taken alike, as often as the first of them.
    """
    copies = copies_per_document(documents, **options).where("copies > 0").groupBy(
        F.col("doc_id").alias("_taken_id"), F.col("digest").alias("_digest")).agg(F.max("copies").alias("_copies"))
    taken = documents.join(copies, documents["doc_id"].eqNullSafe(copies["_taken_id"]) & (F.xxhash64(documents["text"]) == copies["_digest"]))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(
        *(documents[c] for c in documents.columns))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source target and words taken for every document of ``documents``."""
    copies = copies_per_document(spark.read.parquet(f"{folder}/documents.parquet"))
    return copies.select("doc_id", "size", "source_size", "target",
                         (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
