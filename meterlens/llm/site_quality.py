"""Classify document quality with help from the site a document comes from.

A classifier judges each text by itself.  Its verdicts are averaged per path
and per host, where sites with few documents are shrunk towards the level
above them, and the site's average shifts the odds of each of its documents.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.quality_rules import measure_texts
from meterlens.session import run_folder

# Shares of what the texts measure; each is between 0 and about 1.
FEATURES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "shouts": ("n_shouts", "n_words"),
}

LEVELS = ("host", "path")
MOST_LABELLED = 20_000  # labelled documents to fit the classifier on
LEAST, MOST = 1e-4, 1 - 1e-4


def odds(p: Column) -> Column:
    """Log-odds of a probability, kept finite."""
    p = F.greatest(F.lit(LEAST), F.least(F.lit(MOST), p))
    return F.log(p / (1 - p))


def text_features(documents: DataFrame) -> DataFrame:
    """``doc_id, host, path`` and the classifier's features; 0 where a text has nothing to measure."""
    measured = measure_texts(documents)
    ratios = {name: F.coalesce(F.try_divide(part, whole), F.lit(0.0)) for name, (part, whole) in
              ((n, (F.col(a), F.col(b))) for n, (a, b) in FEATURES.items())}
    short = F.when(F.col("n_words") < 20, 1.0).otherwise(0.0)
    return measured.select("doc_id", *LEVELS, *(c.alias(n) for n, c in ratios.items()), short.alias("short"))


def classify(features: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Column:
    """Fit ``label`` (1 good, 0 bad) on at most ``most`` labelled rows; returns the probability of good.

    With labels of one kind only, or none, that probability is their share.
    """
    names = [*FEATURES, "short"]
    known = labels.dropna().orderBy(F.xxhash64("_labelled")).limit(most)
    sample = features.join(known, F.col("doc_id") == F.col("_labelled")).select(*names, "label").persist()
    size, good = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if good in (0, size):
        return F.lit((good + 1) / (size + 2))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(vectors)
    sample.unpersist()
    line = F.lit(float(model.intercept))
    for name, weight in zip(names, model.coefficients):
        line = line + F.col(name) * float(weight)
    return 1 / (1 + F.exp(-line))


def site_averages(judged: DataFrame) -> tuple[DataFrame, float]:
    """Shrunk average of ``p_text`` per host and path, and the average of all documents.

    Paths are summed first and hosts from their paths, so a site with most of
    the documents is added up by all tasks.  How strongly a level is shrunk
    follows from how much its sites differ beyond what their sizes explain.
    """
    paths = judged.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n"), F.sum("p_text").alias("s"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("s").alias("host_s"))
    total = hosts.agg(F.sum("host_n"), F.sum("host_s")).first()
    mean = (total[1] or 0.5) / (total[0] or 1)

    def strength(sites: DataFrame, n: str, s: str, centre: Column) -> float:
        """Imaginary documents per site: variance within a site over that between sites."""
        apart = F.sum(F.col(n) * (F.col(s) / F.col(n) - centre) ** 2)
        found = sites.agg(apart, F.count(F.lit(1)), F.sum(n)).first()
        if not found[1] or found[1] < 2:
            return 100.0
        within = max(mean * (1 - mean), LEAST)
        between = max((found[0] - (found[1] - 1) * within) / found[2], within / 1000)
        return min(1000.0, max(1.0, within / between))

    k_host = strength(hosts, "host_n", "host_s", F.lit(mean))
    hosts = hosts.withColumn("p_host", (F.col("host_s") + k_host * mean) / (F.col("host_n") + k_host)).select(
        F.col("host").alias("_host"), "p_host")
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    k_path = strength(paths, "n", "s", F.col("p_host"))
    return paths.select(*(F.col(c).alias(f"_{c}") for c in LEVELS), "n", "s", "p_host",
                        F.lit(k_path).alias("k")), mean


def judge_documents(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id, host, path, p_text, p_site, score, kept`` for every document.

    ``documents`` has ``doc_id, text, host, path``; ``labels`` has ``doc_id``
    and ``label``.  A document's own text is left out of its site's average.  NULL
    hosts and paths are sites of their own.
    """
    spark = documents.sparkSession
    stored = run_folder(spark, "text-features")
    text_features(documents.select("doc_id", "text", *LEVELS)).write.parquet(stored)
    features = spark.read.parquet(stored)
    p_text = classify(features, labels.select(F.col("doc_id").alias("_labelled"), F.col("label").cast("double").alias("label")))
    judged = features.select("doc_id", *LEVELS, p_text.alias("p_text"))
    sites, mean = site_averages(judged)
    p_site = (F.col("s") - F.col("p_text") + F.col("k") * F.col("p_host")) / (F.col("n") - 1 + F.col("k"))
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
    score = 1 / (1 + F.exp(-(odds(F.col("p_text")) + odds(F.col("p_site")) - odds(F.lit(mean)))))
    return judged.join(sites, same).withColumn("p_site", p_site).withColumn("score", score).select(
        "doc_id", *LEVELS, "p_text", "p_site", "score", (F.col("score") >= least).alias("kept"))


def site_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of ``documents``, with its source as host and its language as path."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return judge_documents(documents, labels)
