"""From raw documents to token files: the stages of the training corpus, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import decontamination, mixing, near_duplicates, quality_rules, token_files
from meterlens.session import run_folder


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality_rules.keep_good(documents)


def drop_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_duplicates.drop_duplicates(documents)


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that are not in good part text of ``benchmark``, without the passages of it that they have."""
    clean = decontamination.drop_contaminated(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mix_sources(documents)


def write_tokens(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token files of the corpus; returns where each document lies in them."""
    return token_files.index_documents(spark, documents)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``, each one to what the stage before it has written."""
    root = run_folder(spark, "corpus")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{root}/{number}")
        documents = spark.read.parquet(f"{root}/{number}")
    return documents
