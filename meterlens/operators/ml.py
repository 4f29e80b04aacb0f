"""Consumer segmentation and consumer-type classification with Spark ML.

Features are built once per job, persisted, and shared by every fit (the
elbow curve fits nine k-means models on the same rows).  Every estimator is
seeded, so a rerun on the same data gives the same model.  Fitted models hold
a handful of numbers (centroids, importances); only those reach the driver.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.schemas import HOURS
from meterlens.session import shared_root

CATEGORY_COLUMNS = ["CNAE", "MERCADO"]
CLUSTER_FEATURES = HOURS + [f"{c}_index" for c in CATEGORY_COLUMNS]
DEFAULT_SEED = 33
TREE_DEPTH = 5
TREE_BINS = 32


def persist_laid_out(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Persist ``df`` in a layout that its rows alone decide.

    Seeded estimators draw by partition and position, and sums depend on their
    order.  Rows are dealt by a hash of their values into a set number of
    partitions, by default ``spark.sql.shuffle.partitions``, and sorted there,
    so the same rows give the same model however the input was split.
    """
    # Iterative estimators cut their lineage in the session's checkpoint folder.
    shared_root(df.sparkSession)
    count = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plain = [F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, VectorUDT)]
    return df.repartition(count, *plain).sortWithinPartitions(*plain).persist(StorageLevel.MEMORY_AND_DISK)


def category_indexer(cols: Sequence[str], suffix: str = "_index") -> StringIndexer:
    """One indexer for all ``cols`` (a single counting pass).

    ``frequencyDesc``: the most frequent value gets 0; equal counts go in
    text order.  NULL is kept aside by ``handleInvalid='keep'`` and later set
    back to NULL.
    """
    return StringIndexer(inputCols=list(cols), outputCols=[f"{c}{suffix}" for c in cols],
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def index_categories(df: DataFrame, cols: Sequence[str] = tuple(CATEGORY_COLUMNS)) -> DataFrame:
    """Add ``<col>_index``: values coded by frequency (most frequent 0.0), NULL kept NULL."""
    coded = category_indexer(cols).fit(df).transform(df)
    return coded.withColumns({f"{c}_index": F.when(F.col(c).isNotNull(), F.col(f"{c}_index"))
                              for c in cols})


def complete_rows(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows with no NULL in ``cols`` (vector assembly rejects NULLs)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def assemble_features(df: DataFrame, cols: Sequence[str] = tuple(CLUSTER_FEATURES),
                      output: str = "features") -> DataFrame:
    """Add an unscaled feature vector of ``cols``."""
    return VectorAssembler(inputCols=list(cols), outputCol=output).transform(df)


def clustering_input(profiles: DataFrame) -> DataFrame:
    """Cleaned rows with complete hours, type and market, their category codes and
    the 26-number feature vector."""
    rows = complete_rows(profiles, HOURS + CATEGORY_COLUMNS)
    return assemble_features(index_categories(rows))


def prepare_training_set(profiles: DataFrame, label: str = "CNAE",
                         features: Sequence[str] = tuple(HOURS)) -> DataFrame:
    """Add ``label`` (the type coded by frequency) and a ``features`` vector.

    The label indexer and the assembler are fitted and applied as one pipeline.
    """
    rows = complete_rows(profiles, list(features) + [label])
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc"),
        VectorAssembler(inputCols=list(features), outputCol="features"),
    ])
    return pipeline.fit(rows).transform(rows)


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Turn a vector column into an array of doubles."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def kmeans(k: int, seed: int = DEFAULT_SEED, max_iter: int = 20, tol: float = 1e-4) -> KMeans:
    """A seeded Euclidean k-means estimator."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, distanceMeasure="euclidean",
                  featuresCol="features", predictionCol="prediction")


def kmeans_fits(features: DataFrame, seed: int = DEFAULT_SEED, ks: Iterable[int] = range(2, 11)) -> dict:
    """One k-means model per k, fitted concurrently on one persisted copy of the features.

    The fits are independent; submitting them from parallel driver threads
    lets their many small jobs share the executors.
    """
    ks = list(ks)
    with ThreadPoolExecutor(max_workers=max(1, len(ks))) as pool:
        models = list(pool.map(lambda k: kmeans(k, seed).fit(features), ks))
    return dict(zip(ks, models))


def elbow_costs(spark: SparkSession, models: dict) -> DataFrame:
    """Within-cluster sum of squares of each fitted k: ``(k, wssse)``."""
    costs = [(int(k), float(m.summary.trainingCost)) for k, m in sorted(models.items())]
    return spark.createDataFrame(costs, "k int, wssse double")


def kmeans_elbow(features: DataFrame, seed: int = DEFAULT_SEED, ks: Iterable[int] = range(2, 11)) -> DataFrame:
    """Within-cluster sum of squares for each k: ``(k, wssse)``.

    The caller persists ``features`` once; every fit reads that copy.
    """
    return elbow_costs(features.sparkSession, kmeans_fits(features, seed, ks))


def fit_kmeans(features: DataFrame, k: int = 3, seed: int = DEFAULT_SEED) -> KMeansModel:
    """Fit k-means with ``k`` clusters and a fixed seed."""
    return kmeans(k, seed).fit(features)


def cluster_order(model: KMeansModel) -> dict[int, int]:
    """Renumber clusters by the coordinate sum of their centroids, ascending."""
    sums = [(float(sum(c)), i) for i, c in enumerate(model.clusterCenters())]
    return {old: new for new, (_, old) in enumerate(sorted(sums))}


def kmeans_assign(features: DataFrame, model: KMeansModel) -> DataFrame:
    """Add ``cluster``: the nearest centroid, numbered by centroid sum."""
    mapping = cluster_order(model)
    renumber = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    return (model.transform(features)
            .withColumn("cluster", renumber[F.col("prediction")].cast("int"))
            .drop("prediction"))


def kmeans_centroids(spark: SparkSession, model: KMeansModel,
                     feature_names: Sequence[str] = tuple(CLUSTER_FEATURES)) -> DataFrame:
    """One row per cluster (numbered by centroid sum) and one column per feature."""
    mapping = cluster_order(model)
    rows = sorted((mapping[i], *[float(v) for v in c]) for i, c in enumerate(model.clusterCenters()))
    schema = "cluster int, " + ", ".join(f"`{n}` double" for n in feature_names)
    return spark.createDataFrame(rows, schema)


def split_column(df: DataFrame, key: Sequence[str], weights: Sequence[float] = (0.8, 0.2),
                 seed: int = DEFAULT_SEED, names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Add ``split``: a repeatable random side chosen from the row's ``key`` values and the seed.

    The side is a hash of the key and the seed mapped to [0, 1), so it does not
    depend on partitioning, row order or reruns, and equal rows agree.
    """
    total = float(sum(weights))
    text = F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key])
    unit = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    side = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names))):
        side = F.when(unit < F.lit(bound), F.lit(name)).otherwise(side)
    return df.withColumn("split", side)


def random_forest(seed: int = DEFAULT_SEED, num_trees: int = 50) -> RandomForestClassifier:
    """A seeded random forest of ``num_trees`` trees."""
    return RandomForestClassifier(numTrees=num_trees, maxDepth=TREE_DEPTH, maxBins=TREE_BINS, seed=seed)


def boosted_trees(seed: int = DEFAULT_SEED, max_iter: int = 50) -> GBTClassifier:
    """Seeded gradient-boosted trees, ``max_iter`` rounds with step 0.1 (two classes)."""
    return GBTClassifier(maxIter=max_iter, stepSize=0.1, maxDepth=TREE_DEPTH, maxBins=TREE_BINS, seed=seed)


def decision_tree(seed: int = DEFAULT_SEED) -> DecisionTreeClassifier:
    """One seeded decision tree."""
    return DecisionTreeClassifier(maxDepth=TREE_DEPTH, maxBins=TREE_BINS, seed=seed)


def logistic_regression(max_iter: int = 100) -> LogisticRegression:
    """Logistic regression without regularisation."""
    return LogisticRegression(maxIter=max_iter, regParam=0.0)


CLASSIFIERS = {
    "random_forest": random_forest,
    "boosted_trees": boosted_trees,
    "decision_tree": decision_tree,
    "logistic_regression": lambda seed=DEFAULT_SEED: logistic_regression(),
}


def compare_classifiers(train: DataFrame, test: DataFrame, names: Sequence[str] = tuple(CLASSIFIERS),
                        seed: int = DEFAULT_SEED) -> tuple[DataFrame, dict]:
    """Fit each named classifier on ``train`` and score it on ``test`` by weighted F1.

    The fits are independent, so they are submitted from parallel driver
    threads and their jobs share the executors.  Returns ``(model, f1)`` rows
    and the fitted models by name.
    """
    def fit_and_score(name: str):
        model = CLASSIFIERS[name](seed=seed).fit(train)
        return name, model, float(weighted_f1(model.transform(test)).first()["f1"])

    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        results = list(pool.map(fit_and_score, names))
    scores = train.sparkSession.createDataFrame([(n, f1) for n, _, f1 in results], "model string, f1 double")
    return scores, {n: m for n, m, _ in results}


def weighted_f1(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class F1 weighted by each class's share of the true labels, as one row ``f1``.

    Computed from the (label, prediction) count table, which has one row per
    pair of classes, so it stays small however many predictions there are.
    """
    pairs = predictions.groupBy(F.col(label).alias("_l"), F.col(prediction).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"))
    actual = pairs.groupBy(F.col("_l").alias("_c")).agg(F.sum("_n").alias("_actual"))
    predicted = pairs.groupBy(F.col("_p").alias("_c")).agg(F.sum("_n").alias("_pred"))
    hits = pairs.filter(F.col("_l") == F.col("_p")).select(F.col("_l").alias("_c"), F.col("_n").alias("_tp"))
    per_class = (actual.join(predicted, "_c", "left").join(hits, "_c", "left")
                 .fillna(0, ["_pred", "_tp"])
                 .withColumn("_f1", F.coalesce(F.try_divide(2.0 * F.col("_tp"), F.col("_actual") + F.col("_pred")),
                                               F.lit(0.0))))
    return per_class.agg(F.coalesce(F.try_divide(F.sum(F.col("_f1") * F.col("_actual")), F.sum("_actual")),
                                    F.lit(0.0)).alias("f1"))


def held_out_scores(rows: DataFrame, key: str, estimator, folds: int = 3) -> DataFrame:
    """``(key, score)``: the mean probability of label 1 over a key's rows, by a model that saw none of them.

    ``rows`` need ``label`` (0 or 1) and ``features``.  Keys are dealt into
    ``folds`` by a hash, and the rows of each fold are scored by a model fitted
    on the other folds.  Where those lack a label, the score is NULL.
    """
    dealt = persist_laid_out(rows.withColumn("_fold", F.pmod(F.xxhash64(F.col(key)), F.lit(folds)).cast("int")))
    labels = {(r["_fold"], r["label"]) for r in dealt.select("_fold", "label").distinct().collect()}

    def score(fold: int) -> DataFrame:
        own = dealt.filter(F.col("_fold") == fold)
        if len({label for other, label in labels if other != fold}) < 2:
            return own.select(key, F.lit(None).cast("double").alias("score")).distinct()
        model = estimator.fit(dealt.filter(F.col("_fold") != fold))
        # Rounded, as the last digits of a mean depend on the order of its rows.
        return model.transform(own).groupBy(key).agg(
            F.round(F.avg(vector_to_array("probability")[1]), 12).alias("score"))

    with ThreadPoolExecutor(max_workers=folds) as pool:
        return reduce(DataFrame.union, pool.map(score, range(folds)))


def model_key(train: DataFrame, estimator) -> str:
    """Names the model that ``estimator`` fits on these rows: the same rows, columns and settings give the same name.

    Rows count in any order, each as often as it occurs.  Vectors are left out,
    as they are made from other columns.
    """
    plain = sorted(f.name for f in train.schema if not isinstance(f.dataType, VectorUDT))
    total = lambda salt: F.sum(F.xxhash64(F.lit(salt), *[F.col(f"`{c}`") for c in plain]).cast("decimal(38,0)"))
    rows = train.agg(F.count(F.lit(1)), total(0), total(1)).first()
    settings = sorted((p.name, str(v)) for p, v in estimator.extractParamMap().items())
    text = repr((type(estimator).__name__, settings, plain, *map(str, rows)))
    return f"{type(estimator).__name__}-{hashlib.sha256(text.encode()).hexdigest()[:24]}"


def _model_list(spark: SparkSession, key: str) -> str:
    return f"{shared_root(spark)}/models/{key}/saved"


def keep_model(spark: SparkSession, key: str, model) -> None:
    """Save a fitted model in the session's shared folder for :func:`kept_model`.

    It is listed only once it is complete, so a save that broke off is never read.
    """
    path = f"{shared_root(spark)}/models/{key}/{uuid.uuid4().hex}"
    model.save(path)
    spark.createDataFrame([(path,)], "value string").coalesce(1).write.mode("append").text(_model_list(spark, key))


def kept_model(spark: SparkSession, key: str, kind):
    """The model of class ``kind`` saved under that key, or None."""
    try:
        saved = spark.read.text(_model_list(spark, key)).agg(F.min("value")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return kind.load(saved) if saved else None


def majority_f1(test: DataFrame, majority: float, label: str = "label") -> DataFrame:
    """Weighted F1 of always answering ``majority`` on ``test``."""
    return weighted_f1(test.select(F.col(label).alias("label"), F.lit(float(majority)).alias("prediction")))


def feature_importances(spark: SparkSession, model, feature_names: Sequence[str] = tuple(HOURS)) -> DataFrame:
    """A tree model's ``(feature, importance)``, largest first, ties by name."""
    values = model.featureImportances.toArray()
    rows = [(name, float(values[i])) for i, name in enumerate(feature_names)]
    return (spark.createDataFrame(rows, "feature string, importance double")
            .orderBy(F.col("importance").desc(), F.col("feature").asc()))
