"""Segmentation and classification jobs over the cleaned load profiles."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import ml
from meterlens.plans.profiles import _CLEAN_CTE, cleaned_profiles
from meterlens.schemas import HOURS

# Columns whose values choose a row's side of the train/test split.
SPLIT_KEY = ["IDENTIFICADOR", "ANOMES", "CNAE"]
SEED = ml.DEFAULT_SEED


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer type and market coded by frequency, most frequent first."""
    coded = ml.index_categories(cleaned_profiles(spark, folder))
    return coded.select("IDENTIFICADOR", "ANOMES", "CNAE", "MERCADO", "CNAE_index", "MERCADO_index")


def _rank_sql(col: str) -> str:
    return (f"SELECT {col}, (row_number() OVER (ORDER BY count(*) DESC, {col}) - 1)::DOUBLE AS {col}_index "
            f"FROM clean WHERE {col} IS NOT NULL GROUP BY {col}")


INDEX_CATEGORIES_SQL = (
    _CLEAN_CTE.rstrip("\n") + f", c AS ({_rank_sql('CNAE')}), m AS ({_rank_sql('MERCADO')})\n"
    "SELECT clean.IDENTIFICADOR, clean.ANOMES, clean.CNAE, clean.MERCADO, c.CNAE_index, m.MERCADO_index "
    "FROM clean LEFT JOIN c ON clean.CNAE = c.CNAE LEFT JOIN m ON clean.MERCADO = m.MERCADO")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The unscaled 26-number clustering features of each complete cleaned row."""
    rows = ml.clustering_input(cleaned_profiles(spark, folder))
    return ml.features_as_array(rows).select("IDENTIFICADOR", "ANOMES", "features")


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in HOURS)
_CLUSTER_ROWS = f"SELECT * FROM clean WHERE {_COMPLETE} AND CNAE IS NOT NULL AND MERCADO IS NOT NULL"
ASSEMBLE_FEATURES_SQL = (
    _CLEAN_CTE.rstrip("\n") + f", rows AS ({_CLUSTER_ROWS}), "
    + f"c AS ({_rank_sql('CNAE').replace('FROM clean', 'FROM rows')}), "
    + f"m AS ({_rank_sql('MERCADO').replace('FROM clean', 'FROM rows')})\n"
    + "SELECT rows.IDENTIFICADOR, rows.ANOMES, [" + ", ".join(f"rows.{c}::DOUBLE" for c in HOURS)
    + ", c.CNAE_index, m.MERCADO_index] AS features "
      "FROM rows JOIN c ON rows.CNAE = c.CNAE JOIN m ON rows.MERCADO = m.MERCADO")


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned profiles with the numeric label and 24-hour feature vector."""
    return ml.prepare_training_set(cleaned_profiles(spark, folder))


def prepare_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric label and 24-hour feature vector for the consumer-type classifiers."""
    rows = ml.features_as_array(training_set(spark, folder))
    return rows.select("IDENTIFICADOR", "ANOMES", "CNAE", "label", "features")


_TRAIN_ROWS = f"SELECT * FROM clean WHERE {_COMPLETE} AND CNAE IS NOT NULL"
PREPARE_TRAINING_SET_SQL = (
    _CLEAN_CTE.rstrip("\n") + f", rows AS ({_TRAIN_ROWS}), "
    + f"c AS ({_rank_sql('CNAE').replace('FROM clean', 'FROM rows').replace('CNAE_index', 'label')})\n"
    + "SELECT rows.IDENTIFICADOR, rows.ANOMES, rows.CNAE, c.label, ["
    + ", ".join(f"rows.{c}::DOUBLE" for c in HOURS) + "] AS features FROM rows JOIN c ON rows.CNAE = c.CNAE")


def split_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The training set with its repeatable 'train' or 'test' side."""
    return ml.split_column(training_set(spark, folder), SPLIT_KEY, (0.8, 0.2), SEED)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's side, 'train' (about 80%) or 'test', chosen repeatably."""
    return split_training_set(spark, folder).select("IDENTIFICADOR", "ANOMES", "CNAE", "split")


TRAIN_TEST_SPLIT_SQL = (
    _CLEAN_CTE.rstrip("\n") + f", rows AS ({_TRAIN_ROWS})\n"
    "SELECT IDENTIFICADOR, ANOMES, CNAE, CASE WHEN ('0x' || substr(md5(concat_ws('|', '33', "
    "coalesce(IDENTIFICADOR, ''), coalesce(ANOMES, ''), coalesce(CNAE, ''))), 1, 8))::UBIGINT "
    "/ 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split FROM rows")


def _split_frames(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tagged = ml.persist_laid_out(split_training_set(spark, folder))
    return (tagged.filter(F.col("split") == "train").drop("split"),
            tagged.filter(F.col("split") == "test").drop("split"))


def _scored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    train, test = _split_frames(spark, folder)
    model = ml.CLASSIFIERS[name](seed=SEED).fit(train)
    return model.transform(test).select("IDENTIFICADOR", "ANOMES", "label", "prediction")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by a 50-tree random forest trained on the training rows."""
    return _scored(spark, folder, "random_forest")


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by 50 rounds of gradient-boosted trees."""
    return _scored(spark, folder, "boosted_trees")


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by one decision tree."""
    return _scored(spark, folder, "decision_tree")


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by an unregularised logistic regression."""
    return _scored(spark, folder, "logistic_regression")


def _total(cols: list[str]):
    return sum((F.col(c) for c in cols[1:]), F.col(cols[0]))


def rule_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """A fixed rule as predictions: business type when the working hours H9-H18
    carry more energy than the other 14 hours."""
    rows = ml.complete_rows(cleaned_profiles(spark, folder), HOURS + ["CNAE"])
    work = [f"ACTIVA_H{h}" for h in range(9, 19)]
    rest = [c for c in HOURS if c not in work]
    return rows.select(F.when(F.col("CNAE") == "T2", 1.0).otherwise(0.0).alias("label"),
                       F.when(_total(work) > _total(rest), 1.0).otherwise(0.0).alias("prediction"))


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted F1 of the fixed working-hours rule against the consumer type."""
    return ml.weighted_f1(rule_predictions(spark, folder))


_WORK = [f"ACTIVA_H{h}" for h in range(9, 19)]
WEIGHTED_F1_SQL = (
    _CLEAN_CTE.rstrip("\n") + f""",
p AS (SELECT CASE WHEN CNAE = 'T2' THEN 1.0 ELSE 0.0 END AS label,
             CASE WHEN ({' + '.join(_WORK)}) > ({' + '.join(c for c in HOURS if c not in _WORK)}) THEN 1.0 ELSE 0.0 END AS prediction
      FROM clean WHERE {_COMPLETE} AND CNAE IS NOT NULL),
cls AS (SELECT DISTINCT label AS c FROM p),
s AS (SELECT c, (SELECT count(*) FROM p WHERE label = c) AS actual,
             (SELECT count(*) FROM p WHERE prediction = c) AS predicted,
             (SELECT count(*) FROM p WHERE label = c AND prediction = c) AS tp FROM cls)
SELECT coalesce(sum(CASE WHEN actual + predicted > 0 THEN 2.0 * tp / (actual + predicted) ELSE 0 END * actual)
       / sum(actual), 0.0)::DOUBLE AS f1 FROM s""")


@dataclass
class Segmentation:
    """The outputs of a segmentation run."""

    assignments: DataFrame
    elbow: DataFrame
    centroids: DataFrame
    model: object = field(repr=False)


def segment_consumers(spark: SparkSession, profiles: DataFrame, k: int = 3, seed: int = SEED,
                      elbow_ks=range(2, 11)) -> Segmentation:
    """Elbow costs, a k-means fit, its centroid table and each row's cluster.

    The features are built once and persisted for all fits.
    """
    features = ml.persist_laid_out(ml.clustering_input(profiles))
    ks = sorted(set(elbow_ks) | {k})
    models = ml.kmeans_fits(features, seed, ks)
    elbow = ml.elbow_costs(spark, {kk: m for kk, m in models.items() if kk in set(elbow_ks)})
    model = models[k]
    assigned = ml.kmeans_assign(features, model).drop("features")
    return Segmentation(assigned, elbow, ml.kmeans_centroids(spark, model), model)


def consumer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Three k-means segments of the cleaned profiles by hourly load, type and market."""
    seg = segment_consumers(spark, cleaned_profiles(spark, folder))
    return seg.assignments.select("IDENTIFICADOR", "ANOMES", "CNAE", "MERCADO", "cluster")


def kmeans_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sums of squares for k = 2..10."""
    features = ml.persist_laid_out(ml.clustering_input(cleaned_profiles(spark, folder)))
    try:
        return ml.kmeans_elbow(features, SEED, range(2, 11))
    finally:
        features.unpersist()


def _kmeans3(spark: SparkSession, folder: str):
    features = ml.persist_laid_out(ml.clustering_input(cleaned_profiles(spark, folder)))
    return features, ml.fit_kmeans(features, 3, SEED)


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete cleaned row's cluster among three."""
    features, model = _kmeans3(spark, folder)
    return ml.kmeans_assign(features, model).select("IDENTIFICADOR", "ANOMES", "cluster")


def kmeans_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """The three centroids, one named column per feature."""
    features, model = _kmeans3(spark, folder)
    centroids = ml.kmeans_centroids(spark, model)
    features.unpersist()
    return centroids


@dataclass
class Classification:
    """The outputs of a classifier comparison."""

    scores: DataFrame
    models: dict = field(repr=False)
    baseline_f1: float = 0.0

    def feature_importances(self, spark: SparkSession, model: str = "boosted_trees") -> DataFrame:
        """Importance of each hour in one of the fitted models (by default the boosted one)."""
        return ml.feature_importances(spark, self.models[model], HOURS)


def classify_consumer_types(spark: SparkSession, profiles: DataFrame, seed: int = SEED,
                            names=tuple(ml.CLASSIFIERS)) -> Classification:
    """Fit each classifier on one shared split and score it by weighted F1.

    The split is persisted once; all models train and test on the same rows.
    The boosted model is kept for :func:`feature_importances`.
    """
    tagged = ml.persist_laid_out(ml.split_column(ml.prepare_training_set(profiles), SPLIT_KEY, (0.8, 0.2), seed))
    train = tagged.filter(F.col("split") == "train").drop("split")
    test = tagged.filter(F.col("split") == "test").drop("split")

    scores, models = ml.compare_classifiers(train, test, names, seed)
    if "boosted_trees" in models:
        key = ml.model_key(train, ml.boosted_trees(seed=seed))
        ml.keep_model(spark, key, models["boosted_trees"])
    majority = train.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()["label"]
    baseline = ml.majority_f1(test, majority).first()["f1"]
    tagged.unpersist()
    return Classification(scores, models, float(baseline))


def consumer_type_classification(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Weighted F1 of four consumer-type classifiers on held-out rows.

    The boosted model is also saved to ``model_path``, if given.
    """
    found = classify_consumer_types(spark, cleaned_profiles(spark, folder))
    if model_path:
        found.models["boosted_trees"].save(model_path)
    return found.scores


def feature_importances(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Importance of each hour in the boosted consumer-type model.

    The model is the one saved at ``model_path``, if given; else the one that an
    earlier job of this cluster fitted on the same training rows.  Only if there is
    none is it fitted now, and kept for the next time.
    """
    if model_path:
        return ml.feature_importances(spark, GBTClassificationModel.load(model_path), HOURS)
    train, _ = _split_frames(spark, folder)
    estimator = ml.boosted_trees(seed=SEED)
    key = ml.model_key(train, estimator)
    model = ml.kept_model(spark, key, GBTClassificationModel)
    if model is None:
        model = estimator.fit(train)
        ml.keep_model(spark, key, model)
    return ml.feature_importances(spark, model, HOURS)


def find_mistyped_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Consumers whose load looks like the other consumer type than the one they are registered as."""
    return mistyped_consumers(cleaned_profiles(spark, folder))


def mistyped_consumers(profiles: DataFrame) -> DataFrame:
    """One row per consumer and registered type, with ``t2_score``: how much the hourly loads look like type T2.

    Rows without a consumer, of another type or with a missing or infinite hour are left out.
    """
    sound = F.expr("IDENTIFICADOR IS NOT NULL AND CNAE IN ('T1', 'T2') AND "
                   + " AND ".join(f"abs({c}) < double('infinity')" for c in HOURS))
    rows = profiles.filter(sound).select("IDENTIFICADOR", "CNAE", *HOURS)
    labelled = ml.assemble_features(rows.withColumn("label", (F.col("CNAE") == "T2").cast("double")), HOURS)
    scores = ml.held_out_scores(labelled, "IDENTIFICADOR", ml.random_forest(SEED)).withColumnRenamed("score", "t2_score")
    registered = rows.groupBy("IDENTIFICADOR", "CNAE").agg(F.count(F.lit(1)).alias("profiles"))
    other = F.when(F.col("CNAE") == "T1", F.col("t2_score") > 0.5).otherwise(F.col("t2_score") < 0.5)
    return registered.join(scores, "IDENTIFICADOR").select(
        "IDENTIFICADOR", "CNAE", "profiles", "t2_score", F.coalesce(other, F.lit(False)).alias("mistyped"))
