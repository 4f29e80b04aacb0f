"""Laws of the fitted models: nearest centroids, better-than-majority F1, repeatability."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens.operators import ml as ops
from meterlens.plans import ml
from meterlens.plans.profiles import cleaned_profiles


@pytest.fixture(scope="module")
def clustering(spark, tables):
    features = ops.clustering_input(cleaned_profiles(spark, tables)).cache()
    model = ops.fit_kmeans(features, 3, ops.DEFAULT_SEED)
    return features, model


def test_every_row_is_nearest_its_centroid(spark, clustering):
    features, model = clustering
    centroids = ml.ml.kmeans_centroids(spark, model).orderBy("cluster").collect()
    centres = np.array([[r[c] for c in ops.CLUSTER_FEATURES] for r in centroids])
    rows = ops.features_as_array(ops.kmeans_assign(features, model)).select("features", "cluster").collect()
    counts = np.zeros(3)
    for r in rows:
        x = np.array(r["features"])
        d = ((centres - x) ** 2).sum(axis=1)
        assert d[r["cluster"]] <= d.min() * (1 + 1e-6) + 1e-9
        counts[r["cluster"]] += 1
    assert (counts > 0).all()
    sums = centres.sum(axis=1)
    assert list(sums) == sorted(sums)


def test_centroids_are_means_of_their_rows(spark, clustering):
    features, model = clustering
    centres = np.array([[r[c] for c in ops.CLUSTER_FEATURES]
                        for r in ops.kmeans_centroids(spark, model).orderBy("cluster").collect()])
    rows = ops.features_as_array(ops.kmeans_assign(features, model)).select("features", "cluster").collect()
    for k in range(3):
        members = np.array([r["features"] for r in rows if r["cluster"] == k])
        assert np.allclose(members.mean(axis=0), centres[k], rtol=1e-3, atol=1e-6)


def test_elbow_costs_fall_with_k(spark, clustering):
    features, _ = clustering
    costs = [r["wssse"] for r in ops.kmeans_elbow(features, ops.DEFAULT_SEED, range(2, 5)).orderBy("k").collect()]
    assert all(c > 0 for c in costs)
    assert costs[0] >= costs[-1]


def test_same_seed_same_clusters(spark, tables):
    a = ml.kmeans_assign(spark, tables).collect()
    b = ml.kmeans_assign(spark, tables).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@pytest.mark.parametrize("name", ["decision_tree", "logistic_regression"])
def test_classifier_beats_majority_and_repeats(spark, tables, name):
    job = getattr(ml, name)
    preds = job(spark, tables)
    split = ml.split_training_set(spark, tables)
    majority = (split.filter(F.col("split") == "train").groupBy("label").count()
                .orderBy(F.col("count").desc(), "label").first()["label"])
    f1 = ops.weighted_f1(preds).first()["f1"]
    base = ops.majority_f1(preds, majority).first()["f1"]
    assert 0 <= f1 <= 1 and f1 > base
    again = job(spark, tables)
    assert sorted(map(tuple, preds.collect())) == sorted(map(tuple, again.collect()))


def test_weighted_f1_by_hand(spark):
    pairs = [(0.0, 0.0)] * 5 + [(0.0, 1.0)] * 2 + [(1.0, 1.0)] * 2 + [(1.0, 0.0)] * 1 + [(2.0, 0.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    def f1(c):
        tp = sum(1 for l, p in pairs if l == c and p == c)
        prec = tp / max(1, sum(1 for _, p in pairs if p == c))
        rec = tp / sum(1 for l, _ in pairs if l == c)
        return 0.0 if prec + rec == 0 else 2 * prec * rec / (prec + rec)
    want = sum(f1(c) * sum(1 for l, _ in pairs if l == c) / len(pairs) for c in (0.0, 1.0, 2.0))
    assert math.isclose(ops.weighted_f1(df).first()["f1"], want, rel_tol=1e-12)


def test_split_ignores_partitioning(spark, tables):
    a = ml.train_test_split(spark, tables)
    b = ops.split_column(ml.training_set(spark, tables).repartition(7), ml.SPLIT_KEY, (0.8, 0.2), ml.SEED)
    b = b.select("IDENTIFICADOR", "ANOMES", "CNAE", "split")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = a.count()
    test_rows = a.filter(F.col("split") == "test").count()
    assert abs(test_rows - 0.2 * n) <= 3 * math.sqrt(0.16 * n)


def test_boosted_importances(spark, tables):
    rows = ml.feature_importances(spark, tables).collect()
    assert len(rows) == 24
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, abs_tol=1e-9)
    values = [r["importance"] for r in rows]
    assert values == sorted(values, reverse=True)


def test_classification_keeps_its_models(spark, tables):
    result = ml.classify_consumer_types(spark, cleaned_profiles(spark, tables), names=("decision_tree",))
    assert [r["model"] for r in result.scores.collect()] == ["decision_tree"]
    rows = result.feature_importances(spark, "decision_tree").collect()
    assert len(rows) == 24 and math.isclose(sum(r["importance"] for r in rows), 1.0, abs_tol=1e-9)


def test_all_classifiers_beat_the_majority_and_the_boosted_one_is_kept(spark, tables, tmp_path):
    path = str(tmp_path / "boosted")
    scores = {r["model"]: r["f1"] for r in ml.consumer_type_classification(spark, tables, path).collect()}
    baseline = ml.classify_consumer_types(spark, cleaned_profiles(spark, tables), names=("decision_tree",)).baseline_f1
    assert len(scores) == 4 and min(scores.values()) > baseline
    kept = ml.feature_importances(spark, tables, path).collect()
    assert len(kept) == 24 and abs(sum(r["importance"] for r in kept) - 1) < 1e-9


def test_models_do_not_depend_on_the_input_layout(spark, tables):
    profiles = cleaned_profiles(spark, tables)
    found = []
    for rows in (profiles, profiles.repartition(7), profiles.orderBy("ANOMES").coalesce(1)):
        features = ops.persist_laid_out(ops.clustering_input(rows))
        training = ops.persist_laid_out(ops.prepare_training_set(rows))
        centers = [c.tolist() for c in ops.fit_kmeans(features).clusterCenters()]
        forest = ops.CLASSIFIERS["random_forest"](seed=3).fit(training)
        found.append((centers, forest.toDebugString.split("\n", 1)[1]))
        features.unpersist(), training.unpersist()
    assert found[0] == found[1] == found[2]


def test_importances_reuse_the_model_of_the_same_rows(spark, tables, monkeypatch):
    first = ml.feature_importances(spark, tables).collect()
    fits = []
    boosted = type(ops.boosted_trees())
    monkeypatch.setattr(boosted, "fit", lambda *_: fits.append(1))
    assert ml.feature_importances(spark, tables).collect() == first and not fits


def test_model_keys_follow_rows_and_settings(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (None, None)]
    key = lambda found, **settings: ops.model_key(spark.createDataFrame(found, "n int, s string"), ops.boosted_trees(**settings))
    assert key(rows) == key(rows[::-1])
    assert len({key(rows), key(rows[:3]), key(rows[:2] + rows[3:]), key(rows, max_iter=2), key([])}) == 5
    assert ops.kept_model(spark, key([(9, "never fitted")]), None) is None


def test_consumers_are_scored_without_their_own_rows(spark):
    """Made-up consumers: T1 peaks in the evening, T2 at noon; consumer 0 is registered as the wrong type."""
    from pyspark.sql import functions as F

    from meterlens.plans.ml import mistyped_consumers
    from meterlens.schemas import HOURS
    rows = []
    for i in range(60):
        business = i % 3 == 0
        peak = 12 if business else 20
        for month in range(2):
            loads = [10.0 + i % 7 + month + (50.0 if abs(h - peak) < 3 else 0.0) for h in range(24)]
            rows.append((str(i), "T1" if i == 0 or not business else "T2", *loads))
    rows += [(None, "T1", *[1.0] * 24), ("x", "T3", *[1.0] * 24), ("y", "T1", float("nan"), *[1.0] * 23)]
    profiles = spark.createDataFrame(rows, ["IDENTIFICADOR", "CNAE", *HOURS])
    found = {r["IDENTIFICADOR"]: r for r in mistyped_consumers(profiles).collect()}
    assert set(found) == {str(i) for i in range(60)} and all(r["profiles"] == 2 for r in found.values())
    assert [i for i, r in found.items() if r["mistyped"]] == ["0"]
    registered_right = profiles.withColumn("CNAE", F.when(F.col("IDENTIFICADOR") == "0", "T2").otherwise(F.col("CNAE")))
    again = {r["IDENTIFICADOR"]: r for r in mistyped_consumers(registered_right).collect()}
    assert again["0"]["t2_score"] == found["0"]["t2_score"] and not again["0"]["mistyped"]
    one_type = mistyped_consumers(profiles.filter("CNAE = 'T1'")).collect()
    assert one_type and all(r["t2_score"] is None and not r["mistyped"] for r in one_type)
