from pyspark.sql import functions as F

from meterlens.llm.site_quality import judge_documents, site_averages, site_quality_report


def test_labels_are_matched(spark, tables):
    folder = tables.replace("sf0.001", "sf0.1")
    report = site_quality_report(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = report.join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")))
    shares = dict(map(tuple, right.collect()))
    assert shares[1] > 0.97 and shares[0] > 0.8 and report.count() == 10_000


def test_sparse_sites_stay_near_the_average(spark):
    rows = [("big", "a", 0.9)] * 500 + [("bad", "a", 0.1)] * 300 + [("new", "a", 0.1)] + [(None, None, 0.9)]
    sites, mean = site_averages(spark.createDataFrame(rows, "host string, path string, p_text double"))
    p = {r["_host"]: r.p_host for r in sites.collect()}
    assert 0.5 < mean < 0.7 and p["bad"] < 0.15 < p["new"] < mean < p[None] < p["big"] + 0.01


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, None, None, "x"), (2, "", "h", "p", "x"), (2, "", "h", "p", "x")],
                                      "doc_id long, text string, host string, path string, n string")
    labels = spark.createDataFrame([(1, 1), (7, None)], "doc_id long, label int")
    assert judge_documents(documents, labels).count() == 3
    assert judge_documents(documents.limit(0), labels).count() == 0
