import corpus_pipeline


def test_stages_run_one_after_another(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    counts = [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        documents = stage(spark, documents, tables)
        assert documents.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(documents.count())
    assert counts == sorted(counts, reverse=True) and counts[3] > 100
    assert corpus_pipeline.run(spark, tables).count() >= counts[3]


def test_odd_documents(spark, odd_tables):
    index = corpus_pipeline.run(spark, odd_tables)
    assert index.count() > 0
