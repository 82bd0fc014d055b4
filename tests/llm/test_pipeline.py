import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, medium)
        assert kept.dtypes == docs.dtypes, name
        after = kept.count()
        assert 0.75 * before < after <= before, name
    rows = corpus_pipeline.run(spark, medium)
    assert rows.where("NOT round_trip").count() == 0 and rows.where("n_tokens > 0").count() > 0.5 * before


def test_odd_and_empty_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert corpus_pipeline.run(spark, odd).count() > 500
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0
