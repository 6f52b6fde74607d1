"""The corpus pipeline, stage by stage."""

import corpus_pipeline


def test_stages_keep_columns_and_the_last_packs(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).cache()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    assert docs.where("text LIKE '%<secret>%'").count() > 0
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_tables_give_no_sequences(spark, odd_dir, workdir):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{workdir}/{name}.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
