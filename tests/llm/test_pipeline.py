"""All stages of the corpus pipeline on odd and on empty tables."""

import corpus_pipeline


def test_stages_on_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir).cache()
        if name != "packing":
            assert docs.columns == columns and 0 < docs.count() <= kept
            kept = docs.count()
    assert docs.where("piece = 0").count() == kept


def test_stages_on_empty_tables(spark, odd_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
