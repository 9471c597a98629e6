from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.where(~F.col("decodes")).isEmpty()
    assert 0 < tokens.select("doc_id").distinct().count() < docs.count()


def test_odd_rows_pass_every_stage(odd_documents, no_documents, spark, tmp_path):
    labels = spark.createDataFrame([(1, None, None)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, str(tmp_path)).columns == docs.columns
            stage(spark, docs, str(tmp_path)).count()
        assert corpus_pipeline.encode_tokens(spark, docs, str(tmp_path)).count() == docs.count()
