"""The corpus pipeline from documents to training sequences."""

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        docs = kept
    ids = {r["doc_id"] for r in docs.collect()}
    packed = corpus_pipeline.run(spark, small).toPandas()
    assert set(packed["doc_id"]) == ids
    assert packed.groupby("sequence_id")["length"].sum().max() <= 4096
