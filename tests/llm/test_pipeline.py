"""Each stage of the pipeline works on what the last one kept and returns its columns."""

import corpus_pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "stage")
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids <= kept and len(ids) > 0.7 * len(kept), name
        assert name in ("personal data", "packing") and ids == kept or ids < kept, name
        if name != "packing":
            assert docs.columns == columns and docs.count() == len(ids)
        kept = ids
