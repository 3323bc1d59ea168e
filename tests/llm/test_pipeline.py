import corpus_pipeline
from tests.conftest import sf_dir


def test_every_stage_keeps_its_input_columns_and_most_documents(spark):
    source = sf_dir("0.001")
    docs = before = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, before, source)
        assert docs.columns == before.columns, name
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept <= {r.doc_id for r in before.select("doc_id").collect()}
        before = docs
    assert len(kept) > 150
    packed = corpus_pipeline.run(spark, source)
    assert {r.doc_id for r in packed.collect()} == kept
