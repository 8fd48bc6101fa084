"""The stages of the corpus pipeline over the smallest tables."""

import os

import corpus_pipeline
from authwatch.llm.tables import documents, written
from tests.paths import tables


def test_stages_keep_the_columns_and_narrow_the_corpus(spark):
    location = tables("sf0.001")
    docs = documents(spark, location)
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, location), "stage")
        assert docs.columns == columns
        assert 0 < docs.count() <= kept, name
        kept = docs.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, location)
    assert last.count() == kept and os.environ["TOKENIZER_DIR"]
