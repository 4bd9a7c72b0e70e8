"""The corpus pipeline keeps the columns of documents and what each stage should keep."""

from __future__ import annotations

import corpus_pipeline
from gridpanel.sources.tables import read_table


def test_stages(spark, small):
    docs = read_table(spark, small, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, small))
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == before
