"""The pipeline's stages, one by one and together."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_on_a_small_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left = [docs.count()]
    columns = docs.columns
    packed = None
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf001)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == columns
            docs = corpus_pipeline.written(out, "stage")
            left.append(docs.count())
        else:
            packed = out.select("doc_id").distinct().count()
    assert left[0] > left[1] == left[2] > left[3] == packed > left[0] / 2


def test_stages_take_odd_rows_and_empty_tables(spark, sf001, odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, sf001).columns == docs.columns
        kept = corpus_pipeline.one_of_each(spark, docs, sf001)
        assert kept.count() in (0, 8)  # one row without words, and one of the two long copies
