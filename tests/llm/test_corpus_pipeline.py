"""The corpus pipeline from documents to packed windows, and the rows its models learn from."""

import zlib

import pytest

import corpus_pipeline
from canopy.llm import language, quality, suffix_tree
from canopy.llm.common import read_table


def test_stages_follow_each_other(spark, small):
    docs = first = read_table(spark, small, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small).cache()
        assert kept.columns == first.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.run(spark, small)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_missing_languages_drop_nothing(spark, small):
    docs = read_table(spark, small, "documents").selectExpr("doc_id", "text", "cast(null as string) AS lang", "source", "n_chars")
    assert corpus_pipeline.identify_languages(spark, docs, small).count() == docs.count()


@pytest.mark.parametrize("run, folds, fold", [(quality.document_quality, 5, 0), (suffix_tree.document_scores, 7, 2), (language.document_languages, 3, 1)])
def test_held_out_documents(spark, small, run, folds, fold):
    rows = run(spark, small).select("doc_id", "held_out").collect()
    assert len(rows) == 200 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows)
