"""The stages of the corpus pipeline on rows with repeated ids and columns that they also use."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = ("the old harbour town kept its market near the river where boats brought fish and salt every morning "
         "before the bells of the church woke the last sailors in their narrow rooms above the shops").split()


def text(start, changed=0):
    """A made-up text; different starts give texts without common phrases."""
    return " ".join(WORDS[(i * (start + 1) + start) % len(WORDS)] + "ly" * (i >= len(WORDS)) + "s" * (i < changed) for i in range(60)) + f" {start}"


def documents(spark):
    rows = [(1, text(0), "en"), (7, text(0, changed=1), "en"), (7, text(4), "en"), (8, text(4), "en"), (None, text(6), "en"), (3, text(10), "en")]
    frame = spark.createDataFrame([(i, t, lang, "a.org", len(t)) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    return frame.selectExpr("*", "doc_id * 10 as score", "'mine' as n_words", "7 as kept", "'x' as lang_pred", "n_chars as row")


def test_near_copies_are_dropped_by_row(spark):
    docs = documents(spark)
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == sorted([(1, text(0)), (7, text(4)), (0, text(6)), (3, text(10))])


@pytest.mark.parametrize("stage", ["keep_known_languages", "keep_good_quality"])
def test_stages_keep_a_users_columns(spark, stage):
    docs = documents(spark)
    left = getattr(corpus_pipeline, stage)(spark, docs, "")
    assert left.dtypes == docs.dtypes
    rows = {tuple(r) for r in docs.collect()}
    assert left.count() > 0 and all(tuple(r) in rows for r in left.collect())
