"""Tables without rows give results without rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabflow.llm import language_labels, page_wrappers, reply_trees, url_filter


def test_languages(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_labels.labelled(none, language_labels.labelled_sample(none, F.lit(True))).count() == 0


def test_texts_without_a_known_language(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    found = language_labels.labelled(docs, language_labels.labelled_sample(docs, F.lit(True))).collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)] * 2


def test_pages(spark):
    assert page_wrappers.extracted(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_addresses(spark):
    # Made-up addresses.
    labelled = spark.createDataFrame([("http://casino.example.com/", 1), ("http://museum.example.com/", 0)], "url string, blocked int")
    none = spark.createDataFrame([], "url string")
    assert url_filter.judged(none, {"net/": "block"}, url_filter.fit(labelled)).count() == 0


def test_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert reply_trees.conversation_digests(none).count() == 0
