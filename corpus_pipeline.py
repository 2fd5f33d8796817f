"""Prepare the documents table for training: language, quality, near copies, packing.

Each stage takes (spark, docs, sf_dir) and works on all rows that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import language_labels, packing, quality_rules, shingle_join
from cabflow.session import fresh_path
from cabflow.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.4


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list]:
    """The documents with all columns but ``used`` under private names, and how to select them all back.

    So a stage can add columns of its own without touching any that a user has.
    """
    private = {c: c if c in used else f"_user_{i}" for i, c in enumerate(docs.columns)}
    return docs.select(*[F.col(c).alias(name) for c, name in private.items()]), [F.col(name).alias(c) for c, name in private.items()]


def stored(docs: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared folder and read back, so that they are computed once."""
    path = fresh_path(docs.sparkSession, label)
    docs.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those in which no language has a mean probability of 0.4."""
    model = language_labels.labelled_sample(docs, ~language_labels.held_out())
    docs, back = set_aside(docs, "text")
    found = language_labels.labelled(docs, model)
    return found.where((F.col("lang_pred") != language_labels.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*back)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, alone or together with their host."""
    docs, back = set_aside(docs, "text", "source")
    measured = stored(quality_rules.measure(docs), "measured")
    return quality_rules.judged(measured, quality_rules.host_rates(measured)).where("kept").select(*back)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows are told apart by a number of their own, so rows that share a doc_id, or have none, are
    judged by their texts alone.  Texts without words stay.
    """
    docs, back = set_aside(docs, "doc_id", "text")
    numbered = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    groups = shingle_join.shingle_components(numbered.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    members = numbered.select("row", "doc_id").join(groups.select("row", "component_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return numbered.join(first.select("first.row"), "row", "left_semi").select(*back)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences of at most 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is stored in the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
