"""Document quality rules judged together with the hosts that the documents come from.

Every document is measured on its whole text.  Rule failures are then counted per host, and each
host's failure rate is shrunk towards the corpus by a beta prior fitted to the hosts' own rates
(method of moments), so that a host with few documents isn't judged by them alone.  A document
goes if it fails a base rule, if it fails any other rule while its host isn't a trusted one, or if
most of its host's documents fail.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.tables import read_table

SPACE = r"[ \t-\r]"
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 20
MAX_REPEATED = 0.30  # share of words in repeated windows
MAX_SYMBOLS = 0.05  # symbols per character of a word
MAX_DUP_LINES = 0.30
MAX_HOST_RATE = 0.5  # above it all documents of a host go
TRUSTED_HOST_RATE = 0.02  # below it a document is forgiven a failure of the lesser rules


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times, also inside other lambdas, and compute it once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, window: int = 8) -> Column:
    """How many words lie in windows of ``window`` words that the text has twice or more.

    Windows are compared by 64-bit hash.  Only a text with a repeated window sorts them.
    """
    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
        same = let(ordered, lambda s: F.transform(
            F.filter(F.transform(s, lambda x, i: F.struct(x["at"].alias("at"), (
                x["gram"].eqNullSafe(F.get(s, i - 1)["gram"]) | x["gram"].eqNullSafe(F.get(s, i + 1)["gram"])).alias("twice"))),
                lambda x: x["twice"]), lambda x: x["at"]))
        return let(F.sort_array(same), lambda at: F.aggregate(
            F.transform(at, lambda a, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - a, F.lit(window)))),
            F.lit(0), lambda total, n: total + n))

    grams = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)), lambda i: F.xxhash64(F.slice(words, i, window)))
    return F.when(F.size(words) <= window, 0).otherwise(let(grams, lambda g: F.when(
        F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g))))


def measure(df: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES``, replacing any of the same name; a null text measures as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))

    def of_words(parts: Column) -> Column:
        return let(F.array_remove(parts, ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(text) - F.size(parts) + 1).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words")))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    made = F.struct(
        let(F.split(text, SPACE), of_words).alias("words"),
        (F.size(F.split(text, SYMBOLS)) - 1).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (
            F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"))
    found = df.withColumn("_made", let(made, lambda x: x))
    return found.withColumns({
        "n_words": F.col("_made.words.n_words"), "word_chars": F.col("_made.words.word_chars"),
        "n_symbols": F.col("_made.n_symbols"), "n_lines": F.col("_made.lines.n_lines"),
        "n_dup_lines": F.col("_made.lines.n_dup_lines"), "n_repeat_words": F.col("_made.words.n_repeat_words"),
    }).drop("_made")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def lesser_failed() -> Column:
    return (F.col("n_symbols") > MAX_SYMBOLS * F.col("word_chars")) | (F.col("n_dup_lines") > MAX_DUP_LINES * F.col("n_lines"))


def host_rates(measured: DataFrame, host_column: str = "source") -> DataFrame:
    """Each host's failures and its failure rate under the fitted prior; null hosts are left out."""
    hosts = measured.where(F.col(host_column).isNotNull()).groupBy(host_column).agg(
        F.count("*").alias("host_docs"), F.count_if(base_failed() | lesser_failed()).alias("host_failed")).persist()
    rate = F.col("host_failed") / F.col("host_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.sum("host_failed").alias("failed"),
                      F.sum("host_docs").alias("docs")).first()
    mean = (prior.failed + 1) / (prior.docs + 2) if prior.docs else 0.5
    weight = max(1.0, mean * (1 - mean) / max(prior.spread or 0.0, 1e-6) - 1)
    return hosts.withColumn("host_rate", (F.col("host_failed") + weight * mean) / (F.col("host_docs") + weight))


def judged(measured: DataFrame, hosts: DataFrame, host_column: str = "source") -> DataFrame:
    """Add base_failed, host_rate and kept; a document without a host has the rate null and is judged alone."""
    rates = hosts.select(F.col(host_column).alias("_host"), "host_rate")
    joined = measured.drop("host_rate").join(rates, F.col(host_column) == F.col("_host"), "left").drop("_host")
    rate = F.col("host_rate")
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~(
        F.col("base_failed") | F.coalesce(rate > MAX_HOST_RATE, F.lit(False))
        | lesser_failed() & F.coalesce(rate > TRUSTED_HOST_RATE, F.lit(True))))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document; the documents' source is their host."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    measured = measure(documents).drop("text").checkpoint()
    return judged(measured, host_rates(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")
