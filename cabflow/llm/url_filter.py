"""Allow or block pages by their address: site rules first, then a learned model.

The model is a logistic regression on hashed character n-grams of host and path, fitted to a small
table of labelled addresses.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from cabflow.llm import spans

BITS = 16
GRAMS = (3, 4, 5)
MAX_LABELLED = 100_000  # the labelled table is fitted on the driver


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null or an address without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all texts and the row of each; all digits count as one."""
    data, offsets = spans.text_bytes(column)
    data[(data >= ord("0")) & (data <= ord("9"))] = ord("0")
    place = np.arange(offsets[-1])
    row = spans.owners(offsets, place)
    left = offsets[row + 1] - place
    slots, rows = [], []
    for n in GRAMS:
        at = place[left >= n]
        gram = spans.prefix_bytes(data, at, np.full(len(at), n)) + np.uint64(n << 60)
        slots.append((spans.mixed(gram) >> np.uint64(64 - BITS)).astype(np.int64))
        rows.append(row[at])
    return np.concatenate(slots), np.concatenate(rows)


@dataclass
class UrlModel:
    weights: np.ndarray

    def probability(self, column: pa.Array) -> np.ndarray:
        """How likely each address is to be one that should be blocked; 0.5 without any n-gram."""
        slots, rows = features(column)
        count = np.maximum(np.bincount(rows, minlength=len(column)), 1)
        total = np.bincount(rows, self.weights[slots], len(column)) / np.sqrt(count)
        return 1 / (1 + np.exp(-total))


def fit(labelled: DataFrame, steps: int = 500, rate: float = 20.0, decay: float = 1e-5) -> UrlModel:
    """Fit the model to rows of (url, blocked); rows with a null are left out.

    The table must hold at most ``MAX_LABELLED`` rows.
    """
    host, path = host_and_path(F.col("url"))
    rows = labelled.where("url is not null and blocked is not null").select(
        F.concat(host, path).alias("address"), F.col("blocked").cast("int").alias("blocked")).limit(MAX_LABELLED + 1).toPandas()
    if len(rows) > MAX_LABELLED:
        raise ValueError(f"more than {MAX_LABELLED} labelled addresses")
    texts, truth = pa.array(rows["address"], pa.string()), rows["blocked"].to_numpy(float)
    slots, owner = features(texts)
    scale = 1 / np.sqrt(np.maximum(np.bincount(owner, minlength=len(truth)), 1))
    model = UrlModel(np.zeros(1 << BITS))
    for _ in range(steps if len(truth) else 0):
        wrong = (model.probability(texts) - truth) / len(truth)
        model.weights -= rate * (np.bincount(slots, (wrong * scale)[owner], 1 << BITS) + decay * model.weights)
    return model


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (host, then the start of the path) that fits, else null.

    A rule fits its host and all subdomains.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, _, rest = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + rest)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def judged(pages: DataFrame, rules: dict[str, str], model: UrlModel, url_column: str = "url",
           threshold: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """Add host, path, rule, block_probability and verdict (allow or block).

    ``rules`` maps a rule such as ``example.org/news/`` to its verdict; where none fits, the model
    decides.
    """
    made = ("host", "path", "rule", "block_probability", "verdict")
    kept = [c for c in (keep or pages.columns) if c.lower() not in made]
    host, path = host_and_path(F.col(url_column))
    address = pages.select(*kept, host.alias("host"), path.alias("path"), F.concat(host, path).alias("_address"))
    shared = pages.sparkSession.sparkContext.broadcast(model)
    scored = spans.with_arrow_columns(address, "_address", [StructField("block_probability", DoubleType())],
                                      lambda column: [pa.array(shared.value.probability(column))], [*kept, "host", "path"])
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    decided = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None)
    return scored.withColumn("rule", rule).withColumn("verdict", F.coalesce(
        decided, F.when(F.col("block_probability") > threshold, "block").otherwise("allow")))
