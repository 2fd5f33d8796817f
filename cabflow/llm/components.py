"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: (node, component).

    ``links`` has the columns a and b; order, repeats and links to itself don't matter.  In each
    round every node joins its smallest neighbour and the links between joined nodes go, which at
    least halves the nodes that still have links.  A node with many links is only ever aggregated
    or joined, so adaptive execution can split it.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    labels = None
    while not links.isEmpty():
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select("node", F.least("node", "to").alias("to")).checkpoint()
        if labels is None:
            labels = to.select("node", F.col("to").alias("component"))
        else:
            step = to.select(F.col("node").alias("component"), F.col("to"))
            labels = labels.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component")).checkpoint()
        left = to.select(F.col("node").alias("a"), F.col("to").alias("x"))
        right = to.select(F.col("node").alias("b"), F.col("to").alias("y"))
        links = links.join(left, "a").join(right, "b").where("x <> y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def contracted(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links of one task as links to each group's smallest node, one for every other node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[:len(a)], ends[len(a):]
    group = np.arange(len(nodes))
    while True:
        low, high = np.minimum(group[one], group[two]), np.maximum(group[one], group[two])
        if (low == high).all():
            break
        np.minimum.at(group, high, low)
        while (group != group[group]).any():
            group = group[group]
    other = np.flatnonzero(group != np.arange(len(nodes)))
    return nodes[group[other]], nodes[other]
