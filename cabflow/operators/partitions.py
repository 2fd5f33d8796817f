"""Spreading CPU-heavy row work over the available cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Parsing, encoding and scoring rows are CPU-bound.  When a scan yields
    fewer splits than the cluster has cores (a few large files), spread the
    rows round-robin over all cores first.  A large input already has enough
    splits and is left alone, so no shuffle is added at scale."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if splits < cores else df
