"""Documents whose sets of word shingles overlap, found with a forest of signature trees.

Signatures (minimum hashes) route texts that can be similar into families: texts share a bucket
when one of ``BANDS`` groups of minima agrees, and a bucket's texts are tied when their signatures
are at least half alike.  Each family then gets a signature tree: leaves hold a text's bitmap of
shingles, inner nodes the OR of their children's bitmaps and the range of their set sizes.  The
tree is traversed against itself; a pair of nodes is dropped when even the largest possible overlap
is too small, and the pairs of texts that remain are decided on their exact sets.  Pairs that other
links already connect aren't looked at again, so many near copies cost little.

A pair exactly at a similarity of 0.85 shares no bucket with a probability of 1e-8, at 0.8 of 3e-6.
Sets hold 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from cabflow.llm import spans
from cabflow.llm.components import connected, contracted
from cabflow.sources.tables import read_table

BANDS, BAND_ROWS = 32, 5
TIED, ABSORBED = 0.45, 0.8  # shares of equal signature bytes
BUCKET_ROWS = 20_000  # a larger bucket is compared in blocks of this size
FAMILY_SHINGLES = 4_000_000  # the same for families, by shingles
BITMAP_WORDS = 64  # of 64 bits
FANOUT = 8

_DRAW = np.random.default_rng(11)
_FLIPS = _DRAW.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)
_FACTORS = _DRAW.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, sorted within each, and their offsets.

    A text with fewer words than a shingle has its whole sequence as one; a text without words has
    none.  Only A-Z are lower-cased.
    """
    data, offsets = spans.text_bytes(column)
    data = spans.LOWER[data]
    starts, lengths, rows = spans.words(data, offsets)
    word = spans.span_hashes(data, starts, lengths)
    count = np.bincount(rows, minlength=len(column))
    first = spans.offsets_of(count)[:-1]
    size = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    at = spans.ragged(first, size)
    left = np.repeat(np.minimum(count, words), size)
    gram = np.zeros(len(at), np.uint64)
    for k in range(words):
        on = left > k
        gram[on] = gram[on] * np.uint64(0x9E3779B97F4A7C15) + word[at[on] + k]
    gram = spans.mixed(gram + left.astype(np.uint64))
    edge = spans.offsets_of(size)
    for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True):
        gram[a:b].sort()
    new = np.ones(len(gram), bool)
    new[1:] = gram[1:] != gram[:-1]
    new[edge[:-1][size > 0]] = True
    return gram[new], np.concatenate([np.zeros(1, np.int64), np.cumsum(new)])[edge]


def set_keys(grams: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """One number for each non-empty set, equal for equal sets."""
    size = np.diff(edge)
    begin, size = edge[:-1][size > 0], size[size > 0]
    total = np.add.reduceat(spans.mixed(grams), begin) if len(begin) else np.zeros(0, np.uint64)
    return spans.mixed(total + size.astype(np.uint64)).view(np.int64)


def signatures(documents: DataFrame, words: int, text_column: str = "text") -> DataFrame:
    """Add n_shingles, text_key (equal for equal sets), signature and buckets; all null without words."""
    def sign(column: pa.Array) -> list[pa.Array]:
        grams, edge = shingle_sets(column, words)
        size = np.diff(edge)
        full = np.flatnonzero(size)
        minima = np.zeros((len(full), BANDS * BAND_ROWS), np.uint32)
        if len(full):
            begin, half = edge[:-1][full], (grams >> np.uint64(32)).astype(np.uint32)
            for k in range(minima.shape[1]):
                minima[:, k] = np.minimum.reduceat((half ^ _FLIPS[k]) * _FACTORS[k], begin)
        bands = np.zeros((len(full), BANDS), np.uint64)
        for k in range(BAND_ROWS):
            bands = spans.mixed(bands + minima[:, k::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64) * np.uint64(k == 0))
        of = np.full(len(size), -1)
        of[full] = np.arange(len(full))
        at, none = pa.array(np.maximum(of, 0)), pa.array(of >= 0)
        spread = lambda values: pa.compute.if_else(none, values.take(at), None) if len(full) else pa.nulls(len(size), values.type)
        width = minima.shape[1]
        small = pa.Array.from_buffers(pa.binary(width), len(full), [None, pa.py_buffer(np.ascontiguousarray(minima.astype(np.uint8)))])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel()))
        return [pa.array(size), spread(pa.array(set_keys(grams, edge))), spread(small.cast(pa.binary())), spread(lists)]

    return spans.with_arrow_columns(documents, text_column, [
        StructField("n_shingles", LongType()), StructField("text_key", LongType()),
        StructField("signature", BinaryType()), StructField("buckets", ArrayType(LongType()))], sign,
        keep=[c for c in documents.columns if c != text_column])


def in_blocks(rows: DataFrame, group: str, blocks: str, item: str) -> DataFrame:
    """Add ``unit`` so that any two rows of a group meet in a unit; a group of one block is one unit."""
    block = F.pmod(F.xxhash64(item), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    return rows.withColumn("_block", block).withColumn("_other", other).withColumn("unit", F.xxhash64(
        group, F.least("_block", "_other"), F.greatest("_block", "_other"))).drop("_block", "_other")


def ties(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that tie the similar texts of each unit.

    In each round the first text left of every unit is compared with the others left.  Those half
    alike are tied to it.  Those much alike then leave: whatever is similar enough to them has been
    tied to the same text.
    """
    rows = rows.sort_values(["unit", "text_key"])
    unit, key = rows["unit"].to_numpy(), rows["text_key"].to_numpy()
    sign = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
    left = np.arange(len(rows))
    while len(left):
        first = np.ones(len(left), bool)
        first[1:] = unit[left[1:]] != unit[left[:-1]]
        lead = left[np.flatnonzero(first)[np.cumsum(first) - 1]]
        alike = np.concatenate([(sign[a] == sign[b]).mean(1) for a, b in zip(
            np.array_split(left, len(left) // 100_000 + 1), np.array_split(lead, len(left) // 100_000 + 1), strict=True)])
        tied = (alike >= TIED) & ~first
        yield key[lead[tied]], key[left[tied]]
        left = left[(alike < ABSORBED) & ~first]


def families(texts: DataFrame) -> DataFrame:
    """(text_key, family) of the texts that may be similar to another one."""
    buckets = texts.select("text_key", F.explode("buckets").alias("bucket"))
    shared = buckets.withColumn("rows", F.count("*").over(Window.partitionBy("bucket"))).where("rows > 1")
    shared = in_blocks(shared.withColumn("blocks", F.ceil(F.col("rows") / BUCKET_ROWS)), "bucket", "blocks", "text_key")
    signed = shared.select("unit", "text_key").checkpoint()
    bundles = signed.count() // 100_000 + 1

    def tie(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = zip(*ties(rows), strict=True)
        return pd.DataFrame(dict(zip("ab", contracted(np.concatenate(a), np.concatenate(b)), strict=True)))

    pairs = signed.join(texts.select("text_key", "signature"), "text_key").groupBy(
        F.pmod("unit", F.lit(bundles)).alias("bundle")).applyInPandas(tie, "a long, b long")
    return connected(pairs).select(F.col("node").alias("text_key"), F.col("component").alias("family"))


class Groups:
    """Which items are connected so far."""

    def __init__(self, size: int):
        self.of = np.arange(size)

    def join(self, a: int, others: np.ndarray) -> None:
        self.of[np.isin(self.of, self.of[others])] = self.of[a]


def similar_pairs(grams: np.ndarray, edge: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of sets that connect all sets with 100 * intersection >= percent * union."""
    size = np.diff(edge)
    order = np.argsort(size, kind="stable")
    rank = np.arange(len(size))
    bits = np.zeros((len(size), BITMAP_WORDS * 64), bool)
    bits[np.repeat(rank, size), (grams >> np.uint64(52)).astype(np.int64) % (BITMAP_WORDS * 64)] = True
    maps = np.packbits(bits, 1).view(np.uint64)[order]
    # A level of the tree: bitmaps, smallest and largest set, most shingles beyond the set bits.
    own = size[order]
    levels = [(maps, own, own, own - np.bitwise_count(maps).sum(1))]
    while len(levels[-1][0]) > 1:
        maps, low, high, extra = levels[-1]
        cut = np.arange(0, len(maps), FANOUT)
        levels.append((np.bitwise_or.reduceat(maps, cut), np.minimum.reduceat(low, cut),
                       np.maximum.reduceat(high, cut), np.maximum.reduceat(extra, cut)))
    a = b = np.zeros(1, np.int64)
    for depth in reversed(range(len(levels))):
        maps, low, high, extra = levels[depth]
        if depth < len(levels) - 1:
            child = np.arange(FANOUT)
            a, b = (np.broadcast_to(x, (len(a), FANOUT, FANOUT)).ravel() for x in (
                a[:, None, None] * FANOUT + child[:, None], b[:, None, None] * FANOUT + child))
            on = (a <= b) & (b < len(maps))
            a, b = a[on], b[on]
        keep = []
        for at in np.array_split(np.arange(len(a)), len(a) // 200_000 + 1):
            x, y = a[at], b[at]
            common = np.bitwise_count(maps[x] & maps[y]).sum(1)
            most = np.minimum(np.minimum(extra[x], extra[y]) + common, np.minimum(high[x], high[y]))
            # 100 i >= p (|x| + |y| - i), with the smallest sets possible
            keep.append(at[(100 + percent) * most >= percent * (low[x] + low[y])])
        a, b = a[np.concatenate(keep)], b[np.concatenate(keep)]
    a, b = order[a[a != b]], order[b[a != b]]
    _, token = np.unique(grams, return_inverse=True)
    groups, found, mark = Groups(len(size)), [], np.zeros(len(grams) + 1, bool)
    turn = np.argsort(a, kind="stable")
    a, b = a[turn], b[turn]
    for x, others in zip(a[np.flatnonzero(np.diff(a, prepend=-1))], np.split(b, np.flatnonzero(np.diff(a)) + 1), strict=False):
        others = others[groups.of[others] != groups.of[x]]
        if len(others):
            mark[token[edge[x]:edge[x + 1]]] = True
            same = np.add.reduceat(mark[token[spans.ragged(edge[others], size[others])]].astype(np.int64),
                                   spans.offsets_of(size[others])[:-1])
            mark[token[edge[x]:edge[x + 1]]] = False
            linked = others[(100 + percent) * same >= percent * (size[x] + size[others])]
            if len(linked):
                groups.join(x, linked)
                found += [(x, y) for y in linked]
    return found


def shingle_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each (doc_id, text) with n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link when 100 * intersection >= percent * union of their shingle sets.  Documents
    without words link with nothing.  Equal sets count as one text and are only compared once.
    """
    signed = signatures(documents.select("doc_id", "text"), words).checkpoint()
    # A row without doc_id can't stand for a text: its text is looked up by doc_id below.
    texts = signed.where("text_key is not null and doc_id is not null").dropDuplicates(["text_key"])
    family = families(texts.select("text_key", "signature", "buckets"))
    members = texts.select("text_key", "doc_id", "n_shingles").join(family, "text_key")
    total = F.sum("n_shingles").over(Window.partitionBy("family"))
    units = in_blocks(members.withColumn("blocks", F.ceil(total / FAMILY_SHINGLES)), "family", "blocks", "text_key").checkpoint()
    bundles = (units.agg(F.sum("n_shingles")).first()[0] or 0) // FAMILY_SHINGLES + 1

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = [np.zeros((0, 2), np.int64)]
        # A repeated doc_id may bring other texts along; they don't have the key that is asked for.
        texts = pa.array(rows["text"], pa.large_string())
        keys = np.concatenate([set_keys(*shingle_sets(texts[i:i + 1], words)) if text else [0] for i, text in enumerate(rows["text"])]) \
            if rows["doc_id"].duplicated().any() else rows["text_key"]
        rows = rows[rows["text_key"].to_numpy() == keys].drop_duplicates(["unit", "text_key"])
        for _, unit in rows.groupby("unit"):
            key = unit["text_key"].to_numpy()
            if found := similar_pairs(*shingle_sets(pa.array(unit["text"], pa.large_string()), words), percent):
                pairs.append(key[np.array(found)])
        return pd.DataFrame(np.concatenate(pairs), columns=["a", "b"])

    whole = documents.select("doc_id", "text").join(units.select("doc_id", "unit", "text_key"), "doc_id")
    links = whole.groupBy(F.pmod("unit", F.lit(bundles)).alias("bundle")).applyInPandas(link, "a long, b long")
    labels = connected(links).select(F.col("node").alias("text_key"), F.col("component").alias("label"))
    named = signed.select("doc_id", "n_shingles", "text_key").join(labels, "text_key", "left").withColumn(
        "label", F.coalesce("label", "text_key")).checkpoint()
    least = named.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "label", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all documents: sets of four-word shingles with a similarity of 0.85 or more."""
    return shingle_components(read_table(spark, base_dir, "documents"), words=4, percent=85)
