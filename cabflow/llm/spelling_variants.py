"""Spelling variants of words, found with k-d trees over letter counts.

Two words that differ by one edit have letter counts at an L1 distance of two at most: a replaced
letter changes two counts by one, an inserted or deleted one a single count.  The words of each length
lie in a tree whose nodes ask whether a letter occurs at least so many times.  A word searches the
trees of its own length and of the next one, leaves out branches that it misses at more nodes than
counts can differ, and compares letters only with the words that are left.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.  So one byte holds
a letter when words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm import spans

LEAF = 8192  # words that are searched together in one task
SAMPLE = 200_000  # words that shape the trees, drawn by a hash
FINE_LEAF = 64
QUESTIONS = 64  # pairs of a letter and a number of times, one bit each
PAIRS = 1 << 22  # pairs of words compared at once

LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), 0xC3]] = True  # 0xC3 leads all letters of two bytes


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths in bytes and rows of the runs of letters in UTF-8 texts."""
    n = int(offsets[-1])
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = LETTERS[data[:n]]
    solid[2:-1] |= data[:n - 1] == 0xC3
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | first))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | first))
    return starts, ends - starts, spans.owners(offsets, starts)


def word_counts(documents: DataFrame, least_letters: int) -> DataFrame:
    """(word, n) of all words of at least so many letters."""
    def count(batches):
        for batch in batches:
            for part in spans.slices(batch, "text"):
                data, offsets = spans.text_bytes(part.column("text"))
                data = spans.LOWER[data]
                starts, lengths, _ = letter_runs(data, offsets)
                pairs = spans.offsets_of(data == 0xC3)
                long = lengths - (pairs[starts + lengths] - pairs[starts]) >= least_letters
                starts, lengths = starts[long], lengths[long]
                _, one, n = np.unique(spans.span_hashes(data, starts, lengths), return_index=True, return_counts=True)
                words = data[spans.ragged(starts[one], lengths[one])]
                texts = pa.LargeStringArray.from_buffers(len(one), pa.py_buffer(spans.offsets_of(lengths[one])), pa.py_buffer(words))
                yield pa.RecordBatch.from_arrays([texts.cast(pa.string()), pa.array(n)], names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of the words, one byte each, and where each word's begin."""
    data, offsets = spans.text_bytes(words)
    kept = data != 0xC3
    after = spans.offsets_of(kept)
    data = np.where(data >= 0x80, data | 0xC0, data)[kept]
    return data, after[offsets]


def letter_counts(table: np.ndarray) -> np.ndarray:
    """How often each of 64 kinds of letters occurs in each row; a-z have kinds of their own."""
    kind = np.where(table < 0x80, table - 97, 26 + table % 38).astype(np.int64)
    at = np.arange(len(table))[:, None] * 64 + kind
    return np.bincount(at.ravel(), minlength=64 * len(table)).reshape(-1, 64)


@dataclass
class LetterTree:
    """A k-d tree over the letter counts of words of one length.

    ``kind`` and ``least`` are its questions.  Each node has the bit of a question and two
    children; a leaf has -1 and its number.
    """

    kind: np.ndarray
    least: np.ndarray
    nodes: list[tuple[int, int, int]]

    def codes(self, counts: np.ndarray) -> np.ndarray:
        """The answers of each word as 64 bits; at most as many differ between two words as their counts do."""
        bits = np.packbits(counts[:, self.kind] >= self.least, axis=1, bitorder="little")
        return np.ascontiguousarray(bits).view("<u8").ravel()

    def visit(self, codes: np.ndarray, limit: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the words that may have one within ``limit`` in it."""
        stack = [(0, np.arange(len(codes)), np.zeros(len(codes), np.int8))]
        while stack:
            node, rows, missed = stack.pop()
            if not len(rows):
                continue
            bit, no, yes = self.nodes[node]
            if bit < 0:
                yield no, rows
                continue
            answer = (codes[rows] >> np.uint64(bit) & np.uint64(1)).astype(np.int8)
            for child, wrong in ((no, answer), (yes, 1 - answer)):
                near = missed + wrong <= limit
                stack.append((child, rows[near], (missed + wrong)[near]))


def grow(counts: np.ndarray, leaf: float) -> LetterTree:
    """A tree that splits these words into leaves of at most ``leaf``, where counts differ at all."""
    times = np.arange(1, 5 + int(counts.max(initial=0) > 4) * 60)
    share = np.stack([(counts >= t).mean(0) if len(counts) else np.zeros(64) for t in times], 1)
    best = np.argsort(abs(share - 0.5), axis=None, kind="stable")[:QUESTIONS]
    tree = LetterTree(best // len(times), times[best % len(times)], [(-1, 0, 0)])
    codes = tree.codes(counts)
    stack, leaves = [(0, codes)], 0
    while stack:
        node, held = stack.pop()
        ones = np.array([np.count_nonzero(held >> np.uint64(b) & np.uint64(1)) for b in range(QUESTIONS)]) if len(held) > leaf else np.zeros(1)
        even = np.minimum(ones, len(held) - ones)
        if not even.any():
            tree.nodes[node] = (-1, leaves, 0)
            leaves += 1
            continue
        bit = int(even.argmax())
        yes = (held >> np.uint64(bit) & np.uint64(1)).astype(bool)
        at = len(tree.nodes)
        tree.nodes[node] = (bit, at, at + 1)
        tree.nodes += [(-1, 0, 0)] * 2
        stack += [(at, held[~yes]), (at + 1, held[yes])]
    return tree


def by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length with the places of its words and a table of their letters."""
    data, offsets = letters(words)
    sizes = np.diff(offsets)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield int(size), rows, data[offsets[rows][:, None] + np.arange(size)]


def trees(words: DataFrame) -> dict[int, LetterTree]:
    """A tree for each length in a sample of the words, with leaves for about ``LEAF`` of all words."""
    total = words.count()
    share = min(SAMPLE / max(total, 1), 1.0)
    drawn = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 40)) < int(share * (1 << 40))).select("word").toArrow().column("word")
    return {size: grow(letter_counts(table), max(LEAF * share, 8)) for size, _, table in by_length(drawn)}


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of two tables of letters, the second as wide or one wider, differ by exactly one edit."""
    if a.shape[1] == b.shape[1]:
        return np.count_nonzero(a != b, 1) == 1
    same = np.concatenate([a == b[:, :-1], np.zeros((len(a), 1), bool)], 1).argmin(1)
    back = np.concatenate([(a == b[:, 1:])[:, ::-1], np.zeros((len(a), 1), bool)], 1).argmin(1)
    return same + back >= a.shape[1]


def close(tree: LetterTree, words: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of queries and of words that differ by exactly one edit; queries are as long or one letter shorter."""
    limit = 2 if queries.shape[1] == words.shape[1] else 1
    codes, asked = tree.codes(letter_counts(words)), tree.codes(letter_counts(queries))
    leaves = dict(tree.visit(codes, 0))
    for leaf, rows in tree.visit(asked, limit):
        held = leaves.get(leaf, rows[:0])
        for start in range(0, len(rows) * len(held) and len(rows), max(PAIRS // max(len(held), 1), 1)):
            part = rows[start:start + max(PAIRS // len(held), 1)]
            a, b = np.nonzero(np.bitwise_count(asked[part][:, None] ^ codes[held]) <= limit)
            right = one_edit(queries[part[a]], words[held[b]])
            yield part[a[right]], held[b[right]]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n): how many words are one edit away, and the commonest of them.

    Of equally common ones it is the first by code points.
    """
    shared = words.sparkSession.sparkContext.broadcast(trees(words))

    def place(batches):
        # A word is held by one leaf of its length, and asked about in later leaves and among longer words.
        for batch in batches:
            for size, rows, table in by_length(batch.column("word")):
                counts = letter_counts(table)
                for longer in (0, 1):
                    tree = shared.value.get(size + longer) or LetterTree(np.zeros(64, np.int64), np.zeros(64, np.int64), [(-1, 0, 0)])
                    codes = tree.codes(counts)
                    own = np.full(len(rows), -1)
                    if not longer:
                        for leaf, at in tree.visit(codes, 0):
                            own[at] = leaf
                    for leaf, at in tree.visit(codes, 1 if longer else 2):
                        at = at[own[at] <= leaf]
                        if len(at):
                            part = batch.take(pa.array(rows[at]))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(at), (size + longer << 32) + leaf)), pa.array(own[at] == leaf), part.column("word"), part.column("n")],
                                names=["leaf", "held", "word", "n"])

    def search(group: pa.Table) -> pa.Table:
        size = group.column("leaf")[0].as_py() >> 32
        held = group.column("held").to_numpy()
        tables = {length: (rows, table) for length, rows, table in by_length(group.column("word"))}
        found = [(np.zeros(0, np.int64),) * 2]
        if size in tables:
            rows, table = tables[size]
            own = rows[held[rows]]
            words = table[held[rows]]
            tree = grow(letter_counts(words), FINE_LEAF)
            for places, queries in tables.values():
                for a, b in close(tree, words, queries) if len(words) else ():
                    a, b = places[a], own[b]
                    once = ~held[a] | (a < b)  # two words of this leaf find each other twice
                    found.append((a[once], b[once]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        pairs = pa.table({"word": pa.array(np.concatenate([a, b])), "near": pa.array(np.concatenate([b, a]))})
        word, near = group.column("word").combine_chunks(), group.column("n").to_numpy()
        # The best near word of each: the largest n, then the first by code points.
        rank = np.empty(len(near), np.int64)
        order = np.lexsort((pa.compute.rank(word, tiebreaker="first").to_numpy(), -near))
        rank[order] = np.arange(len(near))
        best = pa.table({"word": pairs.column("word"), "rank": pa.array(rank[pairs.column("near").to_numpy()])}).group_by("word").aggregate(
            [("rank", "count"), ("rank", "min")])
        at = order[best.column("rank_min").to_numpy()]
        return pa.table({"word": word.take(best.column("word")), "n_near": best.column("rank_count"),
                         "near": word.take(pa.array(at)), "near_n": pa.array(near[at])})

    placed = words.select("word", "n").mapInArrow(place, "leaf long, held boolean, word string, n long")
    found = placed.groupBy("leaf").applyInArrow(search, "word string, n_near long, near string, near_n long")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def followed(links: DataFrame) -> DataFrame:
    """(word, root) for links (word, form) without circles: the last form that each word leads to."""
    roots = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:  # the steps covered double each time
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(documents: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The words of the texts with their forms: commoner words one edit away.

    Of ``documents`` only text is read; a null text has no words.  Words have at least
    ``least_letters`` letters and occur at least ``least_count`` times (n).  A word's form is its
    commonest near word, if that is at least ``ratio`` times as common, and else null.  ``root`` is
    where following the forms ends, the word itself without a form.
    """
    words = word_counts(documents, least_letters).where(F.col("n") >= least_count).checkpoint()
    common = F.col("near_n") >= ratio * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", F.when(common, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("near_n")).alias("form_n")).checkpoint()
    roots = followed(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
