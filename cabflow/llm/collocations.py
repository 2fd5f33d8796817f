"""Phrases whose words occur together more often than by chance, mined by partitions (SON).

The corpus is dealt into a few shards of about the same size.  A phrase that is frequent in the whole
corpus must reach its share of the required count in at least one shard, so each shard is mined
completely with its count lowered in proportion.  A shard may be of any size: many tasks count the
hashes of its phrases, and their counts are added up.  The union of what the shards find, held as a
bitmap of hashes, is then counted exactly in a second pass; a hash that two phrases share only makes
that pass count one phrase more.

Phrases are runs of words between punctuation marks or line breaks, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm import spans
from cabflow.sources.tables import read_table

SHARDS = 8
PART_BYTES = 5_000_000  # of text whose phrases are counted at once, at least
PHRASES = 1 << 16  # whose texts are written at once
HELD_BYTES = 64_000_000  # of counted phrases that a task adds up before it sends them
FILTER_BITS = 27
CELL_BITS = 16, 34  # least and most; a shard's cells grow with the corpus in between
BLOCK_BITS = 11, 21  # at least so many for the block of a cell, at most so many for its place in there
LONGEST = 5
ODD = np.uint64(0x9E3779B97F4A7C15)

ENDS = np.zeros(256, bool)  # bytes that end a run of words: .,;:!? and line breaks
ENDS[list(b".,;:!?\n\v\f\r")] = True
AS_WORDS = spans.LOWER.copy()
AS_WORDS[list(b".,;:!?")] = 32


def parts(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """The rows in tables of ``least`` to twice as many bytes of text, or a single longer text."""
    held, sizes = [], []
    for batch in batches:
        for part in spans.slices(batch, "text", least // 4 + 1):
            held.append(part)
            sizes.append(text_size(part))
            while sum(sizes) >= 2 * least:
                n = int(np.searchsorted(np.cumsum(sizes), least)) + 1
                yield pa.Table.from_batches(held[:n])
                held, sizes = held[n:], sizes[n:]
    if held:
        yield pa.Table.from_batches(held)


def text_size(rows: pa.RecordBatch | pa.Table) -> int:
    return pa.compute.sum(pa.compute.binary_length(rows.column("text"))).as_py() or 0


class Words:
    """The words of some texts in order, and the phrases that they form."""

    def __init__(self, texts: pa.Table):
        data, offsets = spans.text_bytes(texts.column("text"))
        self.data = AS_WORDS[data]
        self.starts, self.lengths, self.rows = spans.words(self.data, offsets)
        # Both parts never fall, so two words have the same sum only if no end lies between them.
        self.run = np.searchsorted(np.flatnonzero(ENDS[data]), self.starts) + self.rows
        language, at = spans.text_bytes(texts.column("lang"))
        self.language = spans.span_hashes(language, at[:-1], np.diff(at))

    def phrases(self, keep: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words, the first words and the hashes of the phrases to ``keep``.

        A phrase is only considered if both its parts that are one word shorter were kept.
        """
        word = spans.span_hashes(self.data, self.starts, self.lengths)
        hashes, alive = spans.mixed(self.language[self.rows] * ODD + word), np.ones(len(word), bool)
        for size in range(1, LONGEST + 1):
            if size > 1:
                alive = alive[:-1] & alive[1:] & (self.run[:1 - size] == self.run[size - 1:])
                hashes = spans.mixed(hashes[:-1] * ODD + word[size - 1:])
            at = np.flatnonzero(alive)
            kept = keep(hashes[at])
            alive[at] = kept
            at = at[kept]
            if not len(at):
                return
            yield size, at, hashes[at]

    def texts(self, first: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words from each word of ``first`` on, with one space between words."""
        word = (first[:, None] + np.arange(size)).ravel()
        lengths = self.lengths[word]
        room = lengths + (np.arange(len(word)) % size < size - 1)
        at = spans.offsets_of(room)
        out = np.full(at[-1], 32, np.uint8)
        out[spans.ragged(at[:-1], lengths)] = self.data[spans.ragged(self.starts[word], lengths)]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(at[::size].copy()), pa.py_buffer(out)).cast(pa.string())


def planes(numbers: np.ndarray) -> np.ndarray:
    """The lowest bytes of small numbers, then the next ones and so on, which compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T


def numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def slot(cells: np.ndarray) -> np.ndarray:
    """The place of each cell in the bitmap of candidates."""
    return (spans.mixed(cells) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def cell_bits(size: int, support: int) -> int:
    """Enough for cells that rare phrases alone don't fill up to the required count."""
    return min(max((16 * size // support).bit_length(), CELL_BITS[0]), CELL_BITS[1])


def locally_frequent(documents: DataFrame, support: int, part_bytes: int, bits: int) -> np.ndarray:
    """A bitmap of the cells of all phrases that are frequent in some shard."""
    least = (support - 1) // SHARDS + 1  # one less in every shard is less than ``support`` in all
    width = min(bits - BLOCK_BITS[0], BLOCK_BITS[1])
    edges = np.arange((1 << bits - width) + 1, dtype=np.uint64) << np.uint64(width)

    def count(batches):
        """Counts by cell; a block's cells are sent as the gaps between them."""
        task = TaskContext.get().partitionId()
        for turn, part in enumerate(parts(batches, part_bytes)):
            found = [hashes >> np.uint64(64 - bits) for _, _, hashes in Words(part).phrases(lambda x: np.ones(len(x), bool))]
            if not found:
                continue
            cells = np.concatenate(found)
            del found
            cells.sort()
            first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            counts = planes(np.diff(np.append(first, len(cells))))
            cells = cells[first]
            ends = np.searchsorted(cells, edges)
            filled = np.flatnonzero(np.diff(ends))
            gaps = np.diff(cells, prepend=np.uint64(0))
            gaps[ends[filled]] = cells[ends[filled]] - edges[filled]
            gaps = planes(gaps)
            spread = [(ends[i], ends[i + 1]) for i in filled]
            yield pa.RecordBatch.from_arrays([
                pa.array(filled), pa.array(np.full(len(filled), (task + turn) % SHARDS)),
                pa.array([gaps[:, a:b].tobytes() for a, b in spread], pa.binary()),
                pa.array([counts[:, a:b].tobytes() for a, b in spread], pa.binary())], names=["block", "shard", "gaps", "counts"])

    def frequent(batches):
        """The bitmap's places of the cells that reach the count of a shard, and of the corpus with all that share them.

        Equal blocks follow one another.
        """
        block, total = -1, np.zeros((SHARDS, 1 << width), np.uint32)

        def often() -> pa.RecordBatch:
            cells = np.flatnonzero((total >= least).any(0) & (total.sum(0) >= support)).astype(np.uint64) + (np.uint64(max(block, 0)) << np.uint64(width))
            return pa.RecordBatch.from_arrays([pa.array(slot(cells) + 1)], names=["slot"])

        for batch in batches:
            for here, shard, gaps, counts in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if here != block:
                    yield often()
                    block = here
                    total[:] = 0
                total[shard, np.cumsum(numbers(gaps), dtype=np.int64)] += numbers(counts)
        yield often()

    counted = documents.mapInArrow(count, "block long, shard long, gaps binary, counts binary")
    places = counted.repartition("block").sortWithinPartitions("block").mapInArrow(frequent, "slot long")
    blocks = places.groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    out = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in blocks.toLocalIterator():  # each row holds 4 KB of the bitmap, whose size is fixed
        found = np.frombuffer(row["bits"], np.uint8)
        out[(row["block"] - 1) * len(found):row["block"] * len(found)] = found
    return out


def added_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of (lang, phrase, count) with the counts of equal phrases added up, as far as they are held together."""
    def total(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = pa.Table.from_batches(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("count", "sum")])
        return sums.select(["lang", "phrase", "count_sum"]).rename_columns(["lang", "phrase", "count"]).to_batches(PHRASES)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= HELD_BYTES:
            yield from total(held)
            held, size = [], 0
    if held:
        yield from total(held)


def frequent_phrases(documents: DataFrame, support: int, part_bytes: int = PART_BYTES) -> DataFrame:
    """(lang, phrase, count) of all phrases of 1 to ``LONGEST`` words that occur ``support`` times in their language.

    The empty phrase stands for all words of a language.
    """
    documents = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = cell_bits(size, support)
    candidates = documents.sparkSession.sparkContext.broadcast(locally_frequent(documents, support, part_bytes, bits))

    def rows(words: Words, part: pa.Table, first: np.ndarray, size: int, count: np.ndarray) -> pa.RecordBatch:
        language = part.column("lang").take(pa.array(words.rows[first])).combine_chunks()
        return pa.RecordBatch.from_arrays([language, words.texts(first, size), pa.array(count)], names=["lang", "phrase", "count"])

    def count(batches):
        def found(hashes: np.ndarray) -> np.ndarray:
            at = slot(hashes >> np.uint64(64 - bits))
            return (candidates.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

        for part in parts(batches, part_bytes):
            words = Words(part)
            _, first, total = np.unique(words.language[words.rows], return_index=True, return_counts=True)
            language = part.column("lang").take(pa.array(words.rows[first])).combine_chunks()
            yield pa.RecordBatch.from_arrays([language, pa.array([""] * len(first)), pa.array(total)], names=["lang", "phrase", "count"])
            for size, at, hashes in words.phrases(found):
                _, first, total = np.unique(hashes, return_index=True, return_counts=True)
                for start in range(0, len(first), PHRASES):
                    here = slice(start, start + PHRASES)
                    yield rows(words, part, at[first[here]], size, total[here])

    counted = documents.mapInArrow(lambda batches: added_up(count(batches)), "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return counted.where((F.col("count") >= support) | (F.col("phrase") == ""))


def collocations(documents: DataFrame, support: int = 100, most: int = 2000, part_bytes: int = PART_BYTES) -> DataFrame:
    """The ``most`` best phrases of 2 to 5 words of each language, by how much they exceed chance.

    ``documents`` has text and lang; a null text has no words, a null language is ``und``, and other
    columns are ignored.  A phrase that occurs ``a`` times is cut in two; with ``l`` and ``r``
    occurrences of the parts and ``n`` words in the language, the cut scores 1000 a n / (l r), rounded
    down, and the lowest-scoring cut counts (the first of equal ones).  A phrase goes if a longer one
    around it is as frequent.  Equal scores rank by ``a``, then by the phrase's bytes.
    """
    known = frequent_phrases(documents, support, part_bytes).checkpoint()
    words = F.split("phrase", " ")
    phrases = known.where("phrase <> ''").withColumn("words", words)
    totals = known.where("phrase = ''").select("lang", F.col("count").alias("n"))
    parts = phrases.select("lang", "phrase", "count")

    # A phrase inside a longer one is also inside one with a single word more, which is at least as frequent.
    longer = phrases.where(F.size("words") > 2).select("lang", F.col("count").alias("around"), F.explode(F.array(
        F.array_join(F.slice("words", 1, F.size("words") - 1), " "), F.array_join(F.slice("words", 2, F.size("words") - 1), " "))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    alone = phrases.where(F.size("words") > 1).join(longer, ["lang", "phrase"], "left").where("around is null or around < count")

    cuts = alone.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"))
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"]).join(totals, "lang"))
    exact = "1000 * cast(a as decimal(19)) * cast(n as decimal(19)) div (cast(l as decimal(19)) * cast(r as decimal(19)))"
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(read_table(spark, base_dir, "documents"))
