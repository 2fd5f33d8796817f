"""Pack documents into training sequences of a fixed length.

Each document's token ids, closed by an end token, are cut into full sequences and one rest.  The
rests are packed by their length histogram alone: lengths are placed longest first, always into the
packs that are shortest so far, and whole groups of equal packs (patterns with a count) are updated
at once, so the work doesn't depend on the number of documents.  Each piece then finds its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from cabflow.llm import spans
from cabflow.llm.byte_bpe import ranks_at, tokenizer_file
from cabflow.sources.tables import read_table

SEQUENCE = 1024
END_TOKEN = 0
SHARES = 64  # a length's pieces are ranked in this many shares, so that a common length isn't one task

PIECE = StructType([StructField("start", LongType()), StructField("length", IntegerType()),
                    StructField("ids_crc32", LongType()), StructField("doc_tokens", LongType())])


def token_pieces(documents: DataFrame, ranks_path: str, key: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: the key, its start and length in tokens, its ids' checksum and the document's tokens.

    A null or empty text is the end token alone.
    """
    def cut(column: pa.Array) -> list[pa.Array]:
        ids, counts = ranks_at(ranks_path).encode(*spans.text_bytes(column))
        whole = np.full(len(ids) + len(counts), END_TOKEN, "<u4")
        whole[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
        counts = counts + 1
        pieces = -(-counts // SEQUENCE)
        document = np.repeat(np.arange(len(counts)), pieces)
        start = spans.ragged(np.zeros(len(counts), np.int64), pieces) * SEQUENCE
        length = np.minimum(counts[document] - start, SEQUENCE)
        first = spans.offsets_of(counts)[document] + start
        sums = [zlib.crc32(whole[a:a + n]) for a, n in zip(first.tolist(), length.tolist(), strict=True)]
        rows = pa.StructArray.from_arrays([pa.array(start), pa.array(length.astype(np.int32)), pa.array(sums, pa.int64()),
                                           pa.array(counts[document])], names=PIECE.names)
        return [pa.ListArray.from_arrays(pa.array(spans.offsets_of(pieces).astype(np.int32)), rows)]

    found = spans.with_arrow_columns(documents.select(key, text_column), text_column,
                                     [StructField("pieces", ArrayType(PIECE))], cut, keep=[key])
    return found.select(key, F.explode("pieces").alias("piece")).select(key, "piece.*")


def patterns(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Packs as (lengths, count) that hold every piece of the histogram once."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    room[size].append(((), sum(histogram.values())))
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        started = [r for r in sorted(room, reverse=True) if length <= r < size and room[r]]
        for free in [*started, size]:
            while left and room[free]:
                pack, count = room[free].pop()
                taken = min(left, count)
                if count > taken:
                    room[free].append((pack, count - taken))
                room[free - length].append(((*pack, length), taken))
                left -= taken
    return [(pack, count) for packs in room.values() for pack, count in packs if pack]


class Places:
    """Where the pieces of each length go, by their rank."""

    def __init__(self, counts: dict[tuple[int, int], int]):
        histogram: dict[int, int] = defaultdict(int)
        self.before = {}
        for (length, share), count in sorted(counts.items()):
            self.before[length, share] = histogram[length]
            histogram[length] += count
        runs, next_rank, sequence = defaultdict(list), defaultdict(int), 0
        for pack, count in patterns(histogram):
            offset = 0
            for length in pack:
                runs[length].append((next_rank[length], sequence, offset))
                next_rank[length] += count
                offset += length
            sequence += count
        self.runs = {length: np.array(rows, np.int64).T for length, rows in runs.items()}

    def find(self, length: int, share: int, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of a share's pieces by their rank in it, from 0."""
        first, sequence, offset = self.runs[length]
        rank = rank + self.before[length, share]
        run = np.searchsorted(first, rank, "right") - 1
        return sequence[run] + rank - first[run], offset[run]


def packed(pieces: DataFrame, order: list[str]) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length``; ``order`` decides equal lengths.

    ``pieces`` is read twice and should be stored.
    """
    shared = pieces.withColumn("share", F.pmod(F.xxhash64(*order), F.lit(SHARES)).cast("int"))
    counts = shared.groupBy("length", "share").count().collect()  # at most SEQUENCE * SHARES rows
    places = pieces.sparkSession.sparkContext.broadcast(Places({(r["length"], r["share"]): r["count"] for r in counts}))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, share: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        for (size, part), rows in pd.Series(np.arange(len(length))).groupby([length.to_numpy(), share.to_numpy()]):
            out[:, rows] = places.value.find(size, part, rank.to_numpy()[rows])
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    rank = F.row_number().over(Window.partitionBy("length", "share").orderBy(*order)) - 1
    placed = shared.withColumn("rank", rank).withColumn("place", place("length", "share", "rank"))
    return placed.select(*pieces.columns, "place.*")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the texts of (doc_id, text) into sequences of at most 1024 tokens."""
    pieces = token_pieces(documents, tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")).checkpoint()
    return packed(pieces, ["doc_id", "start"]).withColumn("length", F.col("length").cast("long"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents with their places in the training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"))
