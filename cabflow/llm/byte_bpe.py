"""Byte-level byte-pair encoding and decoding with a published rank table.

A text is split into pieces by the usual pattern of byte-level tokenizers (contractions, letters,
numbers, other signs, white space), and each piece is merged on its own.  Equal pieces of a slice
are merged once.  They lie in numpy matrices, one per range of lengths; in each round every row
merges its leftmost pair of the lowest rank, found through a hashed pair table, and closes the
gap.  Pieces over ``LONGEST`` bytes are merged with a heap instead, which gives the same ids in
n log n steps.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from cabflow.llm import spans
from cabflow.sources.tables import read_table

LONGEST = 256
NONE = np.int32(2**31 - 1)  # no merge; larger than any rank
LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point, as the split pattern sees it."""
    # White space by the Unicode property: these code points.
    white = {*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    out[list(white)] = SPACE
    return out


def byte_classes(data: np.ndarray) -> np.ndarray:
    """For each byte the class of the character that it belongs to."""
    table = character_classes()
    out = table[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        wide = data.astype(np.uint32)
        tail = [wide[np.minimum(lead + k, len(data) - 1)] & 0x3F for k in (1, 2, 3)]
        first = wide[lead]
        two, three = first < 0xE0, first < 0xF0
        code = np.where(two, (first & 0x1F) << 6 | tail[0], np.where(
            three, (first & 0x0F) << 12 | tail[0] << 6 | tail[1],
            (first & 0x07) << 18 | tail[0] << 12 | tail[1] << 6 | tail[2]))
        kind = table[np.minimum(code, sys.maxunicode)]
        out[lead] = kind
        out[lead + 1] = kind
        out[lead[~two] + 2] = kind[~two]
        out[lead[~three] + 3] = kind[~three]
    return out


def split(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the pieces of all rows; each ends where the next starts."""
    n = int(offsets[-1])
    if not n:
        return np.zeros(0, np.int64)
    kind = byte_classes(data[:n + 4])[:n]
    text = data[:n]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    lead = (text & 0xC0) != 0x80
    run = np.ones(n + 1, bool)  # a run of one class starts here
    run[1:n] = kind[1:] != kind[:-1]
    run |= first
    cut = run[:n].copy()
    # The last character of white space before other text stands apart; a space joins that text.
    after = np.flatnonzero(run[1:n] & ~first[1:n] & (kind[:-1] == SPACE)) + 1
    last = after - 1
    while (inner := ~lead[last]).any():
        last = last - inner
    cut[last] = True
    joins = text[last] == 32
    cut[after[joins]] = False
    # 's 't 'm 'd 're 've 'll are pieces of their own where a piece starts with the apostrophe.
    mark = np.flatnonzero((text == 39) & cut)
    mark = mark[mark + 1 < n]
    mark = mark[(kind[mark + 1] == LETTER) & ~first[mark + 1]]
    if len(mark):
        a, b = data[mark + 1], data[mark + 2]
        same = ~first[np.minimum(mark + 2, n)]
        one = np.isin(a, list(b"stmd"))
        pair = same & (((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l")))
        for at, size in ((mark[one], 2), (mark[pair], 3)):
            cut[at + 1] = False
            cut[(at + size)[at + size < n]] = True
    return np.flatnonzero(cut)


class Ranks:
    """A rank table with its pair merges in an open-addressing hash table."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        keys, values = (np.array(x) for x in zip(*pairs, strict=True))
        self.bits = int(2 * len(keys)).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        slot, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[left[free]]
            lost = self.keys[slot] != keys[left]
            self.values[slot[~lost]] = values[left[~lost]]
            slot, left = (slot[lost] + 1) & (len(self.keys) - 1), left[lost]
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = spans.offsets_of(self.sizes)[:-1]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, NONE if there is none; ids below 0 are padding."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slot = self._slots(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], NONE)
        left_over = np.flatnonzero((found != keys) & (found != -1))
        slot, keys = slot[left_over], keys[left_over]
        while len(left_over):
            slot = (slot + 1) & (len(self.keys) - 1)
            found = self.keys[slot]
            hit = found == keys
            out[left_over[hit]] = self.values[slot[hit]]
            on = ~hit & (found != -1)
            left_over, slot, keys = left_over[on], slot[on], keys[on]
        out[(left < 0) | (right < 0)] = NONE
        return out

    def merge_rows(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every row of a matrix padded with -1; the ids and how many there are."""
        rows, width = ids.shape
        out = ids.copy()
        if width > 1:
            rank = self.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(rows, width - 1)
            live, place = np.arange(rows), np.arange(width)
            while True:
                best = rank.argmin(1)
                low = rank[np.arange(len(rank)), best]
                on = low != NONE
                if not on.all():
                    out[live[~on]] = ids[~on]
                    live, ids, rank, best, low = live[on], ids[on], rank[on], best[on], low[on]
                if not len(live):
                    break
                at, behind = np.arange(len(live)), place > best[:, None]
                ids = closed(ids, behind, -1)
                ids[at, best] = low
                rank = closed(rank, behind[:, :-1], NONE)
                more = np.flatnonzero(best < width - 2)
                rank[at, best] = NONE
                rank[more, best[more]] = self.merged(low[more], ids[more, best[more] + 1])
                inner = np.flatnonzero(best > 0)
                rank[inner, best[inner] - 1] = self.merged(ids[inner, best[inner] - 1], low[inner])
        return out, (out >= 0).sum(1)

    def merge_long(self, piece: bytes) -> list[int]:
        """Merge one long piece: a heap of pairs by rank and place over a linked list."""
        ids = [int(self.single[b]) for b in piece]
        n, ranks = len(ids), self.ranks
        after, before, stop = [*range(1, n + 1)], [*range(-1, n - 1)], [*range(1, n + 1)]
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, end = heapq.heappop(heap)
            j = after[i] if ids[i] >= 0 else n
            if j >= n or stop[j] != end or ranks.get(piece[i:end]) != rank:
                continue
            ids[i], ids[j], stop[i], after[i] = rank, -1, end, after[j]
            if after[i] < n:
                before[after[i]] = i
                if (r := ranks.get(piece[i:stop[after[i]]])) is not None:
                    heapq.heappush(heap, (r, i, stop[after[i]]))
            if (k := before[i]) >= 0 and (r := ranks.get(piece[k:end])) is not None:
                heapq.heappush(heap, (r, k, end))
        return [x for x in ids if x >= 0]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows and the number of ids of each row."""
        starts = split(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        lengths = np.diff(np.append(starts, offsets[-1]))
        one, kind = distinct_spans(data, starts, lengths)
        from_, size = starts[one], lengths[one]
        counts, parts, where = np.zeros(len(one), np.int64), [], []
        low = 0
        while low < LONGEST:
            width = max(1, 2 * low)
            pick = np.flatnonzero((size > low) & (size <= width))
            for rows in np.array_split(pick, max(1, len(pick) * width // 2_000_000)):
                if len(rows):
                    place = np.arange(width)
                    grid = self.single[data[np.minimum(from_[rows, None] + place, len(data) - 1)]]
                    ids, counts[rows] = self.merge_rows(np.where(place < size[rows, None], grid, -1))
                    parts.append(ids[ids >= 0])
                    where.append(rows)
            low = width
        for row in np.flatnonzero(size > LONGEST):
            parts.append(np.array(self.merge_long(data[from_[row]:from_[row] + size[row]].tobytes()), np.int32))
            counts[row] = len(parts[-1])
            where.append(np.array([row]))
        order = np.concatenate(where)
        at = np.empty(len(one), np.int64)
        at[order] = spans.offsets_of(counts[order])[:-1]
        ids = np.concatenate(parts)[spans.ragged(at[kind], counts[kind])]
        per_row = np.bincount(spans.owners(offsets, starts), counts[kind], len(offsets) - 1).astype(np.int64)
        return ids.astype(np.int32), per_row

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids and the number of bytes of each."""
        size = self.sizes[ids]
        return self.bytes[spans.ragged(self.starts[ids], size)], size


def closed(grid: np.ndarray, behind: np.ndarray, filler: int) -> np.ndarray:
    """Move the marked cells, the last ones of each row, one place to the left."""
    out = np.empty_like(grid)
    out[:, -1] = filler
    np.copyto(out[:, :-1], grid[:, :-1])
    np.copyto(out[:, :-1], grid[:, 1:], where=behind[:, :-1])
    np.copyto(out[:, -1], grid[:, -1], where=~behind[:, -1])
    return out


def distinct_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One span of each distinct content, and for each span the number of its content.

    Spans are grouped by hash; a span whose first sixteen bytes or length differ from its group's
    makes a group of its own, so a clash of hashes changes nothing for pieces of up to 16 bytes.
    """
    _, one, kind = np.unique(spans.span_hashes(data, starts, lengths), return_index=True, return_inverse=True)
    head = spans.prefix_bytes(data, starts, lengths)
    more = np.minimum(starts + 8, len(data) - 8)
    tail = spans.prefix_bytes(data, more, np.maximum(lengths - 8, 0))
    odd = np.flatnonzero((head != head[one][kind]) | (tail != tail[one][kind]) | (lengths != lengths[one][kind]))
    kind[odd] = len(one) + np.arange(len(odd))
    return np.concatenate([one, odd]), kind


@functools.lru_cache(2)
def ranks_at(path: str) -> Ranks:
    """The rank table, read once in each Python worker."""
    return Ranks(path)


def tokenizer_file(folder: str | None, name: str) -> str:
    """A vocabulary file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(df: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "token_ids",
           keep: list[str] | None = None) -> DataFrame:
    """Add the token ids of each whole text; a null or empty text has none.

    The rank file must lie at the same path on every executor.
    """
    def run(column: pa.Array) -> list[pa.Array]:
        ids, counts = ranks_at(ranks_path).encode(*spans.text_bytes(column))
        return [pa.ListArray.from_arrays(pa.array(spans.offsets_of(counts).astype(np.int32)), pa.array(ids))]

    return spans.with_arrow_columns(df, text_column, [StructField(ids_column, ArrayType(IntegerType()))], run, keep)


def decode(df: DataFrame, ranks_path: str, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that each list of token ids stands for; null ids give no bytes."""
    from pyspark.sql.types import StructType

    kept = [f for f in df.schema if f.name.lower() != bytes_column.lower()]

    def run(batches):
        ranks = ranks_at(ranks_path)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                lists = batch.column(ids_column)
                data, size = ranks.decode(lists.flatten().to_numpy(zero_copy_only=False))
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                ends = spans.offsets_of(size)[spans.offsets_of(counts)].astype(np.int32)
                made = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), made],
                                                 names=[*(f.name for f in kept), bytes_column])

    return df.mapInArrow(run, StructType([*kept, StructField(bytes_column, BinaryType())]))


def document_token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; per document the token count and digests of both forms."""
    path = tokenizer_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    ids = encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), path, keep=["doc_id"])
    return decode(ids, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
