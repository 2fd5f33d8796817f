"""Score texts with a bitwise context-mixing language model.

A text is read as one stream of bytes: its words with one space between them and an end mark.  Each
byte is predicted bit by bit from hashed contexts that run across word borders: the last one, two,
three and five bytes, the word so far, and the word so far with the word before it.  A seventh
prediction follows the last place in the same text that had the same four bytes before it, so the
model adapts to the text's language and subject.

What followed each context is counted over all training texts, in tables of fixed size that tasks
fill and Spark adds up.  All training texts also teach how far to trust these counts, each bit with
itself left out of them.  The probability that a pair of counts stands for follows from the tables
alone.  In a second pass each task learns the mixing weights, chosen by how much the longest contexts
have seen, and how often the mixed probability was right; Spark averages the tasks' weights.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from cabflow.llm import spans
from cabflow.sources.tables import read_table

FREQUENT = 1 << 17  # words that are broadcast
ORDERS = (1, 2, 3, 5)  # bytes before; the two word contexts follow
TABLES = len(ORDERS) + 2
BITS = 22  # cells of each context's table, in lines of 16: one for each half byte that can follow
BLOCK = 1 << 10  # cells that are sent and added up together
LEVELS = 64  # to which each of two counts is rounded
GATES = 4  # levels of what a context has seen, and of the repeat
STREAM_BYTES = 150_000  # of texts whose stream is made at once; few, so that its arrays stay in the processor's cache
PIECE = 1 << 14  # bytes scored at once
LESSON = 1 << 12  # bytes after which the weights are corrected
RATE = 0.5  # of these corrections
STEP = 16  # cells of the last table per unit of log odds
FINE = 12  # steps per unit of log odds in the contexts' tables
GATING = (TABLES - 1, TABLES - 3)  # contexts whose counts choose the weights
# Of each half byte, its four bits from the highest, and the nodes that lead to them in a tree with root 1.
VALUES = np.arange(16)[:, None] >> np.arange(3, -1, -1) & 1
NODES = np.arange(16, 32)[:, None] >> np.arange(4, 0, -1)
SPACE, END, BEFORE = 32, 10, 8  # BEFORE: zero bytes ahead of each text
ODD = 0x9E3779B97F4A7C15


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``ODD`` and their inverses."""
    return tuple(np.cumprod(np.full(n, x, np.uint64)) for x in (ODD, pow(ODD, -1, 1 << 64)))


POWERS, INVERSES = powers(2 * STREAM_BYTES)


def guessed_sides() -> np.ndarray:
    """By half byte and guess, 1 or -1 for each bit that the guess speaks about, packed."""
    agree = NODES[:, None] == NODES
    side = np.where(agree, VALUES * 2 - 1, 0) * FINE
    return np.ascontiguousarray(side.astype(np.int8)).view(np.uint32).ravel()


SIDES = guessed_sides()


@dataclass
class Stream:
    """Texts as bytes to predict, each in two halves."""

    byte: np.ndarray
    row: np.ndarray
    contexts: np.ndarray  # by context and byte, a hash
    guess: np.ndarray  # the byte that followed the same four bytes before
    trust: np.ndarray  # 0 without such a place, else 1 to 3 by how long the texts have agreed

    def cells(self, part: slice) -> np.ndarray:
        """By context, the cells that count the high halves of the bytes, then those of the low halves."""
        byte, value = self.byte[part], self.contexts[:, part]
        low = value + ((byte >> 4).astype(np.uint64) + np.uint64(1))
        low *= np.uint64(0xD6E8FEB86659FD93)
        low ^= low >> np.uint64(32)
        out = np.empty((len(value), 2 * len(byte)), np.int64)
        for half, line, to in ((byte >> 4, value * np.uint64(ODD), out[:, :len(byte)]), (byte & 15, low * np.uint64(ODD), out[:, len(byte):])):
            line >>= np.uint64(68 - BITS)
            line <<= np.uint64(4)
            line |= half
            to[:] = line
        return out


def stream(data: np.ndarray, offsets: np.ndarray, guesses: bool = True) -> Stream:
    """The stream of texts whose A-Z are lower-cased; counting needs no ``guesses``."""
    starts, lengths, rows = spans.words(data, offsets)
    empty = np.flatnonzero(np.bincount(rows, minlength=len(offsets) - 1) == 0)
    if len(empty):  # these texts get an empty word
        at = np.searchsorted(rows, empty)
        starts, lengths, rows = np.insert(starts, at, 0), np.insert(lengths, at, 0), np.insert(rows, at, empty)
    room = lengths + 1
    ends = spans.offsets_of(room)
    begin, n = ends[:-1], int(ends[-1])
    first = np.append(True, rows[1:] != rows[:-1])[:len(rows)]
    place = np.arange(n)
    byte = data.take(np.repeat(starts - begin, room) + place)
    byte[ends[1:] - 1] = SPACE
    byte[begin[first][1:] - 1] = END
    byte[n - 1:] = END
    row = np.repeat(rows, room)
    text = np.zeros(n + BEFORE * (len(offsets) - 1) + spans.PAD, np.uint8)
    place += row * BEFORE
    text[place + BEFORE] = byte
    before = spans.eight_bytes(text).take(place)
    contexts = np.empty((TABLES, n), np.uint64)
    for i, order in enumerate(ORDERS):
        contexts[i] = before >> np.uint64(64 - 8 * order)
    # Hashes of the bytes since a word's start, as differences of running sums.
    power, inverse = (POWERS, INVERSES) if n <= len(POWERS) else powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((byte + np.uint64(1)) * power[:n], out=sums[1:])
    last = np.where(first, begin, np.append(0, begin)[:-1])
    for i, since in enumerate((begin, last), len(ORDERS)):
        contexts[i] = (sums[:-1] - np.repeat(sums[since], room)) * np.repeat(inverse[since], room)
    alone = np.repeat(first, room)  # a text's first word follows a zero byte
    contexts[-1, alone] = contexts[-1, alone] * np.uint64(ODD) + np.uint64(1)
    for i, context in enumerate(contexts):
        context[:] = spans.mixed(context + np.uint64(i << 56))
    guess, trust = repeats(byte, before >> np.uint64(32), row) if guesses else (np.zeros(0, np.uint8),) * 2
    return Stream(byte, row, contexts, guess, trust)


def repeats(byte: np.ndarray, context: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, what followed the last equal context in its text, and how long both have agreed."""
    n = len(byte)
    bits = np.uint64(max(n, 1).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    key = (context + (row.astype(np.uint64) << np.uint64(32))) * np.uint64(ODD)
    key ^= key >> np.uint64(32)
    key *= np.uint64(ODD)
    key &= ~low
    key |= np.arange(n, dtype=np.uint64)
    key.sort()
    place = (key & low).astype(np.int64)
    same = np.flatnonzero((key[1:] ^ key[:-1]) <= low)
    found = np.full(n, -1, np.int32)
    found[place[same + 1]] = place[same]
    trust = (found >= 0).astype(np.uint8)
    for back in (4, 16):
        trust[back:] += (found[back:] >= back) & (found[back:] - found[:-back] == back)
    return byte.take(found, mode="wrap") if n else byte, trust


def add_counts(counts: np.ndarray, texts: Stream) -> None:
    """Count by context and cell which half bytes followed."""
    for start in range(0, len(texts.byte), PIECE):
        for table, cells in zip(counts, texts.cells(slice(start, start + PIECE)), strict=True):
            np.add.at(table, cells, np.uint32(1))


def state_of(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    """How often a 0 and a 1 followed, both rounded, as one number."""
    most = np.maximum(np.maximum(zero, one) / 50_000, 1)  # larger counts keep their ratio
    zeros, ones = (np.rint(np.log2(x / most + 1) * 4).astype(np.uint16) for x in (zero, one))
    return zeros * LEVELS + ones


def states(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By line and node of the half byte's tree, its state; and the log odds of a 1 that each state stands for.

    Behind the 16 nodes follow their states with a 0 left out, then those with a 1 left out.  These
    are what the counts said of each bit before it was added, so they tell what a state is worth.
    """
    zeros, ones = rounded_counts()
    hits, total = (ones + 0.1) / (zeros + ones + 0.2) * 4, np.full(LEVELS**2, 4.0)
    out = np.zeros((len(table) >> 4, 3, 16), np.uint16)
    for start in range(0, len(out), 1 << 14):
        part = out[start:start + (1 << 14)]
        here = table[start << 4:start + (1 << 14) << 4].reshape(-1, 16)
        for depth in (3, 2, 1, 0):
            zero, one = here[:, ::2], here[:, 1::2]
            here = zero + one
            nodes = slice(1 << depth, 2 << depth)
            part[:, 0, nodes] = state_of(zero, one)
            part[:, 1, nodes] = without_zero = state_of(np.maximum(zero - 1, 0), one)
            part[:, 2, nodes] = without_one = state_of(zero, np.maximum(one - 1, 0))
            found = np.bincount(without_one.ravel(), one.ravel(), len(total))
            hits += found
            total += found + np.bincount(without_zero.ravel(), zero.ravel(), len(total))
    return out.reshape(-1, 48), np.log(hits / (total - hits))


def packed(state: np.ndarray, odds: np.ndarray, apart: bool) -> np.ndarray:
    """By cell, the log odds of a 1 at each of its half byte's four bits, in steps of 1 / FINE, as one number.

    With ``apart`` they are those without one occurrence of this half byte.
    """
    value = np.rint(np.clip(odds * FINE, -127, 127)).astype(np.int8)
    nodes = (NODES + 16 * (VALUES + 1) if apart else NODES).ravel()
    out = np.empty(len(state) * 16, np.uint32)
    for start in range(0, len(state), 1 << 12):
        line = value.take(state[start:start + (1 << 12)])
        out[start << 4:start + (1 << 12) << 4] = line.take(nodes, 1).view(np.uint32).ravel()
    return out


@dataclass
class Mixer:
    odds: np.ndarray  # by context and cell, as `packed` says
    seen: np.ndarray  # by gating context and line, how much followed there
    weights: np.ndarray  # by input, gate and bit
    last: np.ndarray  # by bit and cell of the mixed log odds, the log10 probability

    def __getstate__(self) -> dict:
        """What is sent to tasks: the tables of few texts are almost empty, so they are compressed."""
        return self.__dict__ | {"odds": (self.odds.shape, pa.compress(self.odds, "lz4", asbytes=True))}

    def __setstate__(self, state: dict) -> None:
        shape, odds = state["odds"]
        self.__dict__ = state | {"odds": np.frombuffer(pa.decompress(odds, 4 * int(np.prod(shape)), "lz4"), np.uint32).reshape(shape)}

    def inputs(self, texts: Stream, part: slice) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Of the bytes' high halves, then their low halves: the half, the gate, and the log odds of its bits by input."""
        byte, guess, trust = texts.byte[part], texts.guess[part], texts.trust[part]
        cells = texts.cells(part)
        gate = np.concatenate([trust, trust * (byte >> 4 == guess >> 4)])
        side = SIDES.take(np.concatenate([byte & 240 | guess >> 4, byte << 4 | guess & 15])) * (gate > 0)
        for level, i in zip(self.seen, GATING, strict=True):
            gate = gate * np.uint8(GATES) + level.take(cells[i] >> 4, mode="wrap")
        found = [table.take(cell, mode="wrap") for table, cell in zip(self.odds, cells, strict=True)]
        return cells[0] & 15, gate, [x.view(np.int8).reshape(-1, 4) for x in (*found, side)]

    def mixed(self, gate: np.ndarray, inputs: list[np.ndarray]) -> np.ndarray:
        """The log odds of each bit."""
        total, gate = np.zeros((len(gate), 4), np.float32), gate.astype(np.int64)
        for weight, value in zip(self.weights, inputs, strict=True):
            part = weight.take(gate, 0, mode="wrap")
            part *= value
            total += part
        return total

    def scores(self, texts: Stream, rows: int) -> np.ndarray:
        """The log10 probability of each text."""
        total = np.zeros(len(texts.byte))
        for start in range(0, len(total), PIECE):
            part = slice(start, start + PIECE)
            half, gate, inputs = self.inputs(texts, part)
            bits = self.last.take(cell_of(self.mixed(gate, inputs), half), mode="wrap") @ np.ones(4)
            total[part] = bits.reshape(2, -1).sum(0)
        return np.bincount(texts.row, total, rows).astype(float)


def rounded_counts() -> tuple[np.ndarray, np.ndarray]:
    """The two counts that each state stands for."""
    count = 2 ** (np.arange(LEVELS) / 4) - 1
    return np.repeat(count, LEVELS), np.tile(count, LEVELS)


CELLS = 30 * STEP + 1
SHARES = 1 / (1 + np.exp(15 - np.arange(CELLS) / STEP))  # of ones, by cell
MISSES = np.concatenate([-SHARES, 1 - SHARES]).astype(np.float32)  # by bit and cell
FIRST = VALUES * CELLS  # by half byte, the first cell of each of its bits


def cell_of(odds: np.ndarray, half: np.ndarray) -> np.ndarray:
    """The cells of mixed log odds, which are overwritten, and of the bits that followed."""
    np.clip(odds, -15, 15, out=odds)
    odds *= STEP
    odds += 15 * STEP + 0.5
    out = odds.astype(np.int64)
    out += FIRST.take(half, 0, mode="wrap")
    return out


def start_weights() -> np.ndarray:
    weights = np.full((TABLES + 1, GATES**3, 4), 0.3 / FINE, np.float32)
    weights[-1] *= np.arange(GATES**3)[:, None] // GATES**2
    return weights


def untrained(counts: np.ndarray) -> tuple[Mixer, Mixer]:
    """A model with these counts, and one that leaves each bit out of them; ``counts`` is overwritten."""
    models = [Mixer(odds, np.zeros((len(GATING), counts.shape[1] >> 4), np.uint8), start_weights(), np.log10(np.stack([1 - SHARES, SHARES])))
              for odds in (counts.view(np.uint32), np.empty(counts.shape, np.uint32))]
    for i, table in enumerate(counts):
        state, odds = states(table)
        seen = table.reshape(-1, 16).sum(1)
        for apart, model in enumerate(models):
            if i in GATING:
                model.seen[GATING.index(i)] = np.minimum(np.log2(np.maximum(seen - apart, 0) + 1) / 1.5, GATES - 1)
            model.odds[i] = packed(state, odds, bool(apart))
    return models[0], models[1]


class Lessons:
    """Learns a model's mixing weights text by text, and adds up what they were."""

    def __init__(self, model: Mixer):
        self.model = Mixer(model.odds, model.seen, model.weights.copy(), model.last)
        self.weights = np.zeros(model.weights.shape)  # times how often each was used
        self.used = np.zeros(GATES**3)
        self.cells = np.zeros(2 * CELLS)  # by bit and cell of the mixed log odds

    def learn(self, texts: Stream) -> None:
        for start in range(0, len(texts.byte), LESSON):
            found = self.model.inputs(texts, slice(start, start + LESSON))
            size = len(found[0]) // 2
            for part in (slice(size), slice(size, None)):
                self.correct(found[0][part], found[1][part], [x[part] for x in found[2]])

    def correct(self, half: np.ndarray, gate: np.ndarray, inputs: list[np.ndarray]) -> None:
        order = np.argsort(gate, kind="stable")
        half, gate = half[order], gate[order]
        inputs = [x.view(np.uint32).ravel().take(order, mode="wrap").view(np.int8).reshape(-1, 4) for x in inputs]
        cell = cell_of(self.model.mixed(gate, inputs), half)
        self.cells += np.bincount(cell.ravel(), minlength=2 * CELLS)
        miss = MISSES.take(cell, mode="wrap")
        used = np.bincount(gate, minlength=GATES**3)
        found = np.flatnonzero(used)
        begin = (np.cumsum(used) - used)[found]
        slope = np.stack([np.add.reduceat(miss * value, begin, 0) for value in inputs])
        often = used[found][:, None] + 300  # few bits teach less
        self.model.weights[:, found] += (RATE / FINE**2 * slope / often).astype(np.float32)
        self.weights += self.model.weights * used[:, None]
        self.used += used

    def totals(self) -> np.ndarray:
        return np.concatenate([self.used, self.cells, self.weights.ravel()])


def train(model: Mixer, totals: np.ndarray) -> None:
    """Give a model the average weights of all lessons, and the probabilities that they found."""
    used, cells, weights = np.split(totals, [GATES**3, GATES**3 + 2 * CELLS])
    weights = weights.reshape(model.weights.shape) / np.maximum(used, 1)[:, None]
    model.weights = np.where(used[:, None] > 0, weights, model.weights).astype(np.float32)
    zeros, ones = cells.reshape(2, -1)
    share = (ones + 8 * SHARES) / (zeros + ones + 8)
    model.last = np.log10(np.stack([1 - share, share]))


def lowered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = spans.text_bytes(column)
    return spans.LOWER[data], offsets


def counted(documents: DataFrame) -> np.ndarray:
    """By context and cell, which half bytes followed in all the texts."""
    sparse = StructType([StructField("block", LongType()), StructField("cells", BinaryType()), StructField("counts", BinaryType())])

    def count(batches):
        counts = np.zeros((TABLES, 1 << BITS), np.uint32)
        for batch in batches:
            for part in spans.slices(batch, "text", STREAM_BYTES):
                add_counts(counts, stream(*lowered(part.column("text")), guesses=False))
        blocks = counts.reshape(-1, BLOCK)
        for start in range(0, len(blocks), 1024):
            found = [(i, np.flatnonzero(blocks[i])) for i in range(start, start + 1024)]
            found = [(i, at.astype(np.uint16).tobytes(), blocks[i, at].tobytes()) for i, at in found if len(at)]
            yield pa.RecordBatch.from_pylist([dict(zip(sparse.names, x, strict=True)) for x in found], pa.schema(
                [("block", pa.int64()), ("cells", pa.binary()), ("counts", pa.binary())]))

    def add(batches):
        total = {}
        for batch in batches:
            for block, cells, counts in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                total.setdefault(block, np.zeros(BLOCK))[np.frombuffer(cells, np.uint16)] += np.frombuffer(counts, np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(
            [zlib.compress(x.astype(np.float32).tobytes(), 1) for x in total.values()], pa.binary())], names=["block", "counts"])

    out = np.zeros((TABLES, 1 << BITS), np.float32)
    table = documents.select("text").mapInArrow(count, sparse).repartition("block").mapInArrow(add, "block long, counts binary").toArrow()
    for batch in table.to_batches():
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            out.reshape(-1, BLOCK)[block] = np.frombuffer(zlib.decompress(counts.as_buffer()), np.float32)
    return out


def lessons(documents: DataFrame, model: Mixer) -> np.ndarray:
    """The totals of the lessons that tasks take from all the texts."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def learn(batches):
        course = Lessons(shared.value)
        for batch in batches:
            for part in spans.slices(batch, "text", STREAM_BYTES):
                course.learn(stream(*lowered(part.column("text"))))
        totals = course.totals()
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals[place])], names=["place", "total"])

    found = documents.select("text").mapInArrow(learn, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    shared.destroy(blocking=True)
    out = np.zeros(len(Lessons(model).totals()))
    out[found["place"].to_numpy(np.int64)] = found["total"]
    return out


def vocabulary(documents: DataFrame) -> DataFrame:
    """(hash, count) of all words of the texts."""
    schema = StructType([StructField("hash", LongType()), StructField("count", LongType())])

    def run(batches):
        for batch in batches:
            for part in spans.slices(batch, "text"):
                data, offsets = lowered(part.column("text"))
                starts, lengths, _ = spans.words(data, offsets)
                hashes, count = np.unique(spans.span_hashes(data, starts, lengths), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(count.astype(np.int64))], names=schema.names)

    return documents.select("text").mapInArrow(run, schema).groupBy("hash").agg(F.sum("count").alias("count"))


def most_frequent(words: DataFrame, most: int) -> tuple[DataFrame, int]:
    """The words with at least some count, chosen so that they are at most ``most``; and that count."""
    level = F.floor(F.log2("count") * 16)
    levels = words.where("count > 0").groupBy(level.alias("level")).agg(F.count("*").alias("n"), F.min("count").alias("least"))
    kept, least = 0, None
    for row in sorted(levels.collect(), key=lambda r: -r["level"]):  # at most 1,024 levels
        kept += row["n"]
        if kept > most:
            break
        least = row["least"]
    return words.where(F.col("count") >= least if least else F.lit(False)), least or 1 << 62


def learned(documents: DataFrame) -> Mixer:
    """The model that all the texts teach."""
    model, apart = untrained(counted(documents))
    train(model, lessons(documents, apart))
    return model


def scored(documents: DataFrame, learn: Column) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to (doc_id, text).

    Words are runs without ASCII white space, A-Z lower-cased; each text closes with an end token.
    ``base_score`` is the log10 probability under smoothed word counts, ``score`` under the model.
    """
    documents = documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    training = documents.where("learn")
    known = vocabulary(training).checkpoint()
    tokens, kinds = known.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    texts = training.count()
    tokens, kinds = tokens + texts, kinds + (texts > 0)
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(learned(training))
    frequent, least = most_frequent(known, FREQUENT)
    frequent = frequent.toPandas().sort_values("hash")
    table = spark.sparkContext.broadcast((frequent["hash"].to_numpy(np.int64), frequent["count"].to_numpy(np.int64)))

    def look_up(column: pa.Array) -> list[pa.Array]:
        data, offsets = lowered(column)
        starts, lengths, rows = spans.words(data, offsets)
        hashes, count = table.value
        word = spans.span_hashes(data, starts, lengths).view(np.int64)
        if not len(hashes):
            hashes, count = np.zeros(1, np.int64), np.zeros(1, np.int64)
        at = np.minimum(np.searchsorted(hashes, word), len(hashes) - 1)
        common, size = hashes[at] == word, len(column)
        seen = np.where(common, count[at], 0)
        # The other words have their counts added by a join.
        row, other = rows[~common], word[~common]
        return [pa.array(np.bincount(rows, minlength=size)), pa.array(np.bincount(rows, seen > 0, size).astype(np.int64)),
                pa.array(np.bincount(rows, np.log10(seen + 1.0), size).astype(float)), pa.array(model.value.scores(stream(data, offsets), size)),
                pa.ListArray.from_arrays(pa.array(spans.offsets_of(np.bincount(row, minlength=size)).astype(np.int32)), pa.array(other))]

    looked = spans.with_arrow_columns(documents, "text", [
        StructField("words", LongType()), StructField("known", LongType()), StructField("base", DoubleType()),
        StructField("score", DoubleType()), StructField("others", ArrayType(LongType()))], look_up, ["doc_id", "learn"], STREAM_BYTES).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    others = looked.select("row", F.explode("others").alias("hash")).join(known.where(F.col("count") < least), "hash").groupBy("row").agg(
        F.count("*").alias("known_others"), F.sum(F.log10(F.col("count") + 1)).alias("base_others"))
    n, plus = F.col("words") + 1, lambda name: F.coalesce(name, F.lit(0))
    return looked.drop("others").join(others, "row", "left").select(
        "doc_id", "learn", n.alias("n_tokens"), (F.col("known") + plus("known_others") + int(texts > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + plus("base_others") + float(np.log10(texts + 1)) - n * float(np.log10(tokens + kinds + 1))).alias("base_score"), "score")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents under a model that learns from six sevenths of them."""
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = scored(read_table(spark, base_dir, "documents"), ~apart)
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
