"""Languages of words and texts by a linear-chain conditional random field.

A word's features are its affixes, its character n-grams, itself and the lexicons of typical words
that the training texts give.  Transitions between the languages of neighbouring words are learned
from texts joined in short stretches, so that code-switched text is labelled word by word.  The
forward-backward algorithm gives each word's probabilities; a text's are their mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from cabflow.llm import spans
from cabflow.llm.byte_bpe import LETTER, byte_classes
from cabflow.sources.tables import read_table

TEXTS_PER_LANGUAGE = 200  # about so many labelled texts are fitted, drawn by a hash of their id
TEXT_CHARS = 20_000  # of a longer one, a piece of this length from a place drawn by hash
SEQUENCES, SEQUENCE_WORDS = 1200, 30
BITS = 16
UNKNOWN = "und"


def word_features(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature slots of words, word by word, and how many each has."""
    def slot(value: np.ndarray, kind: int) -> np.ndarray:
        return (spans.mixed(value + np.uint64(kind << 56)) >> np.uint64(64 - BITS)).astype(np.int64)

    word, place = np.arange(len(starts)), [slot(spans.span_hashes(data, starts, lengths), 1)]
    owner = [word]
    for kind, size in ((2, 2), (3, 3)):
        head = np.minimum(lengths, size)
        place += [slot(spans.prefix_bytes(data, starts, head), kind), slot(spans.prefix_bytes(data, starts + lengths - head, head), kind + 2)]
        owner += [word, word]
    grams = np.maximum(lengths - 2, 0)
    at = spans.ragged(starts, grams)
    place.append(slot(spans.prefix_bytes(data, at, np.full(len(at), 3)), 6))
    owner.append(np.repeat(word, grams))
    owner = np.concatenate(owner)
    return np.concatenate(place)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(starts))


def forward_backward(emission: np.ndarray, transition: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's label probabilities, and what its left and its own and right side say about it.

    Sequences lie one after the other, ``counts`` words each.
    """
    seen = np.exp(emission - emission.max(1, keepdims=True)) + 1e-12
    step = np.exp(transition - transition.max())
    order = np.argsort(-counts, kind="stable")
    first, longest = spans.offsets_of(counts)[:-1][order], counts[order]
    active = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), "left")
    out = np.empty_like(seen)
    state = None
    for t, n in enumerate(active):
        at = first[:n] + t
        state = seen[at] if state is None else (state[:n] @ step) * seen[at]
        state /= state.sum(1, keepdims=True)
        out[at] = state
    before, behind = out.copy(), np.ones((len(counts), seen.shape[1]))
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        at = first[:n] + t
        seen[at + 1] *= behind[:n]
        behind[:n] = seen[at + 1] @ step.T
        behind[:n] /= behind[:n].sum(1, keepdims=True)
        out[at] *= behind[:n]
    return out / out.sum(1, keepdims=True), before, seen


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # one row per slot, one column per label
    transition: np.ndarray
    lexicon: np.ndarray  # hashes of typical words, sorted
    typical_of: np.ndarray
    lexicon_weights: np.ndarray

    def typical(self, hashes: np.ndarray) -> np.ndarray:
        """The label that each word is typical of, or one past the last."""
        if not len(self.lexicon):
            return np.full(len(hashes), len(self.labels))
        at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == hashes, self.typical_of[at], len(self.labels))

    def emission(self, slots: np.ndarray, counts: np.ndarray, typical: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights[slots], spans.offsets_of(counts)[:-1]) + self.lexicon_weights[typical]

    def text_probabilities(self, column: pa.Array) -> np.ndarray:
        """Each text's label probabilities; zeros where it is null or has no letter."""
        data, offsets = spans.text_bytes(column)
        letters = np.concatenate([[0], np.cumsum(byte_classes(data)[:offsets[-1]] == LETTER)])
        data = spans.LOWER[data]
        starts, lengths, rows = spans.words(data, offsets)
        spoken = letters[starts + lengths] > letters[starts]
        starts, lengths, rows = starts[spoken], lengths[spoken], rows[spoken]
        out = np.zeros((len(column), len(self.labels)))
        if len(starts) and self.labels:
            hashes, one, kind = np.unique(spans.span_hashes(data, starts, lengths), return_index=True, return_inverse=True)
            emission = self.emission(*word_features(data, starts[one], lengths[one]), self.typical(hashes))
            counts = np.bincount(rows, minlength=len(column))
            full = np.flatnonzero(counts)
            words, _, _ = forward_backward(emission[kind], self.transition, counts[full])
            out[full] = np.add.reduceat(words, spans.offsets_of(counts[full])[:-1]) / counts[full, None]
        return out


def fit(texts: list[str], languages: list[str], steps: int = 30, rate: float = 0.5) -> LanguageModel:
    """Fit the field to labelled texts, cut into stretches of 3 to 20 words and joined across languages."""
    labels = sorted(set(languages))
    size = len(labels)
    data, offsets = spans.text_bytes(pa.array(texts, pa.large_string()))
    data = spans.LOWER[data]
    starts, lengths, rows = spans.words(data, offsets)
    hashes, one, kind = np.unique(spans.span_hashes(data, starts, lengths), return_index=True, return_inverse=True)
    truth = np.array([labels.index(x) for x in languages], np.int64)[rows]
    seen = np.bincount(kind * size + truth, minlength=len(hashes) * max(size, 1)).reshape(len(hashes), max(size, 1))
    known = np.flatnonzero((seen.sum(1) >= 5) & (seen.max(1) >= 0.9 * seen.sum(1)))
    model = LanguageModel(labels, np.zeros((1 << BITS, size)), np.zeros((size, size)), hashes[known], seen[known].argmax(1),
                          np.zeros((size + 1, size)))
    if size < 2 or not len(kind):
        return model
    draw = np.random.default_rng(3)
    by_label = [np.flatnonzero(truth == k) for k in range(size)]
    by_label = [x for x in by_label if len(x)]
    picks = []
    while sum(map(len, picks)) < SEQUENCES * SEQUENCE_WORDS:
        own = by_label[draw.integers(len(by_label))]
        at = draw.integers(len(own))
        picks.append(own[at:at + draw.integers(3, 21)])
    word = np.concatenate(picks)[:SEQUENCES * SEQUENCE_WORDS]
    label, content = truth[word], kind[word]
    used, content = np.unique(content, return_inverse=True)
    slots, counts = word_features(data, starts[one[used]], lengths[one[used]])
    owner, typical = np.repeat(np.arange(len(used)), counts), model.typical(hashes[used])
    sequence = np.full(SEQUENCES, SEQUENCE_WORDS)
    inner = np.arange(len(word)) % SEQUENCE_WORDS > 0
    moves = np.bincount(label[:-1][inner[1:]] * size + label[1:][inner[1:]], minlength=size * size).reshape(size, size)
    squares = [np.full_like(x, 1e-8) for x in (model.weights, model.lexicon_weights, model.transition)]
    for _ in range(steps):
        found, before, after = forward_backward(model.emission(slots, counts, typical)[content], model.transition, sequence)
        pairs = before[:-1][inner[1:], :, None] * np.exp(model.transition) * after[1:][inner[1:], None]
        joint = (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
        wrong = -found
        wrong[np.arange(len(word)), label] += 1
        per_word = np.stack([np.bincount(content, wrong[:, k], len(used)) for k in range(size)], 1)
        slopes = (np.stack([np.bincount(slots, per_word[owner, k], 1 << BITS) for k in range(size)], 1),
                  np.stack([np.bincount(typical, per_word[:, k], size + 1) for k in range(size)], 1), moves - joint)
        for value, slope, square in zip((model.weights, model.lexicon_weights, model.transition), slopes, squares, strict=True):
            square += slope**2
            value += rate * slope / np.sqrt(square)
    return model


def labelled_sample(documents: DataFrame, training: Column) -> LanguageModel:
    """Fit to about ``TEXTS_PER_LANGUAGE`` training texts of each language."""
    rows = documents.where(training & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, TEXTS_PER_LANGUAGE / n)))[F.col("lang")]
    space = 1 << 50  # steps of the draw, so that any number of texts can be thinned out
    spare = F.greatest(F.length("text") - TEXT_CHARS, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod(F.xxhash64("doc_id", F.lit("piece")), spare) + 1).cast("int"), F.lit(TEXT_CHARS))
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(space)) < share * space).select("lang", piece.alias("text")).toPandas()
    return fit(drawn["text"].to_list(), drawn["lang"].to_list())


def labelled(documents: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred and score, the mean probability of that language over the words.

    A null text or one without letters gets ``und`` and the score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(column: pa.Array) -> list[pa.Array]:
        found = shared.value.text_probabilities(column)
        if not shared.value.labels:
            return [pa.array([UNKNOWN] * len(column)), pa.array(np.zeros(len(column)))]
        best = found.argmax(1)
        names = np.where(found.max(1) > 0, np.array(shared.value.labels, object)[best], UNKNOWN)
        return [pa.array(names, pa.string()), pa.array(np.minimum(found.max(1), 1.0))]

    return spans.with_arrow_columns(documents, "text", [StructField("lang_pred", StringType()), StructField("score", DoubleType())], label, keep)


def held_out() -> Column:
    """The quarter of the documents that the model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = labelled_sample(documents, ~held_out())
    return labelled(documents, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
