"""Near-duplicate embeddings through an inverted multi-index.

Each half of the unit vectors has a codebook of its own; the two nearest codewords name the cell of
a vector in the product grid.  A vector then visits cells in the order of its summed distance to
their codewords and stops at a margin that holds the cell of a vector at the threshold similarity
with the target probability (fitted on turned copies of sample vectors).  Vectors that meet in a
cell are compared exactly.  A pair is looked for from the lower of its two cells only, so it is
found once at most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import spans
from cabflow.llm.components import connected
from cabflow.llm.shingle_join import Groups
from cabflow.operators.zones import small_side
from cabflow.sources.tables import read_table

SAMPLE = 20_000  # vectors that the codebooks are fitted to
CELL_VECTORS = 512  # vectors per cell aimed at; sending a vector to one more cell costs more than comparing it with so many
MAX_CODEWORDS = 256
BLOCK_ROWS = 4_000  # a larger cell is compared in blocks of this size


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    values = values.astype(np.float64)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def codebook(points: np.ndarray, size: int, steps: int = 8) -> np.ndarray:
    """At most ``size`` codewords; they start from different points, so copies don't make equal ones."""
    first = np.unique(points, axis=0, return_index=True)[1]
    centres = points[np.sort(first)[:size]]
    size = len(centres)
    for _ in range(steps):
        near = distances(points, centres).argmin(1)
        count = np.bincount(near, minlength=size)
        total = np.zeros_like(centres)
        np.add.at(total, near, points)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less a constant of each point."""
    return (centres**2).sum(1) - 2 * points @ centres.T


@dataclass
class Index:
    """The codebooks of both halves and how much farther than its own cell a vector looks."""

    left: np.ndarray
    right: np.ndarray
    margin: float = 0.0

    def reach(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return distances(vectors[:, :half], self.left), distances(vectors[:, half:], self.right)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self.reach(vectors)
        return a.argmin(1) * len(self.right) + b.argmin(1)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the cells they visit: those after their own whose summed distance is within the margin.

        The codewords of both halves are sorted by distance, so each step along the first sequence
        takes a prefix of the second.
        """
        a, b = self.reach(vectors)
        own = a.argmin(1) * len(self.right) + b.argmin(1)  # as in cells(), also where codewords are equally near
        one, two = a.argsort(1), b.argsort(1)
        a, b = np.take_along_axis(a, one, 1), np.take_along_axis(b, two, 1)
        rows, cells = [], []
        for step in range(a.shape[1]):
            left = self.margin - (a[:, step] - a[:, 0])
            open_ = np.flatnonzero(left >= 0)
            if not len(open_):
                break
            count = (b[open_] - b[open_, :1] <= left[open_, None]).sum(1)
            row = np.repeat(open_, count)
            cell = one[row, step] * len(self.right) + two[row, spans.ragged(np.zeros(len(count), np.int64), count)]
            later = cell > own[row]
            rows.append(row[later])
            cells.append(cell[later])
        return np.concatenate(rows), np.concatenate(cells)


def fit(sample: np.ndarray, vectors: int, cosine: float, recall: float) -> Index:
    """Codebooks for about ``vectors`` vectors, and the margin that reaches the recall at the threshold."""
    size = int(np.clip((vectors / CELL_VECTORS) ** 0.5, 1, min(MAX_CODEWORDS, len(sample))))
    half = sample.shape[1] // 2
    index = Index(codebook(sample[:, :half], size), codebook(sample[:, half:], size))
    noise = np.random.default_rng(5).normal(size=sample.shape)
    noise -= (noise * sample).sum(1, keepdims=True) * sample
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    turned = index.cells(cosine * sample + (1 - cosine**2) ** 0.5 * noise)
    a, b = index.reach(sample)
    at = np.arange(len(sample))
    left, right = np.divmod(turned, len(index.right))
    gap = a[at, left] - a.min(1) + b[at, right] - b.min(1)
    index.margin = float(np.quantile(gap, recall))
    return index


def compare(unit: pd.DataFrame, cosine: float, number: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Link counts of a unit's vectors, whose components are ``number``, and pairs that connect the linked ones."""
    home, block, row = unit["home"].to_numpy(), unit["block"].to_numpy(), unit["row"].to_numpy()
    same_block = unit["low"].iat[0] == unit["high"].iat[0]
    vectors = unit_vectors(np.frombuffer(b"".join(unit["vector"]), number).reshape(len(unit), -1))
    settled, counts = np.flatnonzero(home), np.zeros(len(unit), np.int64)
    groups, pairs = Groups(len(unit)), []
    for part in np.array_split(np.arange(len(unit)), len(unit) * len(settled) // 20_000_000 + 1):
        linked = vectors[part] @ vectors[settled].T >= cosine
        linked &= ~home[part, None] | (part[:, None] < settled)
        if not same_block:
            linked &= block[part, None] != block[settled]
        counts[part] += linked.sum(1)
        counts[settled] += linked.sum(0)
        for i in np.flatnonzero(linked.any(1)):
            others = settled[linked[i]]
            others = others[groups.of[others] != groups.of[part[i]]]
            if len(others):
                pairs.append((np.full(len(others), row[part[i]]), row[others]))
                groups.join(part[i], others)
    found = np.flatnonzero(counts)
    a, b = (np.concatenate(x) for x in zip(*pairs, strict=True)) if pairs else (np.zeros(0, np.int64),) * 2
    return row[found], counts[found], a, b


def in_blocks(placed: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each vector of a cell once for every two blocks of the cell, ``low`` and ``high``, that must be compared.

    Visitors only meet residents, so a cell with few residents sends each visitor to one block.
    """
    blocks = sizes.select("cell", F.ceil(F.col("n") / BLOCK_ROWS).alias("all"), F.ceil(F.col("residents") / BLOCK_ROWS).alias("settled"))
    own = F.when(F.col("home"), F.col("settled")).otherwise(F.col("all"))
    others = F.when(F.col("home"), F.col("all")).otherwise(F.col("settled"))
    return placed.join(small_side(blocks), "cell").select(
        *placed.columns, F.pmod(F.xxhash64("row"), own).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), others - 1)).alias("other")).select(
        *placed.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def linked_vectors(embeddings: DataFrame, cosine: float = 0.95, recall: float = 0.999,
                   key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each row's key with n_links, component_id (smallest key reachable by links) and kept.

    Vectors of different lengths don't link; nor do null or zero vectors and those with a null or
    non-finite component.  Repeated rows count as vectors of their own.
    """
    values = F.col(vector).cast("array<double>")
    single = embeddings.select(vector).dtypes[0][1] == "array<float>"
    number = np.float32 if single else np.float64
    sound = F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col(key), F.when(sound, F.col(vector) if single else values).alias("vector")).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    usable = rows.where("vector is not null").select("row", "vector", F.size("vector").alias("size"))
    indexes = {}
    for length in usable.groupBy("size").count().orderBy(F.desc("count")).limit(8).collect():
        drawn = usable.where(F.col("size") == length["size"]).orderBy(F.xxhash64("row")).limit(SAMPLE).select("vector").toPandas()
        indexes[length["size"]] = fit(unit_vectors(np.array(drawn["vector"].to_list())), length["count"], cosine, recall)
    shared = embeddings.sparkSession.sparkContext.broadcast(indexes)

    def visits(batches):
        """Parts of equal length with their vectors, the places of these and the cells they visit, their own ones first."""
        for batch in batches:
            for size, part in batch.groupby("size"):
                data = np.array(part["vector"].to_list())
                unit = unit_vectors(data)
                index = shared.value.get(size)  # a rare length has one cell
                own = index.cells(unit) if index else np.zeros(len(part), np.int64)
                at, cells = index.visits(unit) if index else (np.zeros(0, np.int64),) * 2
                yield part["row"].to_numpy(), data, np.concatenate([np.arange(len(part)), at]), size * MAX_CODEWORDS**2 + np.concatenate([own, cells])

    def count(batches):
        for row, _, _, cells in visits(batches):
            home = np.arange(len(cells)) < len(row)
            yield pd.DataFrame({"cell": cells, "n": 1, "residents": home.astype(np.int64)}).groupby("cell", as_index=False).sum()

    def place(batches):
        for row, data, at, cells in visits(batches):
            binary = np.array([x.tobytes() for x in data], object)
            yield pd.DataFrame({"cell": cells, "row": row[at], "home": np.arange(len(at)) < len(row), "vector": binary[at]})

    sizes = usable.mapInPandas(count, "cell long, n long, residents long").groupBy("cell").agg(
        F.sum("n").alias("n"), F.sum("residents").alias("residents")).where("residents > 0").checkpoint()
    bundles = (sizes.agg(F.sum("n")).first()[0] or 0) // 20_000 + 1
    met = in_blocks(usable.mapInPandas(place, "cell long, row long, home boolean, vector binary"), sizes)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64), "links": np.zeros(0, np.int64)})]
        for _, unit in rows.groupby(["cell", "low", "high"]):
            row, count, a, b = compare(unit, cosine, number)
            out += [pd.DataFrame({"a": row, "b": row, "links": count}), pd.DataFrame({"a": a, "b": b, "links": 0})]
        return pd.concat(out)

    found = met.groupBy(F.pmod(F.xxhash64("cell", "low", "high"), F.lit(bundles)).alias("bundle")).applyInPandas(
        link, "a long, b long, links long").checkpoint()
    counts = found.groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("n_links"))
    labels = connected(found.select("a", "b")).select(F.col("node").alias("row"), "component")
    named = rows.select(key, "row").join(counts, "row", "left").join(labels, "row", "left").withColumn(
        "component", F.coalesce("component", "row")).checkpoint()
    least = named.groupBy("component").agg(F.min(key).alias("component_id"))
    return named.join(least, "component").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.col(key).eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate vectors among all embeddings, whatever their labels."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"))
