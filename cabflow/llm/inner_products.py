"""Exact search for the largest inner products, by vectors grouped by length.

A few of the longest vectors give each query a first threshold: the score that its last result must
reach.  For a group of vectors of about equal length, that score needs a certain cosine.  If no cosine
is high enough, the query skips the group.  Otherwise the group is searched in the cheaper of two ways:
only vectors long enough to reach the score, or only those whose component at the query's largest one
lies in the range that the cosine leaves.  The products of what is left are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.sources.tables import read_table

FIRST = 4096  # longest vectors that give the first thresholds
HELD, ASKED = 1 << 15, 1 << 14  # vectors and queries that meet in one task
BLOCK = 64  # queries multiplied at once
SCALE = 256
SLACK = 1e-9  # by which rounded bounds are widened


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors' whole numbers, one row each."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * flat).reshape(len(column), -1)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; as doubles where no sum can pass 53 bits."""
    most = abs(queries).max(initial=0) * abs(vectors).max(initial=0) * queries.shape[1]
    return queries @ vectors.T if most < 1 << 53 else queries.astype(np.int64) @ vectors.astype(np.int64).T


def best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest scores, ties to smaller ids; never a row's own id."""
    least = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
    scores = np.where(ids == own[:, None], least, scores)
    bar = np.partition(scores, -k, 1)[:, -k] if scores.shape[1] > k else np.full(len(scores), least)
    row, column = np.nonzero((scores >= bar[:, None]) & (ids != own[:, None]))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def pruned(queries: np.ndarray, bars: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of queries with the vectors that can reach their bars, by length or by one component."""
    size, length = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(bars > 0, bars / size, -np.inf) * (1 - SLACK)  # length along the query
        cosine = np.where(bars > 0, needed / length.max(), -1)
        unit = np.where(length[:, None] > 0, vectors / length[:, None], 0)
        focus = abs(queries).argmax(1)
        middle = np.where(size > 0, queries[np.arange(len(queries)), focus] / size, 0)
    live = np.flatnonzero(cosine <= 1)
    by_length = np.argsort(-length, kind="stable")
    reach = np.searchsorted(-length[by_length], -needed, "right")

    turn, apart = np.arccos(np.clip(middle, -1, 1)), np.arccos(np.clip(cosine, -1, 1))
    low, high = np.cos(np.minimum(turn + apart, np.pi)) - SLACK, np.cos(np.maximum(turn - apart, 0)) + SLACK
    groups, cost = [], 0
    for at in np.unique(focus[live]):
        rows = live[focus[live] == at]
        order = np.argsort(unit[:, at], kind="stable")
        first, last = (np.searchsorted(unit[order, at], x[rows], side) for x, side in ((low, "left"), (high, "right")))
        groups.append((rows, order, first, last))
        cost += (last - first).sum()
    if cost >= reach[live].sum():
        groups = [(live, by_length, np.zeros(len(live), np.int64), reach[live])]
    for rows, order, first, last in groups:
        near = np.lexsort((last, first))
        for start in range(0, len(rows), BLOCK):
            part = near[start:start + BLOCK]
            chosen = order[first[part].min():last[part].max()]
            if len(chosen):
                yield rows[part], chosen


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, held: int = HELD, asked: int = ASKED) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query with ``vectors``.

    Both tables have vec_id, a whole number that differs in every row, and embedding; other columns
    are ignored.  Each component x counts as floor(256 x).  Vectors that are null or hold null or
    non-finite components take no part, and only vectors with equally many components meet.  A query
    never finds its own id.  Ties go to smaller ids.  Scores must fit in 64 bits.

    Queries and vectors meet in blocks of bounded size, so work grows with the number of queries
    times the number of vectors, and every task stays small.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * SCALE).cast("double"), F.lit(2))))

    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return table.select("vec_id", "embedding").where(finite & (F.size("embedding") > 0)).select(
            "*", F.size("embedding").alias("size"), length.alias("length"))

    vectors, queries = usable(vectors), usable(queries)
    level = F.coalesce(F.floor(F.log("length") * 10), F.lit(-1)).cast("int")  # lengths in a level differ by a tenth
    levels = vectors.groupBy("size", level.alias("level")).agg(F.count("*").alias("n"), F.max("length").alias("longest")).collect()
    groups = -(-queries.count() // asked) or 1
    chunks = {(r["size"], r["level"]): (-(-r["n"] // held), r["longest"]) for r in levels}
    spark = vectors.sparkSession
    first = vectors.orderBy(F.desc("length"), "vec_id").limit(FIRST).select("vec_id", "embedding", "size").toArrow()
    shared = spark.sparkContext.broadcast((first, chunks))

    def bars_of(table: pa.Table) -> np.ndarray:
        """For each query the score of its k-th best among the first vectors."""
        first, bars = shared.value[0], np.full(len(table), -np.inf)
        sizes = table.column("size").to_numpy()
        for size in np.unique(sizes):
            rows, known = np.flatnonzero(sizes == size), first.filter(pa.array(first.column("size").to_numpy() == size))
            if len(known) > k:
                part = table.take(pa.array(rows))
                numbers, others = matrix(part.column("embedding")), matrix(known.column("embedding"))
                own = part.column("vec_id").to_numpy()[:, None] == known.column("vec_id").to_numpy()
                for start in range(0, len(rows), BLOCK):
                    at = slice(start, start + BLOCK)
                    scores = np.where(own[at], -np.inf, products(numbers[at], others))
                    bars[rows[at]] = np.partition(scores, -k, 1)[:, -k]
        return bars

    def placed(asking: bool):
        """The cells in which rows meet: a vector goes to one chunk of its level for every group of
        queries, a query with its group to every chunk of the levels in reach."""
        def place(batches):
            for batch in batches:
                table = pa.Table.from_batches([batch])
                ids, sizes, lengths = (table.column(x).to_numpy() for x in ("vec_id", "size", "length"))
                bars = bars_of(table) if asking else np.zeros(len(table))
                spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64)
                for (size, level), (count, longest) in shared.value[1].items():
                    inside = sizes == size
                    inside &= lengths * longest * (1 + SLACK) >= bars if asking else table.column("level").to_numpy() == level
                    rows = np.flatnonzero(inside)
                    for other in range(count if asking else groups) if len(rows) else ():
                        chunk, group = (np.full(len(rows), other), spread[rows] % groups) if asking else (
                            spread[rows] % count, np.full(len(rows), other))
                        part = table.select(["vec_id", "embedding"]).take(pa.array(rows))
                        for name, column in (("size", sizes[rows]), ("level", np.full(len(rows), level)), ("chunk", chunk),
                                             ("group", group), ("asking", np.full(len(rows), asking)), ("bar", bars[rows])):
                            part = part.append_column(name, pa.array(column))
                        yield from part.combine_chunks().to_batches()
        return place

    def search(cell: pa.Table) -> pa.Table:
        asking = cell.column("asking").to_numpy()
        queries, vectors = cell.filter(pa.array(asking)), cell.filter(pa.array(~asking))
        found = []
        if len(queries) and len(vectors):
            asked, numbers = matrix(queries.column("embedding")), matrix(vectors.column("embedding"))
            own, ids = queries.column("vec_id").to_numpy(), vectors.column("vec_id").to_numpy()
            for rows, chosen in pruned(asked, queries.column("bar").to_numpy(), numbers):
                scores = products(asked[rows], numbers[chosen])
                row, column = best(scores, ids[chosen], own[rows], k)
                found.append((own[rows[row]], ids[chosen[column]], scores[row, column].astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    kind = vectors.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {kind}, size int, level long, chunk long, group long, asking boolean, bar double"
    met = vectors.withColumn("level", level).mapInArrow(placed(False), schema).unionAll(queries.mapInArrow(placed(True), schema))
    found = met.groupBy("size", "level", "chunk", "group").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"))
