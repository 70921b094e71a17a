"""Exact search for the highest inner products by columnar branch and bound.

Components are scaled to whole numbers, so scores and ties are exact. A block of vectors
lies in vertical layout, one row per dimension. For a query, partial scores build up over
blocks of dimensions, the largest components of the query first. What the remaining
dimensions can still add is bounded by the product of the remaining lengths; candidates
that can't reach the query's tenth-best score so far are dropped, and the rest moved together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import saved

SCALE = 1024
#: Scaled components from here on are kept apart, as they need whole numbers beyond those of doubles.
LARGE = 1 << 26
BLOCK_ROWS = 8192
BLOCK_DIMENSIONS = 16
#: Queries that travel to all tasks at a time.
QUERIES_AT_ONCE = 20_000


def usable(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, embedding) as id and values in double precision.

    Leaves out vectors that are null or empty or hold null or non-finite components.
    """
    return (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("values"))
            .where("id is not null and values is not null and size(values) > 0")
            .where(F.forall("values", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)) & ~F.isnan(x))))


def _scaled(table: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) of each component, as doubles if all are small, else as Python's whole numbers."""
    if not table.size or np.abs(table).max() < LARGE / SCALE:
        return np.floor(table * SCALE)
    return np.array([[int(x) * SCALE if abs(x) > 2**60 else math.floor(x * SCALE) for x in row] for row in table.tolist()],
                    dtype=object)


def _tables(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a list column that have one length and are all small or all large: places and scaled values."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    flat, start = column.flatten().to_numpy(), np.cumsum(sizes) - sizes
    for n in np.unique(sizes):
        own = np.flatnonzero(sizes == n)
        table = flat[start[own][:, None] + np.arange(n)]
        large = np.abs(table).max(axis=1) >= LARGE / SCALE
        for part in (~large, large):
            if part.any():
                yield own[part], _scaled(table[part])


class Best:
    """The best scores of one query so far, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else -math.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_block(columns: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, best: Best) -> None:
    """Offer ``best`` the vectors of a block, given as dimensions x vectors in double precision.

    All partial scores must stay below 2**53, where doubles hold whole numbers exactly.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    alive = np.flatnonzero(ids != own)
    partial = np.zeros(len(alive))
    rest = np.einsum("ij,ij->j", columns, columns)[alive]
    for lo in range(0, len(query), BLOCK_DIMENSIONS):
        use = order[lo:lo + BLOCK_DIMENSIONS]
        part = columns[use] if len(alive) == columns.shape[1] else columns[np.ix_(use, alive)]
        partial = partial + query[use] @ part
        rest = rest - np.einsum("ij,ij->j", part, part)
        left = float(np.sum(query[order[lo + BLOCK_DIMENSIONS:]] ** 2))
        more = np.sqrt(np.maximum(rest, 0) * left) * (1 + 1e-9) + 1
        stay = partial + more >= best.least
        if np.count_nonzero(stay) < 0.7 * len(stay):
            alive, partial, rest = alive[stay], partial[stay], rest[stay]
    best.add(partial.astype(np.int64), ids[alive])


def search_large(columns: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, best: Best) -> None:
    """The same for components of any size, in whole numbers: Python's own where 64 bits can't hold a score."""
    query, columns = (x.astype(np.int64) if x.dtype == np.float64 else x for x in (query, columns))
    if query.dtype == columns.dtype == np.int64 and len(query) * LARGE**2 < 2**63:
        scores = query @ columns
    else:
        exact = query.astype(object) @ columns.astype(object)
        scores = np.array([min(max(x, 1 - 2**63), 2**63 - 1) for x in exact], dtype=np.int64)
    others = ids != own
    best.add(scores[others], ids[others])


def _search(batches: Iterator[pa.RecordBatch], queries, k: int) -> Iterator[pa.RecordBatch]:
    asked = [(queries[0][own], table) for own, table in _tables(queries[1])]
    best = [[Best(k) for _ in ids] for ids, _ in asked]
    for batch in batches:
        all_ids = batch.column("id").to_numpy()
        for lo in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(lo, BLOCK_ROWS)
            for own, table in _tables(part.column("values")):
                ids, columns = all_ids[lo:lo + BLOCK_ROWS][own], np.ascontiguousarray(table.T)
                for (names, rows), found in zip(asked, best):
                    if rows.shape[1] != table.shape[1]:
                        continue
                    small = float(np.abs(table).max()) * float(np.abs(rows).max()) * table.shape[1] < 2**53
                    search = search_block if small and table.dtype == rows.dtype == np.float64 else search_large
                    for name, query, held in zip(names.tolist(), rows, found):
                        search(columns, ids, query, name, held)
    for (names, _), found in zip(asked, best):
        for query, held in zip(names.tolist(), found):
            if len(held.ids):
                yield pa.record_batch([pa.array([query] * len(held.ids)), pa.array(held.ids), pa.array(held.scores)],
                                      ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``queries`` the ``k`` rows of ``vectors`` with the highest inner products.

    Both have vec_id and embedding. Returns query_id, rank (from 1), vec_id and score, a
    whole number; ties go to the smaller vec_id, and rows with the query's own vec_id are
    left out. Vectors of different lengths don't meet. Vectors that are null or empty or
    hold null or non-finite components take no part; a score beyond
    64 bits counts as the nearest number that fits. Queries go to all tasks in groups of bounded
    size, one group after the other; each passes once over all vectors, of which every task keeps its best ``k`` per query.
    """
    asked, rows = usable(queries), usable(vectors)
    groups = max(1, math.ceil(asked.count() / QUERIES_AT_ONCE))
    spark, found = vectors.sparkSession, None
    for group in range(groups):
        table = asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()
        sent = spark.sparkContext.broadcast((table["id"].to_numpy(), table["values"].combine_chunks()))
        part = saved(rows.mapInArrow(lambda b, sent=sent: _search(b, sent.value, k), "query_id long, vec_id long, score long"),
                     "products")
        sent.destroy()
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
