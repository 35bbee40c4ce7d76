"""Nearest neighbours by inner product through an inverted multi-index.

Vectors are cut into two halves, each quantised by its own centroids; a pair of centroids is a
cell.  A query walks the cells from the best summed product of its halves downwards, with a
heap over the two sorted lists, until the cells hold a given share of all vectors.  The vectors
in them are then ranked by their exact product.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourcast.functions.shipping import ship_by_value
from tourcast.session import materialize

ship_by_value(__name__)

CENTROIDS = 32          # of each half; at most 63, as a query's cells are sent as bits
SAMPLE = 20_000         # vectors that centroids are fitted on, about
SHARE = 0.65            # of all vectors that a query's cells hold; less is faster on clustered vectors
LEAST_CANDIDATES = 1_000
ROWS, QUERIES = 4_096, 512  # vectors and queries compared at once


def centroids_of(x: np.ndarray, count: int = CENTROIDS, rounds: int = 12) -> np.ndarray:
    """k-means centroids, from evenly spaced starting rows."""
    found = x[np.linspace(0, len(x) - 1, min(count, len(x))).astype(int)].copy()
    for _ in range(rounds):
        nearest = cell_of(x, found)
        for j in range(len(found)):
            if (mine := nearest == j).any():
                found[j] = x[mine].mean(0)
    return found


def cell_of(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(1) - 2 * x @ centroids.T).argmin(1)


def best_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> dict[int, int]:
    """Cells in falling order of ``first[i] + second[j]`` until they hold ``wanted`` vectors.

    The result maps each ``i`` to its chosen ``j`` as bits.
    """
    a, b = np.argsort(-first), np.argsort(-second)
    heap, seen, chosen, held = [(-first[a[0]] - second[b[0]], 0, 0)], {(0, 0)}, {}, 0
    while heap and held < wanted:
        _, i, j = heappop(heap)
        chosen[int(a[i])] = chosen.get(int(a[i]), 0) | 1 << int(b[j])
        held += sizes[a[i], b[j]]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heappush(heap, (-first[a[x]] - second[b[y]], x, y))
    return chosen


def _matrix(column, width: int) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64).reshape(-1, width)


def _best(q_ids, q, cells, ids, x, second, top):
    """Query, vector and exact product of the ``top`` best rows of a block for each query."""
    products = q @ x.T
    products[(cells[:, None] >> second[None, :]) & 1 == 0] = -np.inf
    products[q_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(products, -top, axis=1)[:, -top] if len(ids) > top else np.full(len(q), -np.inf)
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
    i, j = np.nonzero((products >= (least - slack)[:, None]) & (products > -np.inf))
    # Summed in one order for all pairs, so that equal vectors get equal products.
    exact = np.zeros(len(i))
    for k in range(q.shape[1]):
        exact += q[i, k] * x[j, k]
    order = np.lexsort((ids[j], -exact, i))
    i, j, exact = i[order], j[order], exact[order]
    place = np.arange(len(i)) - np.searchsorted(i, i)
    return q_ids[i[place < top]], ids[j[place < top]], exact[place < top]


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
            top: int = 20, share: float = SHARE) -> DataFrame:
    """``query_id, rank, key, score``: each query's ``top`` vectors by inner product, ties to the smaller key.

    Queries are the rows for which ``is_query`` holds; a query is no candidate for itself.
    Vectors that are null, zero, hold a null or non-finite component or differ in length from most
    take no part.  Fewer candidates than ``top`` are all returned.
    """
    x = F.col(vector).cast("array<double>")
    usable = vectors.select(F.col(key).cast("long").alias("id"), x.alias("x"), is_query.alias("query")).where(
        F.col("id").isNotNull() & F.exists("x", lambda v: v != 0)
        & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    usable = materialize(usable)
    shape = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if not shape:
        return usable.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(key), F.lit(0.0).alias("score"))
    width, count = shape
    usable = usable.where(F.size("x") == width)
    part = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1e6 * min(1, SAMPLE / count))
    sample = np.array([r.x for r in usable.where(part).orderBy("id").select("x").collect()] or [r.x for r in usable.head(1)])
    half = width // 2
    halves = centroids_of(sample[:, :half]), centroids_of(sample[:, half:])

    def index(batches):
        for batch in batches:
            m = _matrix(batch.column(1), width)
            cells = [pa.array(cell_of(p, c).astype(np.int32)) for p, c in zip((m[:, :half], m[:, half:]), halves)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *cells], ["id", "x", "query", "first", "second"])

    indexed = materialize(usable.mapInArrow(index, "id long, x array<double>, query boolean, first int, second int"))
    cells = indexed.groupBy("first", "second").count().collect()  # at most CENTROIDS squared
    sizes = np.zeros((len(halves[0]), len(halves[1])), np.int64)
    for c in cells:
        sizes[c["first"], c["second"]] = c["count"]
    wanted = min(count, max(LEAST_CANDIDATES, int(share * count)))

    def walk(batches):
        for batch in batches:
            m, rows = _matrix(batch.column(1), width), []
            products = m[:, :half] @ halves[0].T, m[:, half:] @ halves[1].T
            for i, (a, b) in enumerate(zip(*products)):
                rows += [(i, first, bits) for first, bits in best_cells(a, b, sizes, wanted).items()]
            at, first, bits = (np.array(c, np.int64) for c in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), pa.array(first.astype(np.int32)), pa.array(bits)],
                ["id", "x", "first", "cells"])

    def blocks(rows: DataFrame, each: int, total: int, extra: str) -> DataFrame:
        """Rows of one first half together, in blocks of about ``each``."""
        salt = F.pmod(F.xxhash64("id"), F.lit(-(-total // each))).cast("int")
        return rows.groupBy("first", salt.alias("salt")).agg(F.collect_list(F.struct("id", "x", extra)).alias("rows"))

    largest = int(sizes.sum(1).max())
    queries = indexed.where("query").select("id", "x").mapInArrow(walk, "id long, x array<double>, first int, cells long")
    asked = max(1, int(indexed.where("query").count()))
    pairs = blocks(indexed, ROWS, largest, "second").withColumnRenamed("rows", "held").join(
        blocks(queries, QUERIES, asked, "cells").withColumnRenamed("salt", "turn"), "first")

    def compare(batches):
        for batch in batches:
            for held, sent in zip(batch.column(0), batch.column(1)):
                h, s = held.values, sent.values
                found = _best(s.field("id").to_numpy(), _matrix(s.field("x"), width), s.field("cells").to_numpy(),
                              h.field("id").to_numpy(), _matrix(h.field("x"), width), h.field("second").to_numpy(), top)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", key, "score"])

    found = pairs.select("held", "rows").mapInArrow(compare, f"query_id long, `{key}` long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", key, "score"))
