"""Near copies among embedding vectors: every pair above a cosine threshold, found by cover trees.

On the unit sphere a cosine threshold is a distance threshold.  Vectors of one label are dealt to
blocks of bounded size, those near each other together, and each block gets a cover tree: levels
of centres with halving radii, where every centre covers its descendants and stays a centre on all
lower levels.  Two trees are compared from their roots down.  A pair of nodes is dropped once their
covering radii rule out any close pair below them, and counted as a whole once the radii show that all
are close; only the rest goes down a level, and single vectors are compared exactly.  Whole
blocks are ruled out the same way before their vectors are sent anywhere.

Pairs are never written out.  Each comparison gives a count of links per vector, and one link to
another member of its group, from which the connected groups follow.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tourcast.functions.shipping import ship_by_value
from tourcast.operators.components import components
from tourcast.session import materialize

ship_by_value(__name__)

BLOCK = 2000    # vectors in a block, about
CENTRES = 1024  # vectors, at most, around which blocks are formed
LEVELS = 7      # halvings of the radius before single vectors follow
SLACK = 1e-6    # rounding allowed for in distances; far above the error of double precision


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows in double precision, scaled to length 1."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cover_tree(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels from the root to single vectors: centres, covering radii, and parents in the level above."""
    apart = np.sqrt(np.maximum(2 - 2 * (x @ x.T), 0))
    np.fill_diagonal(apart, 0)
    n, centres, node = len(x), np.zeros(1, np.int64), np.zeros(len(x), np.int64)
    reach, levels, parents = apart[0].max(), [], np.zeros(1, np.int64)
    for _ in range(LEVELS):
        radii = np.zeros(len(centres))
        np.maximum.at(radii, node, apart[centres[node], np.arange(n)])
        levels.append((centres, radii, parents))
        if len(centres) == n:
            return levels
        reach /= 2
        order = np.argsort(node, kind="stable")
        found, above, below = [], [], np.empty(n, np.int64)
        for j, members in enumerate(np.split(order, np.flatnonzero(np.diff(node[order])) + 1)):
            centre = centres[j]
            while len(members):
                near = apart[centre, members] <= reach
                below[members[near]] = len(found)
                found.append(centre)
                above.append(j)
                members = members[~near]
                centre = members[0] if len(members) else None
        centres, parents, node = np.array(found), np.array(above), below
    return levels + [(np.arange(n), np.zeros(n), parents[node])]


def _descendants(levels: list) -> list[np.ndarray]:
    """For each level, the node above every vector."""
    centres = levels[-1][0]
    above = [np.argsort(centres)]
    for _, _, parents in reversed(levels[1:]):
        above.append(parents[above[-1]])
    return above[::-1]


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least number reachable from each of ``n`` by links ``a[i], b[i]``."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        open_links = x != y
        if not open_links.any():
            return root
        a, b = a[open_links], b[open_links]
        np.minimum.at(root, np.maximum(x, y)[open_links], np.minimum(x, y)[open_links])
        while (root[root] != root).any():
            root = root[root]


def compare_trees(one: tuple, two: tuple, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links per vector of each tree, weighted by copies, and the group of every vector of both.

    A tree is ``(unit vectors, copies, levels)``.  A vector compared with itself counts as linked.
    """
    (x, x_copies, x_levels), (y, y_copies, y_levels) = one, two
    limit, n = np.sqrt(2 - 2 * cosine), len(x)
    x_nodes, y_nodes = _descendants(x_levels), _descendants(y_levels)
    x_links, y_links, a, b = np.zeros(n), np.zeros(len(y)), [], []
    open_pairs = np.ones((1, 1), bool)
    for depth in range(max(len(x_levels), len(y_levels))):
        sides = []
        for levels, nodes in ((x_levels, x_nodes), (y_levels, y_nodes)):
            # The shallower tree waits at its single vectors.
            at = min(depth, len(levels) - 1)
            centres, radii, parents = levels[at]
            sides.append((centres, radii, parents if depth == at else np.arange(len(centres)), nodes[at]))
        (xc, xr, xp, x_node), (yc, yr, yp, y_node) = sides
        if depth:
            open_pairs = open_pairs[xp][:, yp]
        rows, columns = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
        if not len(rows):
            break
        left = open_pairs[np.ix_(rows, columns)]
        alike = x[xc[rows]] @ y[yc[columns]].T
        reach = xr[rows][:, None] + yr[columns][None, :]
        apart = np.sqrt(np.maximum(2 - 2 * alike, 0))
        single = reach == 0
        close = left & np.where(single, alike >= cosine, apart + reach < limit - SLACK)
        left &= ~close & ~single & (apart - reach <= limit + SLACK)
        open_pairs = np.zeros_like(open_pairs)
        open_pairs[np.ix_(rows, columns)] = left
        if close.any():
            for links, copies, node, mine, other, other_node, other_count, hit in (
                    (x_links, y_copies, x_node, rows, columns, y_node, len(yc), close),
                    (y_links, x_copies, y_node, columns, rows, x_node, len(xc), close.T)):
                weight = np.bincount(other_node, copies, other_count)[other]
                total = np.zeros(len(xc) if links is x_links else len(yc))
                total[mine] = hit @ weight
                links += total[node]
            i, j = np.nonzero(close)
            a.append(xc[rows[i]])
            b.append(yc[columns[j]] + n)
            # All below a node that is close as a whole belong together.
            for node, centres, mine, hit, shift in ((x_node, xc, rows, close.any(1), 0), (y_node, yc, columns, close.any(0), n)):
                whole = np.zeros(len(centres), bool)
                whole[mine[hit]] = True
                members = np.flatnonzero(whole[node])
                a.append(members + shift)
                b.append(centres[node[members]] + shift)
    empty = np.zeros(0, np.int64)
    return x_links, y_links, _groups(n + len(y), np.concatenate([empty, *a]), np.concatenate([empty, *b]))


def _in_cells(points: DataFrame) -> DataFrame:
    """Adds ``cell``: the nearest of the label's centres, which are a bounded sample of all vectors."""
    n = points.count()
    sample = points.orderBy(F.xxhash64("vector"), "id").limit(min(CENTRES, n // BLOCK)).select("label", "vector").collect()
    around: dict = {}
    for label, vector in sample:
        around.setdefault((label, len(vector)), []).append(vector)
    around = {k: unit_rows(np.array(v)) for k, v in around.items()}

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds: dict = {}
            for i, kind in enumerate(zip(batch.column("label").to_pylist(), pc.list_value_length(batch.column("vector")).to_pylist())):
                if kind in around:
                    kinds.setdefault(kind, []).append(i)
            cell = np.zeros(len(batch), np.int32)
            for kind, rows in kinds.items():
                x = unit_rows(_matrix(batch.column("vector").take(pa.array(rows))))
                cell[rows] = (x @ around[kind].T).argmax(axis=1)
            yield batch.append_column("cell", pa.array(cell))

    return points.mapInArrow(nearest, StructType([*points.schema, StructField("cell", IntegerType())]))


def _blocks(points: DataFrame) -> DataFrame:
    """One row per block: its label, number, root centre, covering radius and tree."""
    celled = materialize(_in_cells(points))
    place = ["label", "width", "cell"]
    celled = celled.withColumn("width", F.size("vector"))
    sizes = celled.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    kind = points.schema["label"].dataType.simpleString()

    def build(rows: pa.Table) -> pa.Table:
        raw = _matrix(rows.column("vector"))
        x = unit_rows(raw)
        levels = cover_tree(x)
        ids, copies = (rows.column(c).to_numpy() for c in ("id", "copies"))
        first = rows.slice(0, 1)
        return pa.table({
            "label": first.column("label"), "width": first.column("width"), "block": first.column("block"),
            "centre": pa.array([x[0].tolist()], pa.list_(pa.float64())), "radius": pa.array([float(levels[0][1][0])]),
            "tree": pa.array([pickle.dumps((ids, copies, raw, levels), protocol=5)], pa.binary())})

    return (celled.join(sizes, place)
            .withColumn("block", F.col("cell") * F.lit(2**32) + F.pmod(F.xxhash64("id"), "parts"))
            .select("label", "width", "block", "id", "copies", "vector").groupBy("label", "width", "block")
            .applyInArrow(build, f"label {kind}, width int, block long, centre array<double>, radius double, tree binary"))


def _links(blocks: DataFrame, cosine: float) -> DataFrame:
    """``a, b, links``: per vector and pair of blocks a member of its group there and its number of links."""
    heads = blocks.select("label", "width", "block", "centre", "radius")
    x, y = heads.alias("x"), heads.alias("y")
    squares = F.aggregate(F.zip_with("x.centre", "y.centre", lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda s, v: s + v)
    near = F.sqrt(squares) <= F.col("x.radius") + F.col("y.radius") + F.lit(float(np.sqrt(2 - 2 * cosine)) + SLACK)
    pairs = (x.join(y, (F.col("x.label") == F.col("y.label")) & (F.col("x.width") == F.col("y.width"))
                    & (F.col("x.block") <= F.col("y.block")) & near)
             .select("x.label", "x.width", F.col("x.block").alias("p"), F.col("y.block").alias("q"))
             .withColumn("block", F.explode(F.array_distinct(F.array("p", "q")))))

    def compare(rows: pa.Table) -> pa.Table:
        trees, ids = [], []
        for tree in rows.column("tree").to_pylist():
            own, copies, raw, levels = pickle.loads(tree)
            trees.append((unit_rows(raw), copies, levels))
            ids.append(own)
        links_x, links_y, group = compare_trees(trees[0], trees[-1], cosine)
        if len(trees) == 1:  # a block against itself: both sides are the same vectors
            n = len(ids[0])
            group, links = _groups(n, np.concatenate([np.arange(n)] * 2), np.concatenate([group[:n] % n, group[n:] % n])), links_x
        else:
            links = np.concatenate([links_x, links_y])
        every = np.concatenate(ids)
        hit = links > 0
        return pa.table({"a": every[hit], "b": every[group[hit]], "links": links[hit].astype(np.int64)})

    return (pairs.join(blocks.select("label", "width", "block", "tree"), ["label", "width", "block"])
            .select("label", "width", "p", "q", "tree").groupBy("label", "width", "p", "q")
            .applyInArrow(compare, "a long, b long, links long"))


def link_close(vectors: DataFrame, cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding",
               label: str = "label") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Two vectors are linked if their labels are equal, their lengths too, and their cosine is at least
    ``cosine`` in double precision.  ``n_links`` counts the others linked directly, ``component_id`` is the
    least key reachable by links, and ``kept`` marks the vector of that key.  Vectors that are null, zero or
    hold null, NaN or infinite components, and those without a label, are linked with nothing.  Keys are
    whole numbers; a repeated row counts as another vector.

    Equal vectors are compared once.  Every pair of blocks of a label that the radii cannot rule out is
    compared, so where vectors of a label have little structure the work grows with the square of their number.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    sound = (F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
             & F.exists("vector", lambda v: v != 0) & F.col("label").isNotNull() & F.col("id").isNotNull())
    points = materialize(rows.where(sound).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    blocks = materialize(_blocks(points))
    found = materialize(_links(blocks, cosine))
    groups = components(found.select("a", "b").where("a != b"))
    linked = (found.groupBy(F.col("a").alias("id")).agg((F.sum("links") - 1).alias("n_links")).where("n_links > 0")
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("id", "n_links", F.coalesce("component", "id").alias("component_id"))
              .join(points.select("id", "label", "vector"), "id").drop("id"))
    result = rows.join(linked, ["label", "vector"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
