"""Comparing many short texts with many others, losing no pair and gathering no group in one task.

Scores are longest-common-subsequence ratios, which are slow to compute, so upper bounds come first.
Whatever the order of its words, a text keeps its characters and its pairs of neighbouring characters
(word ends included).  A common subsequence of length L needs at least L common characters and
at least 3 L - S + 1 common pairs, S being both lengths together: a character left out of one text breaks
two pairs there, one left out of the other breaks one more.  Both counts are matrix products over a
block of texts, so only pairs that may reach the score asked for are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcast.functions.shipping import ship_by_value

ship_by_value(__name__)

BLOCK = 2000          # texts of one side compared at once, about
PAIR_BUCKETS = 1024   # neighbouring characters are counted in so many buckets, single ones in fewer;
LETTER_BUCKETS = 64   # what falls together only raises a bound


def _counts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths, and counts of neighbouring pairs and of characters per text."""
    lengths = np.array([len(t) for t in texts], np.int64)
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), lengths + 2)
    inside = np.flatnonzero(row[1:] == row[:-1])

    def table(rows, buckets, n):
        return np.bincount(rows * n + buckets % n, minlength=len(texts) * n).reshape(len(texts), n).astype(np.float32)

    return (lengths, table(row[inside], codes[inside] * 31 + codes[inside + 1], PAIR_BUCKETS), table(row, codes, LETTER_BUCKETS))


def highest_scores(a: Sequence[str], b: Sequence[str], shared_words: bool = False) -> np.ndarray:
    """An upper bound for ``200 * L / S`` of each text of ``a`` with each of ``b``, in any order of their words.

    With ``shared_words``, also for the words that both hold compared with either text.
    """
    (la, pa_, ca), (lb, pb, cb) = _counts(a), _counts(b)
    total = la[:, None] + lb[None, :]
    pairs = pa_ @ pb.T
    letters = np.zeros_like(pairs)
    for level in range(1, int(min(ca.max(initial=0), cb.max(initial=0))) + 1):
        letters += (ca >= level).astype(np.float32) @ (cb >= level).astype(np.float32).T
    common = np.minimum((pairs + total - 1) / 3, letters - 2)  # without the two blanks around each text
    best = np.where(total == 0, 100, 200 * common / np.maximum(total, 1))
    if shared_words:
        shared = np.maximum(pairs - 1, 0)
        best = np.maximum(best, 200 * shared / np.maximum(shared + np.minimum(la[:, None], lb[None, :]), 1))
    return best


def compare_in_blocks(left: DataFrame, right: DataFrame, on: Sequence[str],
                      compare: Callable[[pa.Table, pa.Table], tuple]) -> DataFrame:
    """Rows of ``left`` and ``right`` equal in ``on`` that ``compare`` picks, side by side with a ``score``.

    Each side of a group is dealt to blocks of about ``BLOCK`` rows, and every two blocks are a task
    of their own.  ``compare`` gets both and returns row numbers of either side and a score per pair.
    Columns other than ``on`` need different names.
    """
    on = list(on)
    sizes = (left.groupBy(*on).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_l"))
             .join(right.groupBy(*on).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_r")), on))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64(*[c for c in side.columns if c not in on]), own).cast("int")
        return (side.join(sizes, on).withColumn(f"_at{own}", place)
                .withColumn(f"_at{other}", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("_l", "_r"))

    kept = [f for f in left.schema if f.name not in on], [f for f in right.schema if f.name not in on]

    def run(x: pa.Table, y: pa.Table) -> pa.Table:
        i, j, score = compare(x, y) if len(x) and len(y) else ([], [], [])
        i, j = pa.array(i, pa.int64()), pa.array(j, pa.int64())
        columns = {c: x.column(c).take(i) for c in on}
        columns |= {c: x.column(c).take(i) for c in names[0]} | {c: y.column(c).take(j) for c in names[1]}
        return pa.table(columns | {"score": pa.array(score, pa.float64())})

    names = tuple([f.name for f in side] for side in kept)
    ddl = [f"`{f.name}` {f.dataType.simpleString()}" for f in [*(left.schema[c] for c in on), *kept[0], *kept[1]]]
    keys = [*on, "_at_l", "_at_r"]
    return (dealt(left, "_l", "_r").groupBy(*keys).cogroup(dealt(right, "_r", "_l").groupBy(*keys))
            .applyInArrow(run, ", ".join([*ddl, "score double"])))
