"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trim_ws(col: Column) -> Column:
    """Trim every kind of white space, not only blanks."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               last: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or largest) ``order``.

    Written as a grouped ``min_by``/``max_by`` over a struct, so it aggregates
    map-side before the shuffle and a hot key never gathers its raw rows in a
    single task.  ``order`` must be a total order within a key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    pick = F.max_by if last else F.min_by
    return (df.groupBy(*keys)
            .agg(pick(F.struct(*rest), order_struct).alias("_kept"))
            .select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in rest]))


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], keep: str = "first") -> DataFrame:
    """Keep the ``first`` or ``last`` row per key by ``order`` (see :func:`keep_first`)."""
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    return keep_first(df, keys, order, last=keep == "last")


def union_sites(frames: Mapping[str, DataFrame], distinct: bool = False) -> DataFrame:
    """Stack per-site tables by column name, tagging each row with its ``site``.

    Columns a table lacks are NULL.  With ``distinct``, rows that are equal in
    every column (site included) are kept once; that is one shuffle on all
    columns, combined map-side.
    """
    if not frames:
        raise ValueError("no tables to stack")
    out = None
    for site, df in frames.items():
        tagged = df.drop("site").withColumn("site", F.lit(site))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    out = out.select(*[c for c in out.columns if c != "site"], "site")
    return out.distinct() if distinct else out


def null_safe_join_cond(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def literal_table(spark, rows, schema: str) -> DataFrame:
    """A small fixed lookup table (a few dozen rows at most), safe to broadcast."""
    return F.broadcast(spark.createDataFrame(rows, schema))


def rank_in_groups(df: DataFrame, groups: Sequence[str], order: str, name: str = "rank",
                   block: int = 1 << 16) -> DataFrame:
    """Add ``name``: the 1-based row number of each row within ``groups`` by ``order``.

    ``order`` is an integer column, unique within a group.  Rows are numbered
    inside blocks of ``block`` consecutive ``order`` values by a window that
    never holds more than one block, and each block is offset by the row
    counts of the group's earlier blocks (a small table of counts per block).
    So a group with a large share of all rows is numbered by many tasks, not
    gathered in one.  NULL group values form their own group.
    """
    groups = list(groups)
    key = F.struct(*[F.col(c) for c in groups], F.floor(F.col(order) / block).alias("_blk"))
    tagged = df.withColumn("_gb", key)
    counts = tagged.groupBy("_gb").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*[F.col(f"_gb.{c}") for c in groups]).orderBy(F.col("_gb._blk"))
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_gb", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_gb").orderBy(order))
    return (tagged.withColumn("_local", local).join(offsets, "_gb")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("int"))
            .drop("_gb", "_off", "_local"))
