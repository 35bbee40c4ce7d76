"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcast.session import remove_staged, stage


def _point_to_least(links: DataFrame, among_smaller: bool) -> DataFrame:
    """Link each node's neighbours to the least node around it.

    With ``among_smaller`` a node hands over its smaller neighbours, else its larger ones.
    """
    both = links if among_smaller else links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if among_smaller:
        kept = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    else:
        kept = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return kept.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``links(a, b)``.

    Works in rounds of joins and aggregates with a map-side minimum, each written to the
    shared folder; a path of n links takes about log n rounds.  The caller removes the
    result's staged copy with ``remove_staged``.
    """
    spark = links.sparkSession
    path = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct(), "links")
    while True:
        # Done once every node points to one other, which points nowhere.
        edges = spark.read.parquet(path)
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(edges.select("b", F.lit(0), F.lit(1)))
        if ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out > 1 or out * into > 0").isEmpty():
            break
        following = stage(_point_to_least(_point_to_least(edges, False), True), "links")
        remove_staged(spark, path)
        path = following
    edges = spark.read.parquet(path)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
