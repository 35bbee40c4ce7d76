"""Keeping the table of search links up to date with the links found on stored search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcast.operators.common import keep_first


def newest_names(found: DataFrame) -> DataFrame:
    """One row per found url: the last find on the newest page counts (see ``sources.pages.found_links``)."""
    return keep_first(found, ["url"], ["captured_at", "page_id", "place"], last=True).select("url", "site", "city", "name", "kind")


def merge_links(links: DataFrame, found: DataFrame) -> DataFrame:
    """The link table with new names and new links, and ``is_new`` for the latter.

    ``found`` has one row per url.  A known url keeps everything but its name; one stored under several ids
    keeps them all.  New links are active and get ids above all those in use, given out by each task on its
    own.  No link is deleted, and merging the same finds again changes nothing but ``is_new``.
    """
    named = found.select("url", F.col("name").alias("_name"))
    raw = F.coalesce("_name", "category_raw")
    known = (links.drop("is_new").join(named, "url", "left")
             .withColumns({"category_raw": raw, "category": F.when(F.col("_name").isNull(), F.col("category"))
                           .otherwise(F.lower(F.trim("_name"))), "is_new": F.lit(False)}).drop("_name"))
    largest = links.agg(F.coalesce(F.max("link_id"), F.lit(0)).alias("_largest"))
    new = (found.join(links.select("url"), "url", "left_anti").join(F.broadcast(largest))  # one row
           .select((F.col("_largest") + 1 + F.monotonically_increasing_id()).alias("link_id"), "site", "url", "city",
                   F.lower(F.trim("name")).alias("category"), F.col("name").alias("category_raw"), "kind",
                   F.lit(1).alias("run"), F.lit(True).alias("is_new")))
    return known.unionByName(new, allowMissingColumns=True)


def one_per_url(links: DataFrame) -> DataFrame:
    """Of a url stored under several ids, the row with the smallest."""
    return keep_first(links, ["url"], ["link_id"])
