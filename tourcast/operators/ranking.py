"""Ranking studies across viewing locations (vantages) and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def vantage_coverage(listings: DataFrame) -> DataFrame:
    """Per URL: vantages that show it, those that do not, appearances, best and worst position.

    The full vantage list is a one-row scalar subquery (it is bounded by the
    number of viewing locations), so no join is needed to compute what is
    missing per URL.
    """
    rows = listings.filter(F.col("url").isNotNull() & F.col("vantage").isNotNull())
    everywhere = rows.select(F.sort_array(F.collect_set("vantage"))).scalar()
    per_url = rows.groupBy("url").agg(
        F.sort_array(F.collect_set("vantage")).alias("shown_in"),
        F.count(F.lit(1)).alias("appearances"),
        F.min("position").alias("best_position"), F.max("position").alias("worst_position"))
    return per_url.select("url", "shown_in", F.sort_array(F.array_except(everywhere, F.col("shown_in"))).alias("missing_in"),
                          "appearances", "best_position", "worst_position")


def country_of(vantage):
    return F.substring_index(vantage, "-", 1)


def position_by_country(listings: DataFrame) -> DataFrame:
    """Mean position per (title, vantage), then the mean of those per (title, country)."""
    rows = listings.filter(F.col("title").isNotNull() & F.col("vantage").isNotNull()
                           & F.col("position").isNotNull())
    per_vantage = rows.groupBy("title", "vantage").agg(F.avg(F.col("position").cast("double")).alias("_m"))
    return (per_vantage.groupBy("title", country_of(F.col("vantage")).alias("country"))
            .agg(F.avg("_m").alias("mean_position")))


def position_by_country_wide(cells: DataFrame) -> DataFrame:
    """The title by country table, one column per country present."""
    return cells.groupBy("title").pivot("country").agg(F.first("mean_position"))


def position_consistency(cells: DataFrame) -> DataFrame:
    """Percent of title-country cells equal to the title's median over its present cells.

    The denominator is titles x countries, so a missing cell counts as different.
    Without any cell the result is NULL.
    """
    med = cells.groupBy("title").agg(F.percentile("mean_position", 0.5).alias("_med"))
    hits = cells.join(med, "title").agg(F.count_if(F.col("mean_position") == F.col("_med")).alias("_hits"))
    n_titles = cells.select(F.count_distinct("title")).scalar()
    n_countries = cells.select(F.count_distinct("country")).scalar()
    return hits.select(F.try_divide(100.0 * F.col("_hits"), n_titles * n_countries).alias("consistency"))


def supplier_visibility(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Each supplier's products, share of listings and positions per city and month.

    Shares are of all the city's listings with a product key, those without a known supplier included.
    """
    month, pos = F.trunc("snapshot_date", "month"), F.col("position")
    products = (listings.filter(F.col("uid").isNotNull()).groupBy("city", month.alias("month"), "site", "uid")
                .agg(F.count(F.lit(1)).alias("_rows"), F.min(pos).alias("_best"),
                     F.sum(pos.cast("long")).alias("_sum"), F.count(pos).alias("_placed")))
    known = (registry.filter((F.col("supplier_status") == "found") & F.col("supplier").isNotNull())
             .groupBy("site", "uid").agg(F.min("supplier").alias("supplier")))
    out = (products.join(known, ["site", "uid"], "left").groupBy("city", "month", "supplier")
           .agg(F.count(F.lit(1)).alias("products"), F.sum("_rows").alias("listings"),
                F.min("_best").alias("best_position"),
                F.try_divide(F.sum("_sum"), F.sum("_placed")).alias("mean_position")))
    total = F.sum("listings").over(Window.partitionBy("city", "month"))
    return (out.withColumn("share_pct", 100 * F.col("listings") / total).filter(F.col("supplier").isNotNull())
            .select("city", "month", "supplier", "products", "listings", "share_pct", "best_position", "mean_position"))
