"""The product and supplier registry: merging, upserts, exports and supplier statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcast.functions.dates import to_date_param
from tourcast.functions.text import strip_non_ascii
from tourcast.operators.common import keep_first

REGISTRY_COLUMNS = ("uid", "site", "title", "url", "city", "supplier", "supplier_status",
                    "review_count", "first_seen", "last_seen")

SITES = ("GYG", "Viator", "Tripadvisor", "Musement", "Headout", "Civitatis")


def seen_on(listings: DataFrame, as_of) -> DataFrame:
    """Each product seen on ``as_of``: its earliest-ingested row with a URL and uid."""
    day = to_date_param(as_of)
    rows = listings.filter((F.col("snapshot_date") == F.lit(day)) & F.col("url").isNotNull()
                           & F.col("uid").isNotNull())
    return keep_first(rows.select("uid", "ingest_seq", "site", "title", "url", "city", "review_count"),
                      ["uid"], ["ingest_seq"])


def merge_registry(registry: DataFrame, listings: DataFrame, as_of) -> DataFrame:
    """Merge a day's listings into the registry.

    Known products keep site, title, URL, city, supplier, status and first
    sighting; if seen, the review count moves to the seen value (when known)
    and ``last_seen`` to ``as_of``.  New products enter as ``ToDo``.  The
    merge is a full outer join on ``uid``; running it twice gives the same rows.
    """
    day = F.lit(to_date_param(as_of))
    seen = seen_on(listings, as_of).select(
        "uid", *[F.col(c).alias(f"s_{c}") for c in ("site", "title", "url", "city", "review_count")],
        F.lit(True).alias("_seen"))
    reg = registry.select(*REGISTRY_COLUMNS).withColumn("_known", F.lit(True))
    j = reg.join(seen, "uid", "full_outer")
    known, was_seen = F.col("_known").isNotNull(), F.col("_seen").isNotNull()

    def keep(col):
        return F.when(known, F.col(col)).otherwise(F.col(f"s_{col}")).alias(col)

    return j.select(
        "uid", keep("site"), keep("title"), keep("url"), keep("city"),
        F.when(known, F.col("supplier")).alias("supplier"),
        F.when(known, F.col("supplier_status")).otherwise(F.lit("ToDo")).alias("supplier_status"),
        F.when(known & was_seen, F.coalesce("s_review_count", "review_count"))
         .when(known, F.col("review_count")).otherwise(F.col("s_review_count")).alias("review_count"),
        F.when(known, F.col("first_seen")).otherwise(day).alias("first_seen"),
        F.when(was_seen, day).otherwise(F.col("last_seen")).alias("last_seen"),
        (~known).alias("is_new"))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows replace target rows with the same keys, whole; other target rows stay."""
    keys = list(keys)
    kept = target.join(source.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def prepare_registry_export(registry: DataFrame) -> DataFrame:
    """Rows fit for publishing: ASCII only, fills for missing values, one row per uid."""
    cleaned = registry.select(
        "uid", "site",
        F.coalesce(strip_non_ascii(F.col("title")), F.lit("Error")).alias("title"),
        strip_non_ascii(F.col("url")).alias("url"),
        strip_non_ascii(F.col("city")).alias("city"),
        F.coalesce(strip_non_ascii(F.col("supplier")), F.lit("Error")).alias("supplier"),
        "supplier_status",
        F.coalesce(F.col("review_count"), F.lit(0).cast("bigint")).alias("review_count"),
        "first_seen", "last_seen")
    valid = cleaned.filter((F.length("city") >= 3) & (F.length("url") >= 2))
    # newest first_seen wins; among equal dates the smallest url
    return keep_first(valid, ["uid"], [-F.unix_date("first_seen"), F.col("url")])


def pending_suppliers(registry: DataFrame, pages: DataFrame) -> DataFrame:
    """``ToDo`` products whose link has no stored product page yet (URLs compared lower-cased)."""
    tried = (pages.filter(F.col("page_kind") == "product")
             .select(F.lower("url").alias("_u")).distinct())
    todo = registry.filter(F.col("supplier_status") == "ToDo").withColumn("_u", F.lower("url"))
    return todo.join(tried, "_u", "left_anti").select("uid", "site", "url")


def fill_suppliers(registry: DataFrame, found: DataFrame) -> DataFrame:
    """Write supplier names read from product pages back by link (lower-cased URL).

    ``found`` has ``url`` and ``supplier`` (NULL when the page named none).  A
    page with a name resolves the product; a page without one marks it
    ``NotFound``.  Of several pages the latest that names a supplier counts, so a
    later error page hides nothing.  Products without a page keep their values.
    """
    names = keep_first(found.select(F.lower("url").alias("_u"), "supplier",
                                    F.col("captured_at")), ["_u"], [F.col("supplier").isNotNull(), F.col("captured_at")], last=True) \
        .select("_u", F.col("supplier").alias("_found"), F.lit(True).alias("_tried"))
    j = registry.withColumn("_u", F.lower("url")).join(names, "_u", "left")
    tried = F.col("_tried").isNotNull()
    return j.select(
        *[c for c in registry.columns if c not in ("supplier", "supplier_status")],
        F.when(tried & F.col("_found").isNotNull(), F.col("_found")).otherwise(F.col("supplier")).alias("supplier"),
        F.when(tried & F.col("_found").isNotNull(), F.lit("found"))
         .when(tried & (F.col("supplier_status") == "ToDo"), F.lit("NotFound"))
         .otherwise(F.col("supplier_status")).alias("supplier_status")).select(*registry.columns)


def resolved(registry: DataFrame) -> DataFrame:
    return registry.filter((F.col("supplier_status") == "found") & F.col("supplier").isNotNull())


def supplier_stats(registry: DataFrame) -> DataFrame:
    rc = F.col("review_count")
    return resolved(registry).groupBy("supplier").agg(
        F.count_distinct("uid").alias("products"), F.min(rc).alias("min_reviews"),
        F.max(rc).alias("max_reviews"), F.avg(rc.cast("double")).alias("mean_reviews"))


def supplier_site_matrix(registry: DataFrame, sites: Sequence[str] = SITES) -> DataFrame:
    """Distinct products per supplier and site, one zero-filled column per site, and the total."""
    uid, site = F.col("uid"), F.col("site")
    return resolved(registry).groupBy("supplier").agg(
        *[F.count_distinct(F.when(site == s, uid)).alias(s.lower()) for s in sites],
        F.count_distinct(uid).alias("total"))
