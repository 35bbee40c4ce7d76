"""Collection audits: volume baselines, completeness, link progress, page plans and layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcast.functions.dates import file_date, to_date_param
from tourcast.functions.keys import city_from_text
from tourcast.operators.common import keep_first, trim_ws
from tourcast.operators.listings import drop_junk_rows

GLOBAL = "global"
PAGE_CAP = {"global": 25, "other": 2}
GYG_PAGE_SIZE = 16
GYG_DEFAULT_PAGES = 5
TRIPADVISOR_STEP = 30
TRIPADVISOR_CAP = 600
CREDITS_PER_PAGE = 25
DAYS_PER_MONTH = 30


def active_links(links: DataFrame) -> DataFrame:
    return links.filter((F.col("run") == 1) | (F.coalesce(F.col("priority"), F.lit(0)) > 0))


def volume_baseline(listings: DataFrame, site: str, before) -> DataFrame:
    """Mean daily row count per city over days with rows before ``before`` (half to even)."""
    rows = listings.filter((F.col("site") == site) & (F.col("snapshot_date") < F.lit(to_date_param(before))))
    daily = rows.groupBy("city", "snapshot_date").agg(F.count(F.lit(1)).alias("_n"))
    return daily.groupBy("city").agg(F.bround(F.avg("_n"), 0).cast("bigint").alias("mean_rows"))


def _category(column: str):
    """Categories compare trimmed and lower-cased."""
    return F.lower(trim_ws(F.col(column))).alias("category")


def audit_completeness(listings: DataFrame, links: DataFrame, baseline: DataFrame, site: str,
                       as_of, percent: int = 15) -> DataFrame:
    """Gaps for ``as_of``: ``(city, 'all')`` for a silent city, else each absent expected category.

    Categories count as absent only when the city's volume is more than
    ``percent`` percent away from its baseline, either way.
    """
    day = F.lit(to_date_param(as_of))
    today = listings.filter((F.col("site") == site) & (F.col("snapshot_date") == day))
    counts = today.groupBy("city").agg(F.count(F.lit(1)).alias("rows_today"))
    b = baseline.join(counts, "city", "left").withColumn(
        "rows_today", F.coalesce("rows_today", F.lit(0)).cast("bigint"))
    absent = b.filter(F.col("rows_today") == 0).select(
        "city", F.lit("all").alias("category"), "rows_today", "mean_rows")
    off = b.filter((F.col("rows_today") > 0) & (
        (100 * F.col("rows_today") > F.col("mean_rows") * (100 + percent))
        | (100 * F.col("rows_today") < F.col("mean_rows") * (100 - percent))))
    expected = (links.filter((F.col("site") == site) & (F.col("run") == 1))
                .select(city_from_text(F.col("city")).alias("city"), _category("category"))
                .distinct())
    present = today.select("city", _category("category_raw")).distinct()
    missing = (off.join(expected, "city").join(present, ["city", "category"], "left_anti")
               .select("city", "category", "rows_today", "mean_rows"))
    return absent.unionByName(missing)


def recollection_list(gaps: DataFrame, links: DataFrame, site: str) -> DataFrame:
    """Links to collect again: a city gap matches all its links, a category gap its category's."""
    lk = links.filter(F.col("site") == site).select(
        city_from_text(F.col("city")).alias("city"), "link_id", "url",
        _category("category"))
    g = gaps.select("city", F.col("category").alias("_gap"),
                    F.when(F.col("category") == "all", F.lit("absent")).otherwise(F.lit("volume")).alias("reason"))
    j = lk.join(g, "city").filter((F.col("_gap") == "all") | (F.col("_gap") == F.col("category")))
    return j.select("city", "link_id", "url", "category", "reason").dropDuplicates(["city", "link_id"])


def latest_progress(progress: DataFrame, day) -> DataFrame:
    rows = progress.filter(F.col("snapshot_date") == F.lit(to_date_param(day)))
    return keep_first(rows.select("link_id", "logged_at", "entry_id", "page", "products_collected"),
                      ["link_id"], ["logged_at", "entry_id"], last=True)


def pending_links(links: DataFrame, progress: DataFrame, day) -> DataFrame:
    """Active links not finished on ``day`` and the page to resume from."""
    latest = latest_progress(progress, day)
    j = active_links(links).join(latest, "link_id", "left")
    cap = F.when(F.lower("category") == GLOBAL, PAGE_CAP["global"]).otherwise(PAGE_CAP["other"])
    done_pages = F.coalesce(F.col("page") >= cap, F.lit(False))
    pc = F.col("products_collected")
    done_ta = (F.col("site") == "Tripadvisor") & F.coalesce(
        (pc >= F.col("total_products")) | (pc > TRIPADVISOR_CAP), F.lit(False))
    return (j.filter(~(done_pages | done_ta))
            .select("link_id", "site", "url", (F.coalesce(F.col("page"), F.lit(0)) + 1).cast("int").alias("resume_page")))


def expected_pages(links: DataFrame) -> DataFrame:
    """One row per result page to collect for every active link."""
    a = active_links(links)
    tp = F.col("total_products")
    gyg_pages = F.coalesce(F.floor(tp / GYG_PAGE_SIZE) + 1, F.lit(GYG_DEFAULT_PAGES))
    viator_pages = F.when(F.col("kind") == GLOBAL, PAGE_CAP["global"]).otherwise(PAGE_CAP["other"])
    ta_pages = F.greatest(F.ceil(F.least(F.lit(TRIPADVISOR_CAP), tp) / TRIPADVISOR_STEP), F.lit(1))
    site = F.col("site")
    pages = (F.when(site == "GYG", gyg_pages).when(site == "Viator", viator_pages)
             .when(site == "Tripadvisor", ta_pages).otherwise(F.lit(1))).cast("int")
    exploded = a.withColumn("page", F.explode(F.sequence(F.lit(1), pages)))
    url, n = F.col("url"), F.col("page")
    base = F.regexp_replace(url, "/+$", "")
    page_url = (F.when(site == "GYG", F.concat(url, F.lit("&p="), n.cast("string")))
                .when(site == "Viator", F.when(n == 1, url).otherwise(F.concat(base, F.lit("/"), n.cast("string"))))
                .when(site == "Tripadvisor", F.when(n == 1, url).otherwise(
                    F.concat(url, F.lit("-oa"), ((n - 1) * TRIPADVISOR_STEP).cast("string"))))
                .otherwise(url))
    return exploded.select(F.col("link_id").cast("bigint"), n.alias("page"), "site", page_url.alias("page_url"))


def collection_volume(links: DataFrame, site: str = "Viator") -> DataFrame:
    """Pages per day per city over active links, and the credits they cost."""
    a = active_links(links).filter(F.col("site") == site)
    pages = F.when(F.col("kind") == GLOBAL, PAGE_CAP["global"]).otherwise(PAGE_CAP["other"])
    out = a.groupBy("city").agg(F.sum(pages).cast("bigint").alias("pages_per_day"))
    return (out.withColumn("credits_per_day", F.col("pages_per_day") * CREDITS_PER_PAGE)
            .withColumn("credits_per_month", F.col("credits_per_day") * DAYS_PER_MONTH))


def audit_layers(raw: DataFrame, refined: DataFrame) -> DataFrame:
    """Site-days expected in each layer but missing from it.

    Expected days are every calendar day between a site's first and last
    landed file; a day is missing from the raw layer when no file of it
    landed, and from the refined layer when no refined row carries it.
    Repeated header rows name no site and are left out.
    """
    raw = drop_junk_rows(raw)
    landed = raw.select("site", file_date(F.col("source_file")).alias("day")).filter(F.col("day").isNotNull()).distinct()
    done = refined.select("site", F.col("snapshot_date").alias("day")).distinct()
    span = landed.groupBy("site").agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    spine = span.select("site", F.explode(F.sequence("_a", "_b")).alias("day"))
    flags = (spine.join(landed.withColumn("_raw", F.lit(True)), ["site", "day"], "left")
             .join(done.withColumn("_ref", F.lit(True)), ["site", "day"], "left"))
    return flags.select("site", "day", F.col("_raw").isNull().alias("missing_raw"),
                        F.col("_ref").isNull().alias("missing_refined")) \
                .filter(F.col("missing_raw") | F.col("missing_refined"))

