"""Registry, quote, subscription, billing and audit jobs over a folder of landed tables.

Each ``*_query(spark, tables_dir)`` returns the job's result as a lazy
DataFrame; the ``run_*`` functions also perform the job's writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcast.operators import audit, billing, listings as L, quotes as Q, registry as R
from tourcast.operators import subscriptions as S
from tourcast.session import shared_dir
from tourcast.sources import layers
from tourcast.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.refined(_t(spark, tables_dir, "listings_raw"))


# -- registry ---------------------------------------------------------------

def merge_registry_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    merged = R.merge_registry(_t(spark, tables_dir, "registry"), _listings(spark, tables_dir), as_of)
    return merged.select("uid", "supplier_status", "review_count", "first_seen", "last_seen", "is_new")


def registry_refresh_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    merged = R.merge_registry(_t(spark, tables_dir, "registry"), _listings(spark, tables_dir), as_of)
    return merged.select(*R.REGISTRY_COLUMNS)


def run_registry_refresh(spark: SparkSession, registry_path: str, listings: DataFrame, as_of,
                         target_path: str) -> str:
    """Merge, write the registry as a new version, and upsert the export into the target.

    ``registry_path`` is a versioned table folder; the merged registry goes
    to its next version, never over the version it reads.  The cleaned export
    is upserted by ``uid`` into ``target_path`` (created if absent); no target
    row is ever deleted.  Returns the new registry version path.
    """
    current = layers.read_current(spark, registry_path)
    merged = R.merge_registry(current, listings, as_of).select(*R.REGISTRY_COLUMNS)
    new_version = layers.write_version(merged, registry_path)
    export = R.prepare_registry_export(layers.read_current(spark, registry_path))
    layers.upsert_table(spark, export, target_path, ["uid"])
    return new_version


def publish_registry(changes: DataFrame, path: str) -> str:
    """Publish registry rows into the shared product table at ``path``, cleaned, by upsert on ``uid``."""
    return layers.upsert_table(changes.sparkSession, R.prepare_registry_export(changes), path, ["uid"])


def publish_registry_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    """The shared product table after the registry and then the changes of ``as_of`` were published."""
    path = shared_dir(spark, "products")
    publish_registry(_t(spark, tables_dir, "registry"), path)
    changes = registry_refresh_query(spark, tables_dir, as_of).where(F.col("last_seen") == F.lit(as_of).cast("date"))
    publish_registry(changes, path)
    return layers.read_current(spark, path).select(*R.REGISTRY_COLUMNS)


def prepare_registry_export_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.prepare_registry_export(_t(spark, tables_dir, "registry"))


def pending_suppliers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.pending_suppliers(_t(spark, tables_dir, "registry"), _t(spark, tables_dir, "captured_pages"))


def supplier_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.supplier_stats(_t(spark, tables_dir, "registry"))


def supplier_site_matrix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.supplier_site_matrix(_t(spark, tables_dir, "registry"))


# -- quotes -----------------------------------------------------------------

def refine_total_quotes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.refine_total_quotes(_t(spark, tables_dir, "quotes_raw")).select(*Q.TOTAL_QUOTE_COLUMNS)


def refine_per_person_quotes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.refine_per_person_quotes(_t(spark, tables_dir, "quotes_raw")).select(*Q.PER_PERSON_COLUMNS)


def expand_closed_days_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.expand_closed_days(Q.refine_total_quotes(_t(spark, tables_dir, "quotes_raw"))) \
        .select(*Q.TOTAL_QUOTE_COLUMNS)


def refine_quotes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.refine_quotes(_t(spark, tables_dir, "quotes_raw"))


def forward_price_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each quoted option's price for a travel date moved between captures."""
    return Q.price_history(Q.refine_quotes(_t(spark, tables_dir, "quotes_raw")))


def write_refined_quotes(quotes: DataFrame, path: str) -> None:
    """Land refined quotes by site and capture day; a rerun overwrites only its own days."""
    layers.write_partitions(quotes.withColumn("capture_date", Q.capture_day()), path,
                            ["site", "capture_date"])


COMPACT_COLUMNS = ("site", "uid", "url", "viewer", "captured_at", "travel_date", "tour_option",
                   "time_range", "price_per_person", "total_price", "language", "adults")


def compact_quotes_query(spark: SparkSession, tables_dir: str, day: str = "2024-07-01",
                         language: str = "en", adults: int = 2) -> DataFrame:
    return Q.compact_quotes(_t(spark, tables_dir, "quotes_raw"), day, language, adults) \
        .select(*COMPACT_COLUMNS)


def write_compacted_quotes(batch: DataFrame, path: str) -> None:
    """Write one day's batch over its own (capture day, language, adults) partition only."""
    layers.write_partitions(batch.withColumn("capture_date", Q.capture_day()), path,
                            ["capture_date", "language", "adults"])


def latest_partition_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.latest_partition(_t(spark, tables_dir, "quotes_raw")).select(
        "site", "uid", "url", "captured_at", "travel_date", "language", "adults")


def quote_progress_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    return Q.quote_progress(_t(spark, tables_dir, "quotes_raw"), _t(spark, tables_dir, "subscriptions"), as_of)


def quote_work_list_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    due = S.due_subscriptions(_t(spark, tables_dir, "subscriptions"), as_of)
    quotes = Q.refine_quotes(_t(spark, tables_dir, "quotes_raw"))
    return Q.missing_quote_dates(due, quotes, as_of).select(
        "site", "url", "adults", "language", "frequency_type", "travel_date")


def run_quote_work_list(spark: SparkSession, tables_dir: str, out_dir: str, as_of: str = "2024-07-01") -> str | None:
    """Write the work list as a dated CSV extract with a header; nothing when it is empty."""
    return layers.export_csv(quote_work_list_query(spark, tables_dir, as_of), out_dir, as_of, "quote_work_list")


# -- subscriptions ----------------------------------------------------------

def collection_calendar_query(spark: SparkSession, tables_dir: str, start: str = "2024-07-01",
                              end: str = "2024-07-31") -> DataFrame:
    return S.collection_calendar(_t(spark, tables_dir, "subscriptions"), start, end)


def due_subscriptions_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    return S.due_subscriptions(_t(spark, tables_dir, "subscriptions"), as_of)


def next_run_dates_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    return S.next_run_dates(_t(spark, tables_dir, "subscriptions"), as_of)


def overdue_subscriptions_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    return S.overdue_subscriptions(_t(spark, tables_dir, "subscriptions"), as_of).select(
        "site", "url", "adults", "language", "frequency_type", "viewer", "next_run_date")


CHANGED_COLUMNS = ("site", "url", "adults", "language", "frequency_type", "viewer", "days_in_future",
                   "interval_days", "occurrences_per_week", "occurrences_per_month", "run_day")


def apply_subscription_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs, _ = S.apply_subscription_changes(_t(spark, tables_dir, "subscriptions"),
                                           _t(spark, tables_dir, "subscription_changes"))
    return subs.select(*CHANGED_COLUMNS)


def subscription_maintenance_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    subs, _ = S.apply_subscription_changes(_t(spark, tables_dir, "subscriptions"),
                                           _t(spark, tables_dir, "subscription_changes"))
    out = S.record_runs(subs, _t(spark, tables_dir, "quotes_raw"), as_of)
    return out.select("site", "url", "viewer", "adults", "language", "frequency_type",
                      "days_in_future", "last_run", "next_run")


def run_subscription_maintenance(spark: SparkSession, tables_dir: str, subscriptions_path: str,
                                 changes_path: str, as_of: str = "2024-07-01") -> tuple[str, str]:
    """Apply changes and record runs, writing both tables as new versions."""
    current = layers.read_current(spark, subscriptions_path) if layers.has_versions(spark, subscriptions_path) \
        else _t(spark, tables_dir, "subscriptions")
    changes = layers.read_current(spark, changes_path) if layers.has_versions(spark, changes_path) \
        else _t(spark, tables_dir, "subscription_changes")
    subs, marked = S.apply_subscription_changes(current, changes)
    recorded = S.record_runs(subs, _t(spark, tables_dir, "quotes_raw"), as_of)
    recorded = recorded.withColumn("next_run", F.date_format("next_run", "yyyy-MM-dd HH:mm")) \
                       .withColumn("last_run", F.date_format("last_run", "yyyy-MM-dd HH:mm"))
    return layers.write_version(recorded, subscriptions_path), layers.write_version(marked, changes_path)


# -- billing ----------------------------------------------------------------

def marginal_horizons_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.marginal_horizons(_t(spark, tables_dir, "plan_lines")).select(
        "plan_line_id", "start_day", "paid_days")


def price_plan_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.price_plan_lines(_t(spark, tables_dir, "plan_lines")).select(
        "plan_line_id", "viewer", "activity", "start_day", "cost_eur")


def monthly_billing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.plan_cost_totals(billing.price_plan_lines(_t(spark, tables_dir, "plan_lines")))


# -- audits -----------------------------------------------------------------

def volume_baseline_query(spark: SparkSession, tables_dir: str, site: str = "GYG",
                          before: str = "2024-07-01") -> DataFrame:
    rows = L.refined(_t(spark, tables_dir, "listings_raw"), only=("site", "city", "snapshot_date"))
    return audit.volume_baseline(rows, site, before)


def audit_completeness_query(spark: SparkSession, tables_dir: str, site: str = "GYG",
                             as_of: str = "2024-07-01") -> DataFrame:
    rows = _listings(spark, tables_dir)
    base = audit.volume_baseline(rows, site, as_of)
    return audit.audit_completeness(rows, _t(spark, tables_dir, "links"), base, site, as_of)


def completeness_audit_query(spark: SparkSession, tables_dir: str, site: str = "GYG",
                             as_of: str = "2024-07-01") -> DataFrame:
    links = _t(spark, tables_dir, "links")
    gaps = audit_completeness_query(spark, tables_dir, site, as_of)
    return audit.recollection_list(gaps, links, site)


def pending_links_query(spark: SparkSession, tables_dir: str, day: str = "2024-07-01") -> DataFrame:
    return audit.pending_links(_t(spark, tables_dir, "links"), _t(spark, tables_dir, "progress"), day)


def expected_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.expected_pages(_t(spark, tables_dir, "links"))


def collection_volume_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.collection_volume(_t(spark, tables_dir, "links"))


def audit_layers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _t(spark, tables_dir, "listings_raw")
    return audit.audit_layers(raw, L.refined(raw, only=("site", "snapshot_date")))


# Reference SQL (DuckDB, tables as views by name) for the results above that SQL states directly.

SUPPLIER_STATS_SQL = """
SELECT supplier, count(DISTINCT uid) AS products, min(review_count) AS min_reviews,
       max(review_count) AS max_reviews, avg(review_count) AS mean_reviews
FROM registry WHERE supplier_status = 'found' AND supplier IS NOT NULL GROUP BY supplier
"""

SUPPLIER_SITE_MATRIX_SQL = """
SELECT supplier,
  count(DISTINCT uid) FILTER (WHERE site = 'GYG') AS gyg,
  count(DISTINCT uid) FILTER (WHERE site = 'Viator') AS viator,
  count(DISTINCT uid) FILTER (WHERE site = 'Tripadvisor') AS tripadvisor,
  count(DISTINCT uid) FILTER (WHERE site = 'Musement') AS musement,
  count(DISTINCT uid) FILTER (WHERE site = 'Headout') AS headout,
  count(DISTINCT uid) FILTER (WHERE site = 'Civitatis') AS civitatis,
  count(DISTINCT uid) AS total
FROM registry WHERE supplier_status = 'found' AND supplier IS NOT NULL GROUP BY supplier
"""

COLLECTION_VOLUME_SQL = """
SELECT city, sum(CASE WHEN kind = 'global' THEN 25 ELSE 2 END) AS pages_per_day,
       sum(CASE WHEN kind = 'global' THEN 25 ELSE 2 END) * 25 AS credits_per_day,
       sum(CASE WHEN kind = 'global' THEN 25 ELSE 2 END) * 25 * 30 AS credits_per_month
FROM links WHERE site = 'Viator' AND (run = 1 OR coalesce(priority, 0) > 0) GROUP BY city
"""

MARGINAL_HORIZONS_SQL = """
WITH m AS (
  SELECT plan_line_id, days_future,
         coalesce(max(days_future) OVER (PARTITION BY viewer, activity ORDER BY days_future, line_no, plan_line_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_day
  FROM plan_lines)
SELECT plan_line_id, start_day, greatest(days_future - start_day, 0) AS paid_days FROM m
"""

PRICE_PLAN_LINES_SQL = """
WITH m AS (
  SELECT *, coalesce(max(days_future) OVER (PARTITION BY viewer, activity ORDER BY days_future, line_no, plan_line_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_day
  FROM plan_lines),
tiers(lo, hi, factor) AS (VALUES (1, 5, 2.8), (6, 14, 1.5), (15, 30, 1.25), (31, 60, 0.8), (61, 180, 0.75),
                                (181, 365, 1.0)),
w AS (
  SELECT m.plan_line_id, sum(greatest(least(least(m.days_future, 365), t.hi) - greatest(m.start_day + 1, t.lo) + 1, 0)
                             * t.factor) AS weight
  FROM m, tiers t GROUP BY m.plan_line_id)
SELECT m.plan_line_id, m.viewer, m.activity, m.start_day,
       round_even(w.weight * m.lang_count * m.adults_count * m.refreshes_per_month * 6 * 0.001984161851851852, 4)
         AS cost_eur
FROM m JOIN w USING (plan_line_id)
"""

OVERDUE_SUBSCRIPTIONS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN regexp_matches(trim(substr(next_run, 1, 10)), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN TRY_CAST(trim(substr(next_run, 1, 10)) AS DATE) END AS next_run_date
  FROM subscriptions)
SELECT site, url, adults, language, frequency_type, viewer, next_run_date FROM s
WHERE next_run_date <= DATE '2024-07-01'
"""

PENDING_SUPPLIERS_SQL = """
SELECT uid, site, url FROM registry r
WHERE supplier_status = 'ToDo'
  AND NOT EXISTS (SELECT 1 FROM captured_pages p WHERE p.page_kind = 'product' AND lower(p.url) = lower(r.url))
"""

LATEST_PARTITION_SQL = """
SELECT site, uid, url, captured_at, travel_date, language, adults FROM quotes_raw
WHERE CAST(captured_at AS DATE) = (SELECT max(CAST(captured_at AS DATE)) FROM quotes_raw)
"""

COMPACT_QUOTES_SQL = """
SELECT site, uid, url, viewer, captured_at, travel_date, tour_option, time_range, price_per_person, total_price,
       language, adults
FROM quotes_raw WHERE CAST(captured_at AS DATE) = DATE '2024-07-01' AND language = 'en' AND adults = 2
"""

PENDING_LINKS_SQL = """
WITH a AS (SELECT * FROM links WHERE run = 1 OR coalesce(priority, 0) > 0),
p AS (SELECT * FROM (
        SELECT link_id, page, products_collected,
               row_number() OVER (PARTITION BY link_id ORDER BY logged_at DESC, entry_id DESC) AS rn
        FROM progress WHERE snapshot_date = DATE '2024-07-01') WHERE rn = 1)
SELECT a.link_id, a.site, a.url, coalesce(p.page, 0) + 1 AS resume_page
FROM a LEFT JOIN p USING (link_id)
WHERE NOT (coalesce(p.page >= CASE WHEN lower(a.category) = 'global' THEN 25 ELSE 2 END, false)
           OR (a.site = 'Tripadvisor'
               AND coalesce(p.products_collected >= a.total_products OR p.products_collected > 600, false)))
"""

EXPECTED_PAGES_SQL = """
WITH a AS (SELECT * FROM links WHERE run = 1 OR coalesce(priority, 0) > 0),
n AS (
    SELECT link_id, site, url,
           CASE WHEN site = 'GYG' THEN coalesce(total_products // 16 + 1, 5)
                WHEN site = 'Viator' THEN CASE WHEN kind = 'global' THEN 25 ELSE 2 END
                WHEN site = 'Tripadvisor' THEN greatest(ceil(least(600, coalesce(total_products, 600)) / 30), 1)
                ELSE 1 END AS pages
    FROM a),
p AS (SELECT link_id, site, url, unnest(generate_series(1, CAST(pages AS BIGINT))) AS page FROM n)
SELECT link_id, CAST(page AS INTEGER) AS page, site,
       CASE WHEN site = 'GYG' THEN url || '&p=' || page
            WHEN site = 'Viator' THEN CASE WHEN page = 1 THEN url ELSE rtrim(url, '/') || '/' || page END
            WHEN site = 'Tripadvisor' THEN CASE WHEN page = 1 THEN url ELSE url || '-oa' || ((page - 1) * 30) END
            ELSE url END AS page_url
FROM p
"""

PREPARE_REGISTRY_EXPORT_SQL = r"""
WITH c AS (
    SELECT uid, site,
           coalesce(regexp_replace(title, '[^\x00-\x7F]', '', 'g'), 'Error') AS title,
           regexp_replace(url, '[^\x00-\x7F]', '', 'g') AS url,
           regexp_replace(city, '[^\x00-\x7F]', '', 'g') AS city,
           coalesce(regexp_replace(supplier, '[^\x00-\x7F]', '', 'g'), 'Error') AS supplier,
           supplier_status, coalesce(review_count, 0) AS review_count, first_seen, last_seen
    FROM registry)
SELECT uid, site, title, url, city, supplier, supplier_status, review_count, first_seen, last_seen
FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY first_seen DESC, url) AS rn
      FROM c WHERE length(city) >= 3 AND length(url) >= 2)
WHERE rn = 1
"""

QUOTE_PROGRESS_SQL = """
WITH q AS (
    SELECT url, language, adults, CAST(captured_at AS DATE) = DATE '2024-07-01' AS today,
           coalesce(total_price, price_per_person) AS price_text,
           CASE WHEN regexp_full_match(trim(travel_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(travel_date) AS DATE) END AS travel_day
    FROM quotes_raw),
b AS (
    SELECT url, language, adults, bool_or(today) AS ran_today,
           max(CASE WHEN today AND price_text IS NOT NULL
                          AND price_text NOT IN ('Not Available', 'Price unavailable')
                    THEN travel_day END) AS last_priced_date
    FROM q GROUP BY url, language, adults),
h AS (SELECT url, adults, language, max(days_in_future) AS horizon FROM subscriptions GROUP BY ALL)
SELECT b.url, b.language, b.adults, b.ran_today, b.last_priced_date, CAST(h.horizon AS INTEGER) AS horizon,
       b.last_priced_date >= DATE '2024-07-01' + CAST(h.horizon - 1 AS INTEGER) AS complete
FROM b LEFT JOIN h ON b.url = h.url AND b.adults = h.adults AND b.language = h.language
"""

MONTHLY_BILLING_SQL = f"""
WITH priced AS ({PRICE_PLAN_LINES_SQL}),
budgets AS (SELECT viewer, max(budget_eur) AS budget_eur FROM plan_lines GROUP BY viewer),
per_activity AS (SELECT viewer, activity, round_even(sum(cost_eur), 4) AS cost_eur FROM priced GROUP BY viewer, activity),
per_viewer AS (SELECT viewer, round_even(sum(cost_eur), 4) AS cost_eur FROM priced GROUP BY viewer)
SELECT a.viewer, a.activity, a.cost_eur, b.budget_eur, CAST(NULL AS BOOLEAN) AS within_budget
FROM per_activity a LEFT JOIN budgets b USING (viewer)
UNION ALL
SELECT v.viewer, CAST(NULL AS VARCHAR), v.cost_eur, b.budget_eur, v.cost_eur <= b.budget_eur
FROM per_viewer v LEFT JOIN budgets b USING (viewer)
"""
