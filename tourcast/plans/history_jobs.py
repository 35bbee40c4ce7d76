"""Alerts, periods, currency and per-product history statistics as runnable jobs.

Each ``*_query(spark, tables_dir)`` reads the landed tables, refines the
listings and returns one statistic table over every product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcast.functions.keys import city_from_text
from tourcast.operators import alerts, comparisons, currency, history as H, listings as L, periods, ranking
from tourcast.session import materialize
from tourcast.tables import read_table


def _listings(spark: SparkSession, tables_dir: str, keep_text: bool = False) -> DataFrame:
    return L.refined(read_table(spark, tables_dir, "listings_raw"), keep_text)


def _clean(spark: SparkSession, tables_dir: str, stage: bool = False) -> DataFrame:
    """The cleaned history every statistic reads.

    The refined listings are staged once in the checkpoint folder, because the
    cleaning reads them twice (outlier fences and the rows themselves).  With
    ``stage`` the cleaned history is staged too, for statistics that read it
    in several branches (primary category and the primary rows).
    """
    listings = materialize(_listings(spark, tables_dir))
    clean = H.clean_history(listings, read_table(spark, tables_dir, "links"))
    return materialize(clean) if stage else clean


def _primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.primary_rows(_clean(spark, tables_dir, stage=True))


def daily_price_alerts_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    rows = L.refined(read_table(spark, tables_dir, "listings_raw"),
                     only=("ingest_seq", "site", "url", "snapshot_date", "list_price"))
    return alerts.price_alerts(rows,
                               read_table(spark, tables_dir, "watchlist"), as_of)


def day_over_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.day_over_day(_listings(spark, tables_dir))


def filter_period_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-03") -> DataFrame:
    return periods.tag_periods(_listings(spark, tables_dir), as_of).select(
        "period", "ingest_seq", "snapshot_date")


def history_for_requests_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-03") -> DataFrame:
    rows = periods.history_for_requests(_listings(spark, tables_dir),
                                        read_table(spark, tables_dir, "report_requests"), as_of)
    return rows.select("request_id", "ingest_seq", "snapshot_date")


def map_categories_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.map_categories(_listings(spark, tables_dir),
                            read_table(spark, tables_dir, "links")).select("ingest_seq", "category")


def convert_currency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    priced = currency.with_currency(_listings(spark, tables_dir, keep_text=True))
    out = currency.convert_currency(priced, read_table(spark, tables_dir, "fx_rates"))
    return out.select("ingest_seq", "currency", "price_eur")


def _euro_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = L.refined(read_table(spark, tables_dir, "listings_raw"), keep_text=True,
                     only=("ingest_seq", "site", "uid", "city", "snapshot_date"))
    return currency.convert_currency(currency.with_currency(rows), read_table(spark, tables_dir, "fx_rates"))


def price_parity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tours offered on several sites, each with the cheapest other offer of the month."""
    return comparisons.price_parity(read_table(spark, tables_dir, "registry"), _euro_prices(spark, tables_dir))


def assortment_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tours that entered, returned to or left each site's offer in a city."""
    rows = L.refined(read_table(spark, tables_dir, "listings_raw"), only=("site", "city", "uid", "snapshot_date"))
    return comparisons.assortment_changes(rows)


def field_gaps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing fields that could not be read, by site and day, against the usual share."""
    rows = L.refined(read_table(spark, tables_dir, "listings_raw"), only=("ingest_seq", "site", "snapshot_date", *comparisons.WATCHED_FIELDS))
    return comparisons.field_gaps(rows)


def market_prices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price levels of every site and city in euros."""
    return currency.market_prices(_euro_prices(spark, tables_dir))


def unknown_symbols_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price symbols that no currency is known for, with the cities that show them."""
    raw = read_table(spark, tables_dir, "listings_raw").select("ingest_seq", "city", "list_price")
    return currency.unknown_symbols(L.split_currency(raw).withColumn("city", city_from_text(F.col("city"))))


def supplier_visibility_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which suppliers fill each city's result lists, month by month."""
    rows = L.refined(read_table(spark, tables_dir, "listings_raw"),
                     only=("ingest_seq", "site", "uid", "city", "snapshot_date", "position"))
    return ranking.supplier_visibility(rows, read_table(spark, tables_dir, "registry"))


def audit_currency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    priced = currency.with_currency(_listings(spark, tables_dir, keep_text=True))
    return currency.audit_currency(priced).select("ingest_seq", "city", "expected_currency", "currency")


def remove_price_outliers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.flag_price_outliers(_listings(spark, tables_dir)).select("ingest_seq", "site", "uid", "kept")


def clean_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir).select(
        "ingest_seq", "site", "uid", "url", "title", "category", "snapshot_date", "position",
        "list_price", "price", "discounted", "review_count", "booked")


def primary_category_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.primary_category(_clean(spark, tables_dir))


def product_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.product_summary(_clean(spark, tables_dir))


def price_trend_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.price_trend(_primary(spark, tables_dir))


def price_seasonality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.price_seasonality(_primary(spark, tables_dir))


def discount_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.discount_stats(_clean(spark, tables_dir))


def daily_series_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.daily_series(_primary(spark, tables_dir))


def review_velocity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.review_velocity(_primary(spark, tables_dir)).select(
        "site", "uid", "month", "month_velocity", "velocity", "is_best_month")


def booking_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.booking_summary(_primary(spark, tables_dir))


def price_distribution_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.price_distribution(_primary(spark, tables_dir))


def category_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.category_share(_clean(spark, tables_dir))


def position_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.position_stats(_clean(spark, tables_dir))


def price_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.price_changes(_primary(spark, tables_dir))


def review_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.review_changes(_primary(spark, tables_dir))


def month_over_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.month_over_month(_primary(spark, tables_dir))


def growth_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly growth of each product's reviews and bookings, summed up."""
    clean = _clean(spark, tables_dir, stage=True)
    return H.growth_summary(clean, H.primary_rows(clean))


def review_moving_average_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.review_moving_average(_primary(spark, tables_dir))


def vantage_coverage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage per URL; the three columns it reads are staged once, as the all-vantages
    list and the per-URL aggregate both read them."""
    rows = (_listings(spark, tables_dir).filter(F.col("url").isNotNull() & F.col("vantage").isNotNull())
            .select("url", "vantage", "position"))
    return ranking.vantage_coverage(materialize(rows))


def position_by_country_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.position_by_country(_listings(spark, tables_dir))


def position_consistency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consistency over the title-by-country cells, staged once (one small row per cell)
    because the medians and both counts read them."""
    cells = materialize(ranking.position_by_country(_listings(spark, tables_dir)))
    return ranking.position_consistency(cells)
