"""History report jobs: the per-request report, insight sentences and recipient digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcast.operators import history as H, listings as L, periods, report as RP
from tourcast.session import materialize
from tourcast.tables import read_table


def _requested(spark: SparkSession, tables_dir: str, as_of: str):
    """The requests, their listing rows, and the clean history of each."""
    requests = read_table(spark, tables_dir, "report_requests")
    # Only the requested products' rows are staged, never the whole listings.
    rows = materialize(periods.history_for_requests(
        L.refined(read_table(spark, tables_dir, "listings_raw"), keep_text=True), requests, as_of))
    clean = materialize(H.clean_history(rows, read_table(spark, tables_dir, "links"), RP.REQUEST_KEYS))
    return requests, rows, clean


def _report_parts(spark: SparkSession, tables_dir: str, as_of: str):
    requests, rows, clean = _requested(spark, tables_dir, as_of)
    report = RP.product_report(clean, RP.REQUEST_KEYS)
    info = periods.open_requests(requests).select("request_id", "viewer", "email", "period", "site", "uid")
    return rows, report, info


def product_history_report_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-03") -> DataFrame:
    """One report row per open request: all scalar statistics, NULL without history in its period."""
    _, report, info = _report_parts(spark, tables_dir, as_of)
    return info.join(report.drop("site", "uid"), "request_id", "left")


def report_series_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-03") -> DataFrame:
    """Daily prices, discounts, reviews, bookings and positions of every open request."""
    return RP.request_series(_requested(spark, tables_dir, as_of)[2])


def product_insights_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finding sentences for every product over its whole history."""
    listings = materialize(L.refined(read_table(spark, tables_dir, "listings_raw"), keep_text=True))
    clean = materialize(H.clean_history(listings, read_table(spark, tables_dir, "links")))
    report = RP.product_report(clean, H.PRODUCT)
    return RP.product_insights(report, RP.product_currency(listings))


def viewer_digest_query(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-03") -> DataFrame:
    """Every recipient's product overviews, gathered in one row per recipient."""
    rows, report, info = _report_parts(spark, tables_dir, as_of)
    insights = RP.product_insights(report, RP.product_currency(rows, RP.REQUEST_KEYS), RP.REQUEST_KEYS)
    overviews = (info.join(report.select("request_id", "title", "rows", "mean_price", "trend"),
                           "request_id")
                 .join(insights.select("request_id", "insights"), "request_id", "left"))
    return RP.viewer_digest(overviews.withColumn("period", F.coalesce("period", F.lit(""))))
