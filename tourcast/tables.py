"""Loading the landed tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "listings_raw", "captured_pages", "older_pages", "quotes_raw", "registry", "links", "progress",
    "subscriptions", "subscription_changes", "plan_lines", "watchlist",
    "report_requests", "fx_rates",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; column pruning and filters push into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
