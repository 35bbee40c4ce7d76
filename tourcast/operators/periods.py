"""Reporting periods and the history rows that each report request asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcast.functions import keys, text
from tourcast.functions.dates import PERIODS, in_range, period_bounds, period_start_end, to_date_param
from tourcast.operators.common import trim_ws


def filter_period(listings: DataFrame, period: str | None, as_of) -> DataFrame:
    """Rows inside a named period; unknown, empty or NULL names keep everything.

    Bounds are literals, so on a table partitioned by day the filter prunes
    partitions at the scan.
    """
    bounds = period_bounds(period, to_date_param(as_of))
    if bounds is None:
        return listings
    d = F.col("snapshot_date")
    return listings.filter((d >= F.lit(bounds[0])) & (d < F.lit(bounds[1])))


def tag_periods(listings: DataFrame, as_of, names=PERIODS + ("all",)) -> DataFrame:
    """One row per (period, row) for every named period the row falls in, in a single scan."""
    as_of = to_date_param(as_of)
    d = F.col("snapshot_date")
    tags = []
    for name in names:
        b = period_bounds(name, as_of)
        cond = F.lit(True) if b is None else (d >= F.lit(b[0])) & (d < F.lit(b[1]))
        tags.append(F.when(cond, F.lit(name)))
    return listings.withColumn("period", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())))


def open_requests(requests: DataFrame) -> DataFrame:
    """Requests not yet done, with the product (site, uid) their URL names."""
    status = F.col("status")
    pending = requests.filter(status.isNull() | (F.lower(trim_ws(status)) != "done"))
    site = keys.site_from_url(F.col("url"))
    return pending.withColumn("site", site).withColumn(
        "uid", keys.product_uid(text.clean_url(F.col("url")), site))


def history_for_requests(listings: DataFrame, requests: DataFrame, as_of) -> DataFrame:
    """Each open request's product rows inside its period, keyed by ``request_id``.

    An equi-join on (site, uid) with the period range as a residual filter.
    """
    reqs = open_requests(requests)
    start, end = period_start_end(F.col("period"), to_date_param(as_of))
    reqs = reqs.select("request_id", "site", "uid", F.col("viewer"), F.col("email"),
                       F.col("period"), start.alias("_start"), end.alias("_end"))
    joined = listings.join(reqs, ["site", "uid"])
    return joined.filter(in_range(F.col("snapshot_date"), F.col("_start"), F.col("_end"))) \
                 .drop("_start", "_end")
