"""Day-over-day pairing and price-change alerts for watched products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourcast.functions.dates import to_date_param
from tourcast.operators.common import keep_first, trim_ws

# One site only alerts on a relative move strictly above this share.
RELATIVE_THRESHOLD = {"Viator": 0.03}


def day_over_day(listings: DataFrame) -> DataFrame:
    """Each URL's first row of a day paired with its first row of exactly the day before.

    A gap of two or more days gives no pair.  Rows are first collapsed to one
    per URL and day by a map-side-combined aggregate; the pairing window then
    sees at most one row per day per URL.
    """
    rows = listings.filter(F.col("url").isNotNull()).select(
        "url", "snapshot_date", "ingest_seq", "site", "list_price")
    daily = keep_first(rows, ["url", "snapshot_date"], ["ingest_seq"])
    w = Window.partitionBy("url").orderBy("snapshot_date")
    return (daily.withColumn("_prev_day", F.lag("snapshot_date").over(w))
            .withColumn("prev_list_price", F.lag("list_price").over(w))
            .filter(F.datediff("snapshot_date", "_prev_day") == 1)
            .select("url", "snapshot_date", "site", "list_price", "prev_list_price"))


def price_alerts(listings: DataFrame, watchlist: DataFrame, as_of) -> DataFrame:
    """One alert row per watched (site, url, recipient): success, no_change or no_data.

    Compares the list price of each URL's earliest-ingested row on ``as_of``
    with the one on the day before.  The per-URL prices come from a single
    grouped aggregate over the two days, then a join to the watch list.
    """
    today = to_date_param(as_of)
    yday = today - dt.timedelta(days=1)
    d = F.col("snapshot_date")
    prices = (listings.filter(d.isin(today, yday) & F.col("url").isNotNull())
              .groupBy("url").agg(
                  F.min_by("list_price", F.when(d == F.lit(yday), F.col("ingest_seq"))).alias("old_price"),
                  F.min_by("list_price", F.when(d == F.lit(today), F.col("ingest_seq"))).alias("new_price")))
    watched = watchlist.select("site", trim_ws(F.col("url")).alias("url"), "email").distinct()
    old, new = F.col("old_price"), F.col("new_price")
    relative = None
    for site, share in RELATIVE_THRESHOLD.items():
        moved = (old != 0) & (F.abs(new - old) / old > F.lit(share))
        cond = F.col("site") == site
        relative = F.when(cond, moved) if relative is None else relative.when(cond, moved)
    changed = relative.otherwise(new != old)
    status = (F.when(old.isNull() | new.isNull(), "no_data")
              .when(changed, "success").otherwise("no_change"))
    return (watched.join(prices, "url", "left")
            .select("site", "url", "email", "old_price", "new_price", status.alias("status")))
