"""Forward-price quotes: refining both sites' formats, closed days, batches and progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourcast.functions.dates import strict_date, to_date_param
from tourcast.functions.text import bare_number
from tourcast.operators.common import trim_ws

NO_PRICE_TEXTS = ("Not Available", "Price unavailable")
OPTION_UNAVAILABLE = "Option unavailable"

TOTAL_QUOTE_COLUMNS = ("uid", "url", "viewer", "captured_at", "travel_date", "tour_option",
                       "time_range", "language", "adults", "total_price", "price_per_person",
                       "next_available_date", "min_adults", "spots_left")
PER_PERSON_COLUMNS = ("uid", "url", "viewer", "captured_at", "travel_date", "tour_option",
                      "time_range", "language", "adults", "price_per_person", "total_price",
                      "is_available")
QUOTE_COLUMNS = ("site", "uid", "url", "city", "viewer", "captured_at", "travel_date", "tour_option",
                 "time_range", "language", "adults", "price_per_person", "total_price",
                 "is_available", "next_available_date", "min_adults", "spots_left")


def capture_day(col: str = "captured_at"):
    return F.to_date(F.col(col))


def _money(text):
    return F.round(F.when(text.rlike(r"^[0-9]+([.][0-9]+)?$"), text).try_cast("decimal(38,10)"), 2) \
        .try_cast("decimal(12,2)")


def refine_total_quotes(raw: DataFrame) -> DataFrame:
    """Party-total quotes: amounts, next available dates and minimum party advice.

    ``total_price`` is read only from short (at most 15 characters) non-empty
    texts that are numeric once symbols, commas and white space are removed;
    the per-person price is the total over the party size.
    """
    rows = raw.filter(F.col("site") == "GYG").distinct() \
        .filter(~F.coalesce(F.col("travel_date").contains("http"), F.lit(False)))
    t = trim_ws(F.col("total_price"))
    amount = F.when((F.length(t) > 0) & (F.length(t) <= 15), _money(bare_number(t)))
    next_text = F.regexp_extract(F.col("total_price"), r"Next available date:\s*(?:[A-Za-z]+,\s*)?(.+)$", 1)
    next_day = F.try_to_date(F.trim(next_text), "MMMM d, yyyy")
    min_adults = F.regexp_extract(F.col("total_price"), r"Only bookable for\s*([0-9]+)", 1)
    adults = F.col("adults")
    per_person = F.when(adults.isNotNull() & (adults != 0),
                        F.round(amount / adults, 2)).cast("decimal(12,2)")
    return rows.select(
        "uid", "url", "viewer", "captured_at", strict_date(F.col("travel_date")).alias("travel_date"),
        "tour_option", "time_range", "language", "adults",
        amount.alias("total_price"), per_person.alias("price_per_person"),
        F.when(next_text != "", next_day).alias("next_available_date"),
        F.when(min_adults != "", min_adults.try_cast("int")).alias("min_adults"),
        "spots_left", "site", "city")


def refine_per_person_quotes(raw: DataFrame) -> DataFrame:
    """Per-person quotes: the price is the last token of the text; total is price x party."""
    rows = raw.filter(F.col("site") == "Viator").distinct()
    last_token = F.substring_index(trim_ws(F.col("price_per_person")), " ", -1)
    price = _money(bare_number(last_token))
    total = F.when(~F.coalesce(F.col("is_available"), F.lit(True)), F.lit(None)) \
        .otherwise(price * F.col("adults")).cast("decimal(12,2)")
    return rows.select(
        "uid", "url", "viewer", "captured_at", strict_date(F.col("travel_date")).alias("travel_date"),
        F.coalesce("tour_option", F.lit(OPTION_UNAVAILABLE)).alias("tour_option"),
        F.coalesce("time_range", F.lit(OPTION_UNAVAILABLE)).alias("time_range"),
        "language", "adults", price.alias("price_per_person"), total.alias("total_price"),
        "is_available", "site", "city")


BATCH = ("uid", "_day", "language", "adults")


def expand_closed_days(quotes: DataFrame) -> DataFrame:
    """Copy each closed-day placeholder (NULL option) onto every option of its batch.

    A batch is (product, capture day, language, party size).  A batch with no
    known option loses its placeholders.  The option list per batch is a
    distinct projection, joined back on the batch key.
    """
    q = quotes.withColumn("_day", capture_day())
    opened = q.filter(F.col("tour_option").isNotNull())
    options = opened.select(*BATCH, F.col("tour_option").alias("_opt")).distinct()
    closed = (q.filter(F.col("tour_option").isNull()).join(options, list(BATCH))
              .withColumn("tour_option", F.col("_opt")).drop("_opt"))
    return opened.unionByName(closed.select(*opened.columns)).drop("_day")


def refine_quotes(raw: DataFrame) -> DataFrame:
    """Both sites' quotes in one typed table; rows that become equal are kept once."""
    gyg = expand_closed_days(refine_total_quotes(raw))
    viator = refine_per_person_quotes(raw)
    return gyg.unionByName(viator, allowMissingColumns=True).select(*QUOTE_COLUMNS).distinct()


def compact_quotes(raw: DataFrame, day, language: str, adults: int) -> DataFrame:
    """One capture day's raw rows for one language and party size, repeats kept."""
    d = to_date_param(day)
    return raw.filter((capture_day() == F.lit(d)) & (F.col("language") == language)
                      & (F.col("adults") == adults))


def latest_partition(raw: DataFrame, ts_col: str = "captured_at") -> DataFrame:
    """Rows captured on the newest capture day of the whole table.

    The newest day is a scalar subquery, so no join is needed: Spark runs the
    one-row aggregate first and filters with its value.
    """
    newest = raw.select(F.max(capture_day(ts_col))).scalar()
    return raw.filter(capture_day(ts_col) == newest)


def _priced_text():
    text = F.coalesce(F.col("total_price"), F.col("price_per_person"))
    return text.isNotNull() & ~text.isin(*NO_PRICE_TEXTS)


def quote_progress(raw: DataFrame, subscriptions: DataFrame, as_of) -> DataFrame:
    """Per (url, language, adults) batch: ran today, last priced travel date, and completeness."""
    day = to_date_param(as_of)
    today = capture_day() == F.lit(day)
    batches = raw.groupBy("url", "language", "adults").agg(
        F.max(today).alias("ran_today"),
        F.max(F.when(today & _priced_text(), strict_date(F.col("travel_date")))).alias("last_priced_date"))
    horizon = subscriptions.groupBy("url", "adults", "language").agg(
        F.max("days_in_future").alias("horizon"))
    out = batches.join(horizon, ["url", "adults", "language"], "left")
    complete = F.col("last_priced_date") >= F.date_add(F.lit(day), F.col("horizon") - 1)
    return out.select("url", "language", "adults", "ran_today", "last_priced_date",
                      F.col("horizon").cast("int").alias("horizon"), complete.alias("complete"))


def missing_quote_dates(due: DataFrame, quotes: DataFrame, as_of) -> DataFrame:
    """Travel dates in ``[as_of, as_of + horizon)`` with no quote captured on ``as_of``."""
    day = to_date_param(as_of)
    wanted = due.filter(F.col("days_in_future") > 0).select(
        "url", "adults", "language", "site", "frequency_type",
        F.explode(F.sequence(F.lit(day), F.date_add(F.lit(day), F.col("days_in_future") - 1)))
        .alias("travel_date"))
    got = (quotes.filter(capture_day() == F.lit(day))
           .select("url", "language", "adults", "travel_date").distinct())
    return wanted.join(got, ["url", "adults", "language", "travel_date"], "left_anti")



PRICE_SERIES = ("site", "uid", "tour_option", "language", "adults", "travel_date")


def price_history(quotes: DataFrame) -> DataFrame:
    """How the price of each product option for a travel date moved from capture to capture.

    A capture's price is its lowest per person; captures without one count, but changes are counted
    between priced captures only.
    """
    captures = (quotes.where("travel_date IS NOT NULL").groupBy(*PRICE_SERIES, "captured_at")
                .agg(F.min("price_per_person").alias("price")))
    earlier = Window.partitionBy(*PRICE_SERIES).orderBy("captured_at").rowsBetween(Window.unboundedPreceding, -1)
    priced_at = F.when(F.col("price").isNotNull(), F.col("captured_at"))
    first, latest = F.col("first_price").cast("double"), F.col("latest_price").cast("double")
    return (captures.withColumn("before", F.last("price", ignorenulls=True).over(earlier)).groupBy(*PRICE_SERIES)
            .agg(F.count("*").alias("captures"), F.min_by("price", priced_at).alias("first_price"),
                 F.max_by("price", priced_at).alias("latest_price"), F.min("price").alias("lowest_price"),
                 F.max("price").alias("highest_price"), F.count_if(F.col("price") != F.col("before")).alias("price_changes"))
            .withColumn("change_pct", F.when(first == 0, F.lit(0.0)).otherwise(100 * (latest - first) / first)))
