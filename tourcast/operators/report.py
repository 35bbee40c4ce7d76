"""The product history report: one row of statistics per request, sentences, and digests.

The report is one lazy plan for all open requests: the requested rows are
keyed by ``(request_id, site, uid)``, so a product asked for over two
periods gets two independent reports, and every statistic is the same
grouped operator used for the whole catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourcast.operators import currency, history as H

REQUEST_KEYS = ("request_id", "site", "uid")

# Display symbol per ISO currency.
CURRENCY_SYMBOLS = {"EUR": "€", "USD": "$", "GBP": "£", "PLN": "zł", "CZK": "Kč", "HUF": "Ft",
                    "TRY": "₺", "AED": "AED ", "CHF": "CHF ", "CAD": "CA$", "DKK": "kr ", "SEK": "kr ",
                    "NOK": "kr ", "ISK": "kr "}


def product_report(clean: DataFrame, keys: Sequence[str] = REQUEST_KEYS) -> DataFrame:
    """All scalar statistics of each product's (or request's) history, one row per key."""
    keys = list(keys)
    primary_cat = H.primary_category(clean, keys)
    primary = H.primary_rows(clean, primary_cat, keys)
    summary = H.product_summary(clean, keys)
    trend = H.price_trend(primary, keys).select(*keys, "min_price", "std_price", "slope", "trend")
    changes = H.price_changes(primary, keys)
    reviews = H.review_changes(primary, keys).withColumnRenamed("largest_step", "largest_review_step") \
        .withColumnRenamed("largest_step_date", "largest_review_step_date")
    season = H.price_seasonality(primary, keys)
    bookings = H.booking_summary(primary, keys)
    discounts = H.discount_stats(clean, keys)
    best_month = F.col("is_best_month")
    velocity = H.review_velocity(primary, keys).filter(best_month).select(
        *keys, F.col("velocity").alias("reviews_per_day"), F.col("month").alias("best_review_month"))
    shares = H.category_share(clean, keys).groupBy(*keys).agg(
        F.first("categories").alias("categories"), F.first("top_category").alias("top_category"),
        F.max("share").alias("top_category_share"))
    positions = H.position_stats(primary, keys).select(*keys, "mean_position", "median_position",
                                                       F.col("min_position").alias("best_position"))
    grown = H.growth_summary(clean, primary, keys)
    growth = grown.groupBy(*keys).agg(*[
        F.max(F.when(F.col("measure") == measure, F.col(c))).alias(f"{name}_{c}")
        for measure, name in (("review_count", "review"), ("booked", "booking"))
        for c in ("mean_growth_pct", "max_growth_pct", "best_month")])
    out = summary
    for part, how in ((primary_cat.withColumnRenamed("rows", "primary_rows"), "left"), (trend, "left"),
                      (changes, "left"), (reviews, "left"), (season, "left"), (bookings, "left"),
                      (discounts, "left"), (velocity, "left"), (shares, "left"), (positions, "left"),
                      (growth, "left")):
        out = out.join(part, keys, how)
    return out


def request_series(clean: DataFrame) -> DataFrame:
    """``request_id, series, day, value``: daily means behind each request's report.

    ``price`` and ``position`` come from primary rows and ``discount`` from reduced rows of any category, for
    days with a value.  ``reviews`` and ``bookings`` cover every day from the first to the last primary
    row, NULL where nothing is known; a request without any bookings has no such series.
    """
    primary = H.primary_category(clean, REQUEST_KEYS).select(*REQUEST_KEYS, "primary_category")
    own = F.col("category").eqNullSafe(F.col("primary_category"))
    daily = (clean.join(primary, list(REQUEST_KEYS)).groupBy("request_id", F.col("snapshot_date").alias("day"))
             .agg(*[F.avg(F.when(own, F.col(c)).cast("double")).alias(name) for name, c in (
                 ("price", "price"), ("position", "position"), ("reviews", "review_count"), ("bookings", "booked"))],
                 F.avg(F.when(F.col("discounted"), F.col("list_price") - F.col("price")).cast("double")).alias("discount")))
    spans = (daily.where("price IS NOT NULL").groupBy("request_id")
             .agg(F.min("day").alias("first"), F.max("day").alias("last"), F.max(F.col("bookings").isNotNull()).alias("booked")))
    calendar = (spans.select("request_id", "booked", F.explode(F.sequence("first", "last")).alias("day"))
                .join(daily.select("request_id", "day", "reviews", "bookings"), ["request_id", "day"], "left"))
    keys = ["request_id", "day"]
    known = daily.unpivot(keys, ["price", "position", "discount"], "series", "value").where("value IS NOT NULL")
    gapless = calendar.unpivot([*keys, "booked"], ["reviews", "bookings"], "series", "value").where("booked OR series = 'reviews'")
    return known.unionByName(gapless.drop("booked")).select("request_id", "series", "day", "value")


def _symbol(code: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in CURRENCY_SYMBOLS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, code), F.concat(F.coalesce(code, F.lit("")), F.lit(" ")))


def product_currency(listings: DataFrame, keys: Sequence[str] = ("site", "uid")) -> DataFrame:
    """Each product's price currency: the most common parsed one, else its city's expected one."""
    keys = list(keys)
    priced = currency.with_currency(listings) if "currency" not in listings.columns else listings
    cur = F.coalesce(F.col("currency"), currency.expected_currency(F.col("city")))
    counts = priced.groupBy(*keys, cur.alias("currency")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(F.min_by("currency", F.struct(-F.col("_n"), F.col("currency"))).alias("currency"))


def _money(sym: Column, value: Column) -> Column:
    return F.concat(sym, F.format_number(value.cast("double"), 2))


def product_insights(report: DataFrame, currencies: DataFrame, keys: Sequence[str] = ("site", "uid")) -> DataFrame:
    """Finding sentences per product; products with limited data get the short form."""
    keys = list(keys)
    r = report.join(currencies, [k for k in keys if k in currencies.columns], "left")
    sym = _symbol(F.col("currency"))
    title = F.coalesce(F.col("title"), F.col("uid"))
    seen = F.format_string("%s was listed in %d observations from %s to %s.", title, F.col("rows"),
                           F.col("first_date").cast("string"), F.col("last_date").cast("string"))
    price = F.concat(F.lit("Its average price was "), _money(sym, F.col("mean_price")),
                     F.lit(" (median "), _money(sym, F.col("median_price")), F.lit("), peaking at "),
                     _money(sym, F.col("max_price")), F.lit(" on "), F.col("max_price_date").cast("string"),
                     F.lit("."))
    trend = F.when(F.col("trend").isNotNull(), F.format_string(
        "Prices were %s, moving %s per day on average.", F.col("trend"),
        F.format_number(F.coalesce(F.col("slope"), F.lit(0.0)), 3)))
    steps = F.when(F.col("largest_step").isNotNull(), F.concat(
        F.format_string("The price changed in %d runs", F.col("price_runs")),
        F.when(F.col("frequent"), F.lit(" (frequently)")).otherwise(F.lit("")),
        F.lit("; the largest move was "), _money(sym, F.col("largest_step")),
        F.format_string(" (%.1f%%) on %s.", F.col("largest_step_pct"), F.col("largest_step_date").cast("string"))))
    overall = F.format_string("From first to last observation the price moved %.1f%%.", F.col("overall_pct"))
    discount = F.when(F.col("discounted_days") > 0, F.concat(
        F.format_string("It was discounted on %d days", F.col("discounted_days")),
        F.when(F.col("max_discount").isNotNull(),
               F.concat(F.lit(", by up to "), _money(sym, F.col("max_discount")))).otherwise(F.lit("")),
        F.lit(".")))
    reviews = F.when(F.col("max_reviews").isNotNull(),
                     F.format_string("It reached %d reviews.", F.col("max_reviews")))
    season = F.when(F.col("summer_mean").isNotNull() & F.col("winter_mean").isNotNull(), F.concat(
        F.lit("Summer prices averaged "), _money(sym, F.col("summer_mean")), F.lit(" against "),
        _money(sym, F.col("winter_mean")), F.lit(" in winter.")))
    bookings = F.when(F.col("total_booked").isNotNull(), F.format_string(
        "It recorded %d bookings, %.2f per day, peaking at %d on %s.", F.col("total_booked"),
        F.col("per_day"), F.col("peak_booked"), F.col("peak_date").cast("string")))
    pace = F.when(F.col("reviews_per_day") > 0, F.format_string(
        "It gained %.2f reviews per day, most in %s.", F.col("reviews_per_day"),
        F.date_format("best_review_month", "MMMM yyyy")))
    place = F.when(F.col("mean_position").isNotNull(), F.format_string(
        "In its main category it stood at position %.1f on average and %d at best.",
        F.col("mean_position"), F.col("best_position")))
    category = F.when(F.col("categories") > 1, F.format_string(
        "It appeared in %d categories, most often in %s (%.0f%% of its listings).", F.col("categories"),
        F.col("top_category"), 100 * F.col("top_category_share")))
    grew = F.when(F.col("booking_max_growth_pct").isNotNull(), F.format_string(
        "Bookings grew fastest in %s, by %.1f%% over the month before.",
        F.date_format("booking_best_month", "MMMM yyyy"), F.col("booking_max_growth_pct")))
    short = F.array(F.lit("Limited data: fewer than 40 days of history."), seen, price, reviews)
    full = F.array(seen, price, trend, steps, overall, discount, season, reviews, pace, bookings, grew, place,
                   category)
    sentences = F.filter(F.when(F.col("limited_data"), short).otherwise(full), lambda s: s.isNotNull())
    return r.select(*keys, "limited_data", "currency", sentences.alias("sentences"),
                    F.array_join(sentences, " ").alias("insights"))


def viewer_digest(overviews: DataFrame) -> DataFrame:
    """All product overviews of each recipient, ordered by request, in one row per recipient."""
    item = F.struct("request_id", "site", "uid", "title", "period", "rows", "mean_price", "trend", "insights")
    return (overviews.groupBy("viewer", "email")
            .agg(F.count(F.lit(1)).alias("products"), F.sort_array(F.collect_list(item)).alias("overviews")))
