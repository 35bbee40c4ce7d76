"""Per-product history statistics over refined listings.

Every operator takes a ``keys`` tuple naming the product (``site, uid`` by
default; report jobs add ``request_id``).  Heavy lifting is grouped
aggregation with map-side combining, so a product holding a large share of
all rows never lands whole in one task.  Windows run only on "primary" rows,
which are already collapsed to one row per product, category, URL and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourcast.operators.common import keep_first, trim_ws

PRODUCT = ("site", "uid")


def _p(col: str = "price"):
    return F.col(col).cast("double")


def map_categories(listings: DataFrame, links: DataFrame) -> DataFrame:
    """Attach the link table's category by (site, trimmed lower-cased raw category).

    A NULL raw category looks up ``unknown``; several categories for one key
    resolve to the smallest; no match leaves the category NULL.
    """
    mapping = (links.groupBy("site", F.lower(trim_ws(F.col("category_raw"))).alias("_cat_key"))
               .agg(F.min("category").alias("category")))
    key = F.coalesce(F.lower(trim_ws(F.col("category_raw"))), F.lit("unknown"))
    base = listings.drop("category") if "category" in listings.columns else listings
    return base.withColumn("_cat_key", key).join(mapping, ["site", "_cat_key"], "left") \
               .drop("_cat_key")


def flag_price_outliers(rows: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    """Add ``kept``: whether ``list_price`` lies inside the product's IQR fences.

    One site uses its list prices and k = 1.75; the others pool list and sale
    prices with k = 1.5.  Quartiles are exact and linearly interpolated; the
    ``percentile`` aggregate keeps a value-count map per product, so it
    combines map-side and stays small even for a very hot product.
    """
    keys = list(keys)
    base = rows.filter(F.col("uid").isNotNull() & F.col("list_price").isNotNull())
    viator = F.col("site") == "Viator"
    pool = base.select(*keys, F.explode(
        F.when(viator, F.array("list_price")).otherwise(F.array("list_price", "sale_price"))
    ).alias("_p")).filter(F.col("_p").isNotNull())
    fences = (pool.groupBy(*keys)
              .agg(F.percentile(F.col("_p").cast("double"), [0.25, 0.75]).alias("_q"))
              .select(*keys, F.col("_q")[0].alias("_q1"), F.col("_q")[1].alias("_q3")))
    k = F.when(viator, F.lit(1.75)).otherwise(F.lit(1.5))
    iqr = F.col("_q3") - F.col("_q1")
    lp = _p("list_price")
    return (base.join(fences, keys, "left")
            .withColumn("kept", (lp >= F.col("_q1") - k * iqr) & (lp <= F.col("_q3") + k * iqr))
            .drop("_q1", "_q3"))


def remove_price_outliers(rows: DataFrame, keys: Sequence[str] = PRODUCT) -> tuple[DataFrame, DataFrame]:
    """``(kept, removed)`` rows by :func:`flag_price_outliers`."""
    flagged = flag_price_outliers(rows, keys)
    return flagged.filter("kept").drop("kept"), flagged.filter(~F.col("kept")).drop("kept")


def apply_discounts(rows: DataFrame) -> DataFrame:
    """``price`` is the sale price where there is one, else the list price; ``discounted`` flags a sale.

    Rows with no date or no price left are dropped.
    """
    return (rows.withColumn("price", F.coalesce("sale_price", "list_price"))
            .withColumn("discounted", F.col("sale_price").isNotNull())
            .filter(F.col("snapshot_date").isNotNull() & F.col("price").isNotNull()))


def clean_history(listings: DataFrame, links: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    """The cleaned history every statistic reads.

    Drop rows without date, product or list price; drop price outliers;
    attach categories; ``price`` is the sale price when there is one; keep the
    earliest-ingested row per product, category, URL and day.
    """
    keys = list(keys)
    base = listings.filter(F.col("snapshot_date").isNotNull() & F.col("uid").isNotNull()
                           & F.col("list_price").isNotNull())
    kept, _ = remove_price_outliers(base, keys)
    cat = map_categories(kept, links)
    priced = apply_discounts(cat)
    cols = list(dict.fromkeys([*keys, "ingest_seq", "url", "title", "category", "snapshot_date",
                               "position", "list_price", "price", "discounted",
                               "review_count", "booked"]))
    return keep_first(priced.select(*cols), [*keys, "category", "url", "snapshot_date"],
                      ["ingest_seq"])


def primary_category(clean: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    """``global`` when the product has it (any case), else its most frequent category.

    Ties go to the smallest name; a NULL category wins only when it is the only one.
    """
    keys = list(keys)
    counts = clean.groupBy(*keys, "category").agg(F.count(F.lit(1)).alias("_n"))
    cat = F.col("category")
    order = F.struct(F.when(F.lower(cat) == "global", 0).otherwise(1),
                     F.when(cat.isNull(), 1).otherwise(0), -F.col("_n"), cat)
    return (counts.groupBy(*keys).agg(F.min_by(F.struct(cat, F.col("_n")), order).alias("_b"))
            .select(*keys, F.col("_b.category").alias("primary_category"),
                    F.col("_b._n").alias("rows")))


def primary_rows(clean: DataFrame, primary: DataFrame | None = None,
                 keys: Sequence[str] = PRODUCT) -> DataFrame:
    """The clean rows of each product's primary category."""
    keys = list(keys)
    if primary is None:
        primary = primary_category(clean, keys)
    pick = primary.select(*keys, F.col("primary_category").alias("_pc"))
    return clean.join(pick, keys).filter(F.col("category").eqNullSafe(F.col("_pc"))).drop("_pc")


def product_summary(clean: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    keys = list(keys)
    d = F.col("snapshot_date")
    return (clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.avg(_p()).alias("mean_price"),
        F.percentile(_p(), 0.5).alias("median_price"),
        F.max("price").alias("max_price"),
        F.min_by(d, F.struct(-F.col("price"), d)).alias("max_price_date"),
        F.avg(F.col("review_count").cast("double")).alias("mean_reviews"),
        F.max("review_count").alias("max_reviews"),
        F.count_distinct(F.when(F.col("discounted"), d)).alias("discounted_days"),
        F.min_by("title", F.struct(d, F.col("ingest_seq"))).alias("title"))
        .withColumn("limited_data", F.datediff("last_date", "first_date") < 40))


def price_trend(primary: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    """Price range, mean, sample deviation and least-squares slope per day, with a label."""
    keys = list(keys)
    day_no = F.unix_date(F.col("snapshot_date")).cast("double")
    out = primary.groupBy(*keys).agg(
        F.min(_p()).alias("min_price"), F.max(_p()).alias("max_price"),
        F.avg(_p()).alias("mean_price"), F.stddev_samp(_p()).alias("std_price"),
        F.regr_slope(_p(), day_no).alias("slope"))
    std, slope = F.col("std_price"), F.col("slope")
    trend = (F.when(std.isNull() | (std < 1), "stable").when(slope > 0, "rising")
             .when(slope < 0, "falling").otherwise("fluctuating"))
    return out.withColumn("trend", trend)


def price_seasonality(primary: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    """Summer (Jun-Aug) against winter (Dec-Feb) mean price; dearest and cheapest months."""
    keys = list(keys)
    monthly = (primary.groupBy(*keys, F.trunc("snapshot_date", "month").alias("month"))
               .agg(F.sum(_p()).alias("_s"), F.count(_p()).alias("_c")))
    mo = F.month("month")
    summer, winter = mo.isin(6, 7, 8), mo.isin(12, 1, 2)
    mean = F.round(F.col("_s") / F.col("_c"), 6)  # sums of doubles differ in their last digits
    return monthly.groupBy(*keys).agg(
        F.try_divide(F.sum(F.when(summer, F.col("_s"))), F.sum(F.when(summer, F.col("_c")))).alias("summer_mean"),
        F.try_divide(F.sum(F.when(winter, F.col("_s"))), F.sum(F.when(winter, F.col("_c")))).alias("winter_mean"),
        F.min_by("month", F.struct(-mean, F.col("month"))).alias("dearest_month"),
        F.min_by("month", F.struct(mean, F.col("month"))).alias("cheapest_month"))


def discount_stats(clean: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    keys = list(keys)
    amount = (F.col("list_price") - F.col("price")).cast("decimal(12,2)")
    d = F.col("snapshot_date")
    return (clean.filter("discounted").withColumn("_a", amount).groupBy(*keys).agg(
        F.avg(F.col("_a").cast("double")).alias("mean_discount"),
        F.max("_a").alias("max_discount"),
        F.min_by(d, F.struct(-F.col("_a"), d)).alias("max_discount_date")))


def _span(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min("snapshot_date").alias("_first"),
                                   F.max("snapshot_date").alias("_last"))


def daily_series(primary: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    """Mean reviews and bookings for every calendar day of each product's span (gaps NULL)."""
    keys = list(keys)
    daily = primary.groupBy(*keys, F.col("snapshot_date").alias("day")).agg(
        F.avg(F.col("review_count").cast("double")).alias("mean_reviews"),
        F.avg(F.col("booked").cast("double")).alias("mean_booked"))
    spine = _span(primary, keys).select(*keys, F.explode(F.sequence("_first", "_last")).alias("day"))
    return spine.join(daily, [*keys, "day"], "left")


def review_velocity(primary: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    """Review gain per day overall and per calendar month, with the best month flagged."""
    keys = list(keys)
    r = primary.filter(F.col("review_count").isNotNull())
    rc, d = F.col("review_count"), F.col("snapshot_date")
    overall = r.groupBy(*keys).agg(F.try_divide(
        (F.max(rc) - F.min(rc)).cast("double"), F.datediff(F.max(d), F.min(d))).alias("velocity"))
    month = F.trunc(d, "month")
    monthly = r.groupBy(*keys, month.alias("month")).agg(
        ((F.max(rc) - F.min(rc)).cast("double")
         / F.dayofmonth(F.last_day(F.first(month)))).alias("month_velocity"))
    w = Window.partitionBy(*keys).orderBy(F.desc("month_velocity"), F.asc("month"))
    return (monthly.join(overall, keys)
            .withColumn("is_best_month", F.row_number().over(w) == 1))


def booking_summary(primary: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    """Total bookings, bookings per day of the span, and the peak with its date."""
    keys = list(keys)
    b, d = F.col("booked"), F.col("snapshot_date")
    out = primary.groupBy(*keys).agg(
        F.sum(b).cast("bigint").alias("total_booked"),
        F.count(b).alias("_nb"),
        (F.datediff(F.max(d), F.min(d)) + 1).alias("_days"),
        F.max(b).alias("peak_booked"),
        F.min_by(d, F.when(b.isNotNull(), F.struct(-b, d))).alias("peak_date"))
    return (out.filter(F.col("_nb") > 0)
            .withColumn("per_day", F.bround(F.col("total_booked") / F.col("_days"), 2))
            .select(*keys, "total_booked", "per_day", "peak_booked", "peak_date"))


def price_distribution(primary: DataFrame, keys: Sequence[str] = PRODUCT, max_bins: int = 30) -> DataFrame:
    """Equal-width histogram of prices, ``min(max_bins, distinct prices)`` bins, empty bins kept.

    Bin edges are ``lo + i * (hi - lo) / n``; each price goes to the bin whose
    edges enclose it, and the last bin also holds the maximum.
    """
    keys = list(keys)
    stats = (primary.groupBy(*keys).agg(F.min(_p()).alias("_lo"), F.max(_p()).alias("_hi"),
                                        F.count_distinct("price").alias("_nd"))
             .filter(F.col("_nd") >= 2)
             .withColumn("_n", F.least(F.lit(max_bins), F.col("_nd")).cast("int")))
    lo, hi, n = F.col("_lo"), F.col("_hi"), F.col("_n")
    step = (hi - lo) / n

    def edge(i):
        return F.when(i >= n, hi).otherwise(lo + i * step)

    p = _p()
    guess = F.least(F.floor((p - lo) * n / (hi - lo)).cast("int"), n - 1)
    guess = F.when(p < edge(guess), guess - 1).otherwise(guess)
    guess = F.when((p >= edge(guess + 1)) & (guess != n - 1), guess + 1).otherwise(guess)
    counts = (primary.select(*keys, "price").join(stats, keys)
              .groupBy(*keys, (guess + 1).alias("bin")).agg(F.count(F.lit(1)).alias("rows")))
    spine = stats.select(*keys, "_lo", "_hi", "_n",
                         F.explode(F.sequence(F.lit(1), n)).alias("bin"))
    b = F.col("bin")
    return (spine.join(counts, [*keys, "bin"], "left")
            .select(*keys, b.cast("int").alias("bin"), edge(b - 1).alias("low"), edge(b).alias("high"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def category_share(clean: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    keys = list(keys)
    counts = clean.groupBy(*keys, "category").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(*keys)
    cat = F.col("category")
    top = F.min_by(cat, F.struct(-F.col("rows"), cat.isNull(), cat)).over(w)
    return counts.select(*keys, "category", "rows",
                         (F.col("rows") / F.sum("rows").over(w)).alias("share"),
                         F.count(F.lit(1)).over(w).alias("categories"),
                         top.alias("top_category"))


def position_stats(clean: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    keys = list(keys)
    pos = F.col("position")
    q = F.percentile(pos.cast("double"), [0.25, 0.5, 0.75])
    return (clean.filter(pos.isNotNull()).groupBy(*keys, "category")
            .agg(F.avg(pos.cast("double")).alias("mean_position"), q.alias("_q"),
                 F.min(pos).alias("min_position"), F.max(pos).alias("max_position"))
            .select(*keys, "category", "mean_position", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median_position"), F.col("_q")[2].alias("q3"),
                    "min_position", "max_position"))


def _ordered(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("snapshot_date", "ingest_seq")


def price_changes(primary: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    """Price runs (the first row counts as one), unchanged steps, largest step, overall change."""
    keys = list(keys)
    w = _ordered(keys)
    stepped = (primary.withColumn("_prev", F.lag("price").over(w))
               .withColumn("_step", F.col("price") - F.col("_prev")))
    step, d, seq = F.col("_step"), F.col("snapshot_date"), F.col("ingest_seq")
    order = F.when(step.isNotNull(), F.struct(-F.abs(step), d, seq))
    out = stepped.groupBy(*keys).agg(
        (F.count_if(step != 0) + 1).alias("price_runs"),
        F.count_if(step == 0).alias("unchanged_steps"),
        F.min_by(F.struct(step.alias("s"), d.alias("d"), F.col("_prev").alias("p")), order).alias("_big"),
        F.min_by("price", F.struct(d, seq)).alias("_first"),
        F.max_by("price", F.struct(d, seq)).alias("_last"))
    big_prev = F.col("_big.p")
    first, last = F.col("_first"), F.col("_last")
    return out.select(
        *keys, "price_runs", "unchanged_steps", (F.col("price_runs") > 5).alias("frequent"),
        F.col("_big.s").cast("double").alias("largest_step"),
        F.col("_big.d").alias("largest_step_date"),
        F.when(F.col("_big").isNull(), F.lit(None).cast("double"))
         .when(big_prev == 0, F.lit(0.0))
         .otherwise(100 * F.col("_big.s").cast("double") / big_prev.cast("double")).alias("largest_step_pct"),
        F.when(first == 0, F.lit(0.0))
         .otherwise(100 * (last - first).cast("double") / first.cast("double")).alias("overall_pct"))


def review_changes(primary: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    keys = list(keys)
    r = primary.filter(F.col("review_count").isNotNull())
    w = _ordered(keys)
    step = F.col("review_count") - F.lag("review_count").over(w)
    stepped = r.withColumn("_step", step)
    s, d, seq = F.col("_step"), F.col("snapshot_date"), F.col("ingest_seq")
    out = stepped.groupBy(*keys).agg(
        F.min_by(F.struct(s.alias("s"), d.alias("d")), F.when(s.isNotNull(), F.struct(-s, d, seq))).alias("_big"),
        F.count(s).alias("_steps"),
        F.count_if(F.abs(s) <= 1).alias("_small"),
        F.max_by("review_count", F.struct(d, seq)).alias("closing_reviews"))
    return out.select(*keys, F.col("_big.s").alias("largest_step"), F.col("_big.d").alias("largest_step_date"),
                      F.when(F.col("_steps") > 0, F.col("_small")).alias("small_steps"),
                      "closing_reviews")


MEASURES = ("review_count", "booked")


def month_over_month(primary: DataFrame, keys: Sequence[str] = PRODUCT,
                     measures: Sequence[str] = MEASURES) -> DataFrame:
    """Monthly sums of each measure over every month of the span, with growth in percent."""
    keys = list(keys)
    month = F.trunc("snapshot_date", "month")
    long = primary.select(*keys, month.alias("month"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("v")) for m in measures
    ])).alias("_m")).select(*keys, "month", "_m.measure", "_m.v")
    totals = long.groupBy(*keys, "measure", "month").agg(F.sum("v").alias("_t"))
    span = primary.groupBy(*keys).agg(F.min(month).alias("_a"), F.max(month).alias("_b"))
    spine = span.select(*keys, F.explode(F.sequence("_a", "_b", F.expr("interval 1 month"))).alias("month"),
                        ).select(*keys, "month", F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"))
    w = Window.partitionBy(*keys, "measure").orderBy("month")
    total = F.coalesce(F.col("_t"), F.lit(0)).cast("bigint")
    joined = spine.join(totals, [*keys, "measure", "month"], "left").withColumn("total", total)
    prev = F.lag("total").over(w)
    growth = F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(
        100 * (F.col("total") - prev).cast("double") / prev.cast("double"))
    return joined.select(*keys, "measure", F.last_day("month").alias("month_end"), "total",
                         growth.alias("growth_pct"))


def growth_summary(clean: DataFrame, primary: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    """Mean and highest monthly growth of each measure, and the month of the highest.

    NULL for products with limited data, and for bookings that never grew.
    """
    keys = list(keys)
    growth, month, top = F.col("growth_pct"), F.col("month_end"), F.col("_max")
    stats = month_over_month(primary, keys).groupBy(*keys, "measure").agg(
        F.avg(growth).alias("_mean"), F.max(growth).alias("_max"),
        F.min_by(month, F.struct(-growth, month)).alias("_month"))
    limited = product_summary(clean, keys).select(*keys, "limited_data")
    shown = ~F.col("limited_data") & ((F.col("measure") != "booked") | (top > 0))
    return stats.join(limited, keys).select(
        *keys, "measure", F.when(shown, F.col("_mean")).alias("mean_growth_pct"),
        F.when(shown, top).alias("max_growth_pct"), F.when(shown, F.col("_month")).alias("best_month"))


def review_moving_average(primary: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    """Mean review count of each row and the two before it; NULL unless all three exist."""
    keys = list(keys)
    w = _ordered(keys).rowsBetween(-2, 0)
    rc = F.col("review_count").cast("double")
    return primary.select("ingest_seq", *keys, "snapshot_date",
                          F.when(F.count(rc).over(w) == 3, F.avg(rc).over(w)).alias("moving_avg"))
