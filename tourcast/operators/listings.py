"""Refining raw listing cards: junk removal, date checks, field parsing and positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcast.functions import dates, keys, text
from tourcast.operators.common import rank_in_groups, trim_ws

HEADER_TITLE = "Tytul"

REFINED_COLUMNS = (
    "ingest_seq", "site", "uid", "url", "title", "city", "category_raw", "snapshot_date",
    "position", "list_price", "sale_price", "rating", "review_count", "booked", "vantage",
)


def distinct_rows(raw: DataFrame) -> DataFrame:
    """One row per ``ingest_seq``; rows sharing an ``ingest_seq`` are copies of each other.

    Because copies are equal in every column, a plain ``distinct`` keeps one
    of each: a hash aggregate with code generation that drops copies map-side,
    where keeping the first row per key needs a sort-based aggregate.
    """
    return raw.distinct()


def drop_junk_rows(raw: DataFrame) -> DataFrame:
    """Drop repeated header rows and rows whose date text is 4 characters or shorter."""
    day = trim_ws(F.col("snapshot_date"))
    return raw.filter(~F.col("title").eqNullSafe(HEADER_TITLE)
                      & day.isNotNull() & (F.length(day) > 4))


def validate_dates(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split junk-free rows into accepted and rejected by their collection date.

    Returns ``(checked, rejected)``: ``checked`` has one row per ``ingest_seq``
    with ``snapshot_date`` parsed, ``is_valid`` and ``reason``; ``rejected``
    keeps the raw columns of the rows that failed, with the reason.
    """
    rows = distinct_rows(drop_junk_rows(raw))
    parsed = dates.snapshot_date(F.col("snapshot_date"))
    checked = rows.select(
        "ingest_seq", parsed.alias("snapshot_date"),
        parsed.isNotNull().alias("is_valid"),
        F.when(parsed.isNull(), F.lit("bad_date")).alias("reason"))
    rejected = rows.filter(parsed.isNull()).withColumn("reason", F.lit("bad_date"))
    return checked, rejected


def validate_sheets(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accept or reject each landed file as a whole: one unreadable date rejects all its rows.

    Returns ``(sheets, accepted)``: the row counts and verdict per ``source_file``, and the
    junk-free raw rows of the accepted files.
    """
    rows = drop_junk_rows(raw)
    day = dates.snapshot_date(F.col("snapshot_date"))
    sheets = (distinct_rows(rows.select("source_file", "ingest_seq", "snapshot_date")).groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(day.isNull()).alias("bad_rows"))
              .withColumn("accepted", F.col("bad_rows") == 0))
    rejected = sheets.filter(~F.col("accepted")).select(F.col("source_file").alias("_file"))
    accepted = distinct_rows(rows).join(rejected, F.col("source_file").eqNullSafe(F.col("_file")), "left_anti")
    return sheets, accepted


def parsed_fields(df: DataFrame, url_cleaned: bool = False) -> dict:
    """The parsed form of every listing text field, as named column expressions.

    With ``url_cleaned`` the ``url`` column already holds the cleaned URL, so
    the product key reads it instead of cleaning it again in every branch.
    """
    site = F.col("site")
    url = F.col("url") if url_cleaned else text.clean_url(F.col("url"))
    return {
        "title": text.clean_title(F.col("title"), site),
        "url": url,
        "uid": keys.product_uid(url, site),
        "city": keys.city_from_text(F.col("city")),
        "list_price": text.price_amount(F.col("list_price")),
        "sale_price": text.price_amount(F.col("sale_price")),
        "rating": text.rating(F.col("rating"), site),
        "review_count": text.review_count(F.col("review_count")),
        "booked": text.booked_count(F.col("booked")),
        "position": text.position_number(F.col("position")),
    }


# Raw columns behind a refined one, where they are not the one of the same name.
SOURCES = {"uid": ("url", "site"), "title": ("title", "site"), "rating": ("rating", "site")}


def refine_listings(raw: DataFrame, keep_text: bool = False,
                    only: Sequence[str] = REFINED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Raw cards to typed, keyed listings plus a quarantine of unreadable dates.

    Header rows and too-short dates are dropped; a row whose date is not a
    strict ``yyyy-MM-dd`` (after cutting any time part) goes to quarantine.
    With ``keep_text`` the raw price text and source file ride along for
    currency work and incremental rebuilds.  ``only`` names the refined columns
    wanted; the raw columns of others are neither read nor shuffled.
    """
    junk_free = drop_junk_rows(raw)
    day = dates.snapshot_date(F.col("snapshot_date"))
    quarantine = distinct_rows(junk_free).filter(day.isNull()).withColumn("reason", F.lit("bad_date"))
    # Copies are dropped on the columns the refined rows need only, so the
    # long card text never enters the shuffle.
    needed = {"ingest_seq", "snapshot_date", *(s for c in only for s in SOURCES.get(c, (c,)))}
    if keep_text:
        needed |= {"list_price", "source_file"}
    good = distinct_rows(junk_free.select(*[c for c in raw.columns if c in needed])).filter(day.isNotNull())
    if "url" in needed:
        good = good.withColumn("url", text.clean_url(F.col("url")))
    f = parsed_fields(good, url_cleaned=True)
    refined_as = f | {"snapshot_date": day}
    cols = [refined_as.get(c, F.col(c)).alias(c) for c in REFINED_COLUMNS if c in only]
    if keep_text:
        cols += [F.col("list_price").alias("list_price_text"), F.col("source_file")]
    return good.select(*cols), quarantine


def refined(raw: DataFrame, keep_text: bool = False, only: Sequence[str] = REFINED_COLUMNS) -> DataFrame:
    return refine_listings(raw, keep_text, only)[0]


def assign_positions(listings: DataFrame) -> DataFrame:
    """1-based arrival rank within (site, day, city, raw category).

    Numbered in blocks of arrival order (``rank_in_groups``), so even a
    result list holding a large share of all rows is ranked by many tasks.
    """
    return rank_in_groups(listings, ["site", "snapshot_date", "city", "category_raw"], "ingest_seq")


def restamp_dates(raw: DataFrame) -> DataFrame:
    """Repair: the collection date taken from the source file name, and whether it changed."""
    rows = distinct_rows(raw)
    from_file = dates.file_date(F.col("source_file"))
    own = dates.snapshot_date(F.col("snapshot_date"))
    return rows.select("ingest_seq", from_file.alias("snapshot_date"),
                       (own.isNull() | ~from_file.eqNullSafe(own)).alias("changed"))


def split_currency(df: DataFrame, price_col: str = "list_price") -> DataFrame:
    """Add ``currency`` and ``amount`` parsed from a price text column."""
    return df.withColumn("currency", text.currency_code(F.col(price_col))) \
             .withColumn("amount", text.first_amount(F.col(price_col)))
