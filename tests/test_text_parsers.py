"""Golden cases for the text parsers, including odd inputs."""

from decimal import Decimal

from pyspark.sql import functions as F

from tourcast.functions import dates, keys, text


def one(spark, expr, value, extra=None):
    cols = {"v": value, **(extra or {})}
    df = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} string" for k in cols))
    return df.select(expr.alias("out")).first()["out"]


def test_price_amount(spark):
    cases = {"From €1,234.50 per person": Decimal("1234.50"), "$45 per group up to 4": Decimal("45.00"),
             "N/A": None, "AED 26.00": None, "324.14zł": None, "from £40.00": Decimal("40.00"),
             "€90.00 per group up to 4": Decimal("90.00"), None: None, "  ": None, "12.345": Decimal("12.35")}
    for raw, want in cases.items():
        assert one(spark, text.price_amount(F.col("v")), raw) == want, raw


def test_review_count(spark):
    cases = {"(1,234)": 1234, "87 reviews": 87, "(1.2K)": 1200, "N/A": None, "1 Review": 1, None: None}
    for raw, want in cases.items():
        assert one(spark, text.review_count(F.col("v")), raw) == want, raw
    assert one(spark, text.review_count(F.col("v"), fill_zero=True), "N/A") == 0


def test_rating(spark):
    cases = [("4.7/5", "GYG", 4.7), ("4.5 of 5 bubbles", "Tripadvisor", 4.5), ("star-4.5", "Viator", 4.5),
             ("NEW", "GYG", None), ("Opinia", "SiteUse", None), (None, "GYG", None)]
    for raw, site, want in cases:
        assert one(spark, text.rating(F.col("v"), F.col("s")), raw, {"s": site}) == want, raw


def test_booked(spark):
    cases = {"Booked 25 times yesterday": 25, "7": 7, "New activity": None, None: None,
             "booked   3 times": 3, "Booked": None}
    for raw, want in cases.items():
        assert one(spark, text.booked_count(F.col("v")), raw) == want, raw


def test_titles_and_urls(spark):
    assert one(spark, text.clean_title(F.col("v"), F.col("s")), "12. Walk", {"s": "Tripadvisor"}) == "Walk"
    assert one(spark, text.clean_title(F.col("v"), F.col("s")), "12. Walk", {"s": "GYG"}) == "12. Walk"
    url = 'https://www.gyg.example//rome-l33/walk-t123/?ranking_uuid=ab-1'
    assert one(spark, text.clean_url(F.col("v")), url) == "https://www.gyg.example/rome-l33/walk-t123/"
    assert one(spark, text.clean_url(F.col("v")), '"\\https://x.example/a\\"') == "https://x.example/a"


def test_product_uid(spark):
    cases = [("/rome-l33/walk-t123/", "GYG", "t123"), ("/tours/Rome/Walk/d5-77AB", "Viator", "d5-77ab"),
             ("/AttractionProductReview-g1-d22-Walk.html", "Tripadvisor", "d22"),
             ("/en/rome/walk/", "Civitatis", ""), (None, "GYG", None)]
    for url, site, want in cases:
        assert one(spark, keys.product_uid(F.col("v"), F.col("s")), url, {"s": site}) == want, url


def test_site_and_city(spark):
    url = "https://www.gyg.example/new-york-l45/walk-t1/"
    assert one(spark, keys.site_from_url(F.col("v")), url) == "GYG"
    assert one(spark, keys.city_from_url(F.col("v"), F.lit("GYG")), url) == "New-York"
    assert one(spark, keys.city_from_url(F.col("v"), F.lit("Viator")),
               "https://www.viator.example/tours/mt-vesuvius/x/d1-2") == "Mount-Vesuvius"
    assert one(spark, keys.city_from_text(F.col("v")), "new york") == "New-York"
    assert one(spark, keys.site_from_url(F.col("v")), "https://elsewhere.test/x") is None


def test_currency_split(spark):
    cases = [("CA$1,200.00", "CAD", Decimal("1200.00")), ("â‚¬45", "EUR", Decimal("45.00")),
             ("324.14zł", "PLN", Decimal("324.14")), ("2,600.00Ft", "HUF", Decimal("2600.00")),
             ("N/A", None, None)]
    for raw, cur, amount in cases:
        assert one(spark, text.currency_code(F.col("v")), raw) == cur, raw
        assert one(spark, text.first_amount(F.col("v")), raw) == amount, raw


def test_strict_dates(spark):
    import datetime as dt
    assert one(spark, dates.snapshot_date(F.col("v")), "2024-02-03 00:00:00") == dt.date(2024, 2, 3)
    assert one(spark, dates.snapshot_date(F.col("v")), "2024-2-3") is None
    assert one(spark, dates.snapshot_date(F.col("v")), "2024-02-30") is None
    assert one(spark, dates.file_date(F.col("v")), "2024-05-06-Rome-GYG.csv") == dt.date(2024, 5, 6)


def test_period_bounds():
    import datetime as dt
    d = dt.date(2024, 7, 3)
    assert dates.period_bounds("previous_month", d) == (dt.date(2024, 6, 1), dt.date(2024, 7, 1))
    assert dates.period_bounds("previous_week", d) == (dt.date(2024, 6, 24), dt.date(2024, 7, 1))
    assert dates.period_bounds("previous_quarter", d) == (dt.date(2024, 4, 1), dt.date(2024, 7, 1))
    assert dates.period_bounds("last_week", d) == (dt.date(2024, 6, 27), dt.date(2024, 7, 4))
    assert dates.period_bounds("last_year", d) == (dt.date(2023, 1, 1), dt.date(2024, 1, 1))
    assert dates.period_bounds("previous_quarter", dt.date(2024, 11, 5)) == (dt.date(2024, 7, 1), dt.date(2024, 10, 1))
    assert dates.period_bounds("", d) is None and dates.period_bounds(None, d) is None
