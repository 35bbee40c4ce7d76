"""Cases at the edges of the rules, on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tourcast.functions import text
from tourcast.operators import audit, history, listings, quotes, ranking, registry
from tourcast.sources import layers


def test_months_of_equal_price_go_to_the_earliest(spark):
    days = [(m, d) for m in (1, 2, 3) for d in range(1, 4 + m)]
    rows = [("GYG", "p", dt.date(2024, m, d), Decimal("59.90")) for m, d in days]
    found = history.price_seasonality(spark.createDataFrame(rows, "site string, uid string, snapshot_date date, price decimal(12,2)"),
                                      ["site", "uid"]).first()
    assert found.cheapest_month == found.dearest_month == dt.date(2024, 1, 1)


def test_fifteen_percent_is_not_more_than_fifteen_percent(spark):
    day = dt.date(2024, 7, 1)
    rows = [("GYG", city, day, "x") for city, n in (("Rome", 115), ("Oslo", 116), ("Bonn", 85), ("Kiel", 84)) for _ in range(n)]
    today = spark.createDataFrame(rows, "site string, city string, snapshot_date date, category_raw string")
    base = spark.createDataFrame([(c, 100) for c in ("Rome", "Oslo", "Bonn", "Kiel")], "city string, mean_rows bigint")
    links = spark.createDataFrame([("GYG", c, "tours", 1) for c in ("Rome", "Oslo", "Bonn", "Kiel")],
                                  "site string, city string, category string, run int")
    assert {r.city for r in audit.audit_completeness(today, links, base, "GYG", "2024-07-01").collect()} == {"Oslo", "Kiel"}


def test_a_quote_with_two_numbers_has_no_price(spark):
    schema = ("site string, uid string, url string, city string, viewer string, captured_at timestamp, travel_date string, tour_option string, "
              "time_range string, price_per_person string, total_price string, spots_left string, is_available boolean, language string, adults int")
    now = dt.datetime(2024, 7, 1)

    def row(site, each, total):
        return (site, "p", "u", "Rome", "v", now, "2024-07-09", "o", "t", each, total, None, True, "en", 2)

    raw = spark.createDataFrame([row("GYG", None, "2 x €45"), row("GYG", None, "€1,090.50"), row("GYG", None, "324.14 zł"),
                                 row("Viator", "2 Adults x 45-50", None), row("Viator", "2 Adults x €45.50", None)], schema)
    totals = sorted((r.total_price for r in quotes.refine_total_quotes(raw).collect()), key=str)
    assert totals == [Decimal("1090.50"), Decimal("324.14"), None]
    each = sorted((r.price_per_person for r in quotes.refine_per_person_quotes(raw).collect()), key=str)
    assert each == [Decimal("45.50"), None]


def test_an_error_page_does_not_hide_a_supplier(spark):
    products = spark.createDataFrame([("p", "GYG", "U", None, "ToDo")], "uid string, site string, url string, supplier string, supplier_status string")
    found = spark.createDataFrame([("u", "Good Tours", 1), ("u", None, 2)], "url string, supplier string, captured_at int")
    row = registry.fill_suppliers(products, found).first()
    assert (row.supplier, row.supplier_status) == ("Good Tours", "found")


def test_consistency_of_nothing_is_null(spark):
    cells = spark.createDataFrame([], "title string, country string, mean_position double")
    assert ranking.position_consistency(cells).first()[0] is None


def test_layer_audit_leaves_header_rows_out(spark):
    rows = [("A tour", "GYG", "2024-07-01", "2024-07-01-Rome-GYG.csv"), ("Tytul", "SiteUse", "Data zestawienia", "2024-07-01-Rome-GYG.csv")]
    raw = spark.createDataFrame(rows, "title string, site string, snapshot_date string, source_file string")
    refined = spark.createDataFrame([("GYG", dt.date(2024, 7, 1))], "site string, snapshot_date date")
    assert audit.audit_layers(raw, refined).count() == 0


def test_a_half_written_version_is_ignored(spark, scratch):
    layers.write_version(spark.range(3), scratch)
    second = layers.write_version(spark.range(5), scratch)
    fs, marker = layers._fs(spark, second + "/_SUCCESS")
    fs.delete(marker, False)
    assert layers.read_current(spark, scratch).count() == 3
    layers.write_version(spark.range(7), scratch)
    assert layers.read_current(spark, scratch).count() == 7


def test_unused_columns_are_not_read(spark, small):
    raw = spark.read.parquet(f"{small}/listings_raw.parquet")
    plan = listings.refined(raw, only=("site", "city", "snapshot_date"))._jdf.queryExecution().optimizedPlan().toString()
    assert "card_text" not in plan.split("Relation")[0] and "rating" not in plan.split("Relation")[0]


def test_bare_number(spark):
    rows = spark.createDataFrame([("CA$1,200.50",), ("â‚¬45.00",), ("AED 26",), ("from 3",)], "t string")
    assert [r[0] for r in rows.select(text.bare_number(F.col("t"))).collect()] == ["1200.50", "45.00", "26", "from3"]
