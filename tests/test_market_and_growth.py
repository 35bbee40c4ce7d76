"""Market prices, supplier visibility, growth summaries and file checks, on small made-up rows."""

import datetime as dt
from decimal import Decimal

from tourcast.operators import history as H, listings as L, ranking

D = dt.date


def test_supplier_visibility(spark):
    day = D(2024, 7, 3)
    listings = spark.createDataFrame(
        [("GYG", "a", "Rome", day, 1), ("GYG", "a", "Rome", day, 4), ("GYG", "b", "Rome", day, None),
         ("GYG", "c", "Rome", day, 2), ("GYG", None, "Rome", day, 9), ("GYG", "b", None, day, None)],
        "site string, uid string, city string, snapshot_date date, position int")
    registry = spark.createDataFrame(
        [("GYG", "a", "Roma Tours", "found"), ("GYG", "b", "Urban Eyes", "found"), ("GYG", "c", "Hidden", "ToDo")],
        "site string, uid string, supplier string, supplier_status string")
    got = {tuple(r)[0:1] + tuple(r)[2:] for r in ranking.supplier_visibility(listings, registry).collect()}
    assert got == {("Rome", "Roma Tours", 1, 2, 50.0, 1, 2.5), ("Rome", "Urban Eyes", 1, 1, 25.0, None, None),
                   (None, "Urban Eyes", 1, 1, 100.0, None, None)}


def test_growth_summary(spark):
    def rows(uid, months):
        return [(i, "GYG", uid, "u", "T", "global", D(2024, m, 1), 1, Decimal(10), Decimal(10), False, r, b)
                for i, (m, r, b) in enumerate(months)]
    clean = spark.createDataFrame(
        rows("long", [(1, 10, 5), (3, 30, None), (4, 45, None)]) + rows("short", [(1, 10, 1), (2, 30, 9)]),
        "ingest_seq long, site string, uid string, url string, title string, category string, snapshot_date date, "
        "position int, list_price decimal(12,2), price decimal(12,2), discounted boolean, review_count long, booked int")
    got = {(r.uid, r.measure): tuple(r)[3:] for r in H.growth_summary(clean, clean).collect()}
    assert got == {("long", "review_count"): (-12.5, 50.0, D(2024, 4, 30)), ("long", "booked"): (None, None, None),
                   ("short", "review_count"): (None, None, None), ("short", "booked"): (None, None, None)}


def test_validate_sheets_rejects_whole_files(spark):
    rows = [(1, "a.csv", "2024-07-01", "Walk"), (1, "a.csv", "2024-07-01", "Walk"), (2, "a.csv", "12/25/24", "Boat"),
            (3, "b.csv", "2024-07-01", "Walk"), (4, "b.csv", "12", "Short"), (5, "b.csv", "Data zestawienia", "Tytul"),
            (6, None, "2024-07-02", "Bike")]
    raw = spark.createDataFrame(rows, "ingest_seq long, source_file string, snapshot_date string, title string")
    sheets, accepted = L.validate_sheets(raw)
    assert {tuple(r) for r in sheets.collect()} == {("a.csv", 2, 1, False), ("b.csv", 1, 0, True), (None, 1, 0, True)}
    assert sorted(r.ingest_seq for r in accepted.collect()) == [3, 6]
