"""Rules of listings, requests, rankings, audits, quotes and schedules on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tourcast.operators import alerts, audit, listings as L, periods, quotes, ranking, report

JULY = dt.date(2024, 7, 1)
RAW = ("title string, url string, list_price string, sale_price string, rating string, review_count string, card_text string, snapshot_date string, "
       "position string, category_raw string, booked string, site string, city string, vantage string, source_file string, ingest_seq bigint")


def day(n):
    return JULY + dt.timedelta(n)


def rows_of(df, *names):
    return sorted((tuple(r[n] for n in names) for r in df.collect()), key=str)


def test_refined_listings_and_quarantine(spark):
    def raw(seq, date, **other):
        row = {"title": "Walk", "url": "https://www.gyg.example//rome-l30/walk-t7/?ranking_uuid=1", "list_price": "From €1,234.50 per person",
               "sale_price": None, "rating": "4.7/5", "review_count": "(1.2K)", "card_text": "x", "snapshot_date": date, "position": "3", "category_raw": " Food",
               "booked": "Booked 25 times yesterday", "site": "GYG", "city": "new york", "vantage": "DE-Berlin", "source_file": "f", "ingest_seq": seq}
        return tuple((row | other).values())

    frame = spark.createDataFrame([
        raw(1, "2024-07-01 00:00:00"), raw(1, "2024-07-01 00:00:00"), raw(2, "2024-02-30"), raw(3, " N/A "), raw(4, "2024-07-02", title="Tytul"),
        raw(5, "2024-07-03", title="3. Boat", url=None, list_price="N/A", sale_price="$5", rating="NEW", review_count="N/A", position="x", booked="New activity",
            site="Tripadvisor")], RAW)
    good, bad = L.refine_listings(frame)
    got = {r.ingest_seq: r.asDict() for r in good.collect()}
    assert set(got) == {1, 5} and rows_of(bad, "ingest_seq", "reason") == [(2, "bad_date")]
    assert got[1] == {"ingest_seq": 1, "site": "GYG", "uid": "t7", "url": "https://www.gyg.example/rome-l30/walk-t7/", "title": "Walk", "city": "New-York",
                      "category_raw": " Food", "snapshot_date": JULY, "position": 3, "list_price": Decimal("1234.50"), "sale_price": None, "rating": 4.7,
                      "review_count": 1200, "booked": 25, "vantage": "DE-Berlin"}
    assert {k: v for k, v in got[5].items() if v is not None} == {
        "ingest_seq": 5, "site": "Tripadvisor", "title": "Boat", "city": "New-York", "category_raw": " Food", "snapshot_date": day(2),
        "sale_price": Decimal("5.00"), "vantage": "DE-Berlin"}


def test_requests_get_their_rows(spark):
    frame = spark.createDataFrame([(i, "GYG", uid, day(-n)) for i, (uid, n) in enumerate((("t7", 1), ("t7", 400), ("t77", 1)))],
                                  "ingest_seq long, site string, uid string, snapshot_date date")
    url = "https://www.gyg.example/rome-l30/walk-t7/?ranking_uuid=1"
    requests = spark.createDataFrame([(1, url, None, "all"), (2, url, " DONE ", "all"), (3, url, "Pending", None), (4, url, "pending", "nonsense")],
                                     "request_id long, url string, status string, period string").selectExpr("*", "'v' viewer", "'e' email")
    assert rows_of(periods.history_for_requests(frame, requests, "2024-07-03"), "request_id", "ingest_seq") == [(r, i) for r in (1, 3, 4) for i in (0, 1)]


def test_days_are_paired_without_gaps(spark):
    frame = spark.createDataFrame([("u", day(0), 2, "GYG", 10), ("u", day(0), 1, "GYG", 11), ("u", day(1), 3, "GYG", 12), ("u", day(3), 4, "GYG", 13), (None, day(1), 5, "GYG", 1),
                                   (None, day(0), 6, "GYG", 1)], "url string, snapshot_date date, ingest_seq long, site string, list_price int")
    assert rows_of(alerts.day_over_day(frame), "url", "snapshot_date", "list_price", "prev_list_price") == [("u", day(1), 12, 11)]


def test_rankings_by_place(spark):
    frame = spark.createDataFrame([("u", "T", "DE-Berlin", 1), ("u", "T", "DE-Berlin", 4), ("u", "T", "DE-Bonn", 7), ("w", "T", "US-Ohio", None), (None, "S", "FR-Nice", 2), ("u", "T", None, 9)],
                                  "url string, title string, vantage string, position int")
    assert rows_of(ranking.vantage_coverage(frame), "url", "shown_in", "missing_in", "appearances", "best_position", "worst_position") == [
        ("u", ["DE-Berlin", "DE-Bonn"], ["US-Ohio"], 3, 1, 7), ("w", ["US-Ohio"], ["DE-Berlin", "DE-Bonn"], 1, None, None)]
    assert rows_of(ranking.position_by_country(frame), "title", "country", "mean_position") == [("S", "FR", 2.0), ("T", "DE", 4.75)]


def test_volumes_gaps_and_links_to_collect_again(spark):
    past = [("GYG", "Rome", day(-n), "tours") for n, count in ((1, 2), (2, 3), (5, 2)) for _ in range(count)] + [("GYG", "Oslo", day(-1), "x")] * 5
    today = [("GYG", "Rome", JULY, " Tours ")] * 4 + [("Viator", "Rome", day(-3), "x")]
    frame = spark.createDataFrame(past + today, "site string, city string, snapshot_date date, category_raw string")
    base = audit.volume_baseline(frame, "GYG", "2024-07-01")
    assert rows_of(base, "city", "mean_rows") == [("Oslo", 5), ("Rome", 2)]
    links = spark.createDataFrame([(1, "GYG", "Rome", "tours", 1), (2, "GYG", "rome", "Food ", 1), (3, "GYG", "Rome", "boats", 0), (4, "GYG", "Oslo", "any", 1), (5, "Viator", "Oslo", "any", 1)],
                                  "link_id long, site string, city string, category string, run int").withColumn("url", F.lit("u"))
    gaps = audit.audit_completeness(frame, links, base, "GYG", "2024-07-01")
    assert rows_of(gaps, "city", "category", "rows_today") == [("Oslo", "all", 0), ("Rome", "food", 4)]
    assert rows_of(audit.recollection_list(gaps, links, "GYG"), "city", "link_id", "reason") == [("Oslo", 4, "absent"), ("Rome", 2, "volume")]


def test_quotes_of_both_sites_in_one_table(spark):
    schema = ("site string, uid string, url string, city string, title string, viewer string, captured_at timestamp, travel_date string, tour_option string, "
              "time_range string, price_per_person string, total_price string, spots_left string, is_available boolean, extract_hours boolean, language string, adults int")
    at = dt.datetime(2024, 7, 1, 9)

    def row(site, travel, option, each=None, total=None, available=None, title="T"):
        return (site, "p", "u", "Rome", title, "v", at, travel, option, "9:00", each, total, None, available, True, "en", 2)

    raw = spark.createDataFrame([
        row("GYG", "2024-08-01", "A", total="€90.00"), row("GYG", "2024-08-01", "A", total="€90.00"), row("GYG", "2024-08-01", "A", total="€90.00", title="Other title"),
        row("GYG", "2024-08-02", None, total="Not Available"), row("GYG", "2024-08-03", "B", total="Next available date: Monday, March 3, 2025"),
        row("GYG", "https://x", "A", total="€1"), row("Viator", "01/08/2024", None, each="2 Adults x €45.50", available=False)], schema)
    got = rows_of(quotes.refine_quotes(raw), "site", "travel_date", "tour_option", "price_per_person", "total_price", "next_available_date")
    d, closed = Decimal, dt.date(2024, 8, 2)
    assert [g for g in got if g[0] == "GYG"] == sorted([
        ("GYG", dt.date(2024, 8, 1), "A", d("45.00"), d("90.00"), None), ("GYG", closed, "A", None, None, None), ("GYG", closed, "B", None, None, None),
        ("GYG", dt.date(2024, 8, 3), "B", None, None, dt.date(2025, 3, 3))], key=str)
    (viator,) = [g for g in got if g[0] == "Viator"]
    assert viator[3:] == (d("45.50"), None, None)


def schedules(spark, *rows):
    names = ("site", "url", "frequency_type", "days_in_future", "interval_days", "occurrences_per_week", "occurrences_per_month", "run_day", "last_run")
    full = [("v", "Rome", 2, "en", 1, True, None, *[dict(r).get(n) for n in names]) for r in rows]
    return spark.createDataFrame(full, "viewer string, city string, adults int, language string, times_per_day int, extract_hours boolean, next_run string, site string, url string, "
                                       "frequency_type string, days_in_future int, interval_days int, occurrences_per_week int, occurrences_per_month int, run_day string, last_run string")


def test_insights_and_digests(spark):
    rows = [("GYG", uid, i, "u", f"Tour {uid}", "Global", day(n), 1 + n % 3, Decimal(40 + n), Decimal(40 + n), False, 100 + n, 2)
            for uid, days in (("long", (0, 20, 59)), ("short", (0, 39))) for i, n in enumerate(days)]
    clean = spark.createDataFrame(rows, "site string, uid string, ingest_seq long, url string, title string, category string, snapshot_date date, position int, "
                                        "list_price decimal(12,2), price decimal(12,2), discounted boolean, review_count long, booked int")
    currencies = spark.createDataFrame([("GYG", "long", "GBP"), ("GYG", "short", "EUR")], "site string, uid string, currency string")
    got = {r.uid: r for r in report.product_insights(report.product_report(clean, ("site", "uid")), currencies).collect()}
    assert got["short"].sentences == [
        "Limited data: fewer than 40 days of history.", "Tour short was listed in 2 observations from 2024-07-01 to 2024-08-09.",
        "Its average price was €59.50 (median €59.50), peaking at €79.00 on 2024-08-09.", "It reached 139 reviews."]
    assert not got["long"].limited_data and got["long"].insights == " ".join(got["long"].sentences)
    assert "Prices were rising, moving 1.000 per day on average." in got["long"].sentences
    assert "It recorded 6 bookings, 0.10 per day, peaking at 2 on 2024-07-01." in got["long"].sentences
    assert any("peaking at £99.00" in s for s in got["long"].sentences)
    overviews = spark.createDataFrame([(2, "v", "e", "A"), (1, "v", "e", "B"), (3, "w", "e", "C")], "request_id long, viewer string, email string, title string").selectExpr(
        "*", "'GYG' site", "'p' uid", "'' period", "1 rows", "2.0 mean_price", "'stable' trend", "'text' insights")
    assert [(r.viewer, r.products, [o.title for o in r.overviews]) for r in report.viewer_digest(overviews).orderBy("viewer").collect()] == [("v", 2, ["B", "A"]), ("w", 1, ["C"])]
