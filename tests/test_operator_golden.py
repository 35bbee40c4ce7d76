"""Golden cases for the operators, on small rows built here (including odd rows)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tourcast.operators import alerts, audit, billing, history as H, quotes as Q
from tourcast.operators import ranking

D = dt.date
LISTING = ("ingest_seq long, site string, uid string, url string, title string, category string, "
           "snapshot_date date, position int, list_price decimal(12,2), price decimal(12,2), "
           "discounted boolean, review_count long, booked int")


def history_rows(spark, values, col="price", start=D(2024, 1, 1), step_days=1):
    rows = []
    for i, v in enumerate(values):
        d = start + dt.timedelta(days=i * step_days)
        price = Decimal(str(v)) if col == "price" and v is not None else Decimal("10")
        rc = v if col == "review_count" else None
        rows.append((i, "GYG", "t1", "u", "T", "global", d, 1, price, price, False, rc, None))
    return spark.createDataFrame(rows, LISTING)


def test_price_alerts(spark):
    today, yday = D(2024, 7, 1), D(2024, 6, 30)
    rows = [("Viator", "v1", yday, "100"), ("Viator", "v1", today, "103"), ("Viator", "v2", yday, "100"),
            ("Viator", "v2", today, "103.01"), ("Viator", "v3", yday, "0"), ("Viator", "v3", today, "50"),
            ("GYG", "g1", yday, "100"), ("GYG", "g1", today, "100.01"), ("GYG", "g2", today, "5"),
            ("GYG", "g3", yday, None), ("GYG", "g3", today, "50")]
    listings = spark.createDataFrame(
        [(i, s, u, d, Decimal(p) if p else None) for i, (s, u, d, p) in enumerate(rows)],
        "ingest_seq long, site string, url string, snapshot_date date, list_price decimal(12,2)")
    # made-up recipients for the test
    watch = spark.createDataFrame([(s, u + " ", "a@example.test") for s, u, _, _ in rows] +
                                  [("GYG", "g1", "a@example.test")], "site string, url string, email string")
    got = {r.url: r.status for r in alerts.price_alerts(listings, watch, today).collect()}
    assert got == {"v1": "no_change", "v2": "success", "v3": "no_change", "g1": "success",
                   "g2": "no_data", "g3": "no_data"}


def test_expand_closed_days(spark):
    ts1, ts2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 10)
    q = spark.createDataFrame(
        [("p", ts1, "A", "en", 2), ("p", ts1, "B", "en", 2), ("p", ts2, None, "en", 2),
         ("p", ts2, "A", "en", 2), ("p", ts2, "B", "en", 2), ("q", ts1, None, "en", 2)],
        "uid string, captured_at timestamp_ntz, tour_option string, language string, adults int")
    out = Q.expand_closed_days(q).collect()
    assert len(out) == 6
    assert sorted(r.tour_option for r in out if r.captured_at == ts2) == ["A", "A", "B", "B"]
    assert not [r for r in out if r.uid == "q"]


def test_refine_quote_prices(spark):
    raw = spark.createDataFrame(
        [("GYG", "€90.00", None, None, 2, "2024-01-05"),
         ("GYG", "Next available date: Monday, March 3, 2025", None, None, 2, "2024-01-05"),
         ("GYG", "Only bookable for 5 or more travelers", None, None, 2, "https://x"),
         ("Viator", None, "2 Adults x €45.50", True, 2, "05/01/2024"),
         ("Viator", None, "Price unavailable", False, 2, "2024-01-05")],
        "site string, total_price string, price_per_person string, is_available boolean, adults int, "
        "travel_date string").withColumn("uid", F.lit("x")).withColumn("url", F.lit("x")) \
        .withColumn("viewer", F.lit("v")).withColumn("city", F.lit("c")) \
        .withColumn("captured_at", F.lit(dt.datetime(2024, 1, 1))).withColumn("tour_option", F.lit("o")) \
        .withColumn("time_range", F.lit(None).cast("string")).withColumn("language", F.lit("en")) \
        .withColumn("spots_left", F.lit(None).cast("string"))
    gyg = Q.refine_total_quotes(raw).collect()
    assert len(gyg) == 2
    priced = [r for r in gyg if r.total_price is not None][0]
    assert priced.price_per_person == Decimal("45.00")
    nxt = [r for r in gyg if r.total_price is None][0]
    assert nxt.next_available_date == D(2025, 3, 3)
    via = Q.refine_per_person_quotes(raw).collect()
    priced = [r for r in via if r.price_per_person is not None]
    assert len(priced) == 1 and priced[0].price_per_person == Decimal("45.50")
    assert priced[0].total_price == Decimal("91.00") and priced[0].travel_date is None
    assert [r.total_price for r in via if r.price_per_person is None] == [None]


def test_remove_price_outliers_zero_iqr(spark):
    df = history_rows(spark, [10, 10, 10, 10, 12]).withColumn("sale_price", F.lit(None).cast("decimal(12,2)"))
    kept = {r.ingest_seq: r.kept for r in H.flag_price_outliers(df).collect()}
    assert kept == {0: True, 1: True, 2: True, 3: True, 4: False}


def test_price_changes(spark):
    out = H.price_changes(history_rows(spark, [10, 10, 12, 9])).first()
    assert (out.price_runs, out.unchanged_steps, out.largest_step) == (3, 1, -3.0)
    assert out.largest_step_pct == -25.0 and out.overall_pct == -10.0 and out.frequent is False
    single = H.price_changes(history_rows(spark, [10])).first()
    assert single.largest_step is None and single.price_runs == 1


def test_month_over_month(spark):
    rows = []
    for i, (d, v) in enumerate([(D(2024, 1, 5), 10), (D(2024, 3, 5), 30), (D(2024, 4, 5), 45)]):
        rows.append((i, "GYG", "t1", "u", "T", "global", d, 1, Decimal(1), Decimal(1), False, v, None))
    out = H.month_over_month(spark.createDataFrame(rows, LISTING), measures=("review_count",)) \
        .orderBy("month_end").collect()
    assert [r.growth_pct for r in out] == [0.0, -100.0, 0.0, 50.0]
    assert [r.total for r in out] == [10, 0, 30, 45]


def test_review_moving_average(spark):
    out = H.review_moving_average(history_rows(spark, [1, 2, 3, None, 5], col="review_count")) \
        .orderBy("ingest_seq").collect()
    assert [r.moving_avg for r in out] == [None, None, 2.0, None, None]


def test_position_consistency(spark):
    cells = spark.createDataFrame([("A", "PL", 1.0), ("A", "DE", 1.0), ("A", "FR", 2.0),
                                   ("B", "PL", 3.0), ("B", "DE", 3.0)],
                                  "title string, country string, mean_position double")
    got = ranking.position_consistency(cells).first().consistency
    assert round(got, 2) == 66.67


def test_audit_completeness_threshold(spark):
    day = D(2024, 7, 1)
    listings = spark.createDataFrame(
        [("GYG", "Rome", day, "tours")] * 85 + [("GYG", "Oslo", day, "tours")] * 84,
        "site string, city string, snapshot_date date, category_raw string")
    links = spark.createDataFrame([("GYG", "Rome", "tours", 1), ("GYG", "Rome", "museums", 1),
                                   ("GYG", "Oslo", "tours", 1), ("GYG", "Oslo", "museums", 1)],
                                  "site string, city string, category string, run int")
    base = spark.createDataFrame([("Rome", 100), ("Oslo", 100), ("Lima", 100)], "city string, mean_rows long")
    got = {(r.city, r.category) for r in audit.audit_completeness(listings, links, base, "GYG", day).collect()}
    assert got == {("Oslo", "museums"), ("Lima", "all")}


def test_billing_lines(spark):
    lines = spark.createDataFrame(
        [(1, "v", "a1", 1, 7, 1, 1, 30, None), (2, "v", "a2", 1, 7, 1, 1, 30, None),
         (3, "v", "a2", 2, 150, 1, 1, 8, None), (4, "v", "a3", 1, 7, 1, 2, 30, None),
         (5, "v", "a3", 2, 7, 1, 1, 30, None), (6, "v", "a4", 1, 15, 1, 1, 4, None),
         (7, "w", "b", 1, 7, 1, 1, 30, 10.0), (8, "w", "b", 2, 30, 1, 1, 4, None),
         (9, "w", "b", 3, 150, 1, 1, 1, 5.0), (10, "w", "c", 1, 0, 1, 1, 1, None)],
        "plan_line_id long, viewer string, activity string, line_no int, days_future int, lang_count int, "
        "adults_count int, refreshes_per_month int, budget_eur double")
    cost = {r.plan_line_id: r.cost_eur for r in billing.price_plan_lines(lines).collect()}
    assert cost[1] == 6.0715 and cost[2] == 6.0715 and cost[3] == 11.6193
    assert cost[4] == 12.1431 and cost[5] == 0.0 and cost[6] == 1.3691
    assert (cost[7], cost[8], cost[9], cost[10]) == (6.0715, 1.4524, 1.0893, 0.0)
    totals = {(r.viewer, r.activity): r for r in billing.plan_cost_totals(billing.price_plan_lines(lines)).collect()}
    assert totals[("w", None)].cost_eur == round(6.0715 + 1.4524 + 1.0893, 4)
    assert totals[("w", None)].budget_eur == 10.0 and totals[("w", None)].within_budget is True
    assert totals[("w", "b")].within_budget is None and totals[("v", None)].within_budget is None


def test_union_sites_and_dedupe(spark):
    from tourcast.operators.common import dedupe, union_sites
    gyg = spark.createDataFrame([("u1", 10), ("u1", 10), ("u2", 5)], "url string, price int")
    viator = spark.createDataFrame([("v1", "x")], "url string, city string")
    both = union_sites({"GYG": gyg, "Viator": viator})
    assert sorted(tuple(r) for r in both.select("site", "url", "price", "city").collect()) == [
        ("GYG", "u1", 10, None), ("GYG", "u1", 10, None), ("GYG", "u2", 5, None), ("Viator", "v1", None, "x")]
    assert union_sites({"GYG": gyg, "Viator": viator}, distinct=True).count() == 3
    rows = spark.createDataFrame([("a", 3, "late"), ("a", 1, "early"), ("b", 2, "only")], "k string, seq int, v string")
    assert sorted(tuple(r) for r in dedupe(rows, ["k"], ["seq"]).collect()) == [("a", 1, "early"), ("b", 2, "only")]
    assert sorted(tuple(r) for r in dedupe(rows, ["k"], ["seq"], keep="last").collect()) == [
        ("a", 3, "late"), ("b", 2, "only")]
