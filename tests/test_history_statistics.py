"""Every product statistic against a plain computation on random rows with ties, gaps and missing values."""

import calendar
import datetime as dt
import random
import statistics as st
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tourcast.operators import history as H

START = dt.date(2024, 1, 28)
COLUMNS = ("site", "uid", "ingest_seq", "url", "title", "category", "snapshot_date", "position", "list_price", "price",
           "discounted", "review_count", "booked")
SCHEMA = ("site string, uid string, ingest_seq long, url string, title string, category string, snapshot_date date, position int, "
          "list_price decimal(12,2), price decimal(12,2), discounted boolean, review_count long, booked int")


@pytest.fixture(scope="module")
def rows():
    rng, out = random.Random(21), []
    plans = {"a": (["Global", "food", None], 60, 90), "b": (["food", "tours"], 12, 30), "c": ([None], 5, 4), "d": (["tours", None], 9, 20),
             "one": (["food"], 1, 1), "flat": (["food"], 6, 45)}
    for uid, (categories, n, days) in plans.items():
        for _ in range(n):
            full = Decimal(50 if uid == "flat" else rng.choice([40, 45, 50, 55, 60]))
            cut = rng.choice([0, 0, 5, 10]) if uid != "flat" else 0
            out.append(dict(zip(COLUMNS, (
                "GYG", uid, len(out), f"u{rng.randrange(2)}", rng.choice(["T", "S"]), rng.choice(categories), START + dt.timedelta(rng.randrange(days)),
                rng.choice([None, 1, 2, 5, 9]), full, full - cut, cut > 0, None if uid == "c" else rng.choice([None, 100, 101, 120, 150]),
                None if uid in "cd" else rng.choice([None, 3, 7])))))
    return out


def by_product(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["uid"]].append(r)
    return dict(groups)


def main_category(rows):
    counts = Counter(r["category"] for r in rows)
    if "Global" in counts:
        return "Global"
    named = {c: n for c, n in counts.items() if c is not None}
    return min(named, key=lambda c: (-named[c], c)) if named else None


def primary_of(rows):
    return {uid: [r for r in group if r["category"] == main_category(group)] for uid, group in by_product(rows).items()}


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def clean(spark, rows):
    return frame(spark, rows).cache()


@pytest.fixture(scope="module")
def primary(spark, rows):
    return frame(spark, [r for group in primary_of(rows).values() for r in group]).cache()


def found(df, *names, key=("uid",)):
    """Selected values by key, with numbers rounded to floats."""
    def plain(v):
        return round(float(v), 6) if isinstance(v, (float, Decimal)) else v
    return {tuple(r[k] for k in key): tuple(plain(r[n]) for n in names) for r in df.collect()}


def mean(values):
    values = [float(v) for v in values if v is not None]
    return round(st.fmean(values), 6) if values else None


def first_best(rows, value):
    """Earliest date with the largest value."""
    return min(rows, key=lambda r: (-r[value], r["snapshot_date"]))["snapshot_date"]


def test_primary_category_and_rows(clean, rows):
    assert found(H.primary_category(clean), "primary_category", "rows") == {
        (u,): (main_category(g), len(primary_of(rows)[u])) for u, g in by_product(rows).items()}
    assert {r.ingest_seq for r in H.primary_rows(clean).collect()} == {r["ingest_seq"] for g in primary_of(rows).values() for r in g}


def test_product_summary(clean, rows):
    want = {}
    for uid, g in by_product(rows).items():
        days = [r["snapshot_date"] for r in g]
        reviews = [r["review_count"] for r in g if r["review_count"] is not None]
        want[(uid,)] = (len(g), min(days), max(days), mean(r["price"] for r in g), round(float(st.median(r["price"] for r in g)), 6),
                        float(max(r["price"] for r in g)), first_best(g, "price"), mean(reviews), max(reviews, default=None),
                        len({r["snapshot_date"] for r in g if r["discounted"]}), min(g, key=lambda r: (r["snapshot_date"], r["ingest_seq"]))["title"],
                        (max(days) - min(days)).days < 40)
    assert found(H.product_summary(clean), "rows", "first_date", "last_date", "mean_price", "median_price", "max_price", "max_price_date",
                 "mean_reviews", "max_reviews", "discounted_days", "title", "limited_data") == want


def test_price_trend(primary, rows):
    want = {}
    for uid, g in primary_of(rows).items():
        x, y = [r["snapshot_date"].toordinal() for r in g], [float(r["price"]) for r in g]
        spread = st.stdev(y) if len(y) > 1 else None
        slope = st.linear_regression(x, y).slope if len(set(x)) > 1 else None
        trend = "stable" if spread is None or spread < 1 else "rising" if slope > 0 else "falling" if slope < 0 else "fluctuating"
        want[(uid,)] = (min(y), max(y), mean(y), None if spread is None else round(spread, 6), None if slope is None else round(slope, 6), trend)
    assert found(H.price_trend(primary), "min_price", "max_price", "mean_price", "std_price", "slope", "trend") == want


def test_discount_stats(clean, rows):
    want = {}
    for uid, g in by_product(rows).items():
        cuts = [{**r, "cut": r["list_price"] - r["price"]} for r in g if r["discounted"]]
        if cuts:
            want[(uid,)] = (mean(r["cut"] for r in cuts), float(max(r["cut"] for r in cuts)), first_best(cuts, "cut"))
    assert found(H.discount_stats(clean), "mean_discount", "max_discount", "max_discount_date") == want


def test_daily_series(primary, rows):
    want = {}
    for uid, g in primary_of(rows).items():
        first, last = min(r["snapshot_date"] for r in g), max(r["snapshot_date"] for r in g)
        for i in range((last - first).days + 1):
            day = [r for r in g if r["snapshot_date"] == first + dt.timedelta(i)]
            want[uid, first + dt.timedelta(i)] = (mean(r["review_count"] for r in day), mean(r["booked"] for r in day))
    assert found(H.daily_series(primary), "mean_reviews", "mean_booked", key=("uid", "day")) == want


def test_review_velocity(primary, rows):
    want = {}
    for uid, g in primary_of(rows).items():
        g = [r for r in g if r["review_count"] is not None]
        if not g:
            continue
        days, counts = [r["snapshot_date"] for r in g], [r["review_count"] for r in g]
        span = (max(days) - min(days)).days
        months = defaultdict(list)
        for r in g:
            months[r["snapshot_date"].replace(day=1)].append(r["review_count"])
        speed = {m: (max(c) - min(c)) / calendar.monthrange(m.year, m.month)[1] for m, c in months.items()}
        best = min(speed, key=lambda m: (-speed[m], m))
        for m in speed:
            want[uid, m] = (round(speed[m], 6), round((max(counts) - min(counts)) / span, 6) if span else None, m == best)
    assert found(H.review_velocity(primary), "month_velocity", "velocity", "is_best_month", key=("uid", "month")) == want


def test_booking_summary(primary, rows):
    want = {}
    for uid, g in primary_of(rows).items():
        booked = [r for r in g if r["booked"] is not None]
        if booked:
            days, total = [r["snapshot_date"] for r in g], sum(r["booked"] for r in booked)
            want[(uid,)] = (total, round(total / ((max(days) - min(days)).days + 1), 2), max(r["booked"] for r in booked), first_best(booked, "booked"))
    assert found(H.booking_summary(primary), "total_booked", "per_day", "peak_booked", "peak_date") == want


def test_price_distribution(primary, rows):
    want = {}
    for uid, g in primary_of(rows).items():
        prices = [float(r["price"]) for r in g]
        n, low, high = min(30, len(set(prices))), min(prices), max(prices)
        if n > 1:
            width = (high - low) / n
            for i in range(1, n + 1):
                a, b = low + (i - 1) * width, low + i * width
                want[uid, i] = (round(a, 6), round(b, 6), sum(a - 1e-9 <= p < b - 1e-9 or i == n and p == high for p in prices))
    assert found(H.price_distribution(primary), "low", "high", "rows", key=("uid", "bin")) == want


def test_category_share(clean, rows):
    want = {}
    for uid, g in by_product(rows).items():
        counts = Counter(r["category"] for r in g)
        top = min(counts, key=lambda c: (-counts[c], c is None, c or ""))
        for c, n in counts.items():
            want[uid, c] = (n, round(n / len(g), 6), len(counts), top)
    assert found(H.category_share(clean), "rows", "share", "categories", "top_category", key=("uid", "category")) == want


def test_position_stats(clean, rows):
    groups = defaultdict(list)
    for r in rows:
        if r["position"] is not None:
            groups[r["uid"], r["category"]].append(r["position"])

    def at(values, q):
        values, place = sorted(values), q * (len(values) - 1)
        low = int(place)
        return round(values[low] + (place - low) * (values[min(low + 1, len(values) - 1)] - values[low]), 6)

    assert found(H.position_stats(clean), "mean_position", "q1", "median_position", "q3", "min_position", "max_position", key=("uid", "category")) == {
        k: (mean(v), at(v, 0.25), at(v, 0.5), at(v, 0.75), min(v), max(v)) for k, v in groups.items()}


def test_review_changes(primary, rows):
    want = {}
    for uid, g in primary_of(rows).items():
        g = sorted((r for r in g if r["review_count"] is not None), key=lambda r: (r["snapshot_date"], r["ingest_seq"]))
        steps = [(b["review_count"] - a["review_count"], b["snapshot_date"]) for a, b in zip(g, g[1:])]
        if g:
            size, day = min(steps, key=lambda s: (-s[0], s[1])) if steps else (None, None)
            want[(uid,)] = (size, day, sum(abs(s) <= 1 for s, _ in steps) if steps else None, g[-1]["review_count"])
    assert found(H.review_changes(primary), "largest_step", "largest_step_date", "small_steps", "closing_reviews") == want


def test_categories_and_discounts_of_listings(spark):
    day = dt.date(2024, 7, 1)
    listings = spark.createDataFrame(
        [(1, "GYG", " FOOD ", day, 10, None), (2, "Viator", "food", day, 10, 8), (3, "GYG", None, None, 10, None), (4, "GYG", "other", day, None, None)],
        "ingest_seq long, site string, category_raw string, snapshot_date date, list_price int, sale_price int")
    links = spark.createDataFrame([("GYG", "Food", "meals"), ("GYG", " food", "eating"), ("GYG", "Unknown", "rest"), ("Viator", "tours", "tours")],
                                  "site string, category_raw string, category string")
    assert {r.ingest_seq: r.category for r in H.map_categories(listings, links).collect()} == {1: "eating", 2: None, 3: "rest", 4: None}
    assert {r.ingest_seq: (r.price, r.discounted) for r in H.apply_discounts(listings).collect()} == {1: (10, False), 2: (8, True)}
