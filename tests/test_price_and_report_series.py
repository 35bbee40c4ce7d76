"""Forward prices from capture to capture, and the daily series of report requests, on made-up rows."""

import datetime as dt
from decimal import Decimal

from tourcast.operators import quotes, report

DAY = dt.date(2024, 8, 1)


def test_changes_are_counted_between_priced_captures(spark):
    def capture(hour, *prices, option="o", day=DAY):
        return [("GYG", "p", option, "en", 2, day, dt.datetime(2024, 7, 1, hour), p and Decimal(p)) for p in prices]

    rows = [*capture(1, "50.00", "70.00", None), *capture(2, None), *capture(3, "50.00"), *capture(4, "60.00"), *capture(4, "60.00"),
            *capture(1, None, option=None), *capture(1, "0.00", option="free"), *capture(2, "5.00", option="free"), *capture(1, "9.00", day=None)]
    schema = "site string, uid string, tour_option string, language string, adults int, travel_date date, captured_at timestamp_ntz, price_per_person decimal(12,2)"
    got = {r.tour_option: tuple(r)[6:] for r in quotes.price_history(spark.createDataFrame(rows, schema)).collect()}
    d = Decimal
    assert got == {"o": (4, d("50.00"), d("60.00"), d("50.00"), d("60.00"), 1, 20.0), None: (1, None, None, None, None, 0, None),
                   "free": (2, d("0.00"), d("5.00"), d("0.00"), d("5.00"), 1, 0.0)}


def test_series_of_a_request(spark):
    def row(request, day, category, price, full, position, reviews, booked):
        return (request, "GYG", "p", DAY + dt.timedelta(day), category, Decimal(price), Decimal(full), price != full, position, reviews, booked)

    clean = spark.createDataFrame([
        row(1, 0, "Global", "10", "10", 3, 100, None), row(1, 0, "Global", "20", "20", None, None, None),
        row(1, 2, "Global", "30", "40", 5, 106, 7), row(1, 1, "food", "8", "10", 1, 999, 99),
        row(2, 5, "food", "8", "8", None, None, None)],
        "request_id long, site string, uid string, snapshot_date date, category string, price decimal(12,2), list_price decimal(12,2), "
        "discounted boolean, position int, review_count long, booked int")
    got = {(r.request_id, r.series, (r.day - DAY).days): r.value for r in report.request_series(clean).collect()}
    assert got == {(1, "price", 0): 15.0, (1, "price", 2): 30.0, (1, "position", 0): 3.0, (1, "position", 2): 5.0,
                   (1, "discount", 1): 2.0, (1, "discount", 2): 10.0,
                   (1, "reviews", 0): 100.0, (1, "reviews", 1): None, (1, "reviews", 2): 106.0,
                   (1, "bookings", 0): None, (1, "bookings", 1): None, (1, "bookings", 2): 7.0,
                   (2, "price", 5): 8.0, (2, "reviews", 5): None}
