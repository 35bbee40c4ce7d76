"""Registry merges and upserts, and the subscription change log, on small rows."""

import datetime as dt

from pyspark.sql import functions as F

from tourcast.operators import registry as R
from tourcast.sources import layers

D = dt.date
REG = ("uid string, site string, title string, url string, city string, supplier string, supplier_status string, "
       "review_count long, first_seen date, last_seen date")
LST = "ingest_seq long, uid string, site string, title string, url string, city string, review_count long, snapshot_date date"


def registry(spark):
    return spark.createDataFrame([
        ("t1", "GYG", "Walk", "u1", "Rome", "Roma", "found", 5, D(2024, 1, 1), D(2024, 2, 1)),
        ("t2", "GYG", "Bike", "u2", "Rome", None, "ToDo", None, D(2024, 1, 1), D(2024, 1, 5))], REG)


def listings(spark):
    return spark.createDataFrame([
        (1, "t1", "GYG", "Walk!", "u1", "Rome", None, D(2024, 7, 1)), (2, "t1", "GYG", "W", "u1", "Rome", 9, D(2024, 7, 1)),
        (3, "t3", "GYG", "Boat", "u3", "Rome", 4, D(2024, 7, 1)), (4, "t2", "GYG", "Bike", "u2", "Rome", 7, D(2024, 6, 1)),
        (5, None, "GYG", "x", None, "Rome", 1, D(2024, 7, 1))], LST)


def test_merge_registry(spark):
    merged = {r.uid: r for r in R.merge_registry(registry(spark), listings(spark), "2024-07-01").collect()}
    assert set(merged) == {"t1", "t2", "t3"}
    assert merged["t1"].review_count == 5 and merged["t1"].last_seen == D(2024, 7, 1)
    assert merged["t1"].title == "Walk" and merged["t1"].is_new is False
    assert merged["t2"].last_seen == D(2024, 1, 5) and merged["t2"].review_count is None
    assert merged["t3"].supplier_status == "ToDo" and merged["t3"].first_seen == D(2024, 7, 1) and merged["t3"].is_new


def test_merge_is_idempotent(spark):
    once = R.merge_registry(registry(spark), listings(spark), "2024-07-01").select(*R.REGISTRY_COLUMNS)
    twice = R.merge_registry(once, listings(spark), "2024-07-01").select(*R.REGISTRY_COLUMNS)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_versioned_upsert_never_deletes(spark, scratch):
    target = f"{scratch}/published"
    layers.upsert_table(spark, registry(spark), target, ["uid"])
    change = registry(spark).filter("uid = 't1'").withColumn("title", F.lit("New"))
    layers.upsert_table(spark, change, target, ["uid"])
    cur = {r.uid: r.title for r in layers.read_current(spark, target).collect()}
    assert cur == {"t1": "New", "t2": "Bike"}


def test_prepare_registry_export(spark):
    reg = spark.createDataFrame([
        ("a", "GYG", None, "u1", "Zürich", None, "ToDo", None, D(2024, 1, 1), D(2024, 1, 1)),
        ("a", "GYG", "T", "u0", "Rome", "S", "found", 3, D(2024, 1, 1), D(2024, 1, 1)),
        ("b", "GYG", "T", "u", "Ro", "S", "found", 3, D(2024, 1, 1), D(2024, 1, 1))], REG)
    out = {r.uid: r for r in R.prepare_registry_export(reg).collect()}
    assert set(out) == {"a"} and out["a"].url == "u0"


SUB = ("site string, url string, viewer string, city string, adults int, language string, frequency_type string, "
       "days_in_future int, interval_days int, occurrences_per_week int, occurrences_per_month int, "
       "times_per_day int, run_day string, extract_hours boolean")


def test_write_layer_modes_and_read_history(spark, scratch):
    import datetime as dt

    import pytest

    from tourcast.sources import layers
    d1, d2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    schema = "site string, uid string, city string, snapshot_date date, list_price double, extra string"
    first = spark.createDataFrame([("GYG", "t1", "Rome", d1, 10.0, "a")], schema)
    again = spark.createDataFrame([("GYG", "t1", "Rome", d1, 99.0, "b"), ("GYG", "t2", "Paris", d2, 20.0, "c")], schema)
    path = f"{scratch}/refined"
    layers.write_layer(first, path, ["site", "snapshot_date"], mode="skip")
    layers.write_layer(again, path, ["site", "snapshot_date"], mode="skip")
    got = sorted((r.uid, r.list_price) for r in spark.read.parquet(path).collect())
    assert got == [("t1", 10.0), ("t2", 20.0)]
    layers.write_layer(again.filter("uid = 't1'"), path, ["site", "snapshot_date"], mode="overwrite")
    layers.write_layer(first, path, ["site", "snapshot_date"], mode="append")
    got = sorted((r.uid, r.list_price) for r in spark.read.parquet(path).collect())
    assert got == [("t1", 10.0), ("t1", 99.0), ("t2", 20.0)]
    rome = layers.read_history(spark, path, city="Rome")
    assert "extra" not in rome.columns and sorted(r.list_price for r in rome.collect()) == [10.0, 99.0]
    with pytest.raises(FileNotFoundError):
        layers.read_history(spark, f"{scratch}/missing")
