"""Versioned tables when jobs break off or meet, and the history store by city."""

import pytest
from pyspark.sql import functions as F

from tourcast.sources import history_store, layers


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_write_that_breaks_off_changes_nothing(spark, scratch):
    failing = spark.range(4).select("id", F.when(F.col("id") == 3, F.raise_error(F.lit("broken off"))).otherwise(F.lit("x")).cast("string").alias("v"))
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    for before in ([], [(1, "a"), (2, "b")]):
        with pytest.raises(Exception, match="broken off"):
            layers.upsert_table(spark, failing, scratch, ["id"])
        assert layers.has_versions(spark, scratch) == bool(before)
        layers.upsert_table(spark, good, scratch, ["id"])
        assert rows(layers.read_current(spark, scratch)) == [(1, "a"), (2, "b")]


def test_a_faster_writer_loses_nothing(spark, scratch):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    layers.write_version(table, scratch)
    calls = []

    def change(current):
        calls.append(1)
        if len(calls) == 1:  # another job publishes while this one is at work
            layers.upsert_table(spark, spark.createDataFrame([(3, "other")], "id long, v string"), scratch, ["id"])
        return layers.upsert(current, spark.createDataFrame([(1, None)], "id long, v string"), ["id"])

    old = layers.read_current(spark, scratch)
    layers.update_table(spark, scratch, change)
    assert len(calls) == 2
    assert rows(layers.read_current(spark, scratch)) == [(1, None), (2, "b"), (3, "other")]
    assert rows(old) == [(1, "a"), (2, "b")]


def test_history_comes_back_city_by_city(spark, scratch):
    cities = ["Rome", "rome", " Rome ", "", None, "São Paulo", "a/b=c%", "New-York"]
    listings = spark.createDataFrame([(i, cities[i % 8], None if i % 3 else f" t{i}é") for i in range(40)], "ingest_seq long, city string, title string")
    history_store.write_cities(listings, scratch)
    history_store.write_cities(listings, scratch)
    assert rows(history_store.read_cities(spark, scratch, history_store.stored_cities(spark, scratch))[0]) == rows(listings)
    for city in cities:
        found, unknown = history_store.read_cities(spark, scratch, [city])
        assert rows(found) == rows(listings.where(F.col("city").eqNullSafe(F.lit(city)))) and unknown.count() == 0
    history_store.write_cities(listings.where("city = 'Rome' AND ingest_seq > 8"), scratch)
    found, unknown = history_store.read_cities(spark, scratch, ["Rome", "Atlantis", "rome"])
    assert {r.ingest_seq for r in found.collect()} == {16, 24, 32} | {1, 9, 17, 25, 33}
    assert [r.city for r in unknown.collect()] == ["Atlantis"]
