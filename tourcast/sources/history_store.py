"""A store of refined listings that is kept and replaced city by city.

Folders are named by a digest of the city's exact text, so spaces, accents, an empty or a missing
name are all told apart and no name is changed by the file system.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcast.sources.layers import write_partitions

FOLDER = "city_key"


def _folder(city):
    return F.coalesce(F.sha1(city), F.lit("none"))


def write_cities(listings: DataFrame, path: str) -> None:
    """Replace the history of every city in ``listings`` by its rows there; other cities stay.

    Writing the same rows again leaves the store as it was.
    """
    write_partitions(listings.withColumn(FOLDER, _folder(F.col("city"))), path, [FOLDER])


def stored_cities(spark: SparkSession, path: str) -> DataFrame:
    """The cities that the store holds."""
    return spark.read.parquet(path).select("city").distinct()


def read_cities(spark: SparkSession, path: str, cities: Iterable[str | None] | DataFrame) -> tuple[DataFrame, DataFrame]:
    """The history of the named cities, and those of them that the store doesn't hold.

    Only the folders of these cities are read.  ``cities`` is a few names or a table with a column ``city``.
    """
    if not isinstance(cities, DataFrame):
        cities = spark.createDataFrame([(c,) for c in cities], "city string")
    asked = cities.select("city").distinct().withColumn(FOLDER, _folder(F.col("city")))
    stored = spark.read.parquet(path)
    rows = stored.join(asked.select(FOLDER), FOLDER, "left_semi").drop(FOLDER)
    return rows, asked.join(stored.select(FOLDER), FOLDER, "left_anti").select("city")
