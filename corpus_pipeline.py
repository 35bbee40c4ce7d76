"""Turns the table of documents into packed training sequences, stage by stage.

Each stage reads what its predecessor kept from Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourcast.llm import queries
from tourcast.session import materialize, remove_staged, stage
from tourcast.tables import read_table

STAGES = [
    ("toxicity", queries.drop_toxic),
    ("quality rules", queries.drop_low_quality),
    ("near duplicates", queries.drop_similar),
    ("repeated passages", queries.drop_repeats),
    ("packing", queries.pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    *filters, (_, last) = STAGES
    held = None
    for _, step in filters:
        path = stage(step(spark, docs, tables_dir), "corpus")
        if held:
            remove_staged(spark, held)
        docs, held = spark.read.parquet(path), path
    packed = materialize(last(spark, docs, tables_dir))
    remove_staged(spark, held)
    return packed
