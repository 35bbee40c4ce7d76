"""Helpers shared by the text operators: column maps over Arrow batches and bounded memos."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tourcast.functions.shipping import ship_by_value

ship_by_value(__name__)


class Memo(dict):
    """Results of ``compute`` by key, for the keys met most lately.

    Keys move to the young half when used; once that is full it becomes the old half and the
    former old half is dropped.  Long keys are computed every time, so memory is bounded.
    """

    def __init__(self, compute: Callable, half: int = 150_000, longest: int = 64):
        super().__init__()
        self.compute, self.half, self.longest, self.old = compute, half, longest, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
            if len(key) > self.longest:
                return value
        if len(self) >= self.half:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


def in_share(key: Column, share: Column) -> Column:
    """Whether a hash of ``key`` falls in the given share of all hashes, however small."""
    return F.xxhash64(key) / F.lit(2.0**64) + 0.5 < share


def map_texts(docs: DataFrame, key: str, text: str, rows_of: Callable, schema: str) -> DataFrame:
    """Rows that ``rows_of(keys, texts)`` makes of each Arrow batch of two columns.

    ``rows_of`` gets the keys as an Arrow array and the texts as a list of strings (null
    texts come as empty ones) and returns the output columns in the order of ``schema``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            columns = rows_of(batch.column(0), texts)
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, target)],
                schema=target)

    target = to_arrow_schema(StructType.fromDDL(schema))
    return docs.select(F.col(key), F.col(text)).mapInArrow(run, schema)
