"""Removes passages and lines that an earlier document, or the same one, already holds.

A passage is any run of ``MIN_WORDS`` words or more, wherever it begins and ends; a line is
compared as a whole from ``MIN_LINE_WORDS`` on.  Case and punctuation do not count.  Comparing
the run at every word would take a row per word, so a first pass compares only marks: the run of
``MARK_WORDS`` words with the least hash inside each longer run.  Equal runs have equal marks,
so the second pass compares, exactly, just the runs whose mark stands in several places.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tourcast.functions.shipping import ship_by_value, worker_memo
from tourcast.llm.texts import Memo
from tourcast.session import materialize, remove_staged, stage

ship_by_value(__name__)

MIN_WORDS = 14
MIN_LINE_WORDS = 2  # a single word, such as a bracket or an answer, is part of its surroundings
MARK_WORDS = 6
SPANS = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()))
CHUNK = 2_000_000   # characters worked on at once, about
# Scripts written without spaces: each of their characters counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
CHARACTER = re.compile(f"[{UNSPACED}]")
WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
SPACE = re.compile(r"\s*")
EDGES = " \t\r\n.!?,;:\"'()[]«»“”„-*#"
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hash(word: str) -> int:
    """64 bits of a word without its case and outer punctuation; 0 if nothing else is in it."""
    word = word.lower().strip(EDGES)
    return (xxhash.xxh3_64_intdigest(word) or 1) if word else 0


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on."""
    count, factor = max(0, len(hashes) - size + 1), np.ones(1, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        factor = factor * FACTOR
        total += hashes[i:i + count] * factor
    return total


class Units:
    """The runs of ``size`` words and the shorter whole lines of some texts.

    ``start`` counts words from the beginning of the unit's text, ``owner``.  ``mark`` is the
    place of a run's mark in the same count; a line is its own mark, at ``-1 - start``.
    """

    def __init__(self, texts: list[str], hash_of: Memo, size: int):
        words, line_ends, text_ends = [], [], []
        for text in texts:
            if not text.isascii():
                text = CHARACTER.sub(r" \g<0> ", text)
            for line in text.split("\n"):
                words += line.split()
                line_ends.append(len(words))
            text_ends.append(len(words))
        hashes = np.fromiter(map(hash_of.__getitem__, words), np.uint64, len(words))
        used = np.flatnonzero(hashes)
        self.hashes, self.size = hashes[used], size
        line_ends, text_ends = np.searchsorted(used, line_ends), np.searchsorted(used, text_ends)
        owner = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
        begin = np.r_[0, text_ends][:-1]

        mark_words = min(MARK_WORDS, size)
        marks = run_hashes(self.hashes, mark_words)
        runs = np.flatnonzero(owner[:max(0, len(owner) - size + 1)] == owner[size - 1:])
        least = runs
        if len(runs):
            least = runs + np.lib.stride_tricks.sliding_window_view(marks, size - mark_words + 1).argmin(1)[runs]

        lines, length = np.r_[0, line_ends][:-1], np.diff(line_ends, prepend=0)
        short = (length >= MIN_LINE_WORDS) & (length < size)
        lines, length = lines[short], length[short]

        self.at = np.r_[runs, lines]
        self.length = np.r_[np.full(len(runs), size), length]
        self.owner = owner[self.at]
        self.start = self.at - begin[self.owner]
        self.mark = np.r_[least - begin[self.owner[:len(runs)]], -1 - self.start[len(runs):]]
        self.mark_hash = np.r_[marks[least], self._of_lines(self.hashes, lines, length)]

    @staticmethod
    def _of_lines(hashes: np.ndarray, lines: np.ndarray, length: np.ndarray) -> np.ndarray:
        total, factor = length.astype(np.uint64) * ~FACTOR, np.ones(1, np.uint64)
        for i in range(length.max(initial=0)):
            factor, inside = factor * FACTOR, length > i
            total[inside] += hashes[lines[inside] + i] * factor
        return total

    def digests(self, chosen: np.ndarray) -> list[np.ndarray]:
        """128 bits of each chosen unit, as two columns."""
        mixed = (self.hashes ^ (self.hashes >> np.uint64(29))) * ~(FACTOR << np.uint64(1))
        runs = chosen & (self.length == self.size)
        lines = chosen & ~runs
        return [np.r_[run_hashes(h, self.size)[self.at[runs]], self._of_lines(h, self.at[lines], self.length[lines])].view(np.int64)
                for h in (self.hashes, mixed)]


def _map_units(docs: DataFrame, size: int, rows_of, schema: str) -> DataFrame:
    """Rows that ``rows_of(units, batch)`` makes of ``docs``: the row of each in ``batch``, and further columns."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        hash_of = worker_memo("line_words", lambda: Memo(word_hash))
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            parts = np.cumsum(lengths, dtype=np.int64) // CHUNK
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                texts = [t or "" for t in part.column(1).to_pylist()]
                owner, *columns = rows_of(Units(texts, hash_of, size), part)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner)), *map(pa.array, columns)], names)

    return docs.mapInArrow(run, schema)


def _marks(units: Units, batch: pa.RecordBatch) -> list[np.ndarray]:
    # Neighbouring runs mostly share their mark.
    new = np.r_[True, (np.diff(units.mark) != 0) | (np.diff(units.owner) != 0)][:len(units.mark)]
    return [units.owner[new], units.mark[new].astype(np.int32), units.mark_hash[new].view(np.int64)]


def _marked(units: Units, batch: pa.RecordBatch) -> list[np.ndarray]:
    found = batch.column(2)
    place = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy()) << 32
    chosen = np.isin((units.owner << 32) + units.mark, place + found.flatten().to_numpy())
    order = np.r_[np.flatnonzero(chosen & (units.length == units.size)), np.flatnonzero(chosen & (units.length < units.size))]
    return [units.owner[order], units.start[order].astype(np.int32), units.length[order].astype(np.int32), *units.digests(chosen)]


def _repeated(rows: DataFrame, digest: list[str], place: Column) -> tuple[DataFrame, str]:
    """``rows`` whose ``digest`` stands in several places, with the ``first`` of these, and a folder to remove after use.

    Digests are counted with a map-side combine and only repeated ones are joined back, so a
    line that a third of all documents share is never gathered in one task.
    """
    # Staged, so that the join deals out both sides itself and can split a frequent digest.
    first = stage(rows.groupBy(*digest).agg(F.min(place).alias("first"), F.max(place).alias("last"))
                  .where("first != last").select(*digest, "first"), "first")
    return rows.join(rows.sparkSession.read.parquet(first), digest), first


def repeated_words(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``key``, ``starts`` and ``ends``: the words of each document that repeat an earlier place.

    The earliest place by (``key``, offset) is the one that stays.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    marks = stage(_map_units(docs, min_words, _marks, "id long, at int, mark long"), "marks")
    # Only whether places differ counts here, and numbers are aggregated without sorting.
    found, first_marks = _repeated(spark.read.parquet(marks), ["mark"], F.xxhash64("id", "at"))
    found = found.groupBy("id").agg(F.collect_list("at").alias("found"))
    units = stage(_map_units(docs.join(found, "id"), min_words, _marked, "id long, at int, length int, high long, low long"), "units")
    remove_staged(spark, marks, first_marks)
    # Where a run overlaps its own first place, as in "no no no", that place stays whole.
    kept = F.when(F.col("first.id") == F.col("id"), F.col("first.at") + F.col("length")).otherwise(0)
    place = F.struct("id", "at")
    repeats, first_units = _repeated(spark.read.parquet(units), ["high", "low"], place)
    words = materialize(
        repeats.where(place != F.col("first"))
        .select("id", F.greatest("at", kept).alias("start"), (F.col("at") + F.col("length")).alias("end"))
        .groupBy(F.col("id").alias(key)).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    remove_staged(spark, units, first_units)
    return words


def spans_of(text: str, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Characters taken up by the words from each start to before its end, with the white space after them.

    A line break stays if text before it on its line does.
    """
    words = [m.span() for m in WORD.finditer(text) if m[0].lower().strip(EDGES)]
    count = len(words)
    held = np.cumsum(np.bincount(np.minimum(starts, count), minlength=count + 1)
                     - np.bincount(np.minimum(ends, count), minlength=count + 1)) > 0
    borders = np.flatnonzero(np.diff(held, prepend=False)).tolist()
    spans = []
    for a, b in zip(borders[::2], borders[1::2]):
        start, last = words[a][0], words[b - 1][1]
        end = SPACE.match(text, last).end()
        if text[text.rfind("\n", 0, start) + 1:start].strip() and (line_end := text.find("\n", last, end)) >= 0:
            end = line_end
        spans.append((start, end))
    return spans


@F.pandas_udf(StructType().add("text", StringType()).add("removed", SPANS))
def _without(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    texts, removed = [], []
    for t, s, e in zip(text, starts, ends):
        spans = [] if t is None or s is None else spans_of(t, s, e)
        if spans:
            t = "".join(t[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(t)]))
        texts.append(t)
        removed.append([{"start": a, "end": b} for a, b in spans])
    return pd.DataFrame({"text": pd.Series(texts, dtype=object), "removed": pd.Series(removed, dtype=object)})


# Else a filter on the result would cut every text a second time, in workers of its own.
_without = _without.asNondeterministic()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated passages and lines in ``text``, and the removed spans in ``removed``.

    ``removed`` is an array of ``start`` and ``end`` offsets into the original text, empty
    where nothing was removed.  ``key`` names a text: rows equal in it count as one document,
    and rows without it stay as they are.  Null texts stay null.  A column called ``removed``
    is replaced; others pass through.
    """
    words = repeated_words(docs, key, text, min_words).select(key, F.struct("starts", "ends").alias("removed"))
    joined = docs.drop("removed").join(words, key, "left")
    cut = joined.withColumn("removed", _without(F.col(text), F.col("removed.starts"), F.col("removed.ends")))
    return cut.withColumn(text, F.col("removed.text")).withColumn("removed", F.col("removed.removed"))
