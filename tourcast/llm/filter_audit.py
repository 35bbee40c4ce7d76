"""What each filter of a cleaning chain removes, alone and in every order of the chain.

A document that fails several filters is removed by whichever comes first, so what a filter
seems to remove depends on its place.  The audit treats removal as a cooperative game: the worth
of a coalition of filters is the number of documents that fail at least one of them.  Worths are
summed per part of the corpus for all coalitions, and the game's potential follows by recursion
from smaller coalitions to larger ones.  A filter's Shapley value, its removals averaged over all
orders, is the potential of all filters less that of all others.  Differences between the worths
of coalitions give every step of every order, so no order is ever run.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcast.functions.shipping import ship_by_value
from tourcast.session import materialize

ship_by_value(__name__)

FILTERS = "ABCDE"
CAPITALS, SYMBOLS = bytes(range(65, 91)), b"#$%&*|"


def failed_rules(text: bytes, n_chars: int) -> int:
    """Bits 0 to 3 for filters A to D: few words, few different words, capitals, symbols."""
    words = text.split()
    return ((len(words) < 200)
            | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * n_chars) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def failures(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``part, failed, n, good, toxic``: documents by the set of filters they fail.

    Bit i of ``failed`` stands for the i-th of ``FILTERS``:

    - A: under 200 words (words are separated by space and ``\\t`` to ``\\r``),
    - B: less than half of the words are different,
    - C: more than 2 percent of the characters are A-Z,
    - D: one of ``#$%&*|`` occurs,
    - E: a document of smaller key has the same text.

    Null texts are empty ones and a null part is the empty string.  Documents without a key come
    after all others.  If the row of least key is repeated, its copies fail E.  ``labels`` holds
    ``quality`` and ``toxic`` for some keys; a key labelled twice counts once, as 1 if either is.
    """
    def judge(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column(2), "")
            raw = texts.cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(batch.column(1), ""),
                 pa.array(map(failed_rules, raw, pc.utf8_length(texts).to_pylist()), pa.int32()),
                 pa.array(map(xxhash.xxh3_128_digest, raw), pa.binary())],
                ["key", "part", "failed", "digest"])

    kind = docs.schema[key].dataType.simpleString()
    judged = (docs.select(F.col(key).alias("key"), F.col(part).cast("string").alias("part"), F.col(text).cast("string").alias("text"))
              .mapInArrow(judge, f"key {kind}, part string, failed int, digest binary"))
    marks = labels.groupBy(F.col(key).alias("key")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    judged = materialize(judged.join(marks, "key", "left").fillna(0, ["good", "toxic"]))

    # Equal texts fail A to D alike, so it is enough to find the first one of each text:
    # everything is counted as a copy, then the first ones are moved to the documents that pass E.
    counted = ("part", "failed", "good", "toxic")
    copy = 1 << FILTERS.index("E")
    first = (judged.groupBy("digest").agg(F.min(F.struct(F.col("key").isNull(), "key", *counted)).alias("first"))
             .select([F.col(f"first.{c}") for c in counted]))
    everything = judged.groupBy(*counted).count().withColumn("failed", F.col("failed") + copy)
    moved = first.groupBy(*counted).count()
    cells = everything.unionByName(moved).unionByName(
        moved.withColumns({"failed": F.col("failed") + copy, "count": -F.col("count")}))
    return cells.groupBy("part", "failed").agg(
        F.sum("count").alias("n"), F.sum(F.col("good") * F.col("count")).alias("good"),
        F.sum(F.col("toxic") * F.col("count")).alias("toxic"))


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of ``filters`` (one letter each) and step, from ``failures``.

    ``kept`` documents remain after the step, ``removed`` go in it, ``redundant`` ones fail its
    filter but went earlier, ``unique_fails`` fail no other filter.  ``good_lost`` and
    ``toxic_lost`` are the good and the toxic ones removed.  ``shapley`` is what the step's
    filter removes, summed over all orders.  An empty table gives no rows.
    """
    n, orders = len(filters), factorial(len(filters))
    everyone = (1 << n) - 1
    worth = (cells.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everyone))))
             .withColumn("hit", (F.col("failed").bitwiseAND(F.col("coalition")) != 0).cast("long"))
             .groupBy("part", "coalition").agg(F.sum("n").alias("total"), *[
                 F.sum(F.col("hit") * F.col(c)).alias(c) for c in ("n", "good", "toxic")])
             .groupBy("part").agg(F.first("total").alias("total"), F.array_sort(F.collect_list(
                 F.struct("coalition", "n", "good", "toxic"))).alias("worth")))
    # Potentials are multiplied by the number of orders, which keeps them whole numbers.
    potential = F.expr(f"""aggregate(sequence(1, {everyone}), array(0L), (p, s) -> concat(p, array(
        ({orders}L * worth.n[s] + aggregate(sequence(0, {n - 1}), 0L, (t, i) ->
            t + if(s & shiftleft(1, i) != 0, p[s - (s & shiftleft(1, i))], 0L))) div bit_count(s))))""")
    steps = (worth.withColumn("potential", potential)
             .withColumn("filter_order", F.explode(F.lit(["".join(o) for o in permutations(filters)])))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
             .withColumn("own", F.expr(f"shiftleft(1, locate(substring(filter_order, step, 1), '{filters}') - 1)"))
             .withColumn("after", F.expr(f"""aggregate(sequence(1, step), 0, (m, i) ->
                 m | shiftleft(1, locate(substring(filter_order, i, 1), '{filters}') - 1))"""))
             .withColumn("before", F.col("after") - F.col("own")))
    return steps.selectExpr(
        "part", "filter_order", "step", "total - worth.n[after] AS kept", "worth.n[after] - worth.n[before] AS removed",
        "worth.n[own] - worth.n[after] + worth.n[before] AS redundant",
        f"worth.n[{everyone}] - worth.n[{everyone} - own] AS unique_fails",
        "worth.good[after] - worth.good[before] AS good_lost", "worth.toxic[after] - worth.toxic[before] AS toxic_lost",
        f"potential[{everyone}] - potential[{everyone} - own] AS shapley")
