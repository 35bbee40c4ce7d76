"""Similarity join of documents on the Jaccard similarity of their word shingles.

A grouped prefix join.  Shingles are ordered by their rarest word, which none can outnumber;
a fixed-size sketch counts the words of all documents.  Two sets that are similar enough must
share one of their first shingles, so only these *prefixes* are indexed.  Documents equal in size
and prefix form one group and are indexed once; groups that meet under a shingle are expanded to
their members.

Members that meet are first tested by a parity bitmap, which never rejects a similar pair.
Of the pairs left under one shingle only as many are passed on as can change the result: links
are needed to find which documents belong together, not every pair of a thousand copies.  They
are verified on the whole sets.  At first each group is compared under one shingle only, which
joins most copies; then under all, where members already joined need no more pairs.  Where a pair
fails, the next candidates between its two sides follow, until none is left, so no link between
groups is lost.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcast.functions.shipping import ship_by_value
from tourcast.operators.components import components
from tourcast.llm.texts import map_texts
from tourcast.session import materialize, remove_staged, stage

ship_by_value(__name__)

SKETCH_BITS = 18   # the sketch counts words in 2**18 buckets
BLOCK = 2000       # members of a shingle compared in one go; more are split into blocks


def _word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; A-Z are lower-cased, words separated by space and ``\\t`` to ``\\r``."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def _runs(h: np.ndarray, words: int) -> np.ndarray:
    """A hash of the ``words`` words from each on, or of all if there are fewer."""
    width = min(words, len(h))
    mixed = np.full(len(h) - width + 1 if width else 0, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - width + 1 + k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _distinct(values: np.ndarray) -> np.ndarray:
    """What ``np.unique`` returns, in a third of its time for arrays as short as these."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][:len(values)]]


def shingles(text: str, words: int) -> np.ndarray:
    """The set of ``words``-word shingles as sorted 64-bit hashes.

    A shorter text is one shingle, a blank one has none.
    """
    return _distinct(_runs(_word_hashes(text), words))


def parity_bits(hashes: np.ndarray, percent: int = 80) -> bytes:
    """One bit per bucket: whether an odd number of hashes falls in it.

    Two bitmaps differ in no more bits than their sets differ in members.  Unrelated sets differ in
    about half of the bits, so five times the bits in which similar ones may differ tell them apart.
    The size is a power of two; ``_differing`` folds the larger onto the smaller.
    """
    allowed = 2 * len(hashes) * (100 - percent) // (100 + percent)
    size = max(64, 1 << (5 * allowed).bit_length())
    odd = np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _differing(a: tuple, b: tuple) -> int:
    (x, m), (y, n) = (a, b) if a[1] <= b[1] else (b, a)
    while n > m:
        n //= 2
        y = (y >> n) ^ (y & ((1 << n) - 1))
    return (x ^ y).bit_count()


def _signatures(docs: DataFrame, key: str, text: str, words: int, percent: int) -> str:
    """Stage id, set size, digest of the set, prefix, digest of size and prefix, and bitmap."""
    spark, shift = docs.sparkSession, np.uint64(64 - SKETCH_BITS)

    def count(batches):
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for t in batch.column(0).to_pylist():
                # Buckets hit twice by one text count once, which is good enough for an order.
                total[(_word_hashes(t or "") >> shift).astype(np.int64)] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    sketch = (docs.select(text).mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts[sketch["bucket"].to_numpy()] = sketch["n"].to_numpy()
    levels = spark.sparkContext.broadcast((4 * np.log2(1 + counts)).astype(np.uint8))  # of fixed size

    def sign(keys, texts):
        out = []
        for k, t in zip(keys.to_pylist(), texts):
            h = _word_hashes(t)
            runs = _runs(h, words)
            s = _distinct(runs)
            n, first = len(s), s
            if n:
                level = levels.value[(h >> shift).astype(np.int64)]
                rarest = level[:len(runs)]
                for i in range(1, len(h) - len(runs) + 1):
                    rarest = np.minimum(rarest, level[i:i + len(runs)])
                # By the level of the rarest word, then by hash.
                order = _distinct((rarest.astype(np.uint64) << np.uint64(56)) | (runs >> np.uint64(8)))
                first = order[:n + (-n * percent // 100) + 1]
            ordered = first.view(np.int64)
            out.append((k, n, xxhash.xxh3_128_digest(s.tobytes()), ordered,
                        xxhash.xxh3_128_digest(b"%d:" % n + ordered.tobytes()), parity_bits(s, percent)))
        return list(zip(*out)) or [[]] * 6

    return stage(map_texts(docs, key, text, sign,
                           "id long, n int, set binary, prefix array<long>, `group` binary, bits binary"), "signatures")


def _grouped(members: DataFrame) -> DataFrame:
    """``members`` with the least id of their group, ``head``; only that one keeps ``size`` and ``prefix``."""
    groups = members.groupBy("group").agg(F.min("id").alias("head"), F.count("*").alias("size"))
    leads = F.col("id") == F.col("head")
    return members.join(groups, "group").select("id", "n", "bits", "head", F.when(leads, F.col("size")).alias("size"),
                                                F.when(leads, F.col("prefix")).alias("prefix"))


def _places(grouped: DataFrame) -> DataFrame:
    """``token, head, members``: the groups under each prefix shingle that several members share."""
    places = grouped.where("size > 0").select("head", "size", F.posexplode("prefix").alias("at", "token"))
    # A group that meets no other is compared within itself, under its first shingle.
    shared = (places.groupBy("token").agg(F.count("*").alias("groups"), F.sum("size").alias("members"),
                                          F.max(F.when(F.col("at") == 0, F.col("size"))).alias("inner"))
              .where("groups > 1 or inner > 1").select("token", "members"))
    return places.select("token", "head").join(shared, "token")


def _distinct_places(places: DataFrame) -> DataFrame:
    """``places`` without the shingles under which just the same groups meet as under another one."""
    met = places.groupBy("token").agg(F.count("*").alias("groups"), F.bit_xor(F.xxhash64("head")).alias("x"),
                                      F.bit_xor(F.xxhash64("head", F.lit(1))).alias("y"))
    return places.join(met.groupBy("groups", "x", "y").agg(F.min("token").alias("token")).select("token"), "token")


def _meetings(places: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` under each of their ``places``, in blocks ``token, i, j`` of bounded size."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (places.join(members, "head")
            .withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("token", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    "n", "id", "own", "label", "failed", "bits"))


def _may_link(rows: list[tuple], across: bool, percent: int, turn: int):
    """Pairs among the members of one block that are worth verifying; see ``_candidates``."""
    first, tried = {}, {}
    parent = [first.setdefault(r[3], x) for x, r in enumerate(rows)]
    if len(first) == 1:
        return
    bits = [(int.from_bytes(r[5], "little"), 8 * len(r[5])) for r in rows]

    def root(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for y, (n, b, side, label, failed, _) in enumerate(rows):
        for x in range(y - 1, -1, -1):
            m, a, other, old, missed, _ = rows[x]
            if 100 * m < percent * n:
                break
            if across and side == other or label == old or b in missed or a in failed:
                continue
            sides = (min(label, old), max(label, old))
            if tried.get(sides, 0) >= 16 ** (turn - 1) if turn > 1 else root(x) == root(y):
                continue
            # An overlap i is enough if 100 i >= percent (m + n - i).
            if _differing(bits[x], bits[y]) * (100 + percent) <= (100 - percent) * (m + n):
                parent[root(x)] = root(y)
                tried[sides] = tried.get(sides, 0) + 1
                yield min(a, b), max(a, b)


def _candidates(meetings: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs ``a < b`` to verify in this turn.

    In the first two turns they form trees over the labels that may be similar.  Later, up to
    ``16 ** (turn - 1)`` pairs follow between any two labels.  Pairs that have failed are left out.
    """
    def run(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = set()
        for (_, i, j), members in groupby(rows, key=lambda r: r[:3]):
            found.update(_may_link([r[3:] for r in members], i != j, percent, turn))
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
                found.clear()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    block = ("token", "i", "j")
    return (meetings.repartition(*block).sortWithinPartitions(*block, "n", "id")
            .mapInArrow(run, "a long, b long").distinct())


def _verified(pairs: DataFrame, docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """``a, b, linked``: the pairs compared on their whole sets."""
    ids = pairs.select(F.col("a").alias(key)).union(pairs.select("b")).distinct()

    def rows(keys, texts):
        return [keys, [shingles(t, words).view(np.int64) for t in texts]]

    sets = map_texts(docs.select(key, text).join(ids, key, "left_semi"), key, text, rows, "id long, s array<long>")
    common = F.size(F.array_intersect("x.s", "y.s"))
    return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.id")).join(sets.alias("y"), F.col("b") == F.col("y.id"))
            .select("a", "b", (100 * common >= percent * (F.size("x.s") + F.size("y.s") - common)).alias("linked")))


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                 percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every document.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``percent`` percent; ``component_id`` is the least key reachable by links.  Texts without
    words, null ones included, have no shingles and are linked with nothing.  Keys are whole
    numbers that name a text; a repeated row gets the same result twice.
    """
    spark = docs.sparkSession
    signatures = _signatures(docs, key, text, words, percent)
    signed = spark.read.parquet(signatures)
    classes = signed.where("n > 0").groupBy("set").agg(F.min("id").alias("first"))
    members = (signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
               .dropDuplicates(["id"]))
    grouped = stage(_grouped(members), "members")
    shared = stage(_places(spark.read.parquet(grouped)), "shared")
    met = stage(_distinct_places(spark.read.parquet(shared)), "places")
    remove_staged(spark, shared)
    members, places = spark.read.parquet(grouped).select("id", "head", "n", "bits"), spark.read.parquet(met)
    none = F.array().cast("array<long>")
    compared = members.withColumns({"label": F.col("id"), "failed": none})
    # The most common shingle of each group, the same one for most copies of a text.
    at = places.groupBy("head").agg(F.max(F.struct("members", "token")).alias("most")).select("head", "most.*")
    tried, turn = [], 0
    while True:
        pairs = stage(_candidates(_meetings(at, compared), percent, turn), "pairs")
        tried.append(stage(_verified(spark.read.parquet(pairs), docs, key, text, words, percent), "verified"))
        remove_staged(spark, pairs)
        verified = spark.read.parquet(*tried)
        labels = materialize(components(verified.where("linked").select("a", "b")))
        if turn and spark.read.parquet(tried[-1]).where("not linked").isEmpty():
            break
        failed = verified.where("not linked").groupBy(F.col("a").alias("id")).agg(F.collect_set("b").alias("failed"))
        compared = (members.join(labels.withColumnRenamed("node", "id"), "id", "left").join(failed, "id", "left")
                    .withColumn("label", F.coalesce("component", "id")).withColumn("failed", F.coalesce("failed", none)))
        at, turn = places, turn + 1
    remove_staged(spark, grouped, met, *tried)
    found = signed.select("id", "n", "set").join(classes, "set", "left").join(
        labels.withColumnRenamed("node", "first"), "first", "left")
    return found.select(F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"),
                        F.coalesce("component", "first", "id").alias("component_id"))
