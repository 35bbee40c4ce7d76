"""Packs tokenised documents into as few sequences of a fixed length as it can.

Hierarchical best fit.  Longer documents are cut into full sequences and a rest.  Each
partition packs its pieces by best fit, longest first.  Sequences that are nearly full are done;
the others go on as items that are packed again with those of other partitions, in groups of
bounded size and fewer groups each round, until one group is left or nothing fits any more.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcast.functions.shipping import ship_by_value
from tourcast.llm.encoding import BYTES_PER_ID, WITHOUT_SPACE, share_tokenizer, worker_encoder
from tourcast.session import stage

ship_by_value(__name__)

CAPACITY = 4096
NEARLY_FULL = 4096 - 8  # tokens from which a sequence is done
REMEMBERED = 40_000_000  # bytes of words and ids that a worker keeps, twice
BLOCK = 100_000         # pieces packed together inside a partition
GROUP = 20_000          # sequences packed together in later rounds, on average


def best_fit(sizes: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: longest items first, each into the fullest bin with room."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by room left
    rooms, opened = 0, 0                                            # bit r: some bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, opened
            opened += 1
        bins[item], offsets[item] = chosen, capacity - room
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets


def _pieces(docs: DataFrame, tokenizer: str, key: str, text: str, end_id: int) -> str:
    """Stage ``key, piece, start, length, ids_crc32, bin, offset, used``: pieces packed by partition."""
    shared, end = share_tokenizer(docs.sparkSession, tokenizer), end_id.to_bytes(BYTES_PER_ID, "little")
    names = [key, "piece", "start", "length", "ids_crc32", "bin", "offset", "used"]
    width = CAPACITY * BYTES_PER_ID

    def run(batches):
        encoder, rows = worker_encoder(shared, WITHOUT_SPACE, REMEMBERED), []
        first = TaskContext.get().partitionId() << 32

        def packed():
            nonlocal first
            keys, piece, start, length, crc = zip(*rows)
            sizes = np.array(length)
            bins, offsets = best_fit(sizes)
            used = np.bincount(bins, sizes).astype(np.int64)[bins]
            columns = [pa.array(keys), *map(pa.array, (piece, start, length, crc, bins + first, offsets, used))]
            first += len(rows)
            rows.clear()
            return pa.RecordBatch.from_arrays([c.cast(pa.int64()) for c in columns], names)

        for batch in batches:
            for k, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(t.as_py() or "" for t in batch.column(1))):
                ids += end
                for i, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((k, i, at // BYTES_PER_ID, len(part) // BYTES_PER_ID, zlib.crc32(part)))
            if len(rows) >= BLOCK:
                yield packed()
        if rows:
            yield packed()

    schema = ", ".join(f"`{n}` long" for n in names)
    return stage(docs.select(F.col(key).cast("long"), text).mapInArrow(run, schema), "pieces")


def _packed_again(items: DataFrame, groups: int, turn: int) -> DataFrame:
    """``used, members`` of new sequences, made of the ``used, members`` of underfull ones.

    ``members`` lists the first round's bins inside with their offsets.
    """
    def pack(table: pa.Table) -> pa.Table:
        sizes, members = table["used"].to_numpy(), table["members"].to_pylist()
        bins, offsets = best_fit(sizes)
        merged: dict[int, list] = {}
        for b, o, own in zip(bins.tolist(), offsets.tolist(), members):
            merged.setdefault(b, []).extend({"bin": m["bin"], "at": m["at"] + o} for m in own)
        used = np.bincount(bins, sizes).astype(np.int64)
        return pa.table({"used": used[list(merged)], "members": pa.array(merged.values(), table.schema.field("members").type)})

    group = F.pmod(F.xxhash64(F.col("members")[0]["bin"], F.lit(turn)), F.lit(groups))
    return items.groupBy(group).applyInArrow(pack, items.schema)


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   end_id: int = 1) -> DataFrame:
    """One row per piece: ``key, piece, start, length, ids_crc32, sequence_id, offset``.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's.  A document
    is its text's ids and ``end_id``; null and empty texts are the end id alone.  Repeated rows
    are packed each.  ``tokenizer`` is the path of a tokenizer file that drops white space.
    """
    spark = docs.sparkSession
    pieces = _pieces(docs, tokenizer, key, text, end_id)
    read = spark.read.parquet(pieces)
    member = F.struct(F.col("bin").alias("bin"), F.lit(0).cast("long").alias("at"))
    items = read.where((F.col("offset") == 0) & (F.col("used") < NEARLY_FULL)).select("used", F.array(member).alias("members"))
    count, done, turn, last, size = items.count(), [], 0, None, GROUP
    while count > 1:
        groups = -(-count // size)
        path = stage(_packed_again(items, groups, turn), "sequences")
        if last:
            done.append(last)
        packed = spark.read.parquet(path)
        items, before, last, turn = packed.where(F.col("used") < NEARLY_FULL), count, path, turn + 1
        count = items.count()
        if groups == 1:
            break
        # Groups get larger, so that in the end all that is left meets in one.
        size *= 2 if count > 0.9 * before else 1
    # Earlier rounds give their full sequences, the last round all of them.
    full = [spark.read.parquet(p).where(F.col("used") >= NEARLY_FULL) for p in done]
    placed = read.select(key, "piece", "start", "length", "ids_crc32", F.col("bin").alias("sequence_id"), "offset")
    if not last:
        return placed
    moved = spark.read.parquet(last)
    for part in full:
        moved = moved.union(part)
    moved = moved.select(F.col("members")[0]["bin"].alias("sequence"), F.explode("members").alias("m")).select(
        F.col("m.bin").alias("sequence_id"), "sequence", F.col("m.at").alias("at"))
    return (placed.join(moved, "sequence_id", "left")
            .select(key, "piece", "start", "length", "ids_crc32",
                    F.coalesce("sequence", "sequence_id").alias("sequence_id"),
                    (F.col("offset") + F.coalesce("at", F.lit(0))).alias("offset")))
