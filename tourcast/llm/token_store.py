"""A store of token ids in which any token can be read without decoding its neighbours.

Directly addressable codes: an id is split into chunks of 8 bits.  Level 0 holds the lowest chunk
of every id, level 1 the next chunk of the ids that need one, and so on.  A bitmap per level
tells which ids continue; a rank directory counts its set bits before each block of 512, so an id's
place on the next level is one lookup and the population count of part of a block.

The store is a Parquet table of segments.  Each holds whole documents in ascending order of
their keys, its levels, and where each document begins.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcast.functions.shipping import ship_by_value
from tourcast.llm.encoding import BYTES_PER_ID, WITH_SPACE, share_tokenizer, worker_encoder

ship_by_value(__name__)

SEGMENT = 1 << 20  # tokens after which a segment is closed
RANK_BLOCK = 512   # bits counted by one entry of a rank directory
LEVELS = "array<struct<codes: binary, more: binary, ranks: binary>>"


def encode_levels(ids: np.ndarray) -> list[dict]:
    """Levels of a sequence of unsigned 32-bit ids."""
    levels = []
    while True:
        more = ids > 0xFF
        bits = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-max(len(ids), 1) // RANK_BLOCK) * RANK_BLOCK // 8, np.uint8)
        padded[:len(bits)] = np.bitwise_count(bits)
        in_block = padded.reshape(-1, RANK_BLOCK // 8).sum(1)
        ranks = np.cumsum(in_block) - in_block
        levels.append({"codes": ids.astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.astype("<u4").tobytes()})
        ids = ids[more] >> 8
        if not len(ids):
            return levels


def decode_levels(levels: list[dict]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.frombuffer(levels[-1]["codes"], np.uint8).astype(np.uint32)
    for level in reversed(levels[:-1]):
        codes = np.frombuffer(level["codes"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(codes), bitorder="little").astype(bool)
        codes[more] |= ids << 8
        ids = codes
    return ids


def token_at(levels: list[dict], place: int) -> int:
    """The id at one place of a segment, read directly."""
    value, shift = 0, 0
    for level in levels:
        value |= level["codes"][place] << shift
        byte, bit = divmod(place, 8)
        if not level["more"][byte] >> bit & 1:
            break
        block = place // RANK_BLOCK
        start = block * RANK_BLOCK // 8
        before = int.from_bytes(level["more"][start:byte], "little").bit_count()
        before += (level["more"][byte] & ((1 << bit) - 1)).bit_count()
        place = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + before
        shift += 8
    return value


def write_tokens(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                 end_id: int = 2) -> None:
    """Encode all documents and write them to ``path`` in ascending order of ``key``.

    Each document is its text's ids and ``end_id``; null and empty texts are the end id alone.
    Rows that share a key are kept side by side.
    """
    shared, end = share_tokenizer(docs.sparkSession, tokenizer), end_id.to_bytes(BYTES_PER_ID, "little")

    def run(batches):
        encoder, part, number = worker_encoder(shared, WITH_SPACE), TaskContext.get().partitionId(), 0
        keys, lengths, held = [], [], []

        def segment():
            levels = encode_levels(np.frombuffer(b"".join(held), "<u4"))
            row = {"part": part, "number": number, "n_tokens": sum(lengths), "keys": keys[:], "lengths": lengths[:], "levels": levels}
            for x in (keys, lengths, held):
                x.clear()
            return pa.RecordBatch.from_pylist([row], schema=target)

        open_tokens = 0
        for batch in batches:
            for k, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(t.as_py() or "" for t in batch.column(1))):
                ids += end
                keys.append(k)
                lengths.append(len(ids) // BYTES_PER_ID)
                held.append(ids)
                open_tokens += lengths[-1]
                if open_tokens >= SEGMENT:
                    yield segment()
                    number, open_tokens = number + 1, 0
        if keys:
            yield segment()

    bytes3 = pa.struct([("codes", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    target = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("n_tokens", pa.int64()), ("keys", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("levels", pa.list_(bytes3))])
    (docs.select(F.col(key).cast("long").alias(key), text).repartitionByRange(key).sortWithinPartitions(key)
     .mapInArrow(run, f"part int, number int, n_tokens long, keys array<long>, lengths array<long>, levels {LEVELS}")
     .write.option("compression", "none").parquet(path))


def read_documents(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key, start, n_tokens, ids_crc32`` of every document in the store.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the unsigned CRC-32
    of its ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    # Few rows: one per writing task, then one per segment within its task.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("n_tokens")
    starts = segments.select("part", "number", within.alias("start")).join(parts, "part").select(
        "part", "number", (F.col("start") + F.col("part_start")).alias("segment_start"))

    def run(batches):
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids = decode_levels(row["levels"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)]
                n = len(crc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["number"]] * n, pa.int32()),
                     pa.array(row["keys"], pa.int64()), pa.array(begins), pa.array(row["lengths"], pa.int64()), pa.array(crc, pa.int64())],
                    ["part", "number", "key", "begin", "n_tokens", "ids_crc32"])

    found = segments.select("part", "number", "keys", "lengths", "levels").mapInArrow(
        run, "part int, number int, key long, begin long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "number"]).select(
        F.col("key").alias(key), (F.col("segment_start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
