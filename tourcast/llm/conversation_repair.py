"""Repair of conversations whose turns are missing, empty, repeated, cut short or out of order.

The cheapest edits that make a conversation well formed are a shortest path with four states: what
the roles written so far end in.  Turns are sorted over the whole cluster, so a conversation
may lie in several partitions, and each partition holds its part as one *piece*.  Every piece
first assumes that the conversation ends behind it and computes, from its last turn to its first,
the costs of completing the repair from each state.  Costs that differ by a constant lead to the
same edits, so they are kept less their minimum.  Fix-up passes hand each piece the costs
that the next one starts with; a piece is computed again from its end only until it meets costs
it already had, mostly after a few turns.  Then one walk along the stitched costs reads off the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourcast.functions.shipping import ship_by_value
from tourcast.session import materialize, remove_staged, stage

ship_by_value(__name__)

DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1  # costs; keeping a turn is free
FAULTS = (None, "blank", "duplicate", "truncated")
SPACE = " \t\n\x0b\x0c\r"

# States: nothing written, a system turn, a user turn, an assistant turn.  NEXT[initial][state] is
# the state after a turn of that role, None where the role may not follow.
NEXT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
WRITTEN = ("u", "u", "a", "u")                        # the only role that can be put in at each state
THEN = tuple(NEXT[r][q] for q, r in enumerate(WRITTEN))
ENDED = (0, 2 * INSERT, INSERT, 0)                    # costs of completing from each state after the last turn


def _packed(costs) -> int:
    return sum(c << 4 * q for q, c in enumerate(costs))


def _choices(code: int, state: int, after: int) -> list[tuple[int, str, int]]:
    """``(cost, edit, next state)`` of a turn, before anything is inserted; see ``_code`` for ``code``."""
    fault, role = FAULTS[code >> 2], "sua?"[code & 3]
    cost = lambda q: after >> 4 * q & 15
    found = [(DELETE + cost(state), "D", state)]
    if fault not in ("blank", "duplicate"):
        extra = CUT_SHORT if fault == "truncated" else 0
        kept = NEXT.get(role, (None,) * 4)[state]
        if kept is not None:
            found.append((extra + cost(kept), "K", kept))
        found.append((REROLE + extra + cost(THEN[state]), "R", THEN[state]))
    return found


@cache
def _costs(code: int, after: int) -> tuple[int, ...]:
    """Costs of completing from each state in front of a turn, given those behind it."""
    own = [min(_choices(code, q, after))[0] for q in range(4)]
    return tuple(min(own[q], INSERT + own[THEN[q]], 2 * INSERT + own[THEN[THEN[q]]]) for q in range(4))


@cache
def step_back(code: int, after: int) -> int:
    """The same, packed into 16 bits and less their minimum."""
    costs = _costs(code, after)
    return _packed(c - min(costs) for c in costs)


@cache
def edits_at(code: int, state: int, after: int) -> tuple[str, int, int]:
    """Edits up to and including a turn, the state then and their cost: the cheapest, the least text among equals."""
    costs, edits, spent = _costs(code, after), "", 0
    while True:
        left = costs[state]
        options = _choices(code, state, after) + [(INSERT + costs[THEN[state]], "I", THEN[state])]
        _, edit, following = min((o for o in options if o[0] == left), key=lambda o: o[1])
        edits += edit
        if edit != "I":
            return edits, following, spent + left - (after >> 4 * following & 15)
        spent, state = spent + INSERT, following


def costs_behind(codes: bytes, end: int, known: np.ndarray | None = None) -> np.ndarray:
    """Packed costs in front of every turn, and ``end``; stops where they equal those ``known``."""
    costs = np.empty(len(codes) + 1, np.uint16) if known is None else known.copy()
    costs[-1] = end
    for i in range(len(codes) - 1, -1, -1):
        end = step_back(codes[i], end)
        if known is not None and known[i] == end:
            break
        costs[i] = end
    return costs


def _turns(conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns needed, under names of their own, with two hashes of role and text and a place to sort by."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    return (conversations.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), *filled)
            .withColumns({"at": F.coalesce("turn", F.lit(-2**63)), "h1": F.xxhash64("role", "text"), "h2": F.xxhash64("text", "role")}))


def _coded(turns: DataFrame) -> DataFrame:
    """``key, at, h1, h2, code``: role and fault of each turn as one number, without its text."""
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    initial = F.substring("role", 1, 1)
    # A text said twice is rare enough to be looked up by its own table.
    said = (turns.groupBy(F.col("key").alias("k"), F.col("h1").alias("x"), F.col("h2").alias("y"))
            .agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1"))
    same = F.col("key").eqNullSafe(F.col("k")) & (F.col("h1") == F.col("x")) & (F.col("h2") == F.col("y"))
    fault = (F.when(F.col("last") == "", 1).when(F.col("at") > F.col("first"), 2)
             .when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0))
    return (turns.withColumns({"last": last, "initial": initial}).drop("text", "role", "turn").join(said, same, "left")
            .select("key", "at", "h1", "h2", (4 * fault + F.when(F.col("initial") == "s", 0).when(
                F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)).cast("int").alias("code")))


def _pieces(coded: DataFrame) -> DataFrame:
    """One row per conversation and partition: codes of its turns and the assumed costs; see the module.

    ``edge`` marks the first and the last piece of a partition, which may go on in another one.
    """
    names = ["key", "part", "edge", "at", "h1", "h2", "codes", "costs"]
    assumed = _packed(ENDED)

    def rows_of(runs, part, edges):
        rows = [(k, part, edge, *first, bytes(codes), costs_behind(codes, assumed).tobytes())
                for (k, first, codes), edge in zip(runs, edges)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, run, before, done, first = TaskContext.get().partitionId(), None, None, [], True
        for batch in batches:
            for k, *place, code in zip(*(c.to_pylist() for c in batch.columns)):
                if run is None or k != run[0]:
                    if run:
                        done.append(run)
                    run, before = (k, place, bytearray()), None
                # Equal turns of one number lie side by side; all but the first are repeats.
                run[2].append(code & 3 | 8 if place == before and code >> 2 != 1 else code)
                before = place
            if done:
                yield rows_of(done, part, [first] + [False] * (len(done) - 1))
                done, first = [], False
        if run:
            yield rows_of([run], part, [True])

    kind = coded.schema["key"].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(kind), pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return (coded.repartitionByRange("key", "at", "h1", "h2").sortWithinPartitions("key", "at", "h1", "h2")
            .mapInArrow(cut, f"key {kind.simpleString()}, part int, edge boolean, at long, h1 long, h2 long, codes binary, costs binary"))


def _fixed(edges: DataFrame) -> str:
    """Fix-up passes over the pieces that touch another partition: at most two per partition.  Returns the staged table."""
    spark, path = edges.sparkSession, stage(edges, "edges")
    schema = edges.schema

    def again(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                end = int(np.frombuffer(r["following"], np.uint16)[0]) if r["following"] else _packed(ENDED)
                r["costs"] = costs_behind(r["codes"], end, np.frombuffer(r["costs"], np.uint16)).tobytes()
            yield pa.RecordBatch.from_pylist(rows, batch.schema).select(schema.names)

    while True:
        ahead = F.lead(F.substring("costs", 1, 2)).over(Window.partitionBy("key").orderBy("part"))
        met = spark.read.parquet(path).withColumn("following", ahead)
        if met.where("following != substring(costs, -2, 2)").isEmpty():
            return path
        following = stage(met.mapInArrow(again, schema), "edges")
        remove_staged(spark, path)
        path = following


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per conversation its key and an iterator over its turns with their edits, in order.

    Each item is ``(code, turn, role, text, edits, final state, cost)``; a last one without a turn holds
    the edits after the last turn.
    """
    def turns(rows):
        state, codes, costs, i = 0, b"", None, 0
        for _, known_codes, known_costs, turn, role, text in rows:
            if known_codes is not None:
                codes, costs, i = known_codes, np.frombuffer(known_costs, np.uint16).tolist(), 0
                continue
            before, i = state, i + 1
            edits, state, cost = edits_at(codes[i - 1], state, costs[i])
            yield codes[i - 1], turn, role, text, edits, before, cost
        yield None, None, None, None, "I" * (ENDED[state] // INSERT), state, ENDED[state]

    flat = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, rows in groupby(flat, key=lambda r: r[0]):
        yield key, turns(rows)


def written(edits: str, state: int, role: str, text: str) -> Iterator[tuple[str, str, str]]:
    """``(edit, role, text)`` for each turn that ``edits`` write, from ``state`` on."""
    for edit in edits:
        if edit == "K":
            yield edit, role, text
        elif edit != "D":
            name = "user" if WRITTEN[state] == "u" else "assistant"
            yield edit, name, text if edit == "R" else ""
            state = THEN[state]


def repair(conversations: DataFrame, rows_of, schema: str, key: str = "conv_id", turn: str = "turn",
           role: str = "role", text: str = "text") -> DataFrame:
    """What ``rows_of`` makes of each repaired conversation; see ``repaired_turns`` and ``repair_report``.

    A repaired conversation is empty or consists of user and assistant in turns, after a system turn at
    most.  Turns are taken by number, those without one first, and then by a hash.  A turn is
    *blank* without any character other than white space, else a *duplicate* if its role and text were seen
    earlier in the conversation, else *truncated* if it does not end in ``.``, ``!`` or ``?``.  Edits
    keep a turn (K, free), give it another role (R, 2), delete it (D, 3) or insert an empty one (I, 2).
    Blank turns and duplicates must go; a truncated turn that stays costs 1.  The cheapest edits are
    taken, and of equally cheap ones those whose letters come first in the alphabet.

    Null roles and texts count as one space; a null key is a conversation of its own.  Texts of
    one conversation pass through one task as a stream, never held together.
    """
    turns = _turns(conversations, key, turn, role, text)
    pieces = materialize(_pieces(_coded(turns)))
    place = ["key", "at", "h1", "h2"]
    heads = pieces.where("not edge").unionByName(pieces.sparkSession.read.parquet(_fixed(pieces.where("edge"))))
    rows = (turns.select(*place, "turn", "role", "text").unionByName(heads.select(*place, "codes", "costs"), True)
            .repartition("key").sortWithinPartitions(*place, F.col("codes").isNull())
            .select("key", "codes", "costs", "turn", "role", "text"))

    def run(batches):
        made = []
        for found, edited in _repaired(batches):
            for row in rows_of(edited):
                made.append((found, *row))
                if len(made) >= 2000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), target.types)], target.names)
                    made = []
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), target.types)], target.names)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    full = f"`{key}` {turns.schema['key'].dataType.simpleString()}, {schema}"
    target = to_arrow_schema(StructType.fromDDL(full))
    return rows.mapInArrow(run, full)


def repaired_turns(conversations: DataFrame, **columns: str) -> DataFrame:
    """The turns of the repaired conversations: key, ``place`` from 0, ``edit``, ``role`` and ``text``."""
    def rows_of(edited):
        place = 0
        for _, _, role, text, edits, state, _ in edited:
            for row in written(edits, state, role, text):
                yield place, *row
                place += 1

    return repair(conversations, rows_of, "place long, edit string, role string, text string", **columns)


def repair_report(conversations: DataFrame, **columns: str) -> DataFrame:
    """One row per conversation: its faults, the edits and a digest of the repaired text.

    ``gaps`` are missing turn numbers between the least and the largest; ``blank``, ``duplicate`` and
    ``truncated`` count turns; ``illegal`` counts neighbours other than system or assistant and then user, or
    user and then assistant; ``cost`` and ``audit`` are the edits' cost and letters;
    ``repaired_sha256`` is taken over lines ``role:text`` in UTF-8, joined by line breaks.
    """
    from hashlib import sha256

    def rows_of(edited):
        faults, numbers, total, audit, digest = [0] * 4, [None, None, 0], 0, [], sha256()
        illegal, before, empty = 0, None, True
        for code, turn, role, text, edits, state, cost in edited:
            if code is not None:
                faults[code >> 2] += 1
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
            if turn is not None and turn != numbers[1]:
                numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
            total += cost
            audit.append(edits)
            for _, name, said in written(edits, state, role, text):
                digest.update((("" if empty else "\n") + f"{name}:{said}").encode("utf-8", "surrogatepass"))
                empty = False
        least, most, different = numbers
        yield (most - least + 1 - different if different else 0, *faults[1:], illegal, total, "".join(audit), digest.hexdigest())

    return repair(conversations, rows_of, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                                          "cost long, audit string, repaired_sha256 string", **columns)
