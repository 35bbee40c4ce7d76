"""Repaired conversations against a search over all edits, on made-up turns."""

import hashlib
import heapq
import random

import pytest

from tourcast.llm import conversation_repair
from tourcast.llm.conversation_repair import SPACE


def searched(rows):
    """Report of one conversation by searching edit texts in order of cost, then letters."""
    rows = [(t, r or " ", x or " ") for t, r, x in rows]
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    roles = [r[0] for _, r, _ in rows]
    counts = [max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
              sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))]

    def allowed(initials):
        tail = initials[1:] if initials[:1] == "s" else initials
        return all(c == "ua"[i % 2] for i, c in enumerate(tail))

    heap, best = [(0, "", 0, ())], {}
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        initials = "".join(r[0] for r, _ in out)
        if i == len(rows) and (not out or initials[-1] == "a"):
            text = "\n".join(f"{r}:{x}" for r, x in out)
            return (*counts, cost, audit, hashlib.sha256(text.encode()).hexdigest())
        state = (i, initials[-1:])
        if best.setdefault(state, (cost, audit)) < (cost, audit):
            continue
        options = [(2, "I", i, (r, "")) for r in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            options.append((3, "D", i + 1, None))
            if faults[i] in ("", "truncated"):
                extra = faults[i] == "truncated"
                options += [(extra, "K", i + 1, (role, text))] + [(2 + extra, "R", i + 1, (r, text)) for r in ("user", "assistant")]
        for more, edit, j, turn in options:
            new = out + ((turn,) if turn else ())
            if allowed("".join(r[0] for r, _ in new)):
                heapq.heappush(heap, (cost + more, audit + edit, j, new))


def made_up(seed, conversations, longest):
    rng, rows = random.Random(seed), []
    for c in range(conversations):
        for t in range(rng.randrange(1, longest)):
            if rng.random() < 0.1:
                continue
            role = rng.choice(["user", "assistant"] * 3 + ["system", "tool", None])
            text = rng.choice(["Yes.", "No", " \n", None, "", f"Text {t}!", f"Text {t}? \t", f"Cut {t}", "é."])
            rows += [(c, t, role, text)] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("seed, conversations, longest", [(1, 150, 9), (2, 3, 120)])
def test_reports_equal_a_search_over_all_edits(spark, seed, conversations, longest):
    rows = made_up(seed, conversations, longest) + [(None, None, "user", "Alone."), (None, 4, "assistant", "Yes."), (-1, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS key", "'x' AS at")
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(frame.repartition(5)).collect()}
    groups = {}
    for c, *row in rows:
        groups.setdefault(c, []).append(row)
    assert found == {c: searched(g) for c, g in groups.items()}


def test_long_conversation_over_many_partitions(spark):
    """Blank turns hand costs through unchanged, which takes the most fix-up passes."""
    rows = [(0, 0, "assistant", "Start.")] + [(0, t, "user", "") for t in range(1, 300)] + [(0, 300, "assistant", "End.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = conversation_repair.repair_report(frame).first()
    assert tuple(report)[1:8] == searched([r[1:] for r in rows])[:7]
    turns = conversation_repair.repaired_turns(frame).orderBy("place").collect()
    text = "\n".join(f"{r.role}:{r.text}" for r in turns)
    assert hashlib.sha256(text.encode()).hexdigest() == report.repaired_sha256


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_report(frame).count() == 0
    assert conversation_repair.repaired_turns(frame).count() == 0
