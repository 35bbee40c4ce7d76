"""The audit of filters against running every order on small rows."""

import random
from itertools import permutations

from tourcast.llm import filter_audit


def fails(rows, i):
    key, text, _ = rows[i]
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    text = text or ""
    return {f for f, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
        "E": any((t or "") == text and k < key for k, t, _ in rows)}.items() if bad}


def test_every_order_equals_running_the_filters(spark):
    rng = random.Random(4)
    texts = [None, "", "\x1cone\x85word", "É" * 300]
    for n in (5, 199, 200, 260):
        for variety in (20, 4000):
            for extra in ("", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZ ABCDEFG"):
                texts.append(" ".join(f"w{rng.randrange(variety)}" for _ in range(n)) + extra)
    rows = [(i, rng.choice(texts), rng.choice([None, "", "one", "two"])) for i in range(150)]
    labels = [(i, rng.randrange(2), rng.randrange(2)) for i in range(0, 150, 2)] + [(0, 1, 1), (999, 1, 1)]
    marks = {}
    for i, good, toxic in labels:
        old = marks.get(i, (0, 0))
        marks[i] = (max(old[0], good), max(old[1], toxic))

    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS part", "2 AS good")
    cells = filter_audit.failures(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_orders(cells).collect()}
    assert len(found) == 3 * 120 * 5

    failed = [fails(rows, i) for i in range(len(rows))]
    shapley = {}
    for part in ("", "one", "two"):
        members = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                left = [i for i in left if f not in failed[i]]
                r = found[part, "".join(order), step]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                assert (r.kept, r.removed, r.redundant) == (len(left), len(gone), sum(f in failed[i] for i in members) - len(gone))
                assert r.unique_fails == sum(failed[i] == {f} for i in members)
                assert r.good_lost == sum(marks.get(i, (0, 0))[0] for i in gone)
                assert r.toxic_lost == sum(marks.get(i, (0, 0))[1] for i in gone)
    for (part, order, step), r in found.items():
        assert r.shapley == shapley[part, order[step - 1]]


def test_empty_tables_and_documents_without_a_key(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    schema = "doc_id long, text string, source string"
    assert filter_audit.audit_orders(filter_audit.failures(spark.createDataFrame([], schema), labels)).count() == 0
    docs = spark.createDataFrame([(None, "same", "x"), (7, "same", "y"), (7, "same", "y")], schema)
    cells = {(r.part, r.failed): r.n for r in filter_audit.failures(docs, labels).collect() if r.n}
    assert cells == {("x", 1 + 16): 1, ("y", 1): 1, ("y", 1 + 16): 1}
