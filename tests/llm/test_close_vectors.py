"""Links and groups of vectors against comparing every pair."""

import numpy as np
import pytest

from tourcast.llm import close_vectors


def every_pair(rows, cosine):
    """``n_links`` and ``component_id`` by key."""
    found = {key: [0, key] for key, _, _ in rows}
    sound = [(k, v, l) for k, v, l in rows if l is not None and v is not None and None not in v
             and np.isfinite(v).all() and np.any(v)]
    links = []
    for i, (a, v, l) in enumerate(sound):
        for b, w, m in sound[i + 1:]:
            if l == m and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                links.append((a, b))
    for a, b in links:
        found[a][0] += 1
        found[b][0] += 1
    for _ in rows:
        for a, b in links:
            found[a][1] = found[b][1] = min(found[a][1], found[b][1])
    return {k: tuple(v) for k, v in found.items()}


@pytest.mark.parametrize("block, cosine", [(2000, 0.93), (40, 0.93), (25, 0.5)])
def test_links_equal_those_of_every_pair(spark, monkeypatch, block, cosine):
    monkeypatch.setattr(close_vectors, "BLOCK", block)
    rng, rows = np.random.default_rng(block), []
    for label, size in (("a", 220), ("b", 30), ("c", 1)):
        centres = rng.normal(size=(12, 10))
        for _ in range(size):
            v = centres[rng.integers(12)] + rng.normal(size=10) * rng.choice([0, 0.01, 0.2, 0.35, 3])
            rows.append((len(rows) * 7 % 1009, (v * rng.choice([1, 4])).tolist(), label))
    rows += [(2000, None, "a"), (2001, [0.0] * 10, "a"), (2002, [float("nan")] * 10, "a"), (2003, [None] * 10, "a"),
             (2004, [1.0, 2.0], "a"), (2005, [2.0, 4.0], "a"), (2006, rows[0][1], None), (2007, [float("inf")] * 10, "a"), (2008, [], "b")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").selectExpr("*", "1 AS id", "2 AS block")
    result = close_vectors.link_close(frame, cosine).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in result} == every_pair(rows, cosine)
    assert len(result) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in result)


def test_radii_cover_all_descendants():
    x = close_vectors.unit_rows(np.random.default_rng(3).normal(size=(300, 4)))
    levels = close_vectors.cover_tree(x)
    for (centres, radii, _), node in zip(levels, close_vectors._descendants(levels)):
        assert (np.linalg.norm(x - x[centres[node]], axis=1) <= radii[node] + 1e-7).all()
        assert (node[centres] == np.arange(len(centres))).all()  # a centre stays its own centre below


def test_no_vectors(spark):
    assert close_vectors.link_close(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
