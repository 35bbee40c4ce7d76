"""The similarity join and vector search against comparisons of every pair."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tourcast.llm import similar_documents, vector_search
from tourcast.operators.components import components


def groups_of(texts, words, percent):
    """Least reachable id by comparing all pairs."""
    def grams(t):
        w = (t or "").split()
        return {tuple(w[i:i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set()

    sets, label = {i: grams(t.lower() if t else t) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_those_of_all_pairs(spark, words, percent):
    rng, texts = random.Random(words), {0: None, 1: "", 2: "Two words", 3: "two words", 4: " two\twords "}
    for _ in range(25):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 90))]
        for _ in range(rng.randrange(1, 7)):
            copy = base[:]
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(400)}"
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, n int")
    found = {r.doc_id: r.component_id for r in similar_documents.link_similar(docs, words=words, percent=percent).collect()}
    assert found == groups_of(texts, words, percent)


def test_bitmaps_never_differ_more_than_the_sets():
    rng = np.random.default_rng(5)
    for n in (1, 40, 300, 900):
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        b = np.unique(np.concatenate([a[n // 5:], rng.integers(0, 2**63, n // 3).astype(np.uint64)]))
        bits = [(int.from_bytes(x, "little"), 8 * len(x)) for x in map(similar_documents.parity_bits, (a, b))]
        assert similar_documents._differing(*bits) <= len(np.setxor1d(a, b))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 90), (100, 95)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 90: 90, 95: 90, 100: 90}


def test_vectors_found_and_ties_ordered(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 16))
    x[50:80] = x[50]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(400, None), (420, [0.0] * 16), (440, [float("nan")] * 16), (460, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, top=10).orderBy("query_id", "rank").collect()
    products = x[::20] @ x.T
    for q in range(20):
        order = sorted((i for i in range(400) if i != 20 * q), key=lambda i: (-round(products[q, i], 9), i))[:10]
        assert [r.vec_id for r in found if r.query_id == 20 * q] == order
    assert len(found) == 200


def test_members_already_joined_need_one_more_pair_not_one_each():
    """Two groups of copies that meet under a further shingle are joined by a single pair."""
    bits = similar_documents.parity_bits(np.arange(100, dtype=np.uint64))
    rows = [(100, i, 0, i % 2, [], bits) for i in range(60)]
    assert len(list(similar_documents._may_link(rows, False, 80, 0))) == 1


def test_shingles_shared_by_the_same_groups_count_once(spark):
    met = {1: (10, 20), 2: (10, 20), 3: (10, 20, 30), 4: (20, 30), 5: (10, 20)}
    places = spark.createDataFrame([(t, h, len(heads)) for t, heads in met.items() for h in heads],
                                   "token long, head long, members long")
    left = {(r.token, r["head"]) for r in similar_documents._distinct_places(places).collect()}
    assert left == {(t, h) for t in (1, 3, 4) for h in met[t]}
