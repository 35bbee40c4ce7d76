"""Block-wise row numbering equals a plain window row number, including NULL groups and many blocks."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tourcast.operators.common import rank_in_groups


def _window_rank(df, groups, order):
    return df.withColumn("want", F.row_number().over(Window.partitionBy(*groups).orderBy(order)))


def test_small_blocks_and_null_groups(spark):
    rows = [("a", None, s) for s in (5, 1, 9, 3, 2, 8, 40)] + [("a", "x", s) for s in (7, 4)] + \
           [(None, None, s) for s in (11, 6, 30)] + [("b", "x", 100)]
    df = spark.createDataFrame(rows, "g1 string, g2 string, seq long")
    got = rank_in_groups(df, ["g1", "g2"], "seq", block=2)
    check = _window_rank(got, ["g1", "g2"], "seq")
    assert got.count() == len(rows)
    assert check.filter(F.col("rank") != F.col("want")).count() == 0


def test_random_groups_match_plain_ranks(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", None])),
                    min_size=1, max_size=40)

    @settings(max_examples=8, deadline=None)
    @given(rows, st.integers(min_value=1, max_value=5), st.randoms(use_true_random=False))
    def check(groups, block, rnd):
        seqs = rnd.sample(range(1000), len(groups))
        data = [(g1, g2, s) for (g1, g2), s in zip(groups, seqs)]
        want = {}
        for key in {(g1, g2) for g1, g2, _ in data}:
            ordered = sorted(s for g1, g2, s in data if (g1, g2) == key)
            want.update({s: i for i, s in enumerate(ordered, start=1)})
        df = spark.createDataFrame(data, "g1 string, g2 string, seq long")
        got = {r.seq: r.rank for r in rank_in_groups(df, ["g1", "g2"], "seq", block=block).collect()}
        assert got == want

    check()
