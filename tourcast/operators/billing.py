"""Billing of forward-price plans: marginal horizons, tiered line costs and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Day bands of the forward horizon and their price factor: (first day, last day, factor).
PRICE_TIERS = ((1, 5, 2.8), (6, 14, 1.5), (15, 30, 1.25), (31, 60, 0.8), (61, 180, 0.75),
               (181, 365, 1.0))
# Assumed seconds per forward-price request and machine price in EUR per second.
SECONDS_PER_REQUEST = 6
EUR_PER_SECOND = 0.001984161851851852
MAX_HORIZON = 365


def marginal_horizons(lines: DataFrame) -> DataFrame:
    """Each line pays only for days past the longest horizon of earlier lines of its activity.

    Lines of a (viewer, activity) are ordered by horizon, then line number and
    id.  The window holds one activity's lines, a handful per plan.
    """
    w = (Window.partitionBy("viewer", "activity").orderBy("days_future", "line_no", "plan_line_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(F.max("days_future").over(w), F.lit(0)).cast("int")
    return (lines.withColumn("start_day", start)
            .withColumn("paid_days", F.greatest(F.col("days_future") - F.col("start_day"), F.lit(0)).cast("int")))


def tier_days_factor(start_day, end_day, tiers: Sequence[tuple[int, int, float]] = PRICE_TIERS):
    """Sum over tiers of (days of ``start_day+1 .. end_day`` inside the tier) x factor.

    The tier table is a literal array, folded with ``aggregate`` per row, so
    pricing needs no join at all.
    """
    arr = F.array(*[F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.lit(f).alias("f"))
                    for lo, hi, f in tiers])

    def add(acc, t):
        overlap = F.least(end_day, t["hi"]) - F.greatest(start_day + 1, t["lo"]) + 1
        return acc + F.greatest(overlap, F.lit(0)).cast("double") * t["f"]

    return F.aggregate(arr, F.lit(0.0), add)


def price_plan_lines(lines: DataFrame, tiers=PRICE_TIERS) -> DataFrame:
    """Cost of each plan line from its marginal days, the tiers and the request price."""
    m = marginal_horizons(lines)
    end = F.least(F.col("days_future"), F.lit(MAX_HORIZON))
    weight = tier_days_factor(F.col("start_day"), end, tiers)
    cost = (weight * F.col("lang_count") * F.col("adults_count") * F.col("refreshes_per_month")
            * F.lit(SECONDS_PER_REQUEST) * F.lit(EUR_PER_SECOND))
    return m.withColumn("cost_eur", F.bround(cost, 4))


def plan_cost_totals(priced: DataFrame) -> DataFrame:
    """Cost per (viewer, activity) and per viewer, with the viewer's budget check.

    One ``rollup`` gives both levels in a single aggregation.
    """
    totals = (priced.rollup("viewer", "activity")
              .agg(F.bround(F.sum("cost_eur"), 4).alias("cost_eur"), F.grouping_id().alias("_g"))
              .filter(F.col("_g") < 3))
    budgets = priced.groupBy("viewer").agg(F.max("budget_eur").alias("budget_eur"))
    viewer_row = F.col("_g") == 1
    return (totals.join(budgets, "viewer", "left")
            .select("viewer", "activity", "cost_eur", "budget_eur",
                    F.when(viewer_row & F.col("budget_eur").isNotNull(),
                           F.col("cost_eur") <= F.col("budget_eur")).alias("within_budget")))
