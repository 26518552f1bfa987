"""Exact order statistics without a global sort.

``values_at_ranks`` finds the values at given 1-based ascending ranks.  An
approximate quantile sketch first brackets each rank by two values whose
ranks are guaranteed to lie below and above it; one aggregate then counts
the rows under the lower bracket, and the distinct values inside the bracket
are counted and collected.  With the sketch's accuracy ``a``, a bracket spans
at most about ``6 n / a`` rows, so what reaches Spark's driver stays small
however large the table is, while the answer is exact.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 100_000


def rank_of_fraction(fraction: float, n: int) -> int:
    """1-based rank of the lower quantile: the smallest value whose
    cumulative share reaches ``fraction``."""
    return max(1, math.ceil(Fraction(str(fraction)) * n))


def values_at_ranks(df: DataFrame, col: str, ranks: list[int], n: int | None = None,
                    accuracy: int | None = None) -> list:
    """Values at the given ranks among the non-NULL values of ``col``.

    The sketch's accuracy grows with ``n`` (up to 10^7), so a bracket holds
    at most about 60,000 rows however many values there are."""
    vals = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    if n is None:
        n = vals.count()
    if n == 0 or not ranks:
        return [None] * len(ranks)
    if accuracy is None:
        accuracy = min(max(ACCURACY, n // 10_000), 10_000_000)
    slack = 2 * math.ceil(n / accuracy) + 1
    lo_p = [max(r - slack, 1) / n for r in ranks]
    hi_p = [min(r + slack, n) / n for r in ranks]
    row = vals.agg(
        F.percentile_approx("v", lo_p, accuracy).alias("lo"),
        F.percentile_approx("v", hi_p, accuracy).alias("hi"),
        F.min("v").alias("mn"), F.max("v").alias("mx"),
    ).first()
    los = [row["mn"] if r - slack <= 1 else v for r, v in zip(ranks, row["lo"])]
    his = [row["mx"] if r + slack >= n else v for r, v in zip(ranks, row["hi"])]
    below = vals.agg(*[F.count(F.when(F.col("v") < lo, 1)).alias(f"b{i}")
                       for i, lo in enumerate(los)]).first()
    in_any = None
    for lo, hi in zip(los, his):
        cond = (F.col("v") >= lo) & (F.col("v") <= hi)
        in_any = cond if in_any is None else in_any | cond
    inside = vals.where(in_any).groupBy("v").count().orderBy("v").collect()
    out = []
    for i, (r, lo, hi) in enumerate(zip(ranks, los, his)):
        cum = below[f"b{i}"]
        found = None
        for item in inside:
            if item["v"] < lo or item["v"] > hi:
                continue
            cum += item["count"]
            if cum >= r:
                found = item["v"] if below[f"b{i}"] < r else None
                break
        if found is None:
            raise RuntimeError("quantile bracket missed its rank")
        out.append(found)
    return out
