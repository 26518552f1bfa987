"""Connected components of a large link table, and of the links inside one
task's block of rows.

``linked_components`` alternates two steps over the whole link table until it
stops changing: every node hands its larger neighbours to the smallest node it
knows, then every node hands its smaller neighbours to the smallest of them.
Each step is one grouped minimum and one join, so a node with millions of links
is pre-aggregated and its join partition can be split.  The table never leaves
the executors; only a row count and a checksum do.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed


def _checksum(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def linked_components(links: DataFrame) -> DataFrame:
    """From links with the bigint columns ``a`` and ``b``, return one row per
    linked node: ``node`` and ``component``, the smallest node it reaches.

    Repeated links, links in both directions and self-links change nothing;
    links with a NULL end are ignored; no links give no rows."""
    a, b = F.col("a"), F.col("b")
    pairs = checkpointed(links.where(a != b)
                         .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    before = _checksum(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("m"))
        upward = (both.join(least, "hi").where(F.col("lo") > F.col("hi"))
                  .select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct())
        lowest = upward.groupBy("hi").agg(F.min("lo").alias("m"))
        lower = (upward.join(lowest, "hi").where(F.col("lo") != F.col("m"))
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        pairs = checkpointed(lower.unionByName(lowest.select("hi", F.col("m").alias("lo"))).distinct())
        after = _checksum(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component label (the smallest member's index) of ``n`` rows under the
    links ``a[i] - b[i]``."""
    label = np.arange(n)
    while a.size:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new[a], new[b]):
            return new[label]
        label = new[label]
    return label
