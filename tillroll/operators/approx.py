"""Approximate aggregates for very large histories.

Distinct counts use HyperLogLog sketches with 2^14 registers, merged across
partitions.  Small groups are counted almost exactly and large ones with a
relative standard error of 0.8%; an estimate is never reported above the exact
number of lines it was drawn from.  Quantiles use Spark's
mergeable quantile summaries with a rank error of 1/10,000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import columns as C

SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000
FRACTIONS = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_per(df: DataFrame, key: str, counted: str) -> DataFrame:
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("Lines"),
                           F.hll_sketch_estimate(F.hll_sketch_agg(counted, SKETCH_BITS)).alias("_est"))
    return g.select(key, "Lines", F.least(F.col("_est"), F.col("Lines")).cast("bigint").alias("Customers"))


def approx_distinct_customers_daily(stg: DataFrame) -> DataFrame:
    return approx_distinct_per(stg.where(F.col("CustomerID").isNotNull()), "SalesDay", "CustomerID")


def approx_customers_per_product(stg: DataFrame) -> DataFrame:
    known = stg.where(F.col("CustomerID").isNotNull() & F.col("ProductID").isNotNull())
    return approx_distinct_per(known, "ProductID", "CustomerID")


def approx_line_revenue_quantiles(lines: DataFrame, fractions=FRACTIONS) -> DataFrame:
    """Quantiles of net revenue per line over lines with a known product."""
    values = lines.select(C.to_double(C.net_revenue("Quantity", "Price", "Discount")).alias("v"))
    row = values.agg(F.percentile_approx("v", list(fractions), QUANTILE_ACCURACY).alias("q"),
                     F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(f)) for f in fractions]).alias("f"),
                         F.col("q").alias("q"))
    return (row.select(F.explode(pairs).alias("p"), "n")
            .select(F.col("p.f").alias("Fraction"), F.col("p.q").cast("double").alias("Value"),
                    F.col("n").alias("Values")))
