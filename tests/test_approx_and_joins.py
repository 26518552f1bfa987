"""Approximate aggregates stay inside their stated error; salted and
broadcast joins give the same rows as a plain join."""

import math

from pyspark.sql import functions as F

from tests.compare import rows_of
from tillroll.operators import approx, joins
from tillroll.plans import runs
from tillroll.plans.models import Models


def test_distinct_estimates_within_five_percent(spark, sf001):
    stg = Models(spark, sf001).stg_sales.where("CustomerID IS NOT NULL")
    exact = {r[0]: r[1] for r in stg.groupBy("SalesDay").agg(F.count_distinct("CustomerID")).collect()}
    for r in runs.approx_distinct_customers_daily(spark, sf001).collect():
        assert abs(r["Customers"] - exact[r["SalesDay"]]) <= 0.05 * exact[r["SalesDay"]]
        assert r["Customers"] <= r["Lines"]
    known = stg.where("ProductID IS NOT NULL")
    exact = {r[0]: r[1] for r in known.groupBy("ProductID").agg(F.count_distinct("CustomerID")).collect()}
    for r in runs.approx_customers_per_product(spark, sf001).collect():
        assert abs(r["Customers"] - exact[r["ProductID"]]) <= 0.05 * exact[r["ProductID"]]


def test_quantiles_within_rank_error(spark, sf001):
    m = Models(spark, sf001)
    lines = joins.lookup_join(m.stg_sales, m.dim_products.select("ProductID", "Price"), "ProductID")
    from tillroll.functions import columns as C
    values = sorted(r[0] for r in lines.select(C.to_double(C.net_revenue("Quantity", "Price", "Discount"))).collect())
    n = len(values)
    out = sorted(approx.approx_line_revenue_quantiles(lines).collect())
    assert [r["Fraction"] for r in out] == list(approx.FRACTIONS)
    prev = -math.inf
    for r in out:
        assert r["Values"] == n and r["Value"] >= prev
        prev = r["Value"]
        target = math.ceil(r["Fraction"] * n)
        lo, hi = max(1, target - int(0.001 * n) - 1), min(n, target + int(0.001 * n) + 1)
        assert r["Value"] in values[lo - 1: hi]


def test_salted_join_equals_plain_join(spark):
    fact = spark.createDataFrame(
        [(i, 1 if i % 3 else (i % 7) + 2, float(i)) for i in range(3000)] + [(9999, None, 0.0)],
        "id bigint, k bigint, v double")
    dim = spark.createDataFrame([(1, "hot"), (2, "b"), (3, "c"), (5, "e"), (1, "hot-again")],
                                "k bigint, name string")
    assert joins.hot_keys(fact, "k") == [1] or 1 in joins.hot_keys(fact, "k")
    for how in ("inner", "left"):
        plain = fact.join(dim, "k", how).select("id", "k", "v", "name")
        salted = joins.lookup_join(fact, dim, "k", how=how, max_broadcast_rows=0, salt_buckets=8)
        broadcast = joins.lookup_join(fact, dim, "k", how=how)
        assert rows_of(salted.select("id", "k", "v", "name").collect()) == rows_of(plain.collect())
        assert rows_of(broadcast.select("id", "k", "v", "name").collect()) == rows_of(plain.collect())


def test_fits_broadcast_is_bounded(spark):
    df = spark.range(100)
    assert joins.fits_broadcast(df, 100) and not joins.fits_broadcast(df, 99)
    assert not joins.fits_broadcast(df, 0)


def test_fits_broadcast_checks_bytes(spark):
    wide = spark.createDataFrame([("x" * 1000,)] * 50, "s string")
    assert joins.fits_broadcast(wide, 100, max_bytes=100_000)
    assert not joins.fits_broadcast(wide, 100, max_bytes=10_000)


def test_sketch_counts_small_and_large_groups_within_five_percent(spark):
    from pyspark.sql import functions as F
    from tillroll.operators import approx

    rows = (spark.range(3000).selectExpr("id as g", "explode(sequence(1, 15)) as c")
            .unionByName(spark.range(200_000).selectExpr("-1L as g", "cast(id as int) as c")))
    out = approx.approx_distinct_per(rows.withColumn("c", F.xxhash64("g", "c")), "g", "c")
    far = out.withColumn("true", F.when(F.col("g") < 0, 200_000).otherwise(15))
    assert far.where(F.abs(F.col("Customers") / F.col("true") - 1) > 0.05).count() == 0


def test_star_join_with_large_dimensions_finds_hot_keys_together(spark):
    rows = [(i, 1 if i % 2 else i, i % 7 or None) for i in range(300)]
    fact = spark.createDataFrame(rows, "id bigint, a bigint, b bigint")
    hot = joins.hot_keys_of(fact, ["a", "b"], 0.1)
    assert hot["a"] == [1] and sorted(hot["b"]) == [1, 2, 3, 4, 5, 6]
    dims = [(spark.createDataFrame([(i, f"{name}{i}") for i in range(0, 300, 1 + (name == "y"))], f"k bigint, {name} string"), key, "k")
            for name, key in (("x", "a"), ("y", "b"))]
    for how in ("inner", "left"):
        plain = joins.lookup_joins(fact, dims, how).select("id", "x", "y")
        salted = joins.lookup_joins(fact, dims, how, max_broadcast_rows=0, hot_share=0.1).select("id", "x", "y")
        assert sorted(map(repr, salted.collect())) == sorted(map(repr, plain.collect()))
