"""Product recommendations from purchase counts with implicit-feedback ALS.

Interactions are counted per (customer, product) with one grouped aggregate.
``ALS`` trains on them, and each customer's best products are found longest factors
first, which spares scoring most pairs.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.functions import columns as C
from tillroll.operators.best_products import top_products
from tillroll.operators.joins import lookup_join
from tillroll.operators.relational import distinct_rows, join_role_playing
from tillroll.operators.silver import customer_names
from tillroll.session import checkpointed

RANK, MAX_ITER, REG, ALPHA, SEED, TOP_N = 10, 10, 0.1, 1.0, 425, 3
INT_MAX = 2**31 - 1
MAX_USER_BLOCKS = 2000


def purchase_frequency(stg: DataFrame) -> DataFrame:
    """Dated lines per (customer, product), quantity ignored."""
    return stg.groupBy("CustomerID", "ProductID").agg(F.count(F.lit(1)).alias("frequency"))


def known_interactions(freq: DataFrame) -> DataFrame:
    return freq.where(F.col("CustomerID").isNotNull() & F.col("ProductID").isNotNull())


def dense_ids(df: DataFrame, col: str) -> DataFrame:
    """Number the distinct values of ``col`` 0, 1, 2, ... in order as ``_dense``.

    The sorted values are checkpointed, so that a recomputed task cannot renumber them.
    A value's number is its place in its partition plus the sizes of the partitions before,
    of which there is one row each.  More than 2^31 distinct ids cannot be
    factorised by ALS at all, which is checked."""
    values = checkpointed(df.select(col).distinct().orderBy(col))
    place = F.monotonically_increasing_id()  # the partition in the upper 31 bits, the row in the lower 33
    placed = values.select(col, F.shiftright(place, 33).alias("_part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"))
    sizes = placed.groupBy("_part").count()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = checkpointed(sizes.select("_part", "count", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start")))
    if (starts.agg(F.max(F.col("_start") + F.col("count"))).first()[0] or 0) > INT_MAX + 1:
        raise ValueError(f"more than 2^31 distinct {col} values")
    return placed.join(F.broadcast(starts), "_part").select(col, (F.col("_row") + F.col("_start")).alias("_dense"))


def with_dense_ids(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``df`` with its customer and product ids replaced by dense numbers, which
    ALS needs, and the two mappings."""
    users, items = dense_ids(df, "CustomerID"), dense_ids(df, "ProductID")
    for col, mapping in (("CustomerID", users), ("ProductID", items)):
        df = lookup_join(df, mapping, col).drop(col).withColumnRenamed("_dense", col)
    return df, users, items


def als_blocks(parallelism: int) -> tuple[int, int]:
    """Blocks of customers and of products.  Every task prepares one part per pair of
    blocks, so only the customers' grow with the cluster, up to a limit."""
    return min(max(10, parallelism), MAX_USER_BLOCKS), 10


def als_fit(interactions: DataFrame, seed: int = SEED):
    """Implicit, non-negative matrix factorisation of purchase counts.
    Ids must lie in 0..2^31-1, see ``with_dense_ids``."""
    users, items = als_blocks(interactions.sparkSession.sparkContext.defaultParallelism)
    data = interactions.select(F.col("CustomerID").cast("int").alias("CustomerID"),
                               F.col("ProductID").cast("int").alias("ProductID"),
                               F.col("frequency").cast("float").alias("frequency"))
    als = ALS(rank=RANK, maxIter=MAX_ITER, regParam=REG, alpha=ALPHA, implicitPrefs=True,
              nonnegative=True, coldStartStrategy="drop", seed=seed, numUserBlocks=users, numItemBlocks=items,
              userCol="CustomerID",
              itemCol="ProductID", ratingCol="frequency")
    return als.fit(data)


def recommend_top_n(model, n: int = TOP_N, users: DataFrame | None = None) -> DataFrame:
    """The ``n`` best products for every trained customer (or for ``users``),
    spread into ``recommend_1..n``, best first."""
    return top_products(model, n, users).select(F.col("CustomerID").cast("bigint").alias("CustomerID"),
                                                *C.flatten_top_n("recommendations", "ProductID", n, "recommend_"))


def fct_recommend(freq: DataFrame, n: int = TOP_N, seed: int = SEED) -> DataFrame:
    """Top-``n`` product ids per customer."""
    dense, users, items = with_dense_ids(checkpointed(known_interactions(freq)))
    out = recommend_top_n(als_fit(dense, seed), n)
    out = out.withColumnRenamed("CustomerID", "_dense").join(users, "_dense").drop("_dense")
    for i in range(1, n + 1):
        slot = items.select(F.col("_dense").alias(f"recommend_{i}"), F.col("ProductID").alias("_p"))
        out = (lookup_join(out, slot, f"recommend_{i}", how="left")
               .drop(f"recommend_{i}").withColumnRenamed("_p", f"recommend_{i}"))
    return out.select("CustomerID", *[F.col(f"recommend_{i + 1}").cast("bigint") for i in range(n)])


def top_bought(freq: DataFrame, n: int = TOP_N) -> DataFrame:
    """Each customer's ``n`` most-bought products, ties to the smaller id; a customer
    without known products keeps empty slots.
    The window's groups hold one row per product a customer bought, so they
    are bounded by the catalogue, not by the sales volume."""
    known = freq.where(F.col("CustomerID").isNotNull())
    w = Window.partitionBy("CustomerID").orderBy(F.col("ProductID").isNull(), F.desc("frequency"), F.asc("ProductID"))
    ranked = known.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return ranked.groupBy("CustomerID").agg(
        *[F.max(F.when(F.col("_r") == i + 1, F.col("ProductID"))).alias(f"recommend_{i + 1}")
          for i in range(n)])


def mart_recommend(recs: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame,
                   n: int = TOP_N) -> DataFrame:
    """Recommendations by name; identical output rows count once."""
    slots = {f"recommend_{i}": f"RecommendProduct{i}" for i in range(1, n + 1)}
    out = join_role_playing(recs, dim_prod, "ProductID", "ProductName", slots)
    out = out.join(customer_names(dim_cust), "CustomerID", "left")
    return distinct_rows(out.select("CustomerName", *slots.values()))


def campaign_list(segments: DataFrame, recs: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame,
                  n: int = TOP_N) -> DataFrame:
    """Every segmented customer with a name, the segment, its features and the names of the
    recommended products; NULL where a dimension or the recommendations lack one."""
    slots = {f"recommend_{i}": f"RecommendProduct{i}" for i in range(1, n + 1)}
    names = dim_cust.groupBy("CustomerID").agg(F.min("CustomerName").alias("CustomerName"))
    out = segments.join(names, "CustomerID", "left").join(recs, "CustomerID", "left")
    return join_role_playing(out, dim_prod, "ProductID", "ProductName", slots).select(
        "CustomerID", "CustomerName", "Segmentation", "Recency", "Frequency", "Monetary", *slots.values())


def holdout_eval(stg: DataFrame, n: int = TOP_N, seed: int = SEED) -> DataFrame:
    """Hide each customer's last shopping day, train on the rest and measure
    how often the top ``n`` hit a product bought that day; a most-popular
    baseline is measured the same way."""
    lines = stg.where(F.col("CustomerID").isNotNull() & F.col("ProductID").isNotNull())
    lines = checkpointed(with_dense_ids(lines.select("CustomerID", "ProductID", "SalesDay"))[0])
    days = lines.groupBy("CustomerID").agg(F.count_distinct("SalesDay").alias("_days"),
                                           F.max("SalesDay").alias("_last"))
    eligible = checkpointed(days.where(F.col("_days") >= 2).select("CustomerID", "_last"))
    tagged = lookup_join(lines, eligible, "CustomerID", how="left")
    held = F.col("_last").isNotNull() & (F.col("SalesDay") == F.col("_last"))
    test = checkpointed(tagged.where(held).select("CustomerID", "ProductID").distinct())
    train = tagged.where(~held | F.col("_last").isNull()).drop("_last")
    freq = checkpointed(purchase_frequency(train))
    model = als_fit(freq, seed)
    users = eligible.select(F.col("CustomerID").cast("int").alias("CustomerID"))
    recs = top_products(model, n, users).select(
        F.col("CustomerID").cast("bigint").alias("CustomerID"),
        F.explode(F.col("recommendations.ProductID")).alias("ProductID"))
    hits = (recs.withColumn("ProductID", F.col("ProductID").cast("bigint"))
            .join(test, ["CustomerID", "ProductID"]).select("CustomerID").distinct())
    popular = (freq.groupBy("ProductID").agg(F.sum("frequency").alias("_n"))
               .orderBy(F.desc("_n"), F.asc("ProductID")).limit(n).collect())
    popular_ids = [r["ProductID"] for r in popular]
    pop_hits = test.where(F.col("ProductID").isin(popular_ids)).select("CustomerID").distinct()
    total = eligible.count()
    h, p = hits.count(), pop_hits.count()
    spark = stg.sparkSession
    return spark.range(1).select(
        F.lit(total).cast("bigint").alias("EvaluatedCustomers"),
        (F.lit(h / total) if total else F.lit(None)).cast("double").alias("HitRate"),
        (F.lit(p / total) if total else F.lit(None)).cast("double").alias("PopularityHitRate"))
