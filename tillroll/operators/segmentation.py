"""Recency, frequency and monetary value per customer, and segments.

Features are one grouped aggregate over the raw sales joined to current
prices.  Scaling and clustering use MLlib: ``RobustScaler`` (interquartile
range, no centring) and ``KMeans``.  The features are checkpointed once, so
scaling, fitting and writing read the same rows and a lost executor does not
recompute the aggregate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import RobustScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators.joins import lookup_join
from tillroll.operators.relational import agg_global_max, drop_incomplete
from tillroll.operators.quantiles import rank_of_fraction, values_at_ranks
from tillroll.operators.silver import latest_product_versions
from tillroll.session import checkpointed

FEATURES = ["Recency", "Frequency", "Monetary"]

# Segment names by centroid rank on scaled F + M - R, best first.
RANKED_SEGMENTS = ["Champ", "Potential Loyalist", "Promising", "Needs Attention"]
# Segment names fixed by cluster index, for the compatibility mode.
INDEX_SEGMENTS = {0: "Champ", 1: "Potential Loyalist", 2: "Needs Attention", 3: "Promising"}

K, SEED, MAX_ITER, TOL, RELATIVE_ERROR = 4, 42, 20, 1e-4, 0.001


def rfm_features(sales: DataFrame, products: DataFrame, compat: bool = False,
                 **join_opts) -> DataFrame:
    """Recency, frequency and monetary value from raw sales and raw prices.

    Lines with a NULL in any column are dropped.  Recency counts days from a
    customer's latest positive-quantity line to the latest sale of all;
    Frequency counts distinct SalesIDs with positive quantity; Monetary sums
    net revenue over all joined lines (with ``compat``, the discount given)."""
    complete = drop_incomplete(sales)
    prices = latest_product_versions(products).select("ProductID", "Price")
    joined = lookup_join(complete, prices, "ProductID", how="inner", **join_opts)
    value = (C.raw_discount_given if compat else C.raw_net_revenue)("Quantity", "Price", "Discount")
    positive = F.col("Quantity") > 0
    g = joined.groupBy("CustomerID").agg(
        F.max(F.when(positive, F.col("SalesDate"))).alias("_last"),
        F.count_distinct(F.when(positive, F.col("SalesID"))).alias("Frequency"),
        F.sum(value).alias("_money"), F.max(F.to_date("SalesDate")).alias("_day"))
    # The anchor is the latest of the customers' own latest days, so the log is
    # read once.  It is a calendar date, which no time zone can shift.
    g = checkpointed(g)
    anchor = agg_global_max(g, "_day")
    g = g.where(F.col("_last").isNotNull())
    return g.select(
        "CustomerID",
        F.datediff(F.lit(anchor), F.to_date("_last")).cast("int").alias("Recency"),
        F.col("Frequency").cast("bigint"),
        C.to_double("_money").alias("Monetary"))


def clusterable(features: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Customers with all three features, laid out in a fixed partitioning
    and order (K-means initialisation depends on both) and checkpointed."""
    spark = features.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (features.where(F.col("Monetary").isNotNull())
            .repartition(n, "CustomerID").sortWithinPartitions("CustomerID"))
    return checkpointed(rows)


def _scaler_stages():
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="_raw")
    scale = RobustScaler(inputCol="_raw", outputCol="_scaled", withCentering=False,
                         withScaling=True, lower=0.25, upper=0.75, relativeError=RELATIVE_ERROR)
    return [assemble, scale]


def robust_scaled(features: DataFrame) -> DataFrame:
    """Each feature divided by its interquartile range; a zero range gives 0."""
    model = Pipeline(stages=_scaler_stages()).fit(features)
    arr = vector_to_array(F.col("_scaled"))
    return model.transform(features).select(
        "CustomerID", arr[0].alias("RecencyScaled"), arr[1].alias("FrequencyScaled"),
        arr[2].alias("MonetaryScaled"))


def cluster_customers(features: DataFrame, k: int = K, seed: int = SEED,
                      compat: bool = False) -> DataFrame:
    """Fit scaler and K-means, then name the clusters.

    By default the centroids are ranked by scaled F + M - R, so the names
    follow customer value whatever index K-means gives a cluster; with
    ``compat`` the name is fixed by the index."""
    kmeans = KMeans(featuresCol="_scaled", predictionCol="Cluster", k=k, seed=seed,
                    maxIter=MAX_ITER, tol=TOL, distanceMeasure="euclidean")
    model = Pipeline(stages=_scaler_stages() + [kmeans]).fit(features)
    out = model.transform(features)
    if compat:
        labels = INDEX_SEGMENTS
    else:
        centers = model.stages[-1].clusterCenters()
        score = sorted(range(len(centers)),
                       key=lambda i: (-(centers[i][1] + centers[i][2] - centers[i][0]), i))
        labels = {i: RANKED_SEGMENTS[r] if r < len(RANKED_SEGMENTS) else "Unknown"
                  for r, i in enumerate(score)}
    label = C.case_decode(F.col("Cluster"), labels, "Unknown")
    return out.select("CustomerID", "Recency", "Frequency", "Monetary",
                      F.col("Cluster").cast("int"), label.alias("Segmentation"))


def cluster_profile(segments: DataFrame) -> DataFrame:
    return segments.groupBy("Segmentation").agg(
        F.count(F.lit(1)).alias("Customers"), F.avg("Recency").alias("AvgRecency"),
        F.avg("Frequency").alias("AvgFrequency"), F.avg("Monetary").alias("AvgMonetary"))


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many customers have each pair of segments in two runs, those who stayed
    included; NULL stands for a run that lacks the customer."""
    before = before.select("CustomerID", F.col("Segmentation").alias("FromSegment"))
    after = after.select("CustomerID", F.col("Segmentation").alias("ToSegment"))
    return (before.join(after, "CustomerID", "full").groupBy("FromSegment", "ToSegment")
            .agg(F.count(F.lit(1)).alias("Customers")))


def quintile_scores(features: DataFrame) -> DataFrame:
    """1-5 scores from each customer's share of customers with a strictly
    smaller value.  ``floor(5 p) >= j`` holds exactly when the value exceeds
    the value at rank ``ceil(j n / 5)``, so four exact order statistics per
    feature replace a rank over all customers."""
    rows = checkpointed(features.where(F.col("Monetary").isNotNull()))
    n = rows.count()
    cols = {}
    for feat in FEATURES:
        ranks = [rank_of_fraction(j / 5, n) for j in range(1, 5)] if n else []
        cuts = values_at_ranks(rows, feat, ranks, n) if n else []
        above = sum((F.when(F.col(feat) > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
        cols[feat] = above
    r = (F.lit(5) - cols["Recency"]).cast("int")
    f = (F.lit(1) + cols["Frequency"]).cast("int")
    m = (F.lit(1) + cols["Monetary"]).cast("int")
    return rows.select("CustomerID", r.alias("RScore"), f.alias("FScore"), m.alias("MScore")
                       ).withColumn("RFMScore", F.concat_ws("", "RScore", "FScore", "MScore"))
