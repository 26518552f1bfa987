"""Products that are bought together.

Each basket is first reduced to the set of its products, which no number of repeated
lines makes longer than the catalogue.  Every pair of a basket is formed once, with
the smaller id first, and counted before it is mirrored.  A basket with very many products is cut into
blocks, and pairs of blocks are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.operators.joins import lookup_join
from tillroll.session import checkpointed

#: Products per block of a large basket.
BLOCK = 256


def baskets(stg: DataFrame) -> DataFrame:
    """The distinct products of every transaction, ascending."""
    known = stg.where(F.col("TransactionNumber").isNotNull() & F.col("ProductID").isNotNull())
    return known.groupBy("TransactionNumber").agg(F.sort_array(F.collect_set("ProductID")).alias("products"))


def shared_baskets(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """How many baskets hold both ``a`` and ``b``, for every two products a < b that share one."""
    small = baskets.where(F.size("products") <= block).select(F.col("products").alias("left"), F.lit(None).alias("right"))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("products") - 1) / block)),
                         lambda i: F.slice("products", (i * block + 1).cast("int"), block))
    large = baskets.where(F.size("products") > block).select(blocks.alias("blocks"))
    large = (large.select("blocks", F.posexplode("blocks").alias("i", "left"))
             .select("i", "left", F.posexplode("blocks").alias("j", "right")).where(F.col("i") <= F.col("j"))
             .select("left", F.when(F.col("i") < F.col("j"), F.col("right")).alias("right"))
             .repartition(F.xxhash64("left", "right")))
    # Within one block, a product meets those after it; between two blocks, all of the other.
    pairs = (small.withColumn("right", F.col("right").cast("array<bigint>")).unionByName(large)
             .select("left", "right", F.posexplode("left").alias("i", "a"))
             .select("a", F.explode(F.coalesce("right", F.slice("left", F.col("i") + 2, F.size("left")))).alias("b")))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("SharedBaskets"))


def product_companions(stg: DataFrame, n: int = 3, block: int = BLOCK) -> DataFrame:
    """For each product the ``n`` others most often found in its baskets, ties to the
    smaller id.  ``Confidence`` is the share of the product's baskets that hold the
    companion, ``Lift`` how many times that exceeds the companion's share of all baskets."""
    sets = checkpointed(baskets(stg))
    total = sets.count()
    sizes = checkpointed(sets.select(F.explode("products").alias("ProductID"))
                         .groupBy("ProductID").agg(F.count(F.lit(1)).alias("Baskets")))
    once = checkpointed(shared_baskets(sets, block))
    both = once.select(F.col("a").alias("ProductID"), F.col("b").alias("CompanionID"), "SharedBaskets").unionByName(
        once.select(F.col("b").alias("ProductID"), F.col("a").alias("CompanionID"), "SharedBaskets"))
    order = Window.partitionBy("ProductID").orderBy(F.desc("SharedBaskets"), "CompanionID")
    best = both.withColumn("Rank", F.row_number().over(order)).where(F.col("Rank") <= n)
    best = lookup_join(best, sizes, "ProductID")
    best = lookup_join(best, sizes.withColumnRenamed("Baskets", "_others"), "CompanionID", "ProductID")
    confidence = F.col("SharedBaskets") / F.col("Baskets")
    return best.select("ProductID", "Rank", "CompanionID", "SharedBaskets", confidence.alias("Confidence"),
                       (confidence / (F.col("_others") / F.lit(total))).alias("Lift"))
