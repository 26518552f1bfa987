"""Revenue at the price in force when each line was sold.

The catalogue keeps a product's earlier versions.  They are turned into periods that
follow one another without gaps, so every sale falls into exactly one: a join on the product with
a time range as condition, which needs no sorting of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.functions import columns as C
from tillroll.operators.joins import lookup_join


def price_periods(products: DataFrame) -> DataFrame:
    """Per product and price its period, ``ValidFrom`` up to but without ``ValidUntil``,
    both NULL where it is open, and the current price.

    Of versions with one ModifyDate the largest Price counts; an undated version is older than
    all others, and the oldest one also holds for the time before it.  Missing
    prices are 0."""
    versions = products.groupBy("ProductID", "ModifyDate").agg(F.max("Price").alias("Price"))
    history = Window.partitionBy("ProductID").orderBy(F.asc_nulls_first("ModifyDate"))
    price = C.round_value(C.fill_zero("Price"), 4).cast("double")
    return versions.select(
        "ProductID", price.alias("Price"),
        F.when(F.row_number().over(history) > 1, F.col("ModifyDate")).alias("ValidFrom"),
        F.lead("ModifyDate").over(history).alias("ValidUntil"),
        F.last(price).over(history.rowsBetween(0, Window.unboundedFollowing)).alias("CurrentPrice"))


def as_of_join(fact: DataFrame, periods: DataFrame, key: str, at: str, **join_opts) -> DataFrame:
    """Each fact row with the row of ``periods`` (``ValidFrom``, ``ValidUntil``) that holds
    for its key at the time ``at``; rows whose key has no period are dropped.  The
    condition becomes part of the join, so no other pair leaves it."""
    started = F.col("ValidFrom").isNull() | (F.col("ValidFrom") <= F.col(at))
    goes_on = F.col("ValidUntil").isNull() | (F.col(at) < F.col("ValidUntil"))
    return lookup_join(fact, periods, key, **join_opts).where(started & goes_on).drop("ValidFrom", "ValidUntil")


def revenue_at_sale_time_prices(stg: DataFrame, products: DataFrame, **join_opts) -> DataFrame:
    """Per product its sale lines, and their net revenue at the prices when they were sold
    and at the current one."""
    lines = as_of_join(stg.select("ProductID", "Quantity", "Discount", "SalesDate"), price_periods(products),
                       "ProductID", "SalesDate", **join_opts)
    return lines.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("Lines"),
        C.to_double(F.sum(C.net_revenue("Quantity", "Price", "Discount"))).alias("RevenueWhenSold"),
        C.to_double(F.sum(C.net_revenue("Quantity", "CurrentPrice", "Discount"))).alias("RevenueCurrent"))
