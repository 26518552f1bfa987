"""Customer and basket behaviour tables built from the cleaned sales lines.

Every measure here is a grouped aggregate, so Spark combines partial results
before each shuffle and a customer with a large share of all lines costs no
more than any other.  Where a per-customer ordering would be needed (the mean
gap between consecutive purchase days) a closed form over the group's first
and last day replaces the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.functions import columns as C
from tillroll.operators.gold import category_counts, top_category, weekly_activity
from tillroll.operators.silver import STG_SALES_COLUMNS


def weekly_customer_activity(priced: DataFrame) -> DataFrame:
    """Per customer and Sunday-started week: lines, non-NULL transaction
    numbers and net spend."""
    w = weekly_activity(priced.where(F.col("CustomerID").isNotNull()))
    return w.select("CustomerID", "WeekStart", "Lines", "WeeklyOrders",
                    C.to_double("WeeklySpend").alias("WeeklySpend"))


def transaction_summary(priced: DataFrame) -> DataFrame:
    """One row per basket: lines, units, net value, time span, customers."""
    g = priced.where(F.col("TransactionNumber").isNotNull()).groupBy("TransactionNumber").agg(
        F.count(F.lit(1)).alias("Lines"), F.sum("Quantity").alias("Units"),
        F.sum("Net").alias("NetRevenue"), F.min("SalesDate").alias("FirstSaleTime"),
        F.max("SalesDate").alias("LastSaleTime"), F.count_distinct("CustomerID").alias("Customers"))
    return g.select("TransactionNumber", "Lines", F.col("Units").cast("bigint"),
                    C.to_double("NetRevenue").alias("NetRevenue"), "FirstSaleTime",
                    "LastSaleTime", F.col("Customers").cast("bigint"))


def basket_size_distribution(stg: DataFrame) -> DataFrame:
    """Number of baskets per line count, and their share of all baskets."""
    sizes = (stg.where(F.col("TransactionNumber").isNotNull())
             .groupBy("TransactionNumber").agg(F.count(F.lit(1)).alias("BasketLines")))
    dist = sizes.groupBy("BasketLines").agg(F.count(F.lit(1)).alias("Transactions"))
    total = F.sum("Transactions").over(Window.partitionBy())
    # One row per distinct basket size: the distribution is as small as the
    # largest basket, so the share window sees only a handful of rows.
    return dist.select("BasketLines", "Transactions",
                       (F.col("Transactions") / total).alias("Share"))


def discount_effect_by_category(stg: DataFrame, dim_prod: DataFrame, **join_opts) -> DataFrame:
    """Discounted lines and revenue given away per category."""
    from tillroll.operators.joins import lookup_join
    lines = lookup_join(stg, dim_prod.select("ProductID", "Price", "CategoryName"), "ProductID",
                        how="inner", **join_opts)
    g = lines.groupBy("CategoryName").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count(F.when(F.col("Discount") > 0, 1)).alias("DiscountedLines"),
        F.sum(C.gross_revenue("Quantity", "Price")).alias("Gross"),
        F.sum(C.net_revenue("Quantity", "Price", "Discount")).alias("NetSum"))
    return g.select(
        "CategoryName", "Lines", "DiscountedLines",
        C.to_double("Gross").alias("GrossRevenue"), C.to_double("NetSum").alias("NetRevenue"),
        C.to_double(F.col("Gross") - F.col("NetSum")).alias("DiscountGiven"),
        (F.col("DiscountedLines") / F.col("Lines")).alias("DiscountedShare"))


def inactive_customers(stg: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Customers of the dimension with no dated sale line."""
    pairs = dim_cust.select("CustomerID", "CustomerName").distinct()
    # Distinct first: Spark drops repeated ids before the shuffle, so the
    # guest account's many lines do not all travel to one task.
    buyers = stg.select("CustomerID").where(F.col("CustomerID").isNotNull()).distinct()
    return pairs.join(buyers, "CustomerID", "left_anti")


def first_days(stg: DataFrame) -> DataFrame:
    return (stg.where(F.col("CustomerID").isNotNull())
            .groupBy("CustomerID").agg(F.min("SalesDay").alias("FirstDay")))


def new_customers_weekly(stg: DataFrame) -> DataFrame:
    """Active, first-time and returning customers per Sunday-started week."""
    known = stg.where(F.col("CustomerID").isNotNull())
    active = (known.select("CustomerID", C.week_start("SalesDay").alias("WeekStart")).distinct()
              .groupBy("WeekStart").agg(F.count(F.lit(1)).alias("ActiveCustomers")))
    new = (first_days(stg).groupBy(C.week_start("FirstDay").alias("WeekStart"))
           .agg(F.count(F.lit(1)).alias("NewCustomers")))
    out = active.join(new, "WeekStart", "left").fillna(0, ["NewCustomers"])
    return out.select("WeekStart", "ActiveCustomers", F.col("NewCustomers").cast("bigint"),
                      (F.col("ActiveCustomers") - F.col("NewCustomers")).alias("ReturningCustomers"))


def customer_cohort_retention(stg: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each
    later month."""
    known = stg.where(F.col("CustomerID").isNotNull())
    cohorts = first_days(stg).select("CustomerID", C.month_start("FirstDay").alias("CohortMonth"))
    months = known.select("CustomerID", C.month_start("SalesDay").alias("Month")).distinct()
    active = (months.join(cohorts, "CustomerID")
              .groupBy("CohortMonth", "Month").agg(F.count(F.lit(1)).alias("ActiveCustomers")))
    sizes = cohorts.groupBy("CohortMonth").agg(F.count(F.lit(1)).alias("CohortSize"))
    out = active.join(sizes, "CohortMonth")
    return out.select(
        "CohortMonth",
        F.months_between("Month", "CohortMonth").cast("int").alias("MonthsSince"),
        "CohortSize", "ActiveCustomers",
        (F.col("ActiveCustomers") / F.col("CohortSize")).alias("RetentionRate"))


def purchase_interval(stg: DataFrame) -> DataFrame:
    """Mean days between a customer's consecutive purchase lines.

    Ordered by day, the gaps between consecutive lines add up to the span from
    the first to the last day, so the mean gap is that span over the number of
    gaps; no per-customer sort is needed."""
    g = (stg.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID")
         .agg(F.count(F.lit(1)).alias("Lines"), F.min("SalesDay").alias("_first"),
              F.max("SalesDay").alias("_last")))
    gaps = F.col("Lines") - 1
    return g.select("CustomerID", "Lines",
                    F.when(gaps > 0, F.datediff("_last", "_first") / gaps)
                    .cast("double").alias("AveragePurchaseInterval"))


def favourite_category(priced: DataFrame) -> DataFrame:
    """Each customer's category with the most lines, NULL counted as a
    category; ties to the smallest name, NULL last."""
    counts = category_counts(priced.where(F.col("CustomerID").isNotNull()))
    totals = counts.groupBy("CustomerID").agg(F.sum("CategoryLines").alias("TotalLines"))
    fav = top_category(counts)
    return fav.join(totals, "CustomerID").select(
        "CustomerID", F.col("CategoryName").alias("FavouriteCategory"),
        "CategoryLines", F.col("TotalLines").cast("bigint"))


def preview_sample(stg: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` cleaned lines by SalesID, then every other column
    ascending with NULLs first."""
    order = [F.asc_nulls_first(c) for c in STG_SALES_COLUMNS]
    top = stg.select(*STG_SALES_COLUMNS).orderBy(*order).limit(n)
    return top.withColumn("RowNumber", F.row_number().over(Window.orderBy(*order)).cast("int")
                          ).select("RowNumber", *STG_SALES_COLUMNS)


def daily_basket_metrics(priced: DataFrame) -> DataFrame:
    """Per sale day, over lines with a basket id: baskets, lines, units, net
    revenue, and lines and revenue per basket.  The distinct basket count is
    planned as a shuffle on (day, basket), so a busy day is spread over many
    tasks before the per-day totals are combined."""
    g = priced.where(F.col("TransactionNumber").isNotNull()).groupBy("SalesDay").agg(
        F.count_distinct("TransactionNumber").alias("Baskets"), F.count(F.lit(1)).alias("Lines"),
        F.sum("Quantity").alias("Units"), F.sum("Net").alias("_net"))
    return g.select(
        "SalesDay", F.col("Baskets").cast("bigint"), "Lines", F.col("Units").cast("bigint"),
        C.to_double("_net").alias("NetRevenue"),
        (F.col("Lines") / F.col("Baskets")).alias("LinesPerBasket"),
        (C.to_double("_net") / F.col("Baskets")).alias("RevenuePerBasket"))
