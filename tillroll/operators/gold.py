"""Gold marts: the wide sales summary, the salesperson mart and the customer
mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.functions import columns as C
from tillroll.operators.joins import lookup_join
from tillroll.operators.relational import agg_repeat_flag, join_star
from tillroll.operators.silver import customer_names

SALES_SUMMARY_COLUMNS = [
    "SalesID", "SalesDate", "SalesYear", "SalesMonth", "SalesDay", "SalesTime", "Employee",
    "Customer", "ProductName", "CategoryName", "CityName", "CountryName", "Quantity", "Price",
    "Discount", "GrossRevenue", "NetRevenue",
]


def fct_sales_summary(stg: DataFrame, dim_cust: DataFrame, dim_emp: DataFrame,
                      dim_prod: DataFrame, **join_opts) -> DataFrame:
    """One row per cleaned sale line matched by customer, salesperson and
    product; revenues rounded to whole units per line."""
    lines = stg.select("SalesID", "SalesPersonID", "CustomerID", "ProductID", "Quantity",
                       "Discount", "SalesDate", "SalesDay")
    lines = join_star(lines, [
        (dim_prod.select("ProductID", "ProductName", "CategoryName", "Price"), "ProductID", "ProductID"),
        (dim_emp.select("EmployeeID", "EmployeeName"), "SalesPersonID", "EmployeeID"),
        (dim_cust.select("CustomerID", "CustomerName", "CityName", "CountryName"), "CustomerID", "CustomerID"),
    ], how="inner", **join_opts)
    parts = C.date_parts("SalesDate")
    return lines.select(
        "SalesID", "SalesDate",
        parts["SalesYear"].alias("SalesYear"), parts["SalesMonth"].alias("SalesMonth"),
        "SalesDay", parts["SalesTime"].alias("SalesTime"),
        F.col("EmployeeName").alias("Employee"), F.col("CustomerName").alias("Customer"),
        "ProductName", "CategoryName", "CityName", "CountryName", "Quantity", "Price", "Discount",
        F.round(C.gross_revenue("Quantity", "Price"), 0).cast("double").alias("GrossRevenue"),
        F.round(C.net_revenue("Quantity", "Price", "Discount"), 0).cast("double").alias("NetRevenue"),
    )


def priced_lines(stg: DataFrame, dim_prod: DataFrame, **join_opts) -> DataFrame:
    """Cleaned lines left-joined to the product dimension, with ``Net`` (exact
    decimal) that is NULL for a product missing from the dimension."""
    lines = lookup_join(stg, dim_prod.select("ProductID", "Price", "CategoryName"),
                        "ProductID", how="left", **join_opts)
    return lines.withColumn("Net", C.net_revenue("Quantity", "Price", "Discount"))


def fct_employee_performance(stg: DataFrame, dim_emp: DataFrame, dim_prod: DataFrame,
                             **join_opts) -> DataFrame:
    """Distinct transactions, net revenue and first and last sale per
    employee name, city and country; unmatched salespeople form one group."""
    lines = priced_lines(stg, dim_prod, **join_opts)
    lines = lookup_join(lines, dim_emp.select("EmployeeID", "EmployeeName", "CityName", "CountryName"),
                        "SalesPersonID", "EmployeeID", how="left", **join_opts)
    out = lines.groupBy(
        F.col("EmployeeName"), F.col("CityName").alias("City"), F.col("CountryName").alias("Country")
    ).agg(
        F.count_distinct("TransactionNumber").alias("TotalSales"),
        F.sum("Net").alias("TotalSaleRev"),
        F.min("SalesDate").alias("FirstSaleDate"),
        F.max("SalesDate").alias("LastSaleDate"),
        agg_repeat_flag("TransactionNumber", "IsRepeatEmployee"),
    )
    return out.select(
        "EmployeeName", "City", "Country", F.col("TotalSales").cast("bigint"),
        C.to_double("TotalSaleRev").alias("TotalSaleRev"), "FirstSaleDate", "LastSaleDate",
        "IsRepeatEmployee")


def category_counts(lines: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Lines per (key, category), NULL category included."""
    return lines.groupBy(key, "CategoryName").agg(F.count(F.lit(1)).alias("CategoryLines"))


def top_category(counts: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Per key, the category with the most lines; ties to the smallest name,
    NULL after every name.  The window runs over per-category counts, so a
    key's group is as small as its number of categories."""
    w = Window.partitionBy(key).orderBy(F.desc("CategoryLines"), F.asc_nulls_last("CategoryName"))
    return (counts.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def weekly_activity(lines: DataFrame) -> DataFrame:
    """Per customer and Sunday-started week: lines, non-NULL transaction
    numbers and net spend."""
    return lines.groupBy("CustomerID", C.week_start("SalesDay").alias("WeekStart")).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count("TransactionNumber").alias("WeeklyOrders"),
        F.sum("Net").alias("WeeklySpend"),
    )


def fct_customer_behavior(stg: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame,
                          compat: bool = False, **join_opts) -> DataFrame:
    """Twelve purchasing measures per customer, by name, see ``customer_measures``."""
    return customer_measures(stg, dim_prod, dim_cust, compat, **join_opts).drop("CustomerID")


def customer_measures(stg: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame,
                      compat: bool = False, **join_opts) -> DataFrame:
    """Twelve purchasing measures per customer, by id and name.

    The three partial results (line measures, favourite category, weekly
    habits) are each reduced to one row per customer before they meet, so no
    line is ever multiplied.  With ``compat`` the spend and the discount-rate
    numerator are scaled by K x W, the number of a customer's categories times
    active weeks, which is what joining category and weekly rows back to every
    line produces."""
    lines = priced_lines(stg, dim_prod, **join_opts)
    discounted = F.col("Discount") > 0
    base = lines.groupBy("CustomerID").agg(
        F.count_distinct("TransactionNumber").alias("TotalOrders"),
        F.sum("Net").alias("Spent"),
        F.count("Net").alias("NetLines"),
        F.sum("Quantity").alias("Units"),
        F.count(F.lit(1)).alias("LinesAll"),
        F.count(F.when(discounted, 1)).alias("DiscountLines"),
        F.coalesce(F.sum(F.when(discounted, F.col("Net"))), F.lit(0)).alias("DiscountNet"),
        F.min("SalesDay").alias("FirstPurchaseDate"),
        F.max("SalesDay").alias("LastPurchaseDate"),
    )
    known = lines.where(F.col("CustomerID").isNotNull())
    counts = category_counts(known)
    fav = top_category(counts).select("CustomerID", F.col("CategoryName").alias("MostFrequentCategory"))
    kinds = counts.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("K"))
    weeks = weekly_activity(known).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("W"),
        F.sum("WeeklyOrders").alias("WeekOrders"),
        F.sum("WeeklySpend").alias("WeekSpend"),
        F.count("WeeklySpend").alias("SpendWeeks"),
    )
    out = (base.join(fav, "CustomerID", "left").join(kinds, "CustomerID", "left")
           .join(weeks, "CustomerID", "left"))
    factor = F.coalesce(F.col("K") * F.col("W"), F.lit(1)) if compat else F.lit(1)
    spent = F.col("Spent") * factor
    discount_lines = F.col("DiscountLines") * factor
    out = out.select(
        "CustomerID",
        F.col("TotalOrders").cast("bigint"),
        C.to_double(spent).alias("TotalSpent"),
        C.to_double(C.mean_2dp("Spent", "NetLines")).alias("AverageOrderValue"),
        C.to_double(C.mean_2dp("Units", "LinesAll")).alias("AverageBasketSize"),
        C.to_double(C.mean_2dp(discount_lines, "TotalOrders")).alias("DiscountRate"),
        C.to_double(C.ratio_2dp("DiscountNet", "Spent")).alias("DiscountAmountRate"),
        "MostFrequentCategory",
        C.to_double(C.mean_2dp("WeekOrders", "W")).alias("AverageWeeklyOrders"),
        C.to_double(C.mean_2dp("WeekSpend", "SpendWeeks")).alias("AverageWeeklySpend"),
        "FirstPurchaseDate", "LastPurchaseDate",
        (F.col("TotalOrders") > 1).alias("IsRepeatCustomer"),
    )
    named = out.join(customer_names(dim_cust), "CustomerID", "left")
    return named.select("CustomerID", "CustomerName", *[c for c in out.columns if c != "CustomerID"])


CUSTOMER_BEHAVIOR_COLUMNS = [
    "CustomerName", "TotalOrders", "TotalSpent", "AverageOrderValue", "AverageBasketSize",
    "DiscountRate", "DiscountAmountRate", "MostFrequentCategory", "AverageWeeklyOrders",
    "AverageWeeklySpend", "FirstPurchaseDate", "LastPurchaseDate", "IsRepeatCustomer",
]
