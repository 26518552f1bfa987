"""Silver layer: the cleaned sales table and the three dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators.relational import distinct_rows, join_snowflake

STG_SALES_COLUMNS = [
    "SalesID", "SalesPersonID", "CustomerID", "ProductID", "Quantity", "Discount",
    "SalesDate", "SalesDay", "TransactionNumber",
]

PRODUCT_COLUMNS = [
    "ProductID", "ProductName", "Price", "CategoryID", "Class", "ModifyDate",
    "Resistant", "IsAllergic", "VitalityDays",
]

GENDER_LABELS = {"M": "Male", "F": "Female"}


def clean_sales(sales: DataFrame, *also: str) -> DataFrame:
    """Drop undated lines, default quantity and discount to 0, round the
    discount to 2 places and add the sale day.  Repeated rows stay, and so do the
    columns named in ``also``."""
    return sales.where(F.col("SalesDate").isNotNull()).select(
        "SalesID", "SalesPersonID", "CustomerID", "ProductID",
        C.fill_zero("Quantity").cast("bigint").alias("Quantity"),
        C.round_value(C.fill_zero("Discount"), 2).cast("double").alias("Discount"),
        "SalesDate",
        C.cast_date("SalesDate").alias("SalesDay"),
        "TransactionNumber", *also,
    )


stg_sales = clean_sales


def latest_product_versions(products: DataFrame, count_versions: bool = False) -> DataFrame:
    """One row per ProductID: the version with the latest ModifyDate, then the
    largest Price, then the largest CategoryID, NULLs lowest.

    This is a plain grouped ``max`` of a struct, so Spark combines partial
    maxima before the shuffle however many versions one product has."""
    rest = [c for c in PRODUCT_COLUMNS if c not in ("ProductID", "ModifyDate", "Price", "CategoryID")]
    ranked = F.struct("ModifyDate", "Price", "CategoryID", *rest)
    aggs = [F.max(ranked).alias("v")]
    if count_versions:
        aggs.append(F.count_distinct(F.struct(*PRODUCT_COLUMNS)).alias("Versions"))
    out = products.groupBy("ProductID").agg(*aggs)
    cols = [F.col("ProductID")] + [F.col(f"v.{c}").alias(c) for c in PRODUCT_COLUMNS[1:]]
    if count_versions:
        cols.append(F.col("Versions").cast("bigint"))
    return out.select(*cols)


def dim_customers(customers: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Customers with a known city and country; exact copies count once."""
    geo = geography(cities, countries)
    people = customers.select(
        "CustomerID",
        C.display_name("FirstName", "LastName", "CustomerID").alias("CustomerName"),
        "CityID", "Address")
    joined = join_snowflake(people, [(geo, "CityID")])
    return distinct_rows(joined.select("CustomerID", "CustomerName", "CityName", "CountryName", "Address"))


def dim_employees(employees: DataFrame, cities: DataFrame, countries: DataFrame,
                  as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Salespeople with a known city and country, decoded gender and age."""
    geo = geography(cities, countries)
    people = employees.select(
        "EmployeeID",
        C.display_name("FirstName", "LastName").alias("EmployeeName"),
        C.case_decode("Gender", GENDER_LABELS).alias("Gender"),
        C.cast_date("HireDate").alias("HireDate"),
        C.age_years("BirthDate", F.lit(as_of)).alias("Age"),
        "CityID")
    joined = join_snowflake(people, [(geo, "CityID")])
    return joined.select("EmployeeID", "EmployeeName", "Gender", "HireDate", "Age",
                         "CityName", "CountryName")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The current version of each product with a known category; price 0 if
    missing, rounded to 4 places."""
    current = latest_product_versions(products)
    joined = join_snowflake(current, [(categories.select("CategoryID", "CategoryName"), "CategoryID")])
    return joined.select(
        "ProductID", "ProductName",
        C.round_value(C.fill_zero("Price"), 4).cast("double").alias("Price"),
        "CategoryName", "Class", "Resistant", "IsAllergic", "VitalityDays")


def geography(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """City id to city and country name, for cities whose country is known."""
    return join_snowflake(cities.select("CityID", "CityName", "CountryID"),
                          [(countries.select("CountryID", "CountryName"), "CountryID")]
                          ).select("CityID", "CityName", "CountryName")


def customer_names(dim_cust: DataFrame) -> DataFrame:
    """Distinct (CustomerID, CustomerName) pairs of the customer dimension."""
    return dim_cust.select("CustomerID", "CustomerName").distinct()
