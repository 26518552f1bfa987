"""A seven-sale fixture with hand-computed results for the NULL, orphan and
calendar cases.  All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import gold, recommend, segmentation, silver
from tillroll.sources.schemas import LOAD_SCHEMAS

T = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, LOAD_SCHEMAS[name])

    return {
        "categories": df("categories", [(1, "Dairy"), (2, "Grain")]),
        "countries": df("countries", [(1, "Réunion", "NA")]),
        "cities": df("cities", [(1, "Alpha", "00123", 1), (2, "Beta", "10001", 99)]),
        "customers": df("customers", [(1, "Ann", None, "Lee", 1, None), (2, "Bo", None, None, 1, None),
                                      (3, "Cy", None, "Fox", 2, None)]),
        "employees": df("employees", [(1, "Sam", None, "Ray", T(1990, 12, 31), "M", 1, None),
                                      (2, "Sam", None, "Ray", T(1985, 1, 1), "X", 1, None)]),
        "products": df("products", [(1, "Milk", 10.0, 1, None, None, None, None, None),
                                    (2, "Rice", 2.5, 2, None, None, None, None, None),
                                    (3, "Salt", None, 2, None, None, None, None, None),
                                    (4, "Ghost", 5.0, 99, None, None, None, None, None)]),
        "sales": df("sales", [
            (1, 1, 1, 1, 2, 0.0, 0.0, T(2018, 1, 6, 10), "T1"),
            (2, 2, 1, 1, 1, 0.2, 0.0, T(2018, 1, 7, 9), "T2"),
            (3, 1, 1, 2, 1, None, 0.0, T(2018, 1, 8, 23, 59), "T2"),
            (4, 1, 2, 3, 3, 0.1, 0.0, T(2018, 1, 9, 0, 1), "T3"),
            (5, 1, 3, 4, 1, 0.0, 0.0, T(2018, 1, 10, 12), "T4"),
            (6, 1, 1, 1, 5, 0.0, 0.0, None, "T5"),
            (7, 2, 2, 2, None, 0.0, 0.0, T(2018, 1, 9, 8), "T6"),
        ]),
    }


@pytest.fixture(scope="module")
def models(tables):
    t = tables
    stg = silver.stg_sales(t["sales"])
    return {
        "stg": stg,
        "cust": silver.dim_customers(t["customers"], t["cities"], t["countries"]),
        "emp": silver.dim_employees(t["employees"], t["cities"], t["countries"], dt.date(2025, 1, 1)),
        "prod": silver.dim_products(t["products"], t["categories"]),
    }


def test_silver(models):
    stg = {r["SalesID"]: r for r in models["stg"].collect()}
    assert sorted(stg) == [1, 2, 3, 4, 5, 7]
    assert stg[3]["Discount"] == 0.0 and stg[7]["Quantity"] == 0
    cust = {r["CustomerID"]: r["CustomerName"] for r in models["cust"].collect()}
    assert cust == {1: "Ann Lee-1", 2: None}
    emp = {r["EmployeeID"]: (r["Age"], r["Gender"]) for r in models["emp"].collect()}
    assert emp == {1: (35, "Male"), 2: (40, None)}
    prod = {r["ProductID"]: r["Price"] for r in models["prod"].collect()}
    assert prod == {1: 10.0, 2: 2.5, 3: 0.0}


def test_sales_summary(models):
    out = gold.fct_sales_summary(models["stg"], models["cust"], models["emp"], models["prod"]).collect()
    got = {r["SalesID"]: (r["GrossRevenue"], r["NetRevenue"]) for r in out}
    assert got == {1: (20.0, 20.0), 2: (10.0, 8.0), 3: (3.0, 3.0), 4: (0.0, 0.0), 7: (0.0, 0.0)}
    assert {r["CountryName"] for r in out} == {"Réunion"}


def test_employee_performance(models):
    out = gold.fct_employee_performance(models["stg"], models["emp"], models["prod"]).collect()
    assert len(out) == 1
    assert out[0]["TotalSales"] == 5 and out[0]["TotalSaleRev"] == pytest.approx(30.5)


@pytest.mark.parametrize("compat", [False, True])
def test_customer_behavior(models, compat):
    out = gold.fct_customer_behavior(models["stg"], models["prod"], models["cust"], compat=compat).collect()
    by_name = {r["CustomerName"]: r for r in out if r["CustomerName"]}
    c1 = by_name["Ann Lee-1"]
    assert c1["TotalOrders"] == 2
    assert c1["TotalSpent"] == pytest.approx(122.0 if compat else 30.5)
    assert c1["DiscountRate"] == (2.0 if compat else 0.5)
    assert (c1["AverageOrderValue"], c1["AverageBasketSize"], c1["DiscountAmountRate"]) == (10.17, 1.33, 0.26)
    assert c1["MostFrequentCategory"] == "Dairy"
    assert (c1["AverageWeeklyOrders"], c1["AverageWeeklySpend"]) == (1.5, 15.25)
    unnamed = [r for r in out if r["CustomerName"] is None]
    c2 = [r for r in unnamed if r["TotalSpent"] == 0.0]
    c3 = [r for r in unnamed if r["TotalSpent"] is None]
    assert len(c2) == 1 and c2[0]["DiscountAmountRate"] is None
    assert len(c3) == 1 and c3[0]["MostFrequentCategory"] is None


def test_no_discounted_line_is_a_share_of_zero(spark, models):
    stg = models["stg"].withColumn("Discount", F.lit(0.0))
    out = gold.fct_customer_behavior(stg, models["prod"], models["cust"]).where("CustomerName = 'Ann Lee-1'")
    assert out.first()["DiscountAmountRate"] == 0.0


@pytest.mark.parametrize("compat,monetary", [(False, {1: 28.0, 2: None, 3: 5.0}),
                                              (True, {1: 2.0, 2: None, 3: 0.0})])
def test_rfm_features(tables, compat, monetary):
    out = segmentation.rfm_features(tables["sales"], tables["products"], compat=compat).collect()
    got = {r["CustomerID"]: (r["Recency"], r["Frequency"], r["Monetary"]) for r in out}
    assert got == {1: (3, 2, monetary[1]), 2: (1, 1, monetary[2]), 3: (0, 1, monetary[3])}


def test_purchase_frequency(models):
    got = sorted(tuple(r) for r in recommend.purchase_frequency(models["stg"]).collect())
    assert got == [(1, 1, 2), (1, 2, 1), (2, 2, 1), (2, 3, 1), (3, 4, 1)]
