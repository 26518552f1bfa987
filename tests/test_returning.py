import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators.returning import customer_return_forecast
from tillroll.plans import runs
from tillroll.plans.models import Models

LAST = dt.date(2024, 6, 30)


def _log(spark, days):
    return spark.createDataFrame([(c, LAST - dt.timedelta(d)) for c, d in days], "CustomerID long, SalesDay date")


def test_daily_buyers_return_and_lost_ones_do_not(spark):
    days = [(c, d) for c in range(100) for d in range(200)]
    days += [(100 + c, d) for c in range(100) for d in range(112 + c % 20, 200)]
    got = customer_return_forecast(_log(spark, days)).collect()
    assert len(got) == 200
    assert all((r.ReturnProbability > 0.5) == (r.CustomerID < 100) == r.Returned == r.BoughtLately for r in got)


def test_rows_outcomes_and_no_look_ahead(spark, sf001):
    stg = Models(spark, sf001).stg_sales
    got = {r.CustomerID: r for r in customer_return_forecast(stg).collect()}
    rows = stg.where("CustomerID IS NOT NULL").select("CustomerID", "SalesDay").distinct().toPandas()
    last = rows.SalesDay.max()
    start, month = last - dt.timedelta(27), last - dt.timedelta(55)
    before = rows[rows.SalesDay < start]
    assert set(got) == set(before.CustomerID)
    back, lately = set(rows[rows.SalesDay >= start].CustomerID), set(before[before.SalesDay >= month].CustomerID)
    assert all(r.Returned == (c in back) and r.BoughtLately == (c in lately) for c, r in got.items())
    assert all(0 <= r.ReturnProbability <= 1 for r in got.values())

    # Other buyers in the last four weeks change no estimate.
    other = stg.where(F.col("SalesDay") < F.lit(start)).select("CustomerID", "SalesDay").unionByName(
        spark.createDataFrame([(-5, last)], "CustomerID long, SalesDay date"))
    again = {r.CustomerID: r.ReturnProbability for r in customer_return_forecast(other).collect()}
    assert again == {c: r.ReturnProbability for c, r in got.items()}


def test_logs_too_short_to_learn_from(spark):
    assert customer_return_forecast(_log(spark, [])).count() == 0
    assert customer_return_forecast(_log(spark, [(1, 0), (2, 5)])).count() == 0
    (only,) = customer_return_forecast(_log(spark, [(1, 0), (2, 30), (None, 40)])).collect()
    assert (only.CustomerID, only.ReturnProbability, only.Returned, only.BoughtLately) == (2, 0.5, False, True)


def test_odd_rows(spark, data_root):
    got = runs.customer_return_forecast(spark, str(data_root / "odd"))
    assert got.where("ReturnProbability IS NULL OR NOT ReturnProbability BETWEEN 0 AND 1").count() == 0
    assert got.count() == got.select("CustomerID").distinct().count()
