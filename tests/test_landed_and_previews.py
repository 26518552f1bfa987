"""From landed files to marts, previews of all models, and segments of successive runs."""

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tillroll.operators import segmentation
from tillroll.plans import jobs, runs
from tillroll.plans.models import Models
from tillroll.sources import landing
from tillroll.sources.tables import RawTables


def test_landed_files_reach_the_marts_once(spark, sf0001, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    first = {r.TableName: (r.RowCount, r.Revenue) for r in jobs.landed_files_to_marts(spark, sf0001, warehouse).collect()}
    again = {r.TableName: (r.RowCount, r.Revenue) for r in jobs.landed_files_to_marts(spark, sf0001, warehouse).collect()}
    assert first == again and len(first) == 9
    raw = RawTables(spark, sf0001)
    sales = raw.sales.unionByName(runs.raw_csv_ingest_sales(spark, sf0001).select(*raw.sales.columns))
    customers = raw.customers.unionByName(runs.raw_csv_ingest_customers(spark, sf0001).select(*raw.customers.columns))
    assert first["sales"][0] == sales.count() > raw.sales.count() and first["customers"][0] == customers.count()
    models = Models(spark, sf0001, raw=RawTables(spark, sf0001, sales=sales, customers=customers))
    assert first["stg_sales"] == (models.stg_sales.count(), None)
    assert first["dim_customers"] == (models.dim_customers.count(), None)
    n, revenue = models.fct_sales_summary.agg(F.count("*"), F.sum("NetRevenue")).first()
    assert first["fct_sales_summary"] == (n, pytest.approx(revenue))
    spent = models.fct_customer_behavior().agg(F.sum("TotalSpent")).first()[0]
    assert first["fct_customer_behavior"][1] == pytest.approx(spent)


def test_a_stopped_append_adds_nothing_twice(spark, tmp_path):
    # Made-up customer files; the second arrives after a run that stopped before its record was complete.
    schema = "FileName string, LineNumber bigint, Line string"
    one = [("raw/customers/a.csv", 1, "header"), ("raw/customers/a.csv", 2, "1,A,,B,3,Road"), ("raw/customers/a.csv", 3, "x")]
    two = [("raw/customers/b.csv", 1, "header"), ("raw/customers/b.csv", 2, "2,A,,B,3,Road")]
    path, work = str(tmp_path / "customers"), str(tmp_path / "work")
    targets = {"customers": (landing.CUSTOMERS_FOLDER, path)}

    def ids():
        return sorted(r.CustomerID for r in spark.read.parquet(path).collect())

    with pytest.raises(KeyError):
        landing.append_landed(spark, spark.createDataFrame(one, schema), targets | {"unknown": ("", "")}, work)
    assert ids() == [1]
    assert landing.append_landed(spark, spark.createDataFrame(one + two, schema), targets, work)
    assert ids() == [1]
    assert landing.append_landed(spark, spark.createDataFrame(one + two, schema), targets, work)
    assert not landing.append_landed(spark, spark.createDataFrame(one + two, schema), targets, work)
    assert ids() == [1, 2]
    assert [r.Line for r in spark.read.parquet(f"{work}/quarantine_customers").collect()] == ["x"]


def test_previews_are_rows_of_the_models(spark, sf0001, tmp_path):
    models = Models(spark, sf0001)
    got = {r.TableName: r.PreviewRows for r in jobs.preview_run(models, str(tmp_path), 20).collect()}
    assert set(got) == set(jobs.ELT_TABLES)
    for name in ("dim_employees", "stg_sales", "fct_customer_behavior"):
        full = getattr(models, name)
        full = full() if callable(full) else full
        kept = spark.read.schema(full.schema).parquet(str(tmp_path / name))
        assert kept.count() == got[name] == min(20, full.count())
        assert rows_of(kept.collect()) <= rows_of(full.collect())


def test_every_customer_of_two_runs_counts_once(spark, sf0001, tmp_path):
    history = jobs.segmentation_history(spark, sf0001, str(tmp_path), [["sales"], ["sales_delta", "sales_delta_2"]])
    moved = segmentation.segment_migration(history.where("Run = 1"), history.where("Run = 2")).collect()
    for run, side in ((1, "FromSegment"), (2, "ToSegment")):
        sizes = {r[0]: r[1] for r in history.where(F.col("Run") == run).groupBy("Segmentation").count().collect()}
        summed = {}
        for r in moved:
            summed[r[side]] = summed.get(r[side], 0) + r.Customers
        summed.pop(None, None)
        assert summed == sizes
    assert not any(r.FromSegment is None and r.ToSegment is None for r in moved)
