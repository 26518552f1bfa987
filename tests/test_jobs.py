"""Batch jobs: reruns change nothing, written tables match what is returned."""

import numpy as np

from tests.compare import rows_of
from tillroll.operators import segmentation
from tillroll.plans import jobs, runs
from tillroll.plans.jobs import ELT_TABLES
from tillroll.sources import landing
from tillroll.sources.tables import RawTables, table_path


def test_elt_rerun_changes_nothing(spark, sf0001, tmp_path):
    warehouse = str(tmp_path / "wh")
    first = {r["TableName"]: r["RowCount"] for r in jobs.elt_daily_run(spark, sf0001, warehouse).collect()}
    snapshot = {t: rows_of(spark.read.parquet(f"{warehouse}/{t}").collect()) for t in ELT_TABLES}
    second = {r["TableName"]: r["RowCount"] for r in jobs.elt_daily_run(spark, sf0001, warehouse).collect()}
    assert first == second and set(first) == set(ELT_TABLES)
    for t in ELT_TABLES:
        assert rows_of(spark.read.parquet(f"{warehouse}/{t}").collect()) == snapshot[t]
    assert first["stg_sales"] == runs.stg_sales(spark, sf0001).count()


def test_segmentation_job_laws(spark, sf001, tmp_path):
    out = jobs.rfm_segmentation_job(spark, sf001, str(tmp_path / "seg"))
    rows = out.collect()
    feats = {r["CustomerID"]: tuple(r)[1:] for r in runs.rfm_features(spark, sf001)
             .where("Monetary IS NOT NULL").collect()}
    assert {r["CustomerID"]: (r["Recency"], r["Frequency"], r["Monetary"]) for r in rows} == feats
    by_features = {}
    for r in rows:
        by_features.setdefault((r["Recency"], r["Frequency"], r["Monetary"]), set()).add(r["Cluster"])
    assert all(len(v) == 1 for v in by_features.values())
    scaled = {r["CustomerID"]: np.array([r["RecencyScaled"], r["FrequencyScaled"], r["MonetaryScaled"]])
              for r in segmentation.robust_scaled(segmentation.clusterable(runs.rfm_features(spark, sf001))).collect()}
    members = {}
    for r in rows:
        members.setdefault(r["Cluster"], []).append(scaled[r["CustomerID"]])
    centers = {c: np.mean(v, axis=0) for c, v in members.items()}
    value = {c: v[1] + v[2] - v[0] for c, v in centers.items()}
    names = {r["Cluster"]: r["Segmentation"] for r in rows}
    order = [c for c, _ in sorted(value.items(), key=lambda kv: -kv[1])]
    assert [names[c] for c in order] == segmentation.RANKED_SEGMENTS[:len(order)]
    misplaced = sum(1 for r in rows if min(centers, key=lambda c: np.sum((scaled[r["CustomerID"]] - centers[c]) ** 2))
                    != r["Cluster"])
    assert misplaced <= 0.01 * len(rows)


def test_landed_lines_reach_the_marts(spark, sf0001, tmp_path):
    raw = RawTables(spark, sf0001)
    folder = str(tmp_path / "raw")
    for name in ("products", "categories", "customers", "employees", "cities", "countries"):
        raw.read(name).write.parquet(table_path(folder, name))
    product = raw.products.where("Price > 0").orderBy("ProductID").first().ProductID
    customer = raw.customers.where("CustomerID IS NOT NULL").orderBy("CustomerID").first().CustomerID
    # Made-up deliveries: a header, two sales of one basket, and a line with a bad quantity.
    texts = ["header", f"1,1,{customer},{product},2,0,0.0,2018-01-02 10:00:00,T1",
             f"2,1,{customer},{product},3,0,0.0,2018-01-02 10:05:00,T1", f"3,1,{customer},{product},x,0,0.0,2018-01-02 11:00:00,T2"]
    lines = spark.createDataFrame([("raw/sales/a.csv", i + 1, t) for i, t in enumerate(texts)],
                                  "FileName string, LineNumber long, Line string")
    parsed = landing.parse_typed(lines, "sales", landing.SALES_FOLDER)
    for _ in range(2):  # the second delivery of the file adds nothing
        landing.ingest(parsed, "sales", table_path(folder, "sales"), str(tmp_path / "rejected"))
    warehouse = str(tmp_path / "wh")
    counts = {r.TableName: r.RowCount for r in jobs.elt_daily_run(spark, folder, warehouse).collect()}
    assert (counts["stg_sales"], counts["fct_employee_performance"], counts["fct_customer_behavior"]) == (2, 1, 1)
    mart = spark.read.parquet(f"{warehouse}/fct_customer_behavior").first()
    assert (mart.TotalOrders, mart.AverageBasketSize, mart.DiscountAmountRate) == (1, 2.5, 0.0)
