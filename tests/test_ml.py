"""Segmentation and recommendation laws, checked against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import recommend, segmentation, silver
from tillroll.plans import runs


def test_quintiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 20), rng.randint(1, 6), float(rng.choice([0, 5, 5, 12.5, 40, 99])))
            for i in range(1, 238)]
    rows.append((999, 3, 2, None))  # a customer without monetary value is left out
    df = spark.createDataFrame(rows, "CustomerID bigint, Recency int, Frequency bigint, Monetary double")
    got = {r["CustomerID"]: tuple(r)[1:] for r in segmentation.quintile_scores(df).collect()}
    kept = [r for r in rows if r[3] is not None]
    n = len(kept)

    def share(idx, v):
        return sum(1 for r in kept if r[idx] < v) / n

    for cid, rec, freq, mon in kept:
        r = 5 - math.floor(5 * share(1, rec))
        f = 1 + math.floor(5 * share(2, freq))
        m = 1 + math.floor(5 * share(3, mon))
        assert got[cid] == (r, f, m, f"{r}{f}{m}")
    assert 999 not in got


def test_robust_scaled_uses_interquartile_range(spark, sf001):
    feats = runs.rfm_features(spark, sf001).where("Monetary IS NOT NULL").collect()
    scaled = {r["CustomerID"]: r for r in runs.rfm_robust_scaled(spark, sf001).collect()}
    n = len(feats)
    assert len(scaled) == n
    for name, out in (("Recency", "RecencyScaled"), ("Frequency", "FrequencyScaled"),
                      ("Monetary", "MonetaryScaled")):
        values = sorted(r[name] for r in feats)
        q = lambda p: values[max(1, math.ceil(p * n)) - 1]
        slack = int(0.001 * n) + 1
        lo_opts = values[max(0, math.ceil(0.25 * n) - 1 - slack): math.ceil(0.25 * n) + slack]
        hi_opts = values[max(0, math.ceil(0.75 * n) - 1 - slack): math.ceil(0.75 * n) + slack]
        ranges = {h - l for h in hi_opts for l in lo_opts}
        sample = feats[: 50]
        ok = False
        for rng in ranges:
            if all(math.isclose(scaled[r["CustomerID"]][out], (r[name] / rng) if rng else 0.0,
                                rel_tol=1e-9, abs_tol=1e-12) for r in sample):
                ok = True
        assert ok, (name, q(0.25), q(0.75))


def test_planted_segments(spark):
    rng = np.random.default_rng(3)
    groups = [(1, 40, 900.0), (5, 20, 400.0), (30, 5, 100.0), (90, 1, 10.0)]
    rows, cid = [], 0
    for rec, freq, mon in groups:
        for _ in range(40):
            cid += 1
            rows.append((cid, int(rec + rng.integers(0, 2)), int(freq + rng.integers(0, 2)),
                         float(mon + rng.random())))
    df = spark.createDataFrame(rows, "CustomerID bigint, Recency int, Frequency bigint, Monetary double")
    out = segmentation.cluster_customers(segmentation.clusterable(df, 4)).collect()
    by_group = {}
    for r in out:
        by_group.setdefault((r["CustomerID"] - 1) // 40, set()).add((r["Cluster"], r["Segmentation"]))
    assert all(len(v) == 1 for v in by_group.values())
    labels = [next(iter(by_group[g]))[1] for g in range(4)]
    assert labels == segmentation.RANKED_SEGMENTS
    compat = segmentation.cluster_customers(segmentation.clusterable(df, 4), compat=True).collect()
    for r in compat:
        assert r["Segmentation"] == segmentation.INDEX_SEGMENTS[r["Cluster"]]


def test_segment_profile_laws(spark, sf001):
    prof = runs.rfm_cluster_profile(spark, sf001).collect()
    n = runs.rfm_features(spark, sf001).where("Monetary IS NOT NULL").count()
    assert sum(r["Customers"] for r in prof) == n
    assert len(prof) <= 4


def test_als_top3_is_brute_force(spark, sf0001):
    stg = silver.stg_sales(spark.read.parquet(f"{sf0001}/grocery_sales.parquet"))
    freq = recommend.known_interactions(recommend.purchase_frequency(stg))
    model = recommend.als_fit(freq)
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    assert all((v >= 0).all() for v in users.values()) and all((v >= 0).all() for v in items.values())
    recs = recommend.recommend_top_n(model).collect()
    bought = {r["ProductID"] for r in freq.collect()}
    assert {r["CustomerID"] for r in recs} == {r["CustomerID"] for r in freq.collect()}
    for r in recs[:60]:
        ids = [r["recommend_1"], r["recommend_2"], r["recommend_3"]]
        assert len(set(ids)) == 3 and set(ids) <= bought
        scores = {p: float(users[r["CustomerID"]] @ v) for p, v in items.items()}
        top = sorted(scores.values(), reverse=True)[:3]
        got = [scores[p] for p in ids]
        assert got == sorted(got, reverse=True)
        assert np.allclose(got, top, rtol=1e-4, atol=1e-6)


def test_holdout_eval_bounds(spark, sf0001):
    row = runs.recommendation_holdout_eval(spark, sf0001).first()
    stg = silver.stg_sales(spark.read.parquet(f"{sf0001}/grocery_sales.parquet"))
    eligible = (stg.where("CustomerID IS NOT NULL AND ProductID IS NOT NULL")
                .groupBy("CustomerID").agg(F.count_distinct("SalesDay").alias("d"))
                .where("d >= 2").count())
    assert row["EvaluatedCustomers"] == eligible
    assert 0 <= row["HitRate"] <= 1 and 0 <= row["PopularityHitRate"] <= 1


def test_recommendation_job_names_bought_products(spark, sf0001):
    mart = runs.recommendation_job(spark, sf0001).collect()
    stg = silver.stg_sales(spark.read.parquet(f"{sf0001}/grocery_sales.parquet"))
    products = silver.dim_products(spark.read.parquet(f"{sf0001}/grocery_products.parquet"),
                                   spark.read.parquet(f"{sf0001}/grocery_categories.parquet"))
    bought_names = {r["ProductName"] for r in stg.join(products, "ProductID").select("ProductName").collect()}
    for r in mart:
        for c in ("RecommendProduct1", "RecommendProduct2", "RecommendProduct3"):
            assert r[c] is None or r[c] in bought_names


def test_large_ids_are_mapped_densely(spark):
    # Made-up interactions whose ids do not fit 32 bits: two taste groups.
    big = 9_000_000_000
    rows = [(big + c, big + p, 3) for c in range(6) for p in ((1, 2, 3) if c < 3 else (4, 5, 6))]
    rows += [(big + c, big + 7, 1) for c in range(6)]
    freq = spark.createDataFrame(rows, "CustomerID bigint, ProductID bigint, frequency bigint")
    out = {r["CustomerID"]: r for r in recommend.fct_recommend(freq).collect()}
    assert set(out) == {big + c for c in range(6)}
    products = {big + p for p in range(1, 8)}
    for r in out.values():
        ids = [r["recommend_1"], r["recommend_2"], r["recommend_3"]]
        assert len(set(ids)) == 3 and set(ids) <= products


def test_blocks_of_factors_stay_bounded():
    from tillroll.operators.recommend import als_blocks

    assert als_blocks(4) == (10, 10) and als_blocks(500) == (500, 10)
    assert als_blocks(100_000) == (2000, 10)


def test_campaign_list_keeps_every_segmented_customer_once(spark, sf0001):
    from tillroll.plans import runs

    got = runs.customer_campaign_list(spark, sf0001).collect()
    features = {r.CustomerID: (r.Recency, r.Frequency, r.Monetary) for r in runs.rfm_features(spark, sf0001).collect()
                if r.Monetary is not None}
    assert len(got) == len(features)
    assert {r.CustomerID: (r.Recency, r.Frequency, r.Monetary) for r in got} == features
    assert any(r.RecommendProduct3 for r in got) and any(r.CustomerName for r in got)
