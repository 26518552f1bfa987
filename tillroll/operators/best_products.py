"""The best products of every customer under a factor model, without scoring all pairs.

A product's score for a customer is the inner product of their factors, so it is never more
than the product of the two lengths.  Products are compared longest first, and a customer's
search ends once no later product could beat the worst one kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import fits_broadcast

#: Products of up to so many rows are sent to every executor; a larger catalogue is left to Spark's own search.
MAX_PRODUCTS = 1_000_000
#: Products compared at once: few at first, as most searches end early.
FIRST_BLOCK, MAX_BLOCK = 32, 1024


def _matrix(factors: pa.Array) -> np.ndarray:
    return factors.flatten().to_numpy(zero_copy_only=False).reshape(len(factors), -1)


def best_products(users: np.ndarray, products: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each user the scores and places of the ``n`` best ``products`` (sorted by falling length; ties
    go to the earlier one), and with how many products it was compared.  Free places are -1."""
    users = users.astype(np.float64)
    reach = np.linalg.norm(users, axis=1) * (1 + 1e-9)  # room for rounding
    scores = np.full((len(users), n), -np.inf)
    places = np.full((len(users), n), -1, dtype=np.int64)
    compared = np.zeros(len(users), dtype=np.int64)
    at, size, live = 0, FIRST_BLOCK, np.arange(len(users))
    while at < len(products) and live.size:
        block = products[at:at + size].astype(np.float64)
        both = np.concatenate([scores[live], users[live] @ block.T], axis=1)
        best = np.argsort(-both, axis=1, kind="stable")[:, :n]
        names = np.concatenate([places[live], np.broadcast_to(np.arange(at, at + len(block)), (live.size, len(block)))], axis=1)
        scores[live], places[live] = np.take_along_axis(both, best, axis=1), np.take_along_axis(names, best, axis=1)
        compared[live] += len(block)
        at, size = at + len(block), min(2 * size, MAX_BLOCK)
        if at < len(products):
            longest = np.linalg.norm(products[at].astype(np.float64))
            live = live[reach[live] * longest > scores[live, -1]]
    return scores, places, compared


def top_products(model, n: int, users: DataFrame | None = None, max_products: int = MAX_PRODUCTS) -> DataFrame:
    """The ``n`` best products of every customer of a fitted ALS ``model``, or of those in ``users``:
    ``CustomerID``, ``recommendations`` (``ProductID`` and ``rating``, best first) and ``compared``, the number
    of products scored for the customer (NULL where the catalogue is too large to send to every executor)."""
    customers, products = model.userFactors, model.itemFactors
    if not fits_broadcast(products, max_products):
        found = model.recommendForAllUsers(n) if users is None else model.recommendForUserSubset(users, n)
        return found.withColumn("compared", F.lit(None).cast("long"))
    catalogue = products.toArrow()
    ids = catalogue["id"].to_numpy()
    factors = _matrix(catalogue["features"].combine_chunks()) if len(ids) else np.zeros((0, model.rank), dtype=np.float32)
    order = np.lexsort((ids, -np.linalg.norm(factors.astype(np.float64), axis=1)))
    held = customers.sparkSession.sparkContext.broadcast((ids[order], factors[order]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, products = held.value
        for batch in batches:
            if not batch.num_rows:
                continue
            scores, places, compared = best_products(_matrix(batch.column(1)), products, n)
            there = places >= 0
            pairs = pa.StructArray.from_arrays([pa.array(names[places[there]], pa.int32()), pa.array(scores[there], pa.float32())],
                                               ["ProductID", "rating"])
            ends = pa.array(np.cumsum([0, *there.sum(axis=1)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pairs), pa.array(compared)],
                                             ["CustomerID", "recommendations", "compared"])

    if users is not None:
        customers = customers.join(users.select(F.col("CustomerID").alias("id")), "id", "left_semi")
    return customers.select("id", "features").mapInArrow(
        search, "CustomerID int, recommendations array<struct<ProductID: int, rating: float>>, compared long")
