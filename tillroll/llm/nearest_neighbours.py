"""Approximate nearest neighbours by cross-polytope hashing.

A table turns all unit vectors by a pseudo-rotation (three rounds of random
signs and a fast Hadamard transform) and puts each into the cell of the signed
axis that is nearest to it.  A query looks, in every table, into the cells of
its nearest axes and ranks what it finds by the exact inner product.

How many axes a query must probe depends on how close neighbours are.  It is
measured: a few queries are answered by brute force over all rows, and the
number of probes is the least that finds ``recall`` of those answers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.vectors import matrix, one_length, usable
from tillroll.session import checkpointed

TABLES = 8
RECALL = 0.95
TRIALS = 64
NEIGHBOURS = 20
#: About how many rows and queries of a cell meet in one group; larger cells are split.
CELL_ROWS = 200_000
CELL_QUERIES = 10_000
#: Queries compared at once.
BLOCK = 2048


def rotated(units: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation number ``table`` of the rows, padded to a power of two."""
    width = 1 << max(1, (units.shape[1] - 1).bit_length())
    out = np.zeros((len(units), width))
    out[:, :units.shape[1]] = units
    rng = np.random.default_rng(table)
    for _ in range(3):
        out *= rng.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                           axis=2).reshape(len(out), width)
            half *= 2
        out /= np.sqrt(width)
    return out


def axis_order(units: np.ndarray, table: int) -> np.ndarray:
    """Signed axes (0 to 2 * width - 1) of each row, nearest first."""
    turned = rotated(units, table)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")


def nearest_axis(units: np.ndarray, table: int) -> np.ndarray:
    """The first column of ``axis_order``."""
    turned = rotated(units, table)
    return np.argmax(np.concatenate([turned, -turned], axis=1), axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def best_of(queries: np.ndarray, own: np.ndarray, batches, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` largest inner products of each query with the
    rows of ``batches`` (ids, vectors), without rows of the query's own id.  Ties go
    to rows that come first."""
    scores = np.full((len(queries), k), -np.inf)
    ids = np.full((len(queries), k), -1, dtype=np.int64)
    for all_ids, all_vectors in batches:
        for at in range(0, len(all_ids), 1024):
            part, vectors = all_ids[at:at + 1024], all_vectors[at:at + 1024]
            for first in range(0, len(queries), BLOCK):
                block = slice(first, first + BLOCK)
                # einsum adds in one order for every pair, so equal vectors score equally.
                found = np.einsum("ij,kj->ik", queries[block], vectors)
                found[own[block, None] == part[None, :]] = -np.inf
                some = np.flatnonzero((found > scores[block, -1:]).any(axis=1))
                if not some.size:
                    continue
                rows = first + some
                both = np.concatenate([scores[rows], found[some]], axis=1)
                order = np.argsort(-both, axis=1, kind="stable")[:, :k]
                names = np.concatenate([ids[rows], np.broadcast_to(part, (len(rows), len(part)))], axis=1)
                scores[rows] = np.take_along_axis(both, order, axis=1)
                ids[rows] = np.take_along_axis(names, order, axis=1)
    return scores, ids


def probes_needed(vectors: DataFrame, queries: DataFrame, k: int, tables: int, recall: float) -> int:
    """Axes to probe in each table so that ``recall`` of the true neighbours of
    ``TRIALS`` queries are found.  Every partition finds its best ``k`` for each of
    these queries and Spark reduces them to the best ``k`` of all, so at most ``TRIALS`` times ``k``
    rows are gathered, however many partitions there are."""
    trial = (queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS)).toPandas()
    if not len(trial):
        return 1
    own = trial["vec_id"].to_numpy(dtype=np.int64)
    asked = np.array(trial["embedding"].tolist(), dtype=np.float64)

    def search(batches):
        def read():
            for batch in batches:
                yield batch.column(0).to_numpy(zero_copy_only=False), matrix(batch.column(1))

        scores, ids = best_of(asked, own, read(), k)
        row, place = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(scores[row, place]), pa.array(ids[row, place])],
                                         ["q", "score", "vec_id"])

    place = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "vec_id"))
    best = (vectors.select("vec_id", "embedding").mapInArrow(search, "q long, score double, vec_id long")
            .withColumn("place", place).where(F.col("place") <= k).drop("place").toPandas())
    if not len(best):
        return 1
    wanted = vectors.join(F.broadcast(vectors.sparkSession.createDataFrame(best[["vec_id"]].drop_duplicates())), "vec_id")
    there = {r.vec_id: r.embedding for r in wanted.collect()}
    near = _unit(np.array([there[i] for i in best["vec_id"]], dtype=np.float64))
    least = np.full(len(best), np.iinfo(np.int64).max)
    for table in range(tables):
        order = axis_order(_unit(asked), table)
        place = np.argsort(order, axis=1)[best["q"].to_numpy()]
        least = np.minimum(least, np.take_along_axis(place, axis_order(near, table)[:, :1], axis=1)[:, 0])
    return int(np.sort(least)[int(np.ceil(recall * len(least))) - 1]) + 1


def cell_sizes(vectors: DataFrame, tables: int, probes: int, width: int) -> np.ndarray:
    """How many rows look into each cell, by table and axis, with ``probes`` axes each."""
    def run(batches):
        sizes = np.zeros((tables, 2 * width), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                units = _unit(matrix(batch.column(0)))
                for table in range(tables):
                    axes = nearest_axis(units, table) if probes == 1 else axis_order(units, table)[:, :probes]
                    sizes[table] += np.bincount(axes.ravel(), minlength=2 * width)
        cell = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sizes.ravel()[cell])], ["cell", "n"])

    out = np.zeros(tables * 2 * width, dtype=np.int64)
    for r in vectors.select("embedding").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[r.cell] = r.n
    return out.reshape(tables, 2 * width)


def _share(ids: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Deal ids out to so many shares, whatever step they are numbered by."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    return mixed.astype(np.int64) % shares


def _cells(tables: int, probes: int, row_splits: np.ndarray, query_splits: np.ndarray, is_query: bool):
    """Map rows to one row for each cell they lie in or, as queries, look into.

    A cell is split by stored rows and by queries (both given by table and axis), and
    every share of its rows meets every share of its queries."""
    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            if not len(ids):
                continue
            units = _unit(matrix(batch.column(1)))
            for table in range(tables):
                order = axis_order(units, table) if is_query else nearest_axis(units, table)[:, None]
                for near in range(probes if is_query else 1):
                    axis = order[:, near]
                    rows, queries = row_splits[table, axis], query_splits[table, axis]
                    own = _share(ids.to_numpy(zero_copy_only=False), queries if is_query else rows)
                    others = rows if is_query else queries
                    for other in range(others.max()):
                        at = np.flatnonzero(others > other)
                        split = other * queries + own if is_query else own * queries + other
                        some = batch if len(at) == len(ids) else batch.take(pa.array(at))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), table, dtype=np.int32)), pa.array(axis[at].astype(np.int32)),
                             pa.array(split[at].astype(np.int32)), pa.array(np.full(len(at), not is_query)),
                             some.column(0), some.column(1)],
                            ["table", "axis", "split", "stored", "vec_id", "embedding"])

    return run


def _search_cells(k: int):
    """Read rows sorted by cell, queries before stored rows, and yield each
    query's best ``k`` of the cell.  Stored rows stream by; only one share of a cell's queries is held.
    Repeated rows follow each other, and only the first counts."""
    def run(batches):
        def pieces():
            last = None
            for batch in batches:
                if not batch.num_rows:
                    continue
                keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(5)], axis=1)
                rows = matrix(batch.column(5))
                new = np.ones(len(keys), dtype=bool)
                same = np.flatnonzero((keys[1:] == keys[:-1]).all(axis=1)) + 1
                new[same] = (rows[same] != rows[same - 1]).any(axis=1)
                if last is not None:
                    new[0] = (keys[0] != last[0]).any() or (rows[0] != last[1]).any()
                last = keys[-1], rows[-1]
                keys, ids, rows = keys[new, :4], keys[new, 4], rows[new]
                cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
                for s, e in zip(cuts, cuts[1:]):
                    if e > s:
                        yield tuple(keys[s, :3]), bool(keys[s, 3]), ids[s:e], rows[s:e]

        cell, own, queries, state = None, [], [], None

        def result():
            scores, ids = state
            row, place = np.nonzero(scores > -np.inf)
            counts = np.bincount(row, minlength=len(scores))
            ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            pairs = pa.StructArray.from_arrays([pa.array(-scores[row, place]), pa.array(ids[row, place])], ["far", "vec_id"])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(own)), pa.ListArray.from_arrays(ends, pairs)],
                                              ["query_id", "found"])

        for here, stored, ids, rows in pieces():
            if here != cell:
                if state is not None:
                    yield result()
                cell, own, queries, state = here, [], [], None
            if not stored:
                own.append(ids)
                queries.append(rows)
            elif own:
                asked, names = np.concatenate(queries), np.concatenate(own)
                new = best_of(asked, names, [(ids, rows)], k)
                if state is None:
                    state = new
                else:
                    scores = np.concatenate([state[0], new[0]], axis=1)
                    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                    state = (np.take_along_axis(scores, order, axis=1),
                             np.take_along_axis(np.concatenate([state[1], new[1]], axis=1), order, axis=1))
        if state is not None:
            yield result()

    return run


def _found(stored: DataFrame, queries: DataFrame, k: int, tables: int, probes: int, sizes: np.ndarray) -> DataFrame:
    """``sizes`` has the stored rows by table and axis."""
    asked = cell_sizes(queries, tables, probes, sizes.shape[1] // 2)
    splits = [np.maximum(1, -(-n // most)) for n, most in ((sizes[:tables], CELL_ROWS), (asked, CELL_QUERIES))]
    kind = stored.schema["embedding"].dataType.simpleString()
    schema = f"table int, axis int, split int, stored boolean, vec_id long, embedding {kind}"
    cells = (stored.mapInArrow(_cells(tables, 1, *splits, False), schema)
             .unionByName(queries.mapInArrow(_cells(tables, probes, *splits, True), schema)))
    best = (cells.repartition("table", "axis", "split")
            .sortWithinPartitions("table", "axis", "split", "stored", "vec_id", "embedding")
            .mapInArrow(_search_cells(k), "query_id long, found array<struct<far: double, vec_id: long>>"))
    # At most tables * probes * row splits lists of k meet for a query.  Each table finds a row once at most,
    # so the first k * tables of them hold k different ones.
    first = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k * tables)
    merged = F.slice(F.array_distinct(first), 1, k)
    return best.groupBy("query_id").agg(merged.alias("found"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, tables: int = TABLES,
            recall: float = RECALL) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each row of ``queries`` (both with
    ``vec_id`` and ``embedding``) by largest inner product: ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; ties go to the smaller vec_id.

    Vectors are hashed by direction, so lengths should not differ much.  Vectors
    that are NULL, zero or hold NULL or non-finite components take no part, nor do
    rows without vec_id.  Rows with a query's own vec_id are not its neighbours, and
    repeated rows count once.  A query that finds fewer than ``k`` searches all cells
    of one table, so it misses nothing."""
    stored = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    asked = queries.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    width = 1 << max(1, (one_length(stored, "embedding") - 1).bit_length())
    sizes = cell_sizes(stored, tables, 1, width)
    probes = probes_needed(stored, asked, k, tables, recall)
    found = checkpointed(_found(stored, asked, k, tables, probes, sizes))
    full = found.where(F.size("found") == k)
    few = asked.join(full, F.col("vec_id") == F.col("query_id"), "left_anti")
    rest = _found(stored, few, k, 1, 2 * width, sizes)
    return (full.unionByName(rest).select("query_id", F.posexplode("found").alias("at", "near"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", (-F.col("near.far")).alias("score")))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest found of all other embeddings, for every vec_id divisible by 20."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
