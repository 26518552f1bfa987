"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least ``limit`` lie within
eps = sqrt(2 - 2 * limit) of each other.  The vectors are sorted by their grid
cells of width eps along the leading principal axes, and the sorted sequence is
cut into blocks.  Two blocks whose boxes along those axes are over eps apart hold
no link and never meet.  Blocks that meet are halved again and again, skipping
distant parts, until a small rest is compared exactly, in double precision.

Exact copies are merged first, and links are reduced to counts and spanning
links where they are found, so a group of copies costs no more than its members.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import linked_components, local_components
from tillroll.llm.vectors import matrix, one_length, usable
from tillroll.session import checkpointed

COSINE = 0.95
AXES = 8
SORT_AXES = 3
BLOCK_ROWS = 4096
LEAF_ROWS = 256


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int, count: int = AXES) -> np.ndarray:
    """The directions (columns) along which the unit vectors vary most.  Each
    partition sends one sum of squares, a matrix of ``size`` by ``size``."""
    def moments(batches):
        total, seen = np.zeros((size, size)), 0
        for batch in batches:
            units = _units(matrix(batch.column(0))) if batch.num_rows else np.empty((0, size))
            total += units.T @ units
            seen += len(units)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(size)), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])

    rows = (vectors.select("embedding").mapInArrow(moments, "i long, row array<double>")
            .select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).collect())
    square = np.zeros((size, size))
    for r in rows:
        square[r.i, r.j] = r.x
    return np.linalg.eigh(square)[1][:, ::-1][:, :count]


def _place(axes: np.ndarray, eps: float):
    """Add the grid cells along the first axes to (node, copies, embedding)."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                lead = _units(matrix(batch.column(2))) @ axes[:, :SORT_AXES]
                cells = [pa.array(c) for c in np.floor(lead / eps).astype(np.int32).T]
                yield pa.RecordBatch.from_arrays([*batch.columns, *cells],
                                                 ["node", "copies", "embedding", *(f"c{i}" for i in range(len(cells)))])

    return run


def _blocks(axes: np.ndarray):
    """Cut a sorted partition into blocks with their boxes along the axes."""
    def run(batches):
        held, number = [], 0

        def block():
            nodes, copies, rows = (np.concatenate(x) for x in zip(*held))
            lead = _units(rows) @ axes
            name = (TaskContext.get().partitionId() << 32) + number
            return pa.RecordBatch.from_pandas(pd.DataFrame({
                "block": [name], "low": [lead.min(axis=0)], "high": [lead.max(axis=0)],
                "nodes": [nodes.tobytes()], "copies": [copies.tobytes()], "rows": [rows.astype(np.float32).tobytes()
                if (rows.astype(np.float32) == rows).all() else rows.tobytes()]}), preserve_index=False)

        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                held.append((part.column(0).to_numpy(zero_copy_only=False),
                             part.column(1).to_numpy(zero_copy_only=False), matrix(part.column(2))))
                if sum(len(h[0]) for h in held) >= BLOCK_ROWS:
                    yield block()
                    held, number = [], number + 1
        if held:
            yield block()

    return run


def _far(a: np.ndarray, b: np.ndarray, eps: float) -> bool:
    """Whether the boxes of two runs of leading coordinates are over eps apart."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float(gap @ gap) > (eps * (1 + 1e-9)) ** 2


def interval_links(units: np.ndarray, lead: np.ndarray, copies: np.ndarray, cut: int | None, limit: float):
    """Links among rows of a sequence: for each row the copies it is linked to,
    and spanning links.  With ``cut``, only links across that position."""
    eps = np.sqrt(2 - 2 * limit)
    counts = np.zeros(len(units), dtype=np.int64)
    ends_a, ends_b = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    work = [(0, len(units), 0, len(units))] if cut is None else [(0, cut, cut, len(units))]
    while work:
        a, b, c, d = work.pop()
        same = a == c
        if b <= a or d <= c or (not same and _far(lead[a:b], lead[c:d], eps)):
            continue
        if max(b - a, d - c) > LEAF_ROWS:
            if same:
                half = (a + b) // 2
                work += [(a, half, a, half), (a, half, half, b), (half, b, half, b)]
            elif b - a >= d - c:
                half = (a + b) // 2
                work += [(a, half, c, d), (half, b, c, d)]
            else:
                half = (c + d) // 2
                work += [(a, b, c, half), (a, b, half, d)]
            continue
        near = units[a:b] @ units[c:d].T >= limit
        if same:
            np.fill_diagonal(near, False)
        if near.any():
            counts[a:b] += near @ copies[c:d]
            if not same:
                counts[c:d] += copies[a:b] @ near
            i, j = np.nonzero(near)
            if same:
                label = local_components(b - a, i, j) + a
                members = np.arange(a, b)
            else:
                label = local_components(b - a + d - c, i, j + (b - a))
                place = np.concatenate([np.arange(a, b), np.arange(c, d)])
                members, label = place, place[label]
            moved = members != label
            ends_a.append(members[moved])
            ends_b.append(label[moved])
    return counts, np.concatenate(ends_a), np.concatenate(ends_b)


def _compare(axes: np.ndarray, limit: float):
    """Links inside a block or between two, as (node, links, other)."""
    def read(row, side):
        nodes = np.frombuffer(row[f"nodes{side}"], dtype=np.int64)
        raw = row[f"rows{side}"]
        kind = np.float32 if len(raw) == 4 * len(nodes) * len(axes) else np.float64
        rows = np.frombuffer(raw, dtype=kind).astype(np.float64).reshape(len(nodes), -1)
        return nodes, np.frombuffer(row[f"copies{side}"], dtype=np.int64), _units(rows)

    def run(batches):
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                nodes, copies, units = read(row, "")
                cut = None
                if row["block"] != row["block2"]:
                    cut = len(nodes)
                    nodes, copies, units = (np.concatenate(x) for x in zip((nodes, copies, units), read(row, "2")))
                counts, a, b = interval_links(units, units @ axes, copies, cut, limit)
                label = local_components(len(nodes), a, b)
                linked = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[linked]), pa.array(counts[linked]), pa.array(nodes[label[linked]])],
                    ["node", "links", "other"])

    return run


def near_duplicates(vectors: DataFrame, limit: float = COSINE) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id``, ``n_links``
    (other rows with a cosine of at least ``limit``), ``component_id`` (the smallest
    vec_id that links reach) and ``kept`` (whether that is its own).

    Vectors that are NULL, zero or hold NULL or non-finite components, and rows
    without vec_id, have no links and are their own component.  Repeated rows link
    with each other like any equal vectors."""
    good = usable("embedding") & F.col("vec_id").isNotNull()
    # 128 bits name a vector's exact value.
    key = F.when(good, F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))
    rows = vectors.select("vec_id", "embedding", key.alias("key"))
    names = checkpointed(rows.select("vec_id", "key"))
    distinct = checkpointed(rows.where("key is not null").groupBy("key")
                            .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
                                 F.first("embedding").alias("embedding")))
    size = one_length(distinct, "embedding")
    own = names.join(distinct.select("key", "node", "copies"), "key", "left")
    if not size:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    eps = float(np.sqrt(2 - 2 * limit))
    axes = principal_axes(distinct, size)
    cells = [f"c{i}" for i in range(min(SORT_AXES, size))]
    kind = distinct.schema["embedding"].dataType.simpleString()
    placed = distinct.select("node", "copies", "embedding").mapInArrow(
        _place(axes, eps), f"node long, copies long, embedding {kind}, " + ", ".join(f"{c} int" for c in cells))
    parts = max(1, distinct.count() // (4 * BLOCK_ROWS))
    blocks = checkpointed(
        placed.repartitionByRange(parts, *cells, "node").sortWithinPartitions(*cells, "node")
        .select("node", "copies", "embedding").mapInArrow(_blocks(axes), "block long, low array<double>, high array<double>, "
                                                          "nodes binary, copies binary, rows binary"))

    # Blocks meet where their cells along the first axis are equal or adjacent.
    boxes = blocks.select("block", "low", "high")
    first = F.floor(F.element_at("low", 1) / eps), F.floor(F.element_at("high", 1) / eps)
    home = boxes.select("block", "low", "high", F.explode(F.sequence(*first)).alias("cell"))
    reach = boxes.select(F.col("block").alias("block2"), F.col("low").alias("low2"), F.col("high").alias("high2"),
                         F.explode(F.sequence(first[0] - 1, first[1] + 1)).alias("cell"))
    gap = F.aggregate(F.zip_with(F.arrays_zip("low", "high"), F.arrays_zip("low2", "high2"),
                                 lambda a, b: F.greatest(F.lit(0.0), a["low"] - b["high2"], b["low2"] - a["high"])),
                      F.lit(0.0), lambda total, x: total + x * x)
    pairs = (home.join(reach, "cell").where(F.col("block") <= F.col("block2")).where(gap <= (eps * (1 + 1e-9)) ** 2)
             .select("block", "block2").distinct())
    second = blocks.select(*(F.col(c).alias(f"{c}2") for c in ("block", "nodes", "copies", "rows")))
    meeting = pairs.join(blocks.drop("low", "high"), "block").join(second, "block2")
    found = checkpointed(meeting.repartition("block", "block2")
                         .mapInArrow(_compare(axes, limit), "node long, links long, other long"))

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = linked_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = counts.join(parts, "node", "left")
    named = own.join(linked, "node", "left")
    component = F.coalesce("component", "node", "vec_id")
    return named.select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                        component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
