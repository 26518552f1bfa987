"""A trie over the turns of conversations, built by peeling off their last turns.

Every conversation becomes one row: the digests of its first 1, 2, 3, ... turns.
Sorted by them, conversations with the same start lie side by side, also when most of
them start alike, and a range of the order goes to each task.  A task descends from its
deepest turn: at every depth it merges the conversations that end there with the nodes
that are left from below, strips the last turn and regroups by what remains, summing
members, children, leaves and bytes on the way.

All sums count a node once for the first conversation that has it, so what a
neighbouring task knows of the same node is simply added.  Only nodes on the path where
two ranges meet lie in more than one task; they alone are merged by a shuffle.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.session import checkpointed

#: Bytes of a node's digest.
WIDTH = 16
NODE = ("node binary, depth long, conv_id long, parent binary, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, shared boolean, part int, ends array<long>")
PATH = "conv_id long, path binary, sizes array<int>"


def _paths(batches):
    """Turn rows sorted by conversation and turn into one row per conversation."""
    current, digest, path, sizes = None, None, [], []

    def record(rows):
        conv, paths, lengths = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(paths, pa.binary()),
                                           pa.array(lengths, pa.list_(pa.int32()))], ["conv_id", "path", "sizes"])

    for batch in batches:
        done = []
        for conv, turn, size in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if conv != current:
                if digest is not None:
                    done.append((current, b"".join(path), sizes))
                current, digest, path, sizes = conv, hashlib.blake2b(digest_size=WIDTH), [], []
            if turn is not None:
                digest.update(turn)
                path.append(digest.digest())
                sizes.append(size)
        if done:
            yield record(done)
    if digest is not None:
        yield record([(current, b"".join(path), sizes)])


def common_depth(a: bytes, b: bytes) -> int:
    """The number of turns that two paths start with alike.  Equal digests at one depth
    mean equal turns before it, so the last equal one is searched by halves."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        mid = (low + high + 1) // 2
        if a[(mid - 1) * WIDTH:mid * WIDTH] == b[(mid - 1) * WIDTH:mid * WIDTH]:
            low = mid
        else:
            high = mid - 1
    return low


def peel(convs: np.ndarray, paths: list[bytes], sizes: list[np.ndarray], before: int = -1, after: int = -1):
    """The nodes of sorted conversations, one batch of columns per depth from the
    deepest to the root.  ``before`` and ``after`` are the common depths with the
    conversations next to the first and the last one, -1 at the ends of the whole order."""
    n = len(convs)
    length = np.array([len(p) // WIDTH for p in paths])
    alike = np.array([before, *map(common_depth, paths[:-1], paths[1:]), after])
    # A conversation's last node has no children unless the next one goes on from it.
    # Of equal conversations, the last one counts.
    leaf = (alike[1:] < length).astype(np.int64)
    by_length = np.argsort(length, kind="stable")
    ended = np.split(by_length, np.searchsorted(length[by_length], np.arange(1, length.max() + 1)))
    # Surviving nodes: first and last row, smallest member, members, leaves, saved bytes, whether first met here.
    left = np.zeros((0, 7), dtype=np.int64)
    waiting = None
    for depth in range(length.max(), -1, -1):
        rows = ended[depth]
        new = np.stack([rows, rows, convs[rows], np.ones_like(rows), leaf[rows], np.zeros_like(rows),
                        np.zeros_like(rows)], axis=1)
        items = np.concatenate([left, new])
        items = items[np.argsort(items[:, 0], kind="stable")]
        start = items[:, 0]
        opens = alike[start] < depth
        opens[0] = True
        at = np.flatnonzero(opens)
        first, last = start[at], np.maximum.reduceat(items[:, 1], at)
        met = (alike[first] < depth).astype(np.int64)
        smallest = np.minimum.reduceat(items[:, 2], at)
        members, leaves, saved, children = (np.add.reduceat(items[:, c], at) for c in (3, 4, 5, 6))
        if depth:
            saved = saved + (members - met) * np.array([sizes[r][depth - 1] for r in first])
        if waiting is not None:  # the children now know their parent
            group = np.searchsorted(first, waiting["first"], side="right") - 1
            yield waiting | {"parent": [paths[r][:depth * WIDTH][-WIDTH:] for r in waiting["first"]],
                             "parent_conv_id": smallest[group]}
        ends = np.searchsorted(rows, first), np.searchsorted(rows, last, side="right")
        waiting = {"first": first, "node": [paths[r][:depth * WIDTH][-WIDTH:] if depth else b"" for r in first],
                   "depth": np.full(len(at), depth), "conv_id": smallest, "n_convs": members, "n_children": children,
                   "n_leaves": leaves, "saved_tokens": saved,
                   "shared": ((first == 0) & (before >= depth)) | ((last == n - 1) & (after >= depth)),
                   "ends": [convs[rows[a:b]] for a, b in zip(*ends)]}
        left = np.stack([first, last, smallest, members, leaves, saved, met], axis=1)
    yield waiting | {"parent": [None] * len(at), "parent_conv_id": [None] * len(at)}


def _nodes(edges):
    names = [c.split()[0] for c in NODE.split(", ")]

    def run(batches):
        table = [b for b in batches if b.num_rows]
        if not table:
            return
        table = pa.Table.from_batches(table)
        part = table.column("part")[0].as_py()
        sizes = [np.array(s) for s in table.column("sizes").to_pylist()]
        for found in peel(table.column("conv_id").to_numpy(), table.column("path").to_pylist(), sizes, *edges.value[part]):
            found["part"] = np.full(len(found["first"]), part, dtype=np.int32)
            kinds = {"node": pa.binary(), "parent": pa.binary(), "parent_conv_id": pa.int64(), "ends": pa.list_(pa.int64())}
            yield pa.RecordBatch.from_arrays([pa.array(found[c], kinds.get(c)) for c in names], names)

    return run


def _ends_of_parts(batches):
    first = last = part = None
    for batch in batches:
        if batch.num_rows:
            first = batch.column(1)[0].as_py() if first is None else first
            part, last = batch.column(0)[0].as_py(), batch.column(1)[-1].as_py()
    if part is not None:
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([first], pa.binary()),
                                          pa.array([last], pa.binary())], ["part", "first", "last"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as two tables.

    ``nodes`` has a row per distinct sequence of first turns, the empty one included:
    ``node`` and ``parent`` (digests), ``depth``, ``conv_id`` (its smallest member) and
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``, the
    bytes below and in the node that need no second reading when conversations share
    their starts.  ``ends`` lists the conversations that end in a node, ascending:
    ``node``, ``part``, ``conv_ids``; a node that many end in has several parts.

    A conversation's turns follow in order of ``turn``, NULL first, then by content.
    NULL roles and texts are empty ones, repeated rows are repeated turns, and rows
    without a conv_id are left out.  ``conversations`` may name (``conv_id``) those that have no turns;
    they belong to the root.  No conversation gives no nodes.  A task holds the digests of one
    range of conversations, and one conversation's digests are one row."""
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), digest.alias("content"),
                        F.octet_length(text).alias("size"), "turn")
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(),
                                allowMissingColumns=True)
    # Hashing the id makes Spark shuffle even rows that it takes to be dealt by conv_id already,
    # as it does for a union whose parts were then coalesced differently.
    paths = (rows.where(F.col("conv_id").isNotNull())
             .repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", "turn", "content").drop("turn")
             .mapInArrow(_paths, PATH))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = checkpointed(checkpointed(paths).repartitionByRange(parts, "path", "conv_id")
                           .sortWithinPartitions("path", "conv_id")).withColumn("part", F.spark_partition_id())
    # Two paths of every task's range, to compare it with its neighbours.
    ends = sorted(ordered.select("part", "path").mapInArrow(_ends_of_parts, "part int, first binary, last binary").collect())
    meet = [-1, *(common_depth(bytes(a["last"]), bytes(b["first"])) for a, b in zip(ends, ends[1:])), -1]
    edges = spark.sparkContext.broadcast({e["part"]: (meet[i], meet[i + 1]) for i, e in enumerate(ends)})
    found = checkpointed(ordered.mapInArrow(_nodes(edges), NODE))

    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    across = (found.where("shared").groupBy("node", "depth", "parent")
              .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums]))
    across = checkpointed(across)
    columns = ["node", "depth", "parent", "conv_id", *sums]
    whole = found.where("NOT shared").select(*columns, "parent_conv_id")
    nodes = whole.unionByName(across.select(*columns), allowMissingColumns=True)
    # A parent that lies in several tasks may have a smaller member elsewhere.
    named = lookup_join(nodes, across.select("node", F.col("conv_id").alias("_smallest")), "parent", "node", how="left")
    nodes = named.withColumn("parent_conv_id", F.coalesce("_smallest", "parent_conv_id")).drop("_smallest")
    return nodes, found.where(F.size("ends") > 0).select("node", "part", F.col("ends").alias("conv_ids"))


def _digests(batches):
    """Running digests of lists of ids, for rows sorted by node and part."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            written = ",".join(map(str, ids.values.to_pylist())).encode()
            if digest is not None and node == current:
                digest.update(b"," + written)
                continue
            if digest is not None:
                done.append((current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(written)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done])],
                                             ["node", "ends_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])],
                                         ["node", "ends_sha256"])


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` with a digest of the ids of the conversations that
    end in each; that of no ids is the empty text's."""
    nodes, ends = prefix_trie(turns, conversations)
    digests = (ends.repartition("node").sortWithinPartitions("node", "part").select("node", "conv_ids")
               .mapInArrow(_digests, "node binary, ends_sha256 string"))
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
