"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of the 64-bit hashes of the
document's word shingles have it.  Fingerprints that differ in at most
``max_bits`` bits are linked, and linked documents form one group.

The links come from an embedding of the fingerprints: each becomes the vector of
its bit counts over 32 segments of two bits.  Two fingerprints' vectors are
never further apart (Manhattan distance) than the fingerprints differ in bits,
so the search runs on the vectors and only verifies what it finds.  The segments
are cut into ``max_bits // 2 + 1`` groups.  Of two fingerprints within
``max_bits`` bits, some group's vectors are at most one step apart, so the grid of
each group has one cell per vector and a fingerprint looks into its own and the
adjacent cells.  A step changes the parity of the vector's sum, so only even
vectors need to look.

Inside a cell, links are found in blocks and reduced at once to the spanning
links of each connected part, so a group of thousands of near copies yields
rows in proportion to its members, not to its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import linked_components
from tillroll.llm.names import free_name
from tillroll.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 32
BLOCK = 2048
SPACES = " \t\n\x0b\x0c\r"
_TO_LOWER = {c: c + 32 for c in range(65, 91)}
_SPACE_BYTES = bytes(range(256)).translate(bytes(32 if chr(i) in SPACES else i for i in range(256)))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text.

    A-Z are lower-cased, words are runs without ASCII white space, and repeated
    shingles count each time.  A text with fewer words than a shingle is one
    shingle; without words (also NULL) the fingerprint is 0."""
    words = (text or "").encode("utf-8", "replace").lower().translate(_SPACE_BYTES).split(b" ")
    words = [w for w in words if w]
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), 42) for s in zip(*columns)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, hashes.size, 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > hashes.size, bitorder="little").view("<u8")[0])


def fingerprint_column(text, shingle_words: int = SHINGLE_WORDS):
    """Column of fingerprints as signed 64-bit integers."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch],
                                     dtype=np.uint64).view(np.int64))

    return of(text)


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Bit counts of the 32 two-bit segments of unsigned fingerprints."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.reshape(-1, SEGMENTS, 2).sum(axis=2, dtype=np.int64)


def _cells(max_bits: int):
    """Map distinct fingerprints to (cell, looks, print): its own cells, and the
    adjacent cells into which it looks."""
    groups = np.array_split(np.arange(SEGMENTS), max_bits // 2 + 1)

    def run(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            counts = segment_counts(prints)
            for g, members in enumerate(groups):
                # Each count is 0, 1 or 2 and takes two bits of the cell's number.
                places = np.uint64(1) << (2 * np.arange(len(members), dtype=np.uint64))
                part = counts[:, members].astype(np.uint64)
                own = (part * places).sum(axis=1, dtype=np.uint64)
                looking = part.sum(axis=1) % 2 == 0
                cells, seen, looks = [own], [prints], [np.zeros(len(prints), dtype=bool)]
                for i, place in enumerate(places):
                    for rows, cell in ((looking & (part[:, i] < 2), own + place),
                                       (looking & (part[:, i] > 0), own - place)):
                        cells.append(cell[rows])
                        seen.append(prints[rows])
                        looks.append(np.ones(int(rows.sum()), dtype=bool))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(sum(map(len, cells)), g, dtype=np.int32)),
                     pa.array(np.concatenate(cells).view(np.int64)), pa.array(np.concatenate(looks)),
                     pa.array(np.concatenate(seen).view(np.int64))], ["part", "cell", "looks", "print"])

    return run


def spanning_links(prints: np.ndarray, looks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the rows of one cell as all its pairs within
    ``max_bits`` bits do.  Pairs of rows that only look are left to their own
    cells.  Rows already reached are not compared again."""
    found_a, found_b = [], []
    unseen = np.arange(len(prints))
    while unseen.size:
        queue, unseen = [unseen[:1]], unseen[1:]
        while queue and unseen.size:
            front = queue.pop()
            if len(front) > BLOCK:
                queue.append(front[BLOCK:])
                front = front[:BLOCK]
            reached = []
            for at in range(0, unseen.size, BLOCK):
                part = unseen[at:at + BLOCK]
                near = np.bitwise_count(prints[front][:, None] ^ prints[part][None, :]) <= max_bits
                near &= ~(looks[front][:, None] & looks[part][None, :])
                hit = near.any(axis=0)
                found_a.append(prints[front[near.argmax(axis=0)[hit]]])
                found_b.append(prints[part[hit]])
                reached.append(hit)
            hit = np.concatenate(reached)
            if hit.any():
                queue.append(unseen[hit])
                unseen = unseen[~hit]
    if not found_a:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate(found_a), np.concatenate(found_b)


def _links_of_sorted_cells(max_bits: int):
    """Read rows sorted by cell and yield each cell's spanning links.  A cell's
    rows may continue in the next batch."""
    def links(cells, looks, prints):
        ends = np.flatnonzero(np.diff(cells)) + 1
        starts = np.concatenate([[0], ends])
        sizes = np.diff(np.concatenate([starts, [len(cells)]]))
        # Rows that only look sort last, so a cell's first row tells whether anything is at home.
        two = starts[(sizes == 2) & ~looks[starts]]
        near = np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits
        out = [(prints[two[near]], prints[two[near] + 1])]
        for s, n in zip(starts[(sizes > 2) & ~looks[starts]], sizes[(sizes > 2) & ~looks[starts]]):
            out.append(spanning_links(prints[s:s + n], looks[s:s + n], max_bits))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            held = [np.concatenate(x) for x in zip(held, new)] if held else new
            part, cell, looks, prints = held
            last = np.flatnonzero((cell != cell[-1]) | (part != part[-1]))
            cut = last[-1] + 1 if last.size else 0
            if cut:
                yield links(cell[:cut] * 4 + part[:cut], looks[:cut], prints[:cut].view(np.uint64))
                held = [x[cut:] for x in held]
        if held:
            yield links(held[1] * 4 + held[0], held[2], held[3].view(np.uint64))

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints of column ``print``
    that connect them exactly as all pairs within ``max_bits`` (0 to 7) bits do."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    cells = prints.select("print").mapInArrow(_cells(max_bits), "part int, cell long, looks boolean, print long")
    return (cells.repartition("part", "cell").sortWithinPartitions("part", "cell", "looks")
            .mapInArrow(_links_of_sorted_cells(max_bits), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id``, ``text``): ``doc_id``, a hash of
    the text, ``print``, ``group`` (the smallest fingerprint that links reach) and
    ``component_id``, the smallest doc_id that they reach.

    Copies share a fingerprint, so only distinct fingerprints are compared.
    Repeated rows stay repeated.  Rows with a NULL doc_id get their group's
    component_id, which is NULL only if the group has no doc_id at all.  An
    empty table gives no rows."""
    rows = checkpointed(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                    fingerprint_column("text", shingle_words).alias("print")))
    prints = checkpointed(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    parts = linked_components(fingerprint_links(prints, max_bits)).withColumnsRenamed({"node": "print", "component": "group"})
    labelled = prints.join(parts, "print", "left").withColumn("group", F.coalesce("group", "print"))
    least = labelled.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(least, "group").select("print", "group", "component_id")
    return rows.join(named, "print").select("doc_id", "text_hash", "print", "group", "component_id")


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest
    doc_id, with all columns of ``docs``.  Repeated rows of that doc_id are kept once.
    A group without any doc_id keeps one row.

    Rows are found again by doc_id and a hash of the text.  Repeated rows are merged
    before the texts are shuffled, once, on these keys."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    none, number, text = (free_name(c, docs.columns) for c in ("__none", "__id", "__text"))
    kept = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("group").agg(F.first("doc_id").alias("doc_id"), F.min("text_hash").alias(text)))
    # Keys without NULL, so that merging and joining share one shuffle.
    keys = {none: F.col("doc_id").isNull(), number: F.coalesce(F.xxhash64("doc_id"), F.lit(0))}
    marked = docs.withColumns(keys | {text: F.xxhash64("text")}).dropDuplicates([none, number, text])
    wanted = kept.withColumns(keys).select(none, number, text)
    return marked.join(wanted, [none, number, text], "left_semi").select(*docs.columns)
