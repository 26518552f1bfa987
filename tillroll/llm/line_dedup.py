"""Dropping lines that many documents share.

Lines are exploded with their position, normalised and hashed.  Every hash gets the
number of distinct documents that hold it and the smallest of their ids.  The hashes
over the threshold are joined back to the lines, which gives each document the
positions it loses, and its text is put together again from the others.  Lines travel
as 16-byte hashes; a text is shuffled once, to meet its positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join
from tillroll.session import checkpointed

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A normalised line has to be this long to be dropped.
MIN_CHARS = 10
#: A line that makes up this share of all shared lines is spread over many tasks.
HOT_SHARE = 0.005
#: Stands for the id of documents that have none.
NO_ID = 2**63 - 1


def normalised(line: Column) -> Column:
    """A line without white space at both ends, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


def without_shared_lines(docs: DataFrame, max_documents: int = 1, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with every line removed
    that more than ``max_documents`` documents hold, except in the one of them with the
    smallest id.  Adds ``n_lines``, the lines before, and ``n_dropped``.

    Lines are compared as ``normalised`` gives them; those under ``min_chars``
    characters stay.  A NULL or empty text is one empty line.  Rows that repeat a doc_id
    are one document; rows without one are together one document that comes last.  Own columns
    named ``n_lines`` or ``n_dropped`` are replaced; no others are touched."""
    text = F.coalesce(docs["text"], F.lit(""))
    own = [docs[c] for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    # Rows of one id may differ in their texts, so positions belong to both.
    row = F.struct(F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("content"))
    cut = F.split(text, "\n", -1)
    lines = (docs.select(row.alias("row"), F.posexplode(F.transform(cut, normalised)).alias("position", "line"))
             .where(F.length("line") >= min_chars)
             .select("row", "position", F.unhex(F.md5("line")).alias("line")))
    shared = checkpointed(lines.groupBy("line")
                          .agg(F.count_distinct("row.doc").alias("documents"), F.min("row.doc").alias("keeper"))
                          .where(F.col("documents") > max_documents))
    total = shared.agg(F.sum("documents")).first()[0] or 0
    hot = [r["line"] for r in shared.where(F.col("documents") >= total * HOT_SHARE).select("line").collect()]
    dropped = (salted_join(lines, shared.select("line", "keeper"), "line", hot)
               .where(F.col("row.doc") != F.col("keeper"))
               .groupBy("row").agg(F.collect_set("position").alias("positions")))

    whole = docs.select(row.alias("row"), F.struct(*own, text.alias("text")).alias("own"))
    lines_of = F.split(F.col("own.text"), "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines_of) - 1), F.col("positions"))
    rest = F.array_join(F.transform(kept, lambda i: F.get(lines_of, i)), "\n")
    out = whole.join(dropped, "row", "left")
    columns = {c: F.col("own")[c] for c in docs.columns}
    columns["text"] = F.when(F.col("positions").isNull(), F.col("own.text")).otherwise(rest)
    columns["n_lines"] = F.size(lines_of).cast("long")
    columns["n_dropped"] = F.coalesce(F.size("positions"), F.lit(0)).cast("long")
    return out.select(*[c.alias(name) for name, c in columns.items()])


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's lines, those it loses as copies, and a digest of the rest."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return without_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
