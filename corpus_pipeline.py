"""From raw documents to a tokenised training corpus.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame; ``run`` writes
every stage's result as Parquet and gives the written rows to the next one.  All
stages but the last keep the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, simhash_dedup, source_mix, toxicity
from tillroll.session import run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the labels table."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Bring sources to their target weights; a document is repeated as often as it is taken."""
    return source_mix.take_copies(source_mix.mixed(docs))


def tokenised(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    return byte_bpe.tokenise(docs, f"{os.environ['TOKENIZER_DIR']}/{byte_bpe.RANK_FILE}")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", mixed_sources),
    ("tokens", tokenised),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    out = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
