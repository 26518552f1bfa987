"""Token counts of documents through a cache of digests.

The cache is a Parquet table of (content digest, tokenizer digest, count).  A
run digests every text, joins the digests to the cache, encodes each distinct
text that it lacks once, appends those counts and reads all counts from it.  A
second run over the same texts encodes nothing, and a new tokenizer file has a
digest of its own, so old counts are never taken for it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpointed, run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: Words whose counts each Python worker remembers; beyond it the memory starts anew.
MEMORY_WORDS = 1_000_000
CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


class Counter:
    """Counts the tokens of texts with the tokenizer in ``data``, the bytes of a
    tokenizers ``.json`` or sentencepiece ``.model`` file."""

    def __init__(self, data: bytes, kind: str):
        if kind == "json":
            from tokenizers import Tokenizer

            own = Tokenizer.from_buffer(data)
            own.no_truncation()
            own.no_padding()
            self.ids = lambda texts: [e.ids for e in own.encode_batch_fast(texts, add_special_tokens=False)]
        elif kind == "model":
            from sentencepiece import SentencePieceProcessor

            own = SentencePieceProcessor(model_proto=data)
            self.ids = lambda texts: own.encode(texts, num_threads=1)
        else:
            raise ValueError(f"unknown kind of tokenizer: {kind}")
        self.apart = self._words_apart()
        self.known: dict[str, int] = {}

    def _words_apart(self) -> bool:
        """Whether white space only separates words, so that a text has the
        tokens of its words, whatever white space stands between them."""
        one, two = self.ids(["ab", "cd"])
        return all(ids == one + two for ids in self.ids(["ab cd", "ab  cd", " ab\n\ncd ", "ab\t \r\ncd"]))

    def count(self, texts: list[str]) -> list[int]:
        if not self.apart:
            return [len(ids) for ids in self.ids(texts)]
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        words = [t.split(" ") for t in (t.replace("\n", " ") for t in texts)]
        new = list({w for row in words for w in row}.difference(self.known))
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            self.known.update(zip(part, map(len, self.ids(part))))
        tokens = self.known.__getitem__
        return [sum(map(tokens, row)) for row in words]


_counters: dict[str, Counter] = {}


def _count_texts(data, kind: str, version: str):
    @F.pandas_udf("long")
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if version not in _counters:
            _counters.clear()
            _counters[version] = Counter(data.value, kind)
        for batch in texts:
            rows = batch.tolist()
            out = []
            for at in range(0, len(rows), 256):
                out += _counters[version].count(rows[at:at + 256])
            yield pd.Series(out, dtype="int64")

    return counts


def _tokenizer_bytes(spark: SparkSession, path: str) -> bytes:
    local = path.removeprefix("file://")
    if os.path.exists(local):
        with open(local, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs`` (columns
    ``doc_id``, ``text``), without begin, end or padding tokens.

    ``cache_dir`` holds the cache; it is made if missing.  NULL texts count as
    empty ones and have 0 tokens.  Repeated rows stay repeated."""
    spark = docs.sparkSession
    raw = _tokenizer_bytes(spark, tokenizer_path)
    version = hashlib.sha256(raw).hexdigest()
    counts = _count_texts(spark.sparkContext.broadcast(raw), tokenizer_path.rsplit(".", 1)[-1], version)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    cache = (spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
             .select("content", "n_tokens"))

    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.unhex(F.sha2(text, 256))
    rows = checkpointed(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                                    content.alias("content")))
    missing = rows.select("content").distinct().join(cache, "content", "left_anti")
    if missing.limit(1).count():
        texts = docs.select(content.alias("content"), text.alias("text"))
        if cache.limit(1).count():
            texts = texts.join(missing, "content", "left_semi")
        (texts.groupBy("content").agg(F.first("text").alias("text"))
         .select("content", F.lit(version).alias("tokenizer"), counts("text").alias("n_tokens"))
         .write.mode("append").parquet(cache_dir))
    # Two runs at once may both have appended a text's count.
    stored = (spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.first("n_tokens").alias("n_tokens")))
    return rows.join(stored, "content").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None,
                          cache_dir: str | None = None) -> DataFrame:
    """Size and token count of every document and whether it exceeds 2,048
    tokens.  ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR,
    ``cache_dir`` to a fresh folder in the session's shared folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"),
                           f"{folder}/{TOKENIZER_FILE}",
                           cache_dir or f"{run_dir(spark, 'token_counts')}/cache")
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
