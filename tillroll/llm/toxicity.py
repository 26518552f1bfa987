"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the bag of the 3- to 5-character pieces of its words, with the word's
borders.  Every piece has a vector (pieces are hashed to a fixed number of
them); the vectors' mean goes through a linear softmax, and both are learned
together.  A misspelt word shares most pieces with the word it hides, so it need
not have been seen.

The model is learned from a bounded sample of labelled documents.  Since the
softmax is linear, a piece adds a fixed amount to the score, so scoring a text
takes one table lookup for each of its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTHS = (3, 4, 5)
BUCKET_BITS = 17
SCORE_LIMIT = 0.3
#: The sample to learn from: at most about so many documents, of so many bytes each.
TRAIN_DOCS = 8_000
TRAIN_BYTES = 32_768
CHUNK = 1 << 20


def piece_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all pieces of ``text``, repeats included, in portions."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    for start in range(0, len(codes), CHUNK):
        part = codes[start:start + CHUNK + max(LENGTHS) - 1].astype(np.uint64)
        gap = (part <= 32) | (part == 160)
        part[gap] = 32
        gaps = np.concatenate([[0], np.cumsum(gap)])
        value = part.copy()
        for n in range(2, max(LENGTHS) + 1):
            if len(part) < n:
                break
            value = value[:len(part) - n + 1] * np.uint64(1_000_003) + part[n - 1:]
            if n in LENGTHS:
                # Inside a piece there is no white space; its first or last character may be a border.
                inside = gaps[n - 1:len(part)] == gaps[1:len(part) - n + 2]
                own = value[inside] if start + CHUNK >= len(codes) else value[:CHUNK][inside[:CHUNK]]
                yield ((own * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's pieces and their shares of the mean.  A share grows
    with the root of a piece's count, so a line repeated a hundred times does not
    drown the rest."""
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64) if len(text) > 50_000 else None
    parts = []
    for buckets in piece_buckets(text):
        if counts is None:
            parts.append(buckets)
        else:
            counts += np.bincount(buckets, minlength=len(counts))
    if counts is None:
        found, times = np.unique(np.concatenate(parts), return_counts=True) if parts else (np.empty(0, int),) * 2
    else:
        found = np.flatnonzero(counts)
        times = counts[found]
    share = np.sqrt(times, dtype=np.float32)
    return found, share / max(share.sum(), 1)


@dataclass
class Model:
    """What each bucket adds to the log odds, and the log odds without text."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        found, share = bag(text)
        log_odds = self.bias + float(self.weights[found] @ share)
        return float(1 / (1 + np.exp(-np.clip(log_odds, -50, 50))))


def telling(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, least: float) -> np.ndarray:
    """Whether each bucket's share of toxic documents differs from the share of all by
    ``least`` standard deviations.  With few labels, all other pieces only let a model
    learn its documents by heart."""
    held, held_toxic = np.zeros((2, 1 << BUCKET_BITS))
    for (found, _), label in zip(bags, toxic):
        held[found] += 1
        held_toxic[found] += label
    share = toxic.mean()
    return np.abs(held_toxic - held * share) >= least * np.sqrt(held * share * (1 - share) + 1)


def fit(texts: list[str], toxic: np.ndarray, size: int = 8, steps: int = 200, batch: int = 128,
        rate: float = 0.1, scale: float = 100.0, least: float = 2.0, decay: float = 0.001, seed: int = 5) -> Model:
    """Learn embeddings and softmax together by stochastic gradient descent with
    Adagrad steps.  ``scale`` stretches the means, since a few words among
    hundreds decide.  Pieces that are not ``telling`` keep a vector of zeros.
    Without both classes every text scores the share of toxic ones."""
    share = (float(toxic.sum()) + 0.5) / (len(toxic) + 1)
    base = float(np.log(share / (1 - share)))
    buckets = 1 << BUCKET_BITS
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(buckets, dtype=np.float32), base)
    bags = [bag(t) for t in texts]
    tells = telling(bags, toxic, least)
    rows = [(found[tells[found]].astype(np.int32), scale * share[tells[found]]) for found, share in bags]
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(0, 0.01, (buckets, size)) * tells[:, None]).astype(np.float32)
    out = rng.normal(0, 0.1, (size, 2)).astype(np.float32)
    bias = np.array([0.0, base], dtype=np.float32)
    seen = [np.full_like(x, 1e-6) for x in (vectors, out, bias)]
    order = np.concatenate([rng.permutation(len(rows)) for _ in range(-(-steps * batch // len(rows)))])
    for at in range(0, steps * batch, batch):
        some = order[at:at + batch]
        index = np.concatenate([rows[i][0] for i in some])
        share_of = np.concatenate([rows[i][1] for i in some])
        row = np.repeat(np.arange(len(some)), [len(rows[i][0]) for i in some])
        used, place = np.unique(index, return_inverse=True)
        # A dense matrix of this batch's documents by the buckets that they use.
        used_by = np.zeros((len(some), len(used)), dtype=np.float32)
        used_by[row, place] = share_of
        mean = used_by @ vectors[used]
        logits = mean @ out + bias
        logits -= logits.max(axis=1, keepdims=True)
        miss = np.exp(logits)
        miss /= miss.sum(axis=1, keepdims=True)
        miss[np.arange(len(some)), toxic[some]] -= 1
        miss /= len(some)
        dense = ((seen[1], out, mean.T @ miss), (seen[2], bias, miss.sum(axis=0)))
        grad = used_by.T @ (miss @ out.T) + decay * vectors[used]
        seen[0][used] += grad * grad
        vectors[used] -= rate * grad / np.sqrt(seen[0][used])
        for past, value, change in dense:
            past += change * change
            value -= rate * change / np.sqrt(past)
    towards = out[:, 1] - out[:, 0]
    return Model((vectors @ towards * scale).astype(np.float32), float(bias[1] - bias[0]))


def fit_on(docs: DataFrame, labels: DataFrame, max_docs: int = TRAIN_DOCS, max_bytes: int = TRAIN_BYTES) -> Model:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic``) covers.

    The sample is a fixed pseudo-random part of the labels, so that about
    ``max_docs`` remain; texts over ``max_bytes`` are scored but not learned from.
    A doc_id with conflicting labels counts as toxic; NULL labels are ignored."""
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    part = min(1.0, max_docs / max(known.count(), 1))
    drawn = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 20)) < int(part * (1 << 20))
    sample = (docs.select("doc_id", "text").join(F.broadcast(known.where(drawn)), "doc_id")
              .where(F.octet_length("text") <= max_bytes).select("doc_id", "text", "toxic").toPandas())
    # Ties and task order must not change the model.
    sample = sample.sort_values(["doc_id", "text"], kind="stable")
    return fit(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=np.int64))


def score_column(text, model: Model):
    """Column of toxicity scores (0 to 1) of a text column; NULL scores as empty."""
    held = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([held.value.score(t or "") for t in batch], dtype="float64")

    return scores(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = SCORE_LIMIT) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    return docs.where(score_column("text", fit_on(docs, labels)) < limit)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model learned from three quarters of them.

    A document is held out if the CRC-32 of its doc_id, as text, leaves 2 when
    divided by 4; a NULL doc_id is not."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = fit_on(docs.where(~held_out), labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score_column("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= SCORE_LIMIT).cast("int")))
