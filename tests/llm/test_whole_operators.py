"""Whole operators against brute force, tables with clashing columns, and the pipeline from end to end."""

import base64
import os
import re

import numpy as np
import pytest
import xxhash

FOLDER = os.environ.get("TOKENIZER_DIR")


def test_near_duplicate_groups_match_all_pairs(spark):
    from tillroll.llm import simhash_dedup as s

    rng = np.random.default_rng(12)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choice(words, rng.integers(1, 300))) for _ in range(40)]
    for text in list(texts):
        for _ in range(4):  # copies with a word or two changed
            row = text.split(" ")
            for at in rng.integers(0, len(row), rng.integers(0, 3)):
                row[at] = rng.choice(words)
            texts.append("\t".join(row).upper())
    texts += [None, "", " \n", "w1", "w1 w2"]

    prints = []
    for text in texts:
        row = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(row[i:i + 3]) for i in range(max(1, len(row) - 2))] if row else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    got = s.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.print % 2**64, r.component_id) for r in got} == dict(enumerate(zip(prints, group)))
    assert 40 < len(set(group)) < len(texts) - 40


def test_columns_named_like_those_added(spark):
    from tillroll.llm import simhash_dedup, source_mix

    rows = [(i, f"text number {i} of some words", "ab"[i % 2], i, -i, "x", i, "y") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix long, _copy long, __none string, __ID long, __text string")
    taken = source_mix.take_copies(source_mix.mixed(docs))
    assert taken.columns == docs.columns and set(map(tuple, taken.collect())) <= set(rows) and taken.count() > 20
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} <= set(rows) and kept.count() > 0


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")
def test_long_unbroken_runs_are_encoded_like_the_public_library(spark):
    import tiktoken
    from tillroll.llm import byte_bpe as b

    ranks = b.read_ranks(spark, f"{FOLDER}/{b.RANK_FILE}")
    own = tiktoken.Encoding("own", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    encoder, rng = b.Encoder(ranks), np.random.default_rng(1)
    texts = ["a" * 200_000, "".join(rng.choice(list("etaoin"), 100_000)), "".join(rng.choice(list("eé漢\U0001f642"), 999))]
    texts += ["".join(rng.choice(list("etaoin"), n)) for n in range(1, 70)]
    for text in texts[:2] + texts[3:]:
        assert encoder.encode_batch([text])[0].tolist() == own.encode_ordinary(text)
    assert encoder.decode(encoder.encode_batch(texts)[2]).decode() == texts[2]
    # Pieces merged in step and one by one come out alike.
    pieces = [t.encode() for t in texts[3:] * 30]
    assert encoder.merger.merge(pieces) == [encoder.merger.merge([p])[0] for p in pieces]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")
def test_pipeline_from_end_to_end(spark, sf0001):
    import corpus_pipeline

    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    out = corpus_pipeline.run(spark, sf0001).collect()
    with open(f"{FOLDER}/{corpus_pipeline.byte_bpe.RANK_FILE}", "rb") as file:
        token = {int(i): base64.b64decode(t) for t, i in map(bytes.split, file)}
    assert out and all(r.restored and b"".join(token[i] for i in r.token_ids).decode() == (docs[r.doc_id].text or "") for r in out)
    kept = {r.doc_id for r in out}
    assert len(kept) > 0.5 * len(docs) and max(sum(r.doc_id == i for r in out) for i in kept) <= 3
