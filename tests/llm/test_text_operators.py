"""Operators on documents, against brute force, exact round trips and public libraries."""

import hashlib
import os

import numpy as np
import pytest

DOCS = "doc_id long, text string, lang string, source string, extra string"
FOLDER = os.environ.get("TOKENIZER_DIR")


def table(spark, texts, schema=DOCS):
    return spark.createDataFrame([(i, t, "en", s, None) for i, t, s in texts], schema)


ODD = [(1, None, "b"), (2, "", "b"), (3, " \n\t ", None), (4, "One two three four five", "a"),
       (4, "One two three four five", "a"), (5, "word " * 30_000, "a"), (None, "no id here at all", None),
       (6, "ONE two\nthree four five", "c"), (7, "a  b  'll 12٣ \U0001f642\U0001f642x", "c")]


def test_fingerprint_links_match_all_pairs():
    from tillroll.llm import simhash_dedup as s

    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = [b ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, 2, replace=False).astype(np.uint64)) for b in base]
    prints = np.unique(np.concatenate([base, np.array(near, dtype=np.uint64)]))
    looks = np.zeros(len(prints), dtype=bool)
    a, b = s.spanning_links(prints, looks, 3)
    assert set(a.tolist()) | set(b.tolist()) == set(prints.tolist()) and (np.bitwise_count(a ^ b) <= 3).all()
    counts = s.segment_counts(prints)
    bits = np.bitwise_count(prints[:, None] ^ prints[None, :])
    assert (np.abs(counts[:, None] - counts[None, :]).sum(axis=2) <= bits).all()


def test_near_duplicates_of_odd_rows(spark):
    from tillroll.llm import simhash_dedup as s

    rows = {(r.doc_id, r.component_id) for r in s.near_duplicate_groups(table(spark, ODD)).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (6, 4)} <= rows
    kept = s.drop_near_duplicates(table(spark, ODD))
    assert kept.columns == ["doc_id", "text", "lang", "source", "extra"]
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(4) == 1 and 6 not in ids and 2 not in ids and None in ids
    assert s.near_duplicate_groups(table(spark, [])).count() == 0


def test_unlike_documents_without_id_all_stay(spark):
    from tillroll.llm import simhash_dedup as s

    rows = [(None, "the first of two unlike texts", "a"), (None, "nothing here resembles anything else", "a")]
    kept = s.drop_near_duplicates(table(spark, rows + rows + [(1, "a third text with an id of its own", None)]))
    assert sorted(r.text for r in kept.collect()) == sorted({t for _, t, _ in rows} | {"a third text with an id of its own"})


def test_mix_comes_near_its_targets(spark):
    from pyspark.sql import functions as F
    from tillroll.llm import source_mix as m

    docs = table(spark, [(i, "w " * (5 + i % 40), "abc"[i % 3]) for i in range(900)] + [(9999, None, None), (9998, "x y", None)])
    rows = m.mixed(docs)
    assert rows.count() == 902
    sums = (rows.groupBy("source").agg(F.first("mix.target").alias("t"), F.first("mix.source_size").alias("s"),
                                       F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken")).collect())
    for r in sums:
        assert r.t <= 3 * r.s + 1e-6 and abs(r.taken - r.t) <= max(0.02 * r.t, 2)
    assert sum(r.t for r in sums) == pytest.approx(sum(r.s for r in sums))
    taken = m.take_copies(rows)
    assert taken.columns == docs.columns and taken.count() == rows.agg(F.sum("mix.copies")).first()[0]
    assert m.mixed(table(spark, [])).count() == 0


def test_mixing_does_not_shuffle_texts(spark):
    from tillroll.llm import source_mix as m

    plan = m.take_copies(m.mixed(table(spark, ODD)))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")
def test_bpe_equals_the_public_library(spark):
    import base64

    import tiktoken
    from tillroll.llm import byte_bpe as b

    path = f"{FOLDER}/{b.RANK_FILE}"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(x): int(y) for x, y in map(bytes.split, file)}
    pattern = b.SPLIT_PATTERN.replace(r"[^\p{White_Space}", r"[^\s").replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    out = b.token_digests(table(spark, ODD), path).collect()
    want = sorted((str(i), hashlib.sha256(",".join(map(str, own.encode_ordinary(t or ""))).encode()).hexdigest(),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in ODD)
    assert sorted((str(r.doc_id), r.ids_sha256, r.decoded_sha256) for r in out) == want
    assert all(r.restored for r in b.tokenise(table(spark, ODD), path).collect())


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")
def test_token_counts_come_from_the_cache(spark, tmp_path):
    from tokenizers import Tokenizer
    from tillroll.llm import token_counts as c

    path, cache = f"{FOLDER}/{c.TOKENIZER_FILE}", str(tmp_path / "cache")
    own = Tokenizer.from_file(path)
    want = sorted((str(i), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in ODD)
    for _ in range(2):
        out = c.count_tokens(table(spark, ODD), path, cache).collect()
        assert sorted((str(r.doc_id), r.n_tokens) for r in out) == want
        assert spark.read.parquet(cache).count() == len({t or "" for _, t, _ in ODD})


def test_toxicity_is_learned_from_subwords():
    from tillroll.llm import toxicity as t

    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("aeioulnrst"), 5)) for _ in range(300)]
    texts = [" ".join(rng.choice(words, 40)) for _ in range(300)]
    toxic = np.arange(300) % 5 == 0
    texts = [f"{x} stupid {x} idiot" if y else x for x, y in zip(texts, toxic)]  # made up for this test
    model = t.fit(texts, toxic.astype(int), steps=200)
    clean = " ".join(rng.choice(words, 80))
    assert model.score(clean + " stupiid idiott") > model.score(clean)
    assert all(0 <= model.score(x) <= 1 for x in ("", "x", "y " * 600_000))


def test_language_model_prefers_seen_text(spark):
    from pyspark.sql import functions as F
    from tillroll.llm import language_model as m

    rows = [(i, "the cat sat on the mat", "a") for i in range(20)] + [(100, "mat the on sat cat zebra", "a")] + ODD
    out = m.language_scores(table(spark, rows), F.coalesce(F.col("doc_id") < 50, F.lit(False))).collect()
    assert len(out) == len(rows) and all(r.score < 0 and np.isfinite(r.score) for r in out)
    by = {r.doc_id: r for r in out}
    assert by[100].n_known == 6 and by[100].n_tokens == 7 and by[3].score > by[100].score
    assert by[1].n_tokens == 1
    assert m.language_scores(table(spark, []), F.lit(True)).count() == 0


def test_language_model_tells_every_context_apart(spark):
    from pyspark.sql import functions as F
    from tillroll.llm import language_model as m

    # Each of 40 words is always followed by its own other word.
    rows = [(0, f"c{i} w{i}", "a") for i in range(40) for _ in range(5)]
    rows += [(1 + 40 * i + j, f"c{i} w{j}", "a") for i in range(40) for j in range(40)]
    out = {r.doc_id - 1: r.score for r in m.language_scores(table(spark, rows), F.col("doc_id") == 0).collect() if r.doc_id}
    scores = np.array([out[i] for i in range(1600)]).reshape(40, 40)
    others = np.where(np.eye(40, dtype=bool), -np.inf, scores).max(axis=1)
    assert (np.diag(scores) > others + 1).all()


def test_chances_of_all_next_words_add_up_to_one(spark):
    from tillroll.llm import language_model as m

    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{min(int(x), 60)}" for x in rng.zipf(1.5, 80)) for _ in range(60)] + [None, ""]
    own, words, unknown, total, size = m.learn(table(spark, [(i, t, "a") for i, t in enumerate(texts)]))
    words = {r.word: r for r in words.collect()}
    assert total == sum(len(m.tokens(t)) for t in texts) and len(words) == size
    alone = sum(r.alone for r in words.values()) + unknown
    assert abs(alone - 1) < 1e-9
    kept = dict.fromkeys(words, 0.0)
    for r in own.collect():
        kept[r.before] += r.own
    for word, r in words.items():
        assert abs(kept[word] / (m.STRENGTH + r["count"]) + r.back * alone - 1) < 1e-9


def test_language_model_packs_every_token(spark):
    from pyspark.sql import functions as F
    from tillroll.llm import language_model as m

    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.3, 400) % 5000) for _ in range(200)] + [None, ""]
    dealt = m.deal(table(spark, [(i, t, "a") for i, t in enumerate(texts)]), F.col("doc_id") % 2 == 0).collect()
    sizes = {r.row: r.tokens for r in dealt if r.packed is None}
    assert sorted(sizes.values()) == sorted(len(m.tokens(t)) for t in texts)
    packed = [r.packed for r in dealt if r.packed is not None]
    row, before, word = map(np.concatenate, zip(*map(m._unpack, packed)))
    assert dict(zip(*(x.tolist() for x in np.unique(row, return_counts=True)))) == sizes
    assert sorted(before) == sorted(word) and len(np.unique(word)) == len({w for t in texts for w in m.tokens(t)})
    assert sum(map(len, packed)) < 8 * len(word)


def test_what_follows_a_frequent_word_is_spread_over_parts(spark):
    from pyspark.sql import functions as F
    from tillroll.llm import language_model as m

    texts = [" ".join(f"the w{i * 50 + j}" for j in range(50)) for i in range(40)]
    dealt = m.deal(table(spark, [(i, t, "a") for i, t in enumerate(texts)]), F.lit(True)).where("packed IS NOT NULL").collect()
    after = {}
    for r in dealt:
        _, before, _ = m._unpack(r.packed)
        after[r.part] = after.get(r.part, 0) + int((before == 1).sum())  # the most frequent word has number 1
    assert sum(after.values()) == 2000 and max(after.values()) < 1500
