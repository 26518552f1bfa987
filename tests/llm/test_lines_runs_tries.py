"""Shared lines, repetitive stretches and conversation tries, against brute force."""

import hashlib
import random

from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string"
LINE = "A line that many pages hold"


def test_shared_lines_stay_in_the_first_document(spark):
    from tillroll.llm import line_dedup as d

    texts = {7: f"{LINE}\nown words of seven\n{LINE.upper()} \t", 3: f"three\n\x0b{LINE}\r\n", 9: None, 10: "", 11: "short\nshort",
             12: f"short\n{LINE}", 13: "\n\nÄ long line of code points\n", 14: "ä long line of code points", 15: LINE}
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], DOCS)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in d.without_shared_lines(docs).collect()}
    # Line 3 holds the shared line in the smallest id; Ä is no A to Z, so 13 and 14 share nothing.
    assert got == {7: ("own words of seven", 3, 2), 3: (texts[3], 3, 0), 9: ("", 1, 0), 10: ("", 1, 0), 11: (texts[11], 2, 0),
                   12: ("short", 2, 1), 13: (texts[13], 4, 0), 14: (texts[14], 1, 0), 15: ("", 1, 1)}
    many = {r.doc_id: r.n_dropped for r in d.without_shared_lines(docs, max_documents=4).collect()}
    assert set(many.values()) == {0}


def test_shared_lines_of_odd_tables(spark):
    from tillroll.llm import line_dedup as d

    rows = [(1, LINE, "a", 5), (1, LINE, "a", 5), (None, LINE + "\nrest", "b", 6), (None, LINE, "b", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, n_lines long").withColumn("own", F.lit("x"))
    got = sorted((r.doc_id or 0, r.text, r.row, r.n_lines, r.own) for r in d.without_shared_lines(docs).collect())
    assert got == [(0, "", "b", 1, "x"), (0, "rest", "b", 2, "x"), (1, LINE, "a", 1, "x"), (1, LINE, "a", 1, "x")]
    assert d.without_shared_lines(docs.limit(0)).count() == 0


def all_runs(words, least, periods):
    """Every period at every place, by definition."""
    found = {}
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, periods * period) and end > start:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((*run, period) for run, period in found.items())


def test_runs_match_all_periods_at_all_places():
    from tillroll.llm.word_runs import collapsed, word_runs

    rng, some = random.Random(3), 0
    for i in range(3000):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 50))]
        if i % 3 == 0 and words:
            words = (words[:rng.randint(1, 7)] * 12)[:60]
            words[rng.randrange(len(words))] = 9
        for least, periods in ((6, 4), (2, 2), (10, 3)):
            runs = word_runs(words, least, periods)
            assert runs == all_runs(words, least, periods)
            some += len(runs)
    assert some > 3000
    assert collapsed("a b c b c b c b c d".split(), [(1, 8, 2)]) == "a b c d".split()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_run_digests_of_odd_documents(spark):
    from tillroll.llm.word_runs import run_digests, with_runs

    rows = [(1, None, "a"), (2, " \n", "a"), (3, "no\xa0no no\tno no no no no", "a"), (None, "x y " * 30_000, "b"),
            (5, "a b a b a b a b c c c c c c c c", "c"), (5, "a b a b a b a b c c c c c c c c", "c")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("runs", F.lit(1))
    assert with_runs(docs).columns == ["doc_id", "text", "source", "runs", "collapsed"]
    got = sorted((tuple(r) for r in run_digests(docs).collect()), key=repr)
    nothing = (0, None, None, None, None, sha(""), sha(""))
    five = (5, 2, 8, 8, 1, 8000, sha("0,8,2\n8,8,1\n"), sha("a b c"))
    assert got == sorted([(1, *nothing), (2, *nothing), (3, 1, 1, 6, 1, 6000, sha("1,6,1\n"), sha("no\xa0no no")),
                          (None, 1, 0, 60_000, 2, 30_000_000, sha("0,60000,2\n"), sha("x y")), five, five], key=repr)


def plain_trie(conversations):
    """(smallest member, depth) to the node's figures, from all prefixes of all conversations."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(m[:-1] == node for m in members if m), len(leaves), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_trie_matches_all_prefixes(spark):
    from tillroll.llm.prefix_trie import trie_nodes

    rng = random.Random(5)
    # Made-up turns; most conversations start alike, some are copies, one is very long.
    talk = {i: [("user" if d % 2 == 0 else "assistant", rng.choice(["ja", "né", ""])) for d in range(rng.randint(1, 6))]
            for i in range(150)}
    talk |= {200 + i: [("user", "hello"), ("assistant", "hi")] for i in range(40)} | {300: [("user", "on")] * 300, 301: [], 302: []}
    rows = [(c, d, r, t, "x") for c, turns in talk.items() for d, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    schema = "conv_id long, turn long, role string, text string, depth string"
    turns = spark.createDataFrame(rows + [(None, 0, "user", "no id", "x")], schema)
    ids = spark.createDataFrame([(c,) for c in talk], "conv_id long")
    got = sorted((tuple(r) for r in trie_nodes(turns, ids).collect()), key=repr)
    assert got == plain_trie(talk)
    assert trie_nodes(turns.limit(0)).count() == 0


def test_trie_orders_turns_and_takes_nulls_as_empty(spark):
    from tillroll.llm.prefix_trie import prefix_trie

    rows = [(1, 2, "a", "two"), (1, None, None, "first"), (2, 0, "", "first"), (2, 5, "a", "two"), (3, None, "", "first")]
    nodes, ends = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in nodes.collect()) == [(0, 1, 3, 13), (1, 1, 3, 13), (2, 1, 2, 3)]
    assert sorted((c for r in ends.collect() for c in r.conv_ids)) == [1, 2, 3]
