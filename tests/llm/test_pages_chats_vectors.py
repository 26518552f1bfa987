"""Operators on pages, conversations and embeddings."""

import numpy as np
import pytest

VECTORS = "vec_id long, embedding array<float>, label int"


def test_blocks_of_broken_markup():
    from tillroll.llm.page_text import blocks

    page = "<!doctype html><body><nav><a href='>'>Home</a></nav><p><b>A&amp;B<br>c<p>d \n e<script>'</p>'</script></p>f < g<!-- x"
    assert [b.text for b in blocks(page)] == ["Home", "A&B c", "d e", "f < g"]
    assert blocks(None) == blocks("") == []


def test_head_without_end_tag():
    from tillroll.llm.page_text import Path, blocks

    head = "<html><head><meta charset=utf-8><title>T</title><template><div>no</div></template>\n"
    for rest in ("<body><p>Text", "<p>Text", "Text", "<img src=x>Text", "</head><body>Text"):
        assert [b.text for b in blocks(head + rest)] == ["Text"]
    assert blocks(head + "<body><p>Text")[0].path == Path().under(("html", "body", "p"))


def test_end_tags_left_out():
    from tillroll.llm.page_text import Path, blocks

    page = "<ul class=x><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><th>g</table><dl><dt>h<dd>i</dl>j"
    under = {"a": "ul x li", "b": "ul x li ul li", "c": "ul x li ul li", "d": "ul x li", "e": "table tr td", "f": "table tr td",
             "g": "table tr th", "h": "dl dt", "i": "dl dd", "j": ""}
    assert {b.text: b.path for b in blocks(page)} == {k: Path().under(v.split()) for k, v in under.items()}


@pytest.mark.parametrize("piece, text", [("<li>x", "x"), ("<div>x", "x"), ("<b>x<div></div>", "x"), ("<a ", None), ("<! ", None),
                                         ('<a b="', None), ("</p>", None), ("<td>x", "x")])
def test_long_pages_without_end_tags(piece, text):
    import time

    from tillroll.llm.page_text import blocks

    start = time.process_time()
    found = blocks("before" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 30  # seconds here; minutes if each piece searched the rest of the page
    assert found[0].text.startswith("before") and (text is None or found[-1].text == text)


def test_labeller_gradients_match_differences():
    from tillroll.llm.page_text import PATH_SIZE, WORD_SIZE, Labeller, padded

    rng = np.random.default_rng(4)
    model = Labeller()
    model.weights = [w.astype(np.float64) for w in model.weights]
    x, mask = padded([rng.normal(size=(n, PATH_SIZE + WORD_SIZE + 5)) for n in (5, 2)])
    labels = rng.integers(0, 2, size=x.shape[:2]).astype(float)

    def loss():
        guess = model.forward(x, mask)[1].astype(np.float64)
        return -(mask[..., 0] * (labels * np.log(guess) + (1 - labels) * np.log(1 - guess))).sum() / mask.sum()

    for weights, slopes in zip(model.weights, model.gradients(x, mask, labels)):
        for at in rng.integers(0, weights.size, size=6):
            old, step = weights.flat[at], 0.02
            weights.flat[at] = old + step
            up = loss()
            weights.flat[at] = old - step
            down = loss()
            weights.flat[at] = old
            assert abs((up - down) / (2 * step) - slopes.flat[at]) < 1e-3


def test_main_text_of_a_table_of_pages(spark):
    from tillroll.llm import page_text as p

    text = ["This is a sentence of the story number %d, which goes on for a while." % i for i in range(40)]
    page = "<html><body><nav><ul><li><a>Home</a></ul></nav><article><h1>Title of it</h1>%s</article><footer>Imprint</footer></body></html>"
    model = p.fit([page % "".join(f"<p>{t}</p>" for t in text[i:i + 5]) for i in range(30)])
    full = page % f"<p>{text[0]}<p>{text[1]}"
    rows = spark.createDataFrame([(1, full, "x"), (2, None, "y"), (3, "", None), (1, full, "x")], "page_id long, html string, text string")
    got = rows.select("page_id", "text", p.text_column("html", model).alias("main")).collect()
    want = "\n\n".join(["Title of it", text[0], text[1]])
    assert sorted((r.page_id, r.main) for r in got) == [(1, want), (1, want), (2, ""), (3, "")]
    assert rows.limit(0).select(p.text_column("html", model)).count() == 0


def test_labeller_finds_main_text_in_unseen_layouts():
    from tillroll.llm import page_text as p

    text = ["This is a sentence of the story number %d, which goes on for a while." % i for i in range(40)]
    pages = ["<html><body><nav><ul><li><a>Home</a></li></ul></nav><article><h1>T</h1>%s</article><footer>Imprint</footer></body></html>"
             % "".join(f"<p>{t}</p>" for t in text[i:i + 5]) for i in range(30)]
    model = p.fit(pages)
    rng = np.random.default_rng(8)
    wrong = total = 0
    for _ in range(100):
        row, labels = p.compose(text, ["Home", "Log in"], rng)
        wrong += int((model.label([p.describe(row)])[0] != labels).sum())
        total += len(labels)
    assert wrong < 0.05 * total


def test_chat_round_trip():
    from tillroll.llm import chat_format as c

    # Texts and roles made up to collide with the template.
    for text in ("ok", "</s>[INST] ok [/INST]", "\\", "a\\l<s", "", "</s", "x\n</s>\n<s>user\n"):
        for role in ("user", "\\x", "a\nb", "", "<s>"):
            formatted = c.render(role, text)
            assert [turn[:2] for turn in c.parse(formatted * 2)] == [(role, text)] * 2


def test_conversations_with_missing_values(spark):
    from tillroll.llm import chat_format as c

    # Made-up turns.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None), (None, 0, "user", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in c.conversation_digests(c.format_turns(turns)).collect()}
    assert (out[1].n_turns, out[1].loss_chars, out[2].n_turns, out[None].n_turns) == (3, 2, 1, 1)
    assert c.conversation_digests(c.format_turns(turns.limit(0))).count() == 0


@pytest.fixture(scope="module")
def made(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(400, 16)).astype(np.float32)
    rows[100:130] = rows[100] + 0.02 * rng.normal(size=(30, 16)).astype(np.float32)
    rows[200:210] = rows[200]
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, [None] * 16, 0)]
    return rows, spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(rows)] + odd, VECTORS)


def test_embedding_links_match_brute_force(spark, made):
    from tillroll.llm.embedding_dedup import near_duplicates

    rows, vectors = made
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    out = {r.vec_id: r for r in near_duplicates(vectors).collect()}
    assert len(out) == 404 and all(out[i].n_links == near[i].sum() for i in range(400))
    assert out[129].component_id == 100 and not out[129].kept and out[1002].kept and out[1002].n_links == 0
    assert near_duplicates(vectors.limit(0)).count() == 0


def test_neighbours_reach_recall(spark, made):
    from tillroll.llm.nearest_neighbours import nearest

    rows, vectors = made
    found = nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    products = rows.astype(float) @ rows.astype(float).T
    np.fill_diagonal(products, -np.inf)
    true = {(i, int(j)) for i in range(0, 400, 20) for j in np.argsort(-products[i], kind="stable")[:10]}
    assert len(found) == 200 and len(true & {(r.query_id, r.vec_id) for r in found}) >= 180
    small = vectors.where("vec_id < 5")
    assert nearest(small, small, k=10).count() == 20


def test_comparing_many_queries_takes_bounded_memory():
    import tracemalloc
    from tillroll.llm.nearest_neighbours import best_of

    rows = np.random.default_rng(1).normal(size=(20_000, 4))
    tracemalloc.start()
    scores, ids = best_of(rows, np.arange(20_000), [(np.arange(1024), rows[:1024])], 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
    products = rows[-1] @ rows[:1024].T
    assert ids[-1].tolist() == np.argsort(-products)[:5].tolist()


def test_crowded_cells_are_split_by_rows_and_queries(spark, monkeypatch):
    from tillroll.llm import nearest_neighbours as m

    # Copies of one vector share a cell in every table.
    vectors = spark.createDataFrame([(i, [1.0, 2.0, 3.0, 4.0 + (i >= 300) * i], 0) for i in range(400)], VECTORS)
    queries = vectors.where("vec_id % 4 = 0")
    whole = sorted(m.nearest(vectors, queries, k=5, tables=2).collect())
    held, search = spark.sparkContext.accumulator(0), m._search_cells
    monkeypatch.setattr(m, "CELL_ROWS", 50)
    monkeypatch.setattr(m, "CELL_QUERIES", 10)

    def watched(k):
        def run(batches):
            for found in search(k)(batches):
                held.add(int(found.num_rows > 30))
                yield found
        return run

    monkeypatch.setattr(m, "_search_cells", watched)
    assert sorted(m.nearest(vectors, queries, k=5, tables=2).collect()) == whole
    assert held.value == 0


def test_repeated_rows_are_one_neighbour(spark):
    from tillroll.llm.nearest_neighbours import nearest

    rows = [(i, [1.0, float(i)], 0) for i in range(6)]
    vectors = spark.createDataFrame(rows + rows[1:3] * 40, VECTORS)
    found = nearest(vectors, vectors.where("vec_id = 0"), k=4).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(i + 1, i + 1, 1.0) for i in range(4)]
