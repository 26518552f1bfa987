"""Main text of web pages by a recurrent labeller of their blocks.

A page becomes the sequence of its text blocks.  Each block is described by the
tags and classes on its path and by its words, both hashed to vectors, and by a few
proportions.  A bidirectional LSTM reads the whole sequence in both directions, so
a block is judged by everything before and after it, and labels every block as main
text or not.

The model is learned from a bounded sample of pages.  Where a page marks its article
with ``article`` or ``main``, that marks the blocks.  From their texts further pages are
composed with other layouts, without such tags, and with comments, notices, forms
and sidebars in varied places, so that the model does not rely on one tag.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATH_SIZE, WORD_SIZE, HIDDEN = 128, 32, 16
#: The sample to learn from: at most about so many pages, of so many bytes each.
TRAIN_PAGES = 400
TRAIN_BYTES = 131_072

#: Tags inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
UNSEEN = frozenset("script style noscript template svg head title iframe object select textarea button".split())
#: What can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title head html".split())
RAW = frozenset("script style title textarea iframe noscript".split())
#: What an article may hold that is not its text.
ASIDE = re.compile(r"^(nav|aside|header|footer|form|menu|dialog)$|comment|sidebar|advert|\bad\b|notice|cookie|promo|menu|share|related")
#: Elements whose end tag may be left out, with those that they end when they start.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
            "tr": ("tr",), "tbody": ("thead", "tbody"), "tfoot": ("thead", "tbody"), "option": ("option",)}
#: They end only those of their own list or table.
HOLDERS = ("ul", "ol", "menu", "dl", "table", "select")
# A tag that never ends reaches to the end of the page, so no part of a page is searched twice.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
                     r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@lru_cache(1 << 16)
def _place(name: str) -> int:
    return 1 << crc32(name.encode("utf-8", "replace")) % PATH_SIZE


@lru_cache(1 << 16)
def _is_aside(name: str) -> bool:
    return bool(ASIDE.search(name))


@dataclass(frozen=True, slots=True)
class Path:
    """What is known of the tags and class names above a block, however many they are: their hashed
    places as bits, whether an article is among them, and whether something aside lies within it."""
    bits: int = 0
    article: bool = False
    aside: bool = False

    def under(self, names: Iterable[str]) -> Path:
        bits, article, aside = self.bits, self.article, self.aside
        for name in names:
            bits |= _place(name)
            if name in ("article", "main"):
                article, aside = True, False
            else:
                aside = aside or _is_aside(name)
        return Path(bits, article, aside)


@dataclass
class Block:
    path: Path
    text: str
    linked: float = 0.0


class _OpenTags:
    """The elements open at some place of a page, each with the path down to it.  Every question about
    them is answered without going through them, so deep and unclosed nesting costs no more."""

    def __init__(self):
        self.tags: list[str] = []
        self.paths = [Path()]
        self.at: dict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []
        self.unseen = 0

    def open(self, tag: str, names: list[str]) -> None:
        self.at[tag].append(len(self.tags))
        if tag not in INLINE:
            self.blocks.append(len(self.tags))
        self.tags.append(tag)
        self.paths.append(self.paths[-1] if tag in INLINE else self.paths[-1].under((tag, *names)))
        self.unseen += tag in UNSEEN

    def close(self, tag: str, above: int = -1) -> None:
        """Close the innermost ``tag``, if it is open further in than ``above``, with all inside it."""
        if not self.at[tag] or self.at[tag][-1] <= above:
            return
        for i in range(len(self.tags) - 1, self.at[tag][-1] - 1, -1):
            inner = self.tags.pop()
            self.paths.pop()
            self.at[inner].pop()
            if inner not in INLINE:
                self.blocks.pop()
            self.unseen -= inner in UNSEEN

    def make_room(self, tag: str) -> None:
        """Close what ends where the block ``tag`` starts."""
        if self.blocks and self.tags[self.blocks[-1]] == "p":
            self.close("p")
        if tag in ENDED_BY:
            holder = max(self.at[h][-1] if self.at[h] else -1 for h in HOLDERS)
            for other in ENDED_BY[tag]:
                self.close(other, holder)

    def end_head(self) -> None:
        if self.tags and self.tags[-1] == "head":
            self.close("head")


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page, with the path of tags and class names above them.

    Character references are decoded and white space is reduced to single spaces.
    Scripts, styles and comments are left out.  Time and memory grow with the length of the
    page, also where tags are never closed."""
    found: list[Block] = []
    page = page or ""
    stack = _OpenTags()
    parts: list[str] = []
    linked = 0

    def flush():
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                found.append(Block(stack.paths[-1], text, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def add(raw: str):
        nonlocal linked
        if raw.strip():
            stack.end_head()
        if raw and not stack.unseen:
            text = entities.unescape(raw)
            parts.append(text)
            if "a" in stack.tags[-4:]:
                linked += len(text.strip())

    at = 0
    while match := _MARKUP.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if match[1]:
            stack.close(tag)
            continue
        if tag not in IN_HEAD:
            stack.end_head()
        if tag not in VOID and not match[3].endswith("/"):
            names = []
            if tag not in INLINE:
                stack.make_room(tag)
                names = [n.lower() for m in _NAMES.finditer(match[3]) for n in (m[1] or m[2] or m[3] or "").split()]
            stack.open(tag, names)
            if tag in RAW:
                end = re.compile(f"</{tag}", re.I).search(page, at)
                at = end.start() if end else len(page)
    add(page[at:])
    flush()
    return found


def describe(row: list[Block]) -> np.ndarray:
    """One vector for each block of a page."""
    out = np.zeros((len(row), PATH_SIZE + WORD_SIZE + 5), dtype=np.float32)
    bits = np.frombuffer(b"".join(b.path.bits.to_bytes(PATH_SIZE // 8, "little") for b in row), dtype=np.uint8)
    out[:, :PATH_SIZE] = np.unpackbits(bits, bitorder="little").reshape(len(row), PATH_SIZE)
    for i, block in enumerate(row):
        words = block.text.encode("utf-8", "replace").split()
        hashed = np.bincount([crc32(w) % WORD_SIZE for w in words], minlength=WORD_SIZE)
        out[i, PATH_SIZE:-5] = hashed / len(words)
        out[i, -5:] = (min(1.0, np.log1p(len(words)) / 6), block.linked, block.text[-1] in ".!?\"'",
                       i / len(row), 1.0)
    return out


def _marked(row: list[Block]) -> np.ndarray | None:
    """Labels by the page's own article or main tag; None without one."""
    if not any(b.path.article for b in row):
        return None
    return np.array([b.path.article and not b.path.aside for b in row])


#: Paths for composed pages: around main text, its own blocks, and around everything else.
BODIES = (("article",), ("main",), ("main", "article"), ("div", "content"), ("div", "post"), ("div", "entry-content"),
          ("section", "article-body"), ("div", "article"), ("div", "story"), ("div", "post-body"))
LEAVES = (("p",), ("p",), ("p",), ("h1",), ("h2",), ("ul", "li"), ("blockquote",), ("pre",), ("table", "tr", "td"), ())
BEFORE = (("nav", "ul", "li"), ("header",), ("div", "menu", "ul", "li"), ("div", "header"), ("div", "cookie-notice"),
          ("div", "ad"), ("div", "banner"), ("div", "notice"), ("form",), ("aside",))
AFTER = (("footer",), ("div", "footer"), ("aside",), ("div", "sidebar"), ("section", "comments", "div", "comment"),
         ("div", "comments", "p"), ("ul", "comments", "li"), ("div", "related", "ul", "li"), ("div", "ad"),
         ("form",), ("div", "newsletter"), ("div", "share"), ("div", "advert"), ("div", "notice"))


def compose(texts: list[str], short: list[str], rng) -> tuple[list[Block], np.ndarray]:
    """A page of other pages' texts in a random layout, with its labels."""
    pick = lambda rows: rows[rng.integers(len(rows))]
    outer = ("html", "body", *((("div", "page")) if rng.random() < 0.3 else ()))
    body = pick(BODIES)
    row, labels = [], []

    def aside(kinds, most, under=()):
        for _ in range(rng.integers(0, most)):
            path = (*outer, *under, *pick(kinds))
            for _ in range(rng.integers(1, 5)):
                link = float(path[-1] == "li" and rng.random() < 0.8)
                row.append(Block(Path().under(path), pick(short) if link or rng.random() < 0.5 else pick(texts), link))
                labels.append(False)

    aside(BEFORE, 4)
    for _ in range(rng.integers(1, 12)):
        row.append(Block(Path().under((*outer, *body, *pick(LEAVES))), pick(short if rng.random() < 0.2 else texts)))
        labels.append(True)
        if rng.random() < 0.08:
            aside(AFTER, 2, body)
    aside(AFTER, 2, body)
    aside(AFTER, 5)
    return row, np.array(labels)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


#: The logistic function of x is (1 + tanh(x / 2)) / 2, so one call serves all gates.
GATE_SCALE = np.repeat(np.float32([0.5, 1.0]), [3 * HIDDEN, HIDDEN])


class Labeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        width = PATH_SIZE + WORD_SIZE + 5
        draw = lambda *shape: (rng.normal(0, 1, shape) / np.sqrt(shape[-2])).astype(np.float32)
        # For each direction: input and recurrent weights of the gates (in, forget, out, new).
        self.weights = [draw(2, width, 4 * HIDDEN) / 2, draw(2, HIDDEN, 4 * HIDDEN), draw(2 * HIDDEN, 1),
                        np.zeros(1, dtype=np.float32)]

    def _read(self, x, mask, d, past=None):
        """States of one direction over (time, page, feature).  What learning needs is added to ``past``."""
        inputs = x @ self.weights[0][d]
        h = c = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), dtype=np.float32)
        for t in range(len(x)):
            gates = inputs[t] + h @ self.weights[1][d]
            g = np.tanh(gates * GATE_SCALE)
            opened = g[:, :3 * HIDDEN] / 2 + np.float32(0.5)
            i, f, o, g = opened[:, :HIDDEN], opened[:, HIDDEN:2 * HIDDEN], opened[:, 2 * HIDDEN:], g[:, 3 * HIDDEN:]
            new = f * c + i * g
            top = np.tanh(new)
            if past is not None:
                past.append((h, c, i, f, o, g, top))
            # Beyond a page's end the state stays empty, so the way back starts fresh.
            c, h = new * mask[t], o * top * mask[t]
            states[t] = h
        return states

    def forward(self, x, mask, pasts=(None, None)):
        """States of both directions and the chance of main text, for every block."""
        states = np.concatenate([self._read(x, mask, 0, pasts[0]), self._read(x[::-1], mask[::-1], 1, pasts[1])[::-1]], axis=2)
        return states, _sigmoid(states @ self.weights[2] + self.weights[3])[..., 0]

    def gradients(self, x, mask, labels):
        both = [], []
        states, guess = self.forward(x, mask, both)
        miss = ((guess - labels) * mask[..., 0] / mask.sum())[..., None].astype(np.float32)
        out = [np.zeros_like(w) for w in self.weights]
        out[2] = np.einsum("tbh,tbo->ho", states, miss)
        out[3] = miss.sum(axis=(0, 1))
        back = miss @ self.weights[2].T
        for d, (past, x_, m, up) in enumerate(((both[0], x, mask, back[..., :HIDDEN]),
                                               (both[1], x[::-1], mask[::-1], back[::-1, :, HIDDEN:]))):
            dh = dc = np.zeros_like(past[0][0])
            deltas = np.empty((len(past), x.shape[1], 4 * HIDDEN), dtype=np.float32)
            for t in range(len(past) - 1, -1, -1):
                h, c, i, f, o, g, top = past[t]
                dh = (dh + up[t]) * m[t]
                dc = dc * m[t] + dh * o * (1 - top * top)
                deltas[t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * top * o * (1 - o),
                                            dc * i * (1 - g * g)], axis=1)
                out[1][d] += h.T @ deltas[t]
                dh, dc = deltas[t] @ self.weights[1][d].T, dc * f
            out[0][d] = np.einsum("tbi,tbo->io", x_, deltas, optimize=True)
        return out

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], steps: int = 400, batch: int = 24, rate: float = 0.01) -> None:
        """Learn from described pages and their labels, with Adam steps."""
        rng = np.random.default_rng(1)
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            some = [rows[i] for i in rng.integers(len(rows), size=batch)]
            x, mask = padded([r[0] for r in some])
            labels = padded([r[1][:, None].astype(np.float32) for r in some])[0][..., 0]
            for w, m, v, g in zip(self.weights, first, second, self.gradients(x, mask, labels)):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text.  Pages of like length run together."""
        out: list = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            count = max(1, min(256, len(order), 200_000 // len(pages[order[-1]])))
            some, order = order[-count:], order[:-count]
            guess = self.forward(*padded([pages[i] for i in some]))[1]
            for k, i in enumerate(some):
                out[i] = guess[:len(pages[i]), k] > 0.5
        return out


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Stack sequences as (time, page, feature), with a mask of their real length."""
    most = max(map(len, rows))
    out = np.zeros((most, len(rows), rows[0].shape[1]), dtype=np.float32)
    mask = np.zeros((most, len(rows), 1), dtype=np.float32)
    for i, row in enumerate(rows):
        out[:len(row), i] = row
        mask[:len(row), i] = 1
    return out, mask


def fit(pages: list[str], seed: int = 11) -> Labeller:
    """Learn a labeller from pages that mark their article."""
    rng = np.random.default_rng(seed)
    rows, texts, short = [], ["Some words of main text."], ["Home"]
    for row in map(blocks, pages):
        if row and (labels := _marked(row)) is not None:
            rows.append((describe(row), labels))
            texts += [b.text for b, own in zip(row, labels) if own][:20]
            short += [b.text for b, own in zip(row, labels) if not own][:20]
    for _ in range(max(len(rows), 400)):
        row, labels = compose(texts, short, rng)
        rows.append((describe(row), labels))
    model = Labeller()
    model.fit(rows)
    return model


def fit_on(pages: DataFrame, max_pages: int = TRAIN_PAGES, max_bytes: int = TRAIN_BYTES) -> Labeller:
    """Learn from a fixed pseudo-random sample of about ``max_pages`` pages."""
    part = min(1.0, max_pages / max(pages.count(), 1))
    drawn = F.pmod(F.xxhash64(F.lit(9), "url", "page_id"), F.lit(1 << 20)) < int(part * (1 << 20))
    sample = pages.where(drawn & (F.octet_length("html") <= max_bytes)).select("html").toPandas()
    return fit(sorted(sample["html"]))


def text_column(page, model: Labeller):
    """Column of the main text of a column of pages: blocks joined by an empty line;
    empty for NULL and for pages without main text."""
    held = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for at in range(0, len(batch), 256):
                rows = [blocks(p) for p in batch.iloc[at:at + 256]]
                labels = held.value.label([describe(r) for r in rows])
                out += ["\n\n".join(b.text for b, own in zip(r, l) if own) for r, l in zip(rows, labels)]
            yield pd.Series(out, dtype="object")

    return texts(page)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", text_column("html", fit_on(pages)).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
