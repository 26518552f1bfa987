"""Scoring texts with a hierarchical Pitman-Yor language model.

The model seats every training token as a customer in the Chinese restaurant of
its context, which is the word before it.  All context restaurants share one parent,
the restaurant of words without context: each of their tables sends it one customer.
Its own parent is uniform over the known words and one unknown word.

Seatings are drawn by Gibbs sampling.  In each round the customers of a pair of words
leave their tables and are seated again one after the other, given everybody else's
tables; a pair seen once always has one table.  The last round averages several draws.

Words are known by 64-bit digests, or by short numbers if they are frequent.  Texts are
read once: their tokens are packed and dealt by the word before them, and after the most
frequent words also by the word itself, so no context outgrows a part.  All customers of a
pair of words lie in one part, which counts, seats and scores them.  Only tables of words, and
sums over all of them, leave the parts, so the model grows with the corpus and no token is
shuffled twice.  A part unpacks its tokens piece by piece and holds only its distinct pairs.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpointed

ROUNDS = 2
SAMPLES = 4
STRENGTH = 1.0
#: Words with short numbers, and texts in which they are looked for.
SHORT = 65_535
SAMPLED = 5_000
#: Words and tokens that a task holds before it starts afresh or passes its counts on.
LOCAL_WORDS = 300_000
LOCAL_TOKENS = 2_000_000
#: Steps in which a part merges its pairs: each sorts only some of them, which takes less memory.
STEPS = 8
MIX = np.int64(0x1E3779B97F4A7C15)
SPACES = bytes(32 if i in range(9, 14) else i for i in range(256))
#: The end of a text is a token too; it also stands before the first word.
END = b""


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, and its end."""
    words = (text or "").encode("utf-8", "replace").lower().translate(SPACES).split(b" ")
    return [*filter(None, words), END]


def digest(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 42) - (1 << 63)


def frequent_words(docs: DataFrame) -> list[str]:
    """Words that are frequent in a sample of some ``SAMPLED`` texts.

    They only get shorter numbers than other words; no result depends on which they are."""
    share = min(1.0, SAMPLED / max(docs.count(), 1))
    words = docs.sample(share, 1).select(F.explode(F.split(F.lower("text"), "[ \\t-\\r]+")).alias("word"))
    top = words.where("word != ''").groupBy("word").count().orderBy(F.desc("count"), "word").limit(SHORT - 1)
    return [r["word"] for r in top.collect()]


def _release() -> None:
    """Give freed memory back to the system.  Python workers outlive their tasks, and idle ones would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def _released(run: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    out = run(*tables)
    _release()
    return out


def _squeeze(body: bytes) -> bytes:
    return len(body).to_bytes(8, "little") + pa.compress(body, codec="zstd", asbytes=True)


def _unsqueeze(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)


def _planes(values: np.ndarray) -> bytes:
    """Compress rows of 64-bit values byte by byte; the first one by its steps."""
    values = np.ascontiguousarray(np.vstack([np.diff(values[:1], prepend=0), values[1:]]))
    return _squeeze(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unplanes(packed: bytes, rows: int) -> np.ndarray:
    values = np.ascontiguousarray(np.frombuffer(_unsqueeze(packed), np.uint8).reshape(8, -1).T).view(np.int64).reshape(rows, -1)
    values[0] = values[0].cumsum()
    return values


def _pack(row: np.ndarray, before: np.ndarray, word: np.ndarray) -> bytes:
    """Compress the tokens of one part: short numbers byte by byte, the other ones as they are."""
    both = np.concatenate([before, word])
    long = (both < 0) | (both >= SHORT)
    steps = np.diff(row, prepend=row[0]).astype(np.uint32)
    short = np.where(long, SHORT, both).astype(np.uint16)
    planes = [x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in (steps, short)]
    return np.array([len(row), row[0]]).tobytes() + _squeeze(b"".join([*planes, both[long].tobytes()]))


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n, first = np.frombuffer(packed, np.int64, 2).tolist()
    body = np.frombuffer(_unsqueeze(packed[16:]), np.uint8)
    row = np.ascontiguousarray(body[:4 * n].reshape(4, n).T).view(np.uint32).ravel().cumsum(dtype=np.int64) + first
    both = np.ascontiguousarray(body[4 * n:8 * n].reshape(2, 2 * n).T).view(np.uint16).ravel().astype(np.int64)
    both[both == SHORT] = np.frombuffer(body[8 * n:].tobytes(), np.int64)
    return row, both[:n], both[n:]


def pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for each pair of words."""
    return before * MIX + (word ^ (word << 29))


def part_of(before: np.ndarray, word: np.ndarray, parts: int) -> np.ndarray:
    """The part of each pair of words: that of the word before, except for the ``parts`` most
    frequent ones.  What follows those is spread over all parts."""
    wide = (before >= 0) & (before < parts)
    return ((np.where(wide, pair_key(before, word), before) * MIX) >> 20) % parts


def _deal(short, parts: int):
    """Send each token, with its text and the word before it, to the part of the two words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt():
            row = np.repeat(np.array(rows), [len(x) for x in held])
            word = np.concatenate(held)
            before = np.concatenate([np.roll(x, 1) for x in held])  # the end, which is last, stands before the first
            part = part_of(before, word, parts).astype(np.int32)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            for i in np.flatnonzero(np.diff(ends)):
                at = order[ends[i]:ends[i + 1]]
                yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "packed": pa.array([_pack(row[at], before[at], word[at])], pa.binary()),
                                                  "row": pa.array(rows[:1], pa.int64()), "tokens": pa.nulls(1, pa.int64()), "doc_id": pa.nulls(1, kind)})

        numbers = {w.encode("utf-8", "replace"): i for i, w in enumerate(short.value, 1)} | {END: 0}
        known = dict(numbers)
        rows, held, size = [], [], 0
        for batch in batches:
            kind, counts = batch.column("doc_id").type, []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                line = tokens(text.as_py())
                if len(known) > LOCAL_WORDS:
                    known = dict(numbers)
                for word in set(line).difference(known):
                    known[word] = digest(word)
                rows.append(row)
                held.append(np.fromiter(map(known.__getitem__, line), dtype=np.int64, count=len(line)))
                counts.append(len(line))
                size += len(line)
                if size > LOCAL_TOKENS:
                    yield from dealt()
                    rows, held, size = [], [], 0
            yield pa.RecordBatch.from_pydict({"part": pa.array(np.arange(len(counts)) % parts, pa.int32()), "packed": pa.nulls(len(counts), pa.binary()),
                                              "row": batch.column("row"), "tokens": pa.array(counts, pa.int64()), "doc_id": batch.column("doc_id")})
        if held:
            yield from dealt()
        numbers, known, rows, held = {}, {}, [], []
        _release()

    return run


def deal(docs: DataFrame, training) -> DataFrame:
    """The tokens of all texts, packed and dealt into parts by ``part_of`` (``part``, ``packed`` and ``row``, the first
    text of those packed together), and one row for each text (``row``, ``tokens``, ``doc_id``).  Odd numbers in ``row``
    are texts to learn from."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.monotonically_increasing_id() * 2 + F.coalesce(training, F.lit(False)).cast("long")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", row.alias("row"), "text")
    return (rows.mapInArrow(_deal(spark.sparkContext.broadcast(frequent_words(docs)), parts),
                                        f"part int, packed binary, row long, tokens long, doc_id {kind}")
            .repartition(parts, "part").persist())


def _distinct(before: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs, ordered by their key, and the sums of ``n``."""
    key = pair_key(before, word)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
    return before[order[first]], word[order[first]], np.add.reduceat(n[order], first) if len(first) else n


def _training_pairs(packed: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """The pairs of a part in texts to learn from, ordered by their key, and how often each occurs."""
    bounds = np.linspace(-2.0 ** 63, 2.0 ** 63, STEPS + 1)[1:-1].astype(np.int64)
    found = [[(np.zeros(0, np.int64),) * 3] for _ in range(STEPS)]
    for x in packed:
        row, before, word = _unpack(x.as_py())
        learnt = row % 2 == 1
        distinct = _distinct(before[learnt], word[learnt], np.ones(learnt.sum(), np.int64))
        cuts = np.searchsorted(pair_key(*distinct[:2]), bounds)
        for held, *piece in zip(found, *(np.split(v, cuts) for v in distinct)):
            held.append(piece)
    return tuple(map(np.concatenate, zip(*(_distinct(*map(np.concatenate, zip(*held))) for held in found))))


#: A part's words, each with a row, and its pairs that occur several times, all in one row where ``word`` is NULL.
WORDS = "part int, word long, n long, kinds long, follow long, several boolean, twice long, more long, pairs binary"


def _rows(part: int, words: dict, **pairs: bytes) -> pa.Table:
    """Rows for a part's words and a last one about its pairs."""
    size = len(words["word"])
    out = {"part": pa.array(np.full(size + 1, part, np.int32))}
    out |= {k: pa.array(np.append(v, v.dtype.type(0)), mask=np.arange(size + 1) == size) for k, v in words.items()}
    return pa.table(out | {k: pa.array([None] * size + [v], pa.binary()) for k, v in pairs.items()})


def _summary(table: pa.Table) -> pa.Table:
    """A part's words, with their tokens ``n``, the ``kinds`` of words before them, the kinds that ``follow`` them and
    whether they are in one of the part's pairs that occur several times, and those pairs."""
    before, word, n = _training_pairs(table["packed"])
    words = np.unique(np.concatenate([np.unique(x) for packed in table["packed"] for x in _unpack(packed.as_py())[1:]]))
    at, context = np.searchsorted(words, word), np.searchsorted(words, before)
    many = n > 1
    several = np.zeros(len(words), bool)
    several[at[many]] = several[context[many]] = True
    return _rows(table["part"][0].as_py(),
                 {"word": words, "n": np.bincount(at, n, len(words)).astype(np.int64), "kinds": np.bincount(at, minlength=len(words)),
                  "follow": np.bincount(context, minlength=len(words)), "several": several,
                  "twice": np.bincount(at, n == 2, len(words)).astype(np.int64), "more": np.bincount(at, many, len(words)).astype(np.int64)},
                 pairs=_pack(np.cumsum(n[many]), before[many], word[many]) if many.any() else None)


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack words and their values for each of the parts that they go ``to``."""
    for batch in batches:
        to, values = batch.column("to"), np.stack([batch.column(c).to_numpy(zero_copy_only=False).view(np.int64) for c in batch.schema.names if c != "to"])
        part = pc.list_flatten(to).to_numpy(zero_copy_only=False)
        if len(part):
            order = np.argsort(part, kind="stable")
            part, values = part[order], values[:, pc.list_parent_indices(to).to_numpy()[order]]
            first = np.flatnonzero(np.diff(part, prepend=-1))
            packed = [_planes(x) for x in np.split(values, first[1:], axis=1)]
            yield pa.RecordBatch.from_pydict({"part": pa.array(part[first], pa.int32()), "words": pa.array(packed, pa.binary())})


def _received(table: pa.Table, *kinds: type) -> tuple[list[np.ndarray], np.ndarray | None]:
    """The words sent to a part, sorted, with their values, and the tables taken by its pairs, if they are seated already."""
    rows = len(kinds) + 1
    found = np.concatenate([np.zeros((rows, 0), np.int64), *(_unplanes(x.as_py(), rows) for x in table["words"].drop_null())], axis=1)
    found = found[:, np.argsort(found[0])]
    taken = table["taken"].drop_null()
    return [x.view(kind) for x, kind in zip(found, (np.int64, *kinds))], np.frombuffer(_unsqueeze(taken[0].as_py())) if len(taken) else None


def seat(customers: np.ndarray, others: np.ndarray, parent: np.ndarray, discount: float, rng) -> np.ndarray:
    """Draw how many tables each group of equal customers takes.

    ``others`` are the tables of everyone else in the restaurant and ``parent`` the
    chance that a new table serves the group's word.  The first 32 customers are
    seated one by one; after them each step jumps to the next one who opens a table."""
    tables = np.minimum(customers, 1).astype(np.float64)
    live = np.flatnonzero(customers > 1)
    for seated in range(1, 32):
        if not live.size:
            return tables
        new = (STRENGTH + discount * (others[live] + tables[live])) * parent[live]
        opens = rng.random(live.size) * (new + seated - discount * tables[live]) < new
        tables[live[opens]] += 1
        live = live[customers[live] > seated + 1]
    seated = np.full(live.size, 32.0)
    while live.size:
        new = (STRENGTH + discount * (others[live] + tables[live])) * parent[live]
        shift = new / 2 - discount * tables[live] - 0.5
        with np.errstate(over="ignore"):
            seated = np.maximum((seated + shift) * rng.random(live.size) ** (-1 / new) - shift, seated) + 1
        more = seated <= customers[live]
        live, seated = live[more], seated[more]
        tables[live] += 1
    return tables


def _seated(discount: float, seed: int, draws: int = 1):
    """Column function of ``seat``: the tables taken, on average over ``draws``."""
    @F.arrow_udf("double")
    def run(customers: pa.Array, others: pa.Array, parent: pa.Array) -> pa.Array:
        n, rest, chance = (x.to_numpy(zero_copy_only=False).astype(np.float64) for x in (customers, others, parent))
        rng = np.random.default_rng([seed, xxhash.xxh32_intdigest(n.tobytes() + chance.tobytes())])
        return pa.array(sum(seat(n, rest, chance, discount, rng) for _ in range(draws)) / draws)

    return run


def _reseated(discount: float, seed: int, draws: int):
    """Seat the pairs of a part again, given the probability ``alone`` of their words and all ``tables`` of their
    contexts.  The words' rows get the tables that pairs take beyond their first: ``more`` as a word and ``wider``
    as a context."""
    def run(pairs: pa.Table, asked: pa.Table) -> pa.Table:
        part, packed = pairs["part"][0].as_py(), pairs["pairs"][0].as_py()
        (words, alone, tables), old = _received(asked, np.float64, np.float64)
        sums, context, word = _unpack(packed)
        at, u = np.searchsorted(words, word), np.searchsorted(words, context)
        others = np.maximum(tables[u] - (1 if old is None else old), 0)
        rng = np.random.default_rng([seed, part])
        times = np.diff(sums, prepend=0)
        taken = sum(seat(times, others, alone[at], discount, rng) for _ in range(draws)) / draws
        extra = {k: np.bincount(i, taken - 1, len(words)) for k, i in (("more", at), ("wider", u))}
        some = (extra["more"] > 0) | (extra["wider"] > 0)
        return _rows(part, {"word": words[some]} | {k: v[some] for k, v in extra.items()}, taken=_squeeze(taken.tobytes()))

    return lambda pairs, asked: _released(run, pairs, asked)


def _discount(once: int, twice: int) -> float:
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)


def learn(texts: DataFrame) -> tuple[DataFrame, DataFrame, float, int, int]:
    """The model of the column ``text``: pairs (``before``, ``word``, ``n`` and ``own``, their customers less
    discounts), words (``word``, ``count``, ``alone``, the probability without context, and ``back``, the weight of
    that after this word), the probability of an unknown word, and the numbers of tokens and words."""
    dealt = deal(texts.select(F.lit(None).cast("long").alias("doc_id"), "text"), F.lit(True)).where("packed IS NOT NULL").select("part", "packed")
    taken, words, unknown, total, size, discount = _learn(dealt, [])
    own = dealt.groupBy("part").cogroup(taken.groupBy("part")).applyInArrow(_own_part(discount), "before long, word long, n long, own double")
    return own, words.select("word", "count", "alone", "back"), unknown, total, size


def _learn(dealt: DataFrame, stored: list[DataFrame]) -> tuple[DataFrame, DataFrame, float, int, int, float]:
    """Seat the customers of all texts to learn from.

    Returns the tables ``taken`` by each part's pairs that occur several times, the model's words with the parts
    that they are ``in``, its numbers as in ``learn`` and the discount.  ``stored`` gets all tables that it persists."""
    def kept(df: DataFrame) -> DataFrame:
        stored.append(df.persist())
        return df

    held = kept(dealt.groupBy("part").applyInArrow(lambda table: _released(_summary, table), WORDS))
    # Every word is a context too, with as many customers as the word has tokens.
    # Their tables stay dealt by word, so that each round shuffles only what changed.
    spread = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = kept(held.where("word IS NOT NULL").select("part", "word", "n", "kinds", "follow", "several").repartition(spread, "word").groupBy("word")
             .agg(F.sum("n").alias("count"), F.sum("kinds").alias("kinds"), F.sum("follow").alias("follow"), F.collect_list("part").alias("in"),
                  F.collect_list(F.when(F.col("several"), F.col("part"))).alias("several_in"))
             .where("count > 0"))
    size, total, kinds, one, two = first.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(c), F.lit(0)) for c in ("count", "kinds")],
                                             F.count_if(F.col("kinds") == 1), F.count_if(F.col("kinds") == 2)).first()
    pairs = kept(held.where("pairs IS NOT NULL").select("part", "pairs").repartition(spread, "part"))
    several, twice = (x or 0 for x in held.agg(F.sum("more"), F.sum("twice")).first())
    pairs.count()  # keeps them, so that the words of all parts can go
    held.unpersist()
    discount, parent_discount = _discount(kinds - several, twice), _discount(one, two)
    base = 1 / (size + 1)

    def state(*changes: DataFrame) -> DataFrame:
        """All words with what has changed since ``first``: only that is shuffled."""
        words = first
        for x in changes:
            words = words.join(x, "word", "left")
        return words.withColumns({c: F.coalesce(c, F.lit(x)) if c in words.columns else F.lit(x) for c, x in (("more", 0.0), ("wider", 0.0), ("outer", 1.0))}) \
            .withColumn("guests", F.col("kinds") + F.col("more")).withColumn("tables", F.col("follow") + F.col("wider"))

    def parent(words: DataFrame) -> tuple[DataFrame, float, float]:
        """Add the words' probability without context; also that of an unknown word, and the sum of ``outer``."""
        guests, outer = (x or 0.0 for x in words.agg(F.sum("guests"), F.sum("outer")).first())
        unknown = (STRENGTH + parent_discount * outer) * base / (STRENGTH + guests)
        own = (F.col("guests") - parent_discount * F.col("outer")) / (STRENGTH + guests)
        return words.withColumn("alone", own + unknown), unknown, outer

    words, unknown, outer = parent(state())
    taken, drawn = None, []
    for seed in range(1, ROUNDS + 2):
        last = seed > ROUNDS
        asked = words.select(F.col("several_in").alias("to"), "word", "alone", "tables").mapInArrow(_send, "part int, words binary")
        asked = asked.withColumn("taken", F.lit(None).cast("binary")) if taken is None else asked.unionByName(taken, allowMissingColumns=True)
        seated = kept(pairs.groupBy("part").cogroup(asked.groupBy("part"))
                  .applyInArrow(_reseated(discount, seed, SAMPLES if last else 1), "part int, word long, more double, wider double, taken binary"))
        taken = seated.where("word IS NULL").select("part", "taken")
        extra = seated.where("word IS NOT NULL").groupBy("word").agg(F.sum("more").alias("more"), F.sum("wider").alias("wider"))
        if last:
            break
        draw = _seated(parent_discount, seed, SAMPLES if seed == ROUNDS else 1)
        now = state(extra, *drawn).select("word", draw("guests", F.lit(outer) - F.col("outer"), F.lit(base)).alias("outer"))
        drawn = [kept(now.where("outer > 1"))]
        words, unknown, outer = parent(state(extra, *drawn))
    # What the pairs of a context give up has to be what its words get back: both come from the last tables.
    now = words.drop("more", "wider").join(extra, "word", "left")
    back = (STRENGTH + discount * (F.col("follow") + F.coalesce("wider", F.lit(0.0)))) / (STRENGTH + F.col("count"))
    return taken, now.select("word", "count", "alone", back.alias("back"), "in"), unknown, total, size, discount


def _own(dealt: pa.Table, several: np.ndarray | None, discount: float) -> tuple[np.ndarray, ...]:
    """A part's pairs, ordered by their key, how often each occurs, and that less its discounts."""
    before, word, n = _training_pairs(dealt["packed"])
    taken = np.ones(len(n))
    if several is not None:
        taken[n > 1] = several  # in the same order
    return before, word, n, n - discount * taken


def _own_part(discount: float):
    def run(dealt: pa.Table, taken: pa.Table) -> pa.Table:
        several = np.frombuffer(_unsqueeze(taken["taken"][0].as_py())) if len(taken) else None
        return pa.table(dict(zip(("before", "word", "n", "own"), _own(dealt, several, discount))))

    return run


def _score(unknown: float, total: int, size: int, discount: float):
    """Sums for each text over its tokens in one part, packed for all texts whose tokens were packed together."""
    def find(values: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Where the values are; the last place stands for all that are missing."""
        at = np.searchsorted(among[:-1], values)
        return np.where(among[at] == values, at, len(among) - 1)

    def run(dealt: pa.Table, model: pa.Table) -> pa.Table:
        found, several = _received(model, np.int64, np.float64, np.float64)
        before, word, _, own = _own(dealt, several, discount)
        keys, own = np.append(pair_key(before, word), 0), np.append(own, 0.0)
        words, count, alone, back = map(np.append, found, (0, 0, unknown, 1.0))
        out = []
        for x in dealt["packed"]:
            row, before, word = _unpack(x.as_py())
            key, one, each = np.unique(pair_key(before, word), return_index=True, return_inverse=True)
            u, w = find(before[one], words), find(word[one], words)
            chance = own[find(key, keys)] / (STRENGTH + count[u]) + back[u] * alone[w]
            first = np.flatnonzero(np.diff(row, prepend=-1))
            sums = (count[w] > 0).astype(np.int64), np.log10((count[w] + 1) / (total + size + 1)), np.log10(chance)
            out.append(_planes(np.stack([row[first], *(np.add.reduceat(v[each], first).view(np.int64) for v in sums)])))
        return pa.table({"block": dealt["row"], "sums": pa.array(out, pa.binary())})

    return lambda dealt, model: _released(run, dealt, model)


def _add_up(table: pa.Table) -> pa.Table:
    """Add up what all parts found for the texts that were packed together."""
    row, known, base, score = np.concatenate([_unplanes(x.as_py(), 4) for x in table["sums"]], axis=1)
    row, at = np.unique(row, return_inverse=True)
    return pa.table({"row": row, "known": np.bincount(at, known).astype(np.int64),
                     "base": np.bincount(at, base.view(np.float64)), "score": np.bincount(at, score.view(np.float64))})


def language_scores(docs: DataFrame, training) -> DataFrame:
    """Score all rows of ``docs`` (``doc_id``, ``text``), learning from those where the
    condition ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word frequencies with one added to each) and ``score``, both log10
    probabilities of the whole text.  NULL and empty texts consist of their end.
    Without any training text all words are unknown."""
    rows = deal(docs, training)
    dealt = rows.where("packed IS NOT NULL").select("part", "packed", "row")
    stored: list[DataFrame] = []
    taken, words, unknown, total, size, discount = _learn(dealt, stored)
    model = words.select(F.col("in").alias("to"), "word", "count", "alone", "back").mapInArrow(_send, "part int, words binary").unionByName(taken, allowMissingColumns=True)
    sums = (dealt.groupBy("part").cogroup(model.groupBy("part"))
            .applyInArrow(_score(unknown, total, size, discount), "block long, sums binary")
            .groupBy("block").applyInArrow(_add_up, "row long, known long, base double, score double"))
    scored = checkpointed(
        rows.where("packed IS NULL").select("doc_id", "row", "tokens").join(sums, "row")
        .select("doc_id", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                F.col("base").alias("base_score"), "score"))
    for x in (rows, *stored):
        x.unpersist()
    return scored


def document_language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model learned from six sevenths of them.

    A document is held out if the CRC-32 of its doc_id, as text, leaves 2 when
    divided by 7; a NULL doc_id is not."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    scored = language_scores(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
