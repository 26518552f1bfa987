"""Byte-level BPE encoding and decoding with a public rank file.

Each match of the split pattern is encoded on its own.  A piece that is a token
is that token; otherwise its neighbouring byte strings are merged, lowest rank
first and leftmost among equals.  A segment tree over the byte positions holds,
at each position where a string starts, the rank of joining it with the next
one.  Its root names the next merge, and a merge changes three positions at
most, so a run of n bytes takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files; the white space class is Unicode's.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Fewer pieces than this of like length are merged one by one, more of them in step.
FEW_PIECES = 24
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words remembered by each Python worker; beyond it the memory starts anew.
MEMORY_WORDS = 300_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and ranks.  The
    file holds one tokenizer's vocabulary, some ten thousand lines."""
    local = path.removeprefix("file://")
    if os.path.exists(local):
        with open(local) as lines:
            rows = [line.split() for line in lines]
    else:
        rows = [r.value.split() for r in spark.read.text(path).collect()]
    return {base64.b64decode(r[0]): int(r[1]) for r in rows if r}


class Merger:
    """Merges pieces, each with a segment tree of its own: many of like length in step, few one by one.

    Token ids are ranks, so the rank of joining two neighbours is the id of the
    token they make; ``pairs`` holds every pair of tokens that makes one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        self.end = max(ranks.values()) + 1
        made = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    made[left * self.end + right] = rank
        self.pairs = np.array(sorted(made), dtype=np.int64)
        self.makes = np.array([made[k] for k in self.pairs.tolist()], dtype=np.int64)
        self.made = made

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two neighbours make, or ``end`` if none."""
        key = np.where(right < self.end, left * self.end + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, key), self.pairs.size - 1)
        return np.where(self.pairs[at] == key, self.makes[at], self.end)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as packed 32-bit integers; shorter and longer
        pieces are merged apart."""
        out: list = [None] * len(pieces)
        widths = np.array([max(1, (len(p) - 1).bit_length()) for p in pieces])
        for levels in np.unique(widths):
            rows = np.flatnonzero(widths == levels)
            if len(rows) < FEW_PIECES:
                for i in rows:
                    out[i] = self._merge_one(pieces[i], int(levels))
                continue
            step = max(1, (1 << 20) >> int(levels))
            for at in range(0, len(rows), step):
                some = rows[at:at + step]
                for i, ids in zip(some, self._merge([pieces[i] for i in some], int(levels))):
                    out[i] = ids
        return out

    def _merge_one(self, piece: bytes, levels: int) -> bytes:
        """The same on plain numbers: a merge in one piece alone isn't worth calls on whole arrays.
        A change goes up the tree only as far as it changes the least rank."""
        leaves, size, end, made = 1 << levels, len(piece), self.end, self.made
        none = end * leaves
        first = self.bytes[np.frombuffer(piece, dtype=np.uint8)]
        start = np.full(2 * leaves, none, dtype=np.int64)
        ranks = self._rank(first[:-1], first[1:])
        start[leaves:leaves + size - 1] = np.where(ranks < end, ranks * leaves + np.arange(size - 1), none)
        for level in range(levels - 1, -1, -1):
            start[1 << level:2 << level] = start[2 << level:4 << level].reshape(-1, 2).min(axis=1)
        tree, token = array("q", start.tobytes()), array("q", first.tobytes())
        after, before = array("q", range(1, size + 1)), array("q", range(-1, size - 1))

        def put(at: int, left: int, right: int) -> None:
            rank = made.get(left * end + right) if right >= 0 else None
            low, i = none if rank is None else rank * leaves + at, leaves + at
            while i and tree[i] != low:
                tree[i] = low
                low, i = min(low, tree[i ^ 1]), i >> 1

        while tree[1] < none:
            rank, at = divmod(tree[1], leaves)
            gone = after[at]
            follows = after[gone]
            token[at], token[gone], after[at] = rank, -1, follows
            put(gone, -1, -1)
            if follows < size:
                before[follows] = at
            put(at, rank, token[follows] if follows < size else -1)
            if before[at] >= 0:
                put(before[at], token[before[at]], rank)
        ids = np.frombuffer(token, dtype=np.int64)
        return ids[ids >= 0].astype(np.int32).tobytes()

    def _merge(self, pieces: list[bytes], levels: int) -> list[bytes]:
        leaves, n = 1 << levels, len(pieces)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=n)
        raw = np.frombuffer(b"".join(p.ljust(leaves, b"\0") for p in pieces), dtype=np.uint8)
        # One column more than leaves: what follows the last string of a full row.
        wide = leaves + 1
        token = np.full((n, wide), self.end, dtype=np.int64)
        token[:, :leaves] = self.bytes[raw].reshape(n, leaves)
        token[np.arange(wide) >= lengths[:, None]] = self.end
        after = np.tile(np.arange(1, wide + 1), (n, 1))
        before = np.tile(np.arange(-1, leaves), (n, 1))
        # A leaf is rank * leaves + position, so the least one is the leftmost of the lowest rank.
        none = self.end * leaves
        tree = np.full((n, 2 * leaves), none, dtype=np.int64)
        ranks = self._rank(token[:, :-1], token[:, 1:])
        tree[:, leaves:] = np.where(ranks < self.end, ranks * leaves + np.arange(leaves), none)
        for level in range(levels - 1, -1, -1):
            low = 1 << level
            tree[:, low:2 * low] = tree[:, 2 * low:4 * low].reshape(n, low, 2).min(axis=2)
        token, after, before, tree = token.ravel(), after.ravel(), before.ravel(), tree.ravel()
        alive = token < self.end

        def put(row, at, rank):
            i = leaves + at
            base = row * (2 * leaves)
            tree[base + i] = np.where(rank < self.end, rank * leaves + at, none)
            for _ in range(levels):
                low = np.minimum(tree[base + i], tree[base + (i ^ 1)])
                i >>= 1
                tree[base + i] = low

        row = np.flatnonzero(tree[1::2 * leaves] < none)
        while row.size:
            best = tree[row * (2 * leaves) + 1]
            at, base = best % leaves, row * wide
            gone = after[base + at]
            end = after[base + gone]
            token[base + at] = best // leaves
            alive[base + gone] = False
            after[base + at] = end
            before[base + np.minimum(end, leaves)] = at
            put(row, gone, np.full(row.size, self.end))
            put(row, at, self._rank(token[base + at], token[base + np.minimum(end, leaves)]))
            left = before[base + at]
            some = left >= 0
            put(row[some], left[some], self._rank(token[base[some] + left[some]], token[base[some] + at[some]]))
            row = row[tree[row * (2 * leaves) + 1] < none]
        ids = token[alive].astype(np.int32).tobytes()
        ends = np.cumsum(4 * alive.reshape(n, wide).sum(axis=1)).tolist()
        return [ids[s:e] for s, e in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts, remembering the ids of words seen before.

    A text is cut before each single space that a word follows.  No match of the
    split pattern spans such a place, so words can be encoded apart.  Ids are kept
    packed, as 32-bit integers in bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.tokens = {token: np.int32(i).tobytes() for token, i in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.apart = re.compile(r" (?=\S)").split
        self.merger = Merger(ranks)
        self.of_id = {i: token for token, i in ranks.items()}
        self.known: dict[str, bytes | None] = {}

    def _ids(self, rows: list[list[str]]) -> list[bytes]:
        """The ids of rows of pieces, merging every distinct piece once."""
        found, new = {}, []
        for piece in set(chain.from_iterable(rows)):
            raw = piece.encode("utf-8", "replace")
            found[piece] = self.tokens.get(raw)
            if found[piece] is None:
                new.append((piece, raw))
        found.update(zip([p for p, _ in new], self.merger.merge([raw for _, raw in new])))
        return [b"".join(map(found.__getitem__, row)) for row in rows]

    def _learn(self, words: list[str]) -> None:
        """Remember what ``words`` become after a space."""
        rows: list[list[str]] = []
        for piece in self.pieces("".join(" " + w for w in words)):
            if piece[0] == " ":  # words hold no space, so each starts here
                rows.append([piece])
            else:
                rows[-1].append(piece)
        self.known.update(zip(words, self._ids(rows)))

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        rows = [t.split(" ") for t in texts]
        new = set()
        for row in rows:
            new.update(row[1:])
        new.difference_update(self.known)
        # Before these the space belongs to a longer run of white space, so the text is cut elsewhere.
        odd = {w for w in new if not w or w[0].isspace()}
        self.known.update(dict.fromkeys(odd))
        self._learn(list(new - odd))
        firsts = self._ids([self.pieces(row[0]) for row in rows])
        out = []
        for text, first, row in zip(texts, firsts, rows):
            found = list(map(self.known.__getitem__, row[1:]))
            if None in found:
                start, *rest = self.apart(text)
                found = self._ids([self.pieces(p) for p in (start, *(" " + w for w in rest))])
                first = b""
            out.append(np.frombuffer(first + b"".join(found), dtype=np.int32))
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.of_id.__getitem__, ids.tolist()))


def _portions(texts: pa.Array, most: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts of about ``most`` characters together; NULL becomes empty."""
    some, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        some.append(text)
        size += len(text)
        if size >= most:
            yield some
            some, size = [], 0
    if some:
        yield some


_encoders: dict[str, Encoder] = {}


def coded(text, ranks):
    """Column of a text column's token ids (``ids``, array of int) and of the bytes
    that they decode to (``decoded``); NULL gives no ids.  ``ranks`` is a broadcast of
    ``read_ranks``.  One Python worker does both, portion by portion."""
    name = uuid.uuid4().hex

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = Encoder(ranks.value)
        encoder = _encoders[name]
        # Each portion is given back by itself, so only the texts of a batch are held whole.
        for some in chain.from_iterable(map(_portions, texts)):
            ids = encoder.encode_batch(some)
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))),
                                              pa.array(map(encoder.decode, ids), pa.binary())], ["ids", "decoded"])

    return run(text)


def tokenise(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id``, ``source``, ``token_ids``, ``n_tokens`` and ``restored`` of every row of
    ``docs``; the last tells whether the ids decode to the text's own bytes.  Empty and
    NULL texts have no tokens and decode to nothing."""
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, rank_path))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "source", text.alias("text"), coded("text", ranks).alias("code"))
    return rows.select("doc_id", "source", F.col("code.ids").alias("token_ids"), F.size("code.ids").alias("n_tokens"),
                       (F.col("code.decoded") == F.col("text").cast("binary")).alias("restored"))


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document its number of tokens, a digest of the ids and a digest of
    the bytes that the ids decode to, which equals the text's own."""
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, rank_path))
    rows = docs.select("doc_id", coded("text", ranks).alias("code"))
    return rows.select("doc_id", F.size("code.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("code.ids", ","), 256).alias("ids_sha256"),
                       F.sha2("code.decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, by the multilingual ranks in
    ``tokenizer_dir`` (default: the environment variable TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), f"{folder}/{RANK_FILE}")
