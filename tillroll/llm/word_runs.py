"""Finding stretches of text that repeat themselves word by word.

A suffix automaton of the words links every set of end positions to the larger one of
its longest proper suffix.  Word by word, the path from the whole text so far up to the
root is accessed in a link-cut forest over these links and recoloured with the new end.
Where the path had another colour, the text down to there last ended at that position:
if it is longer than the distance to the new end, it overlaps or touches its last
occurrence, which makes a square, and squares with one period and one start add up to a run.

The automaton only reads stretches of words that lie in short sequences of words which
the text repeats.  Every run asked for consists of such sequences, so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and this many times its period.
MIN_WORDS, MIN_PERIODS = 6, 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_TYPE = "struct<start:long,length:long,period:long>"


def automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: each state's length and suffix link, and the
    states of the prefixes.  State 0 is the root."""
    steps, length, link, prefixes = [{}], [0], [-1], []
    last = 0
    for size, word in enumerate(words, 1):
        new = len(length)
        steps.append({})
        length.append(size)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at < 0:
            link.append(0)
        else:
            to = steps[at][word]
            if length[to] == length[at] + 1:
                link.append(to)
            else:
                copy = new + 1
                link.append(copy)
                steps.append(steps[to].copy())
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and steps[at].get(word) == to:
                    steps[at][word] = copy
                    at = link[at]
        prefixes.append(new)
        last = new
    return length, link, prefixes


def repeats(words: list[int], periods: int = MIN_PERIODS) -> dict[tuple[int, int], int]:
    """The end of every run of at least ``periods`` (2 or more) periods, by its start and period.  The
    words from start to end keep the period, and no longer stretch does."""
    length, above, prefixes = automaton(words)
    # A splay tree holds one path of one colour: ``left`` and ``right`` lead up and down the
    # path, ``above`` to the parent in the tree or, from its root, to the state that the path hangs from.
    n = len(length)
    left, right, colour = [0] * n, [0] * n, [0] * n
    found: dict[tuple[int, int], int] = {}
    least = periods - 1
    for end, state in enumerate(prefixes, 1):
        below, x = 0, state
        while x > 0:  # the root of the automaton is in no path: it stands for no words
            up = above[x]
            if up > 0 and (left[up] == x or right[up] == x):
                # Splay x to the root of its tree.
                while up > 0 and (left[up] == x or right[up] == x):
                    top = above[up]
                    if top > 0 and (left[top] == up or right[top] == up):
                        first = up if (left[top] == up) == (left[up] == x) else x
                        turns = (first, x)
                    else:
                        turns = (x,)
                    for y in turns:
                        p = above[y]
                        g = above[p]
                        if left[p] == y:
                            child = left[p] = right[y]
                            right[y] = p
                        else:
                            child = right[p] = left[y]
                            left[y] = p
                        if child:
                            above[child] = p
                        above[p] = y
                        above[y] = g
                        if g > 0:
                            if left[g] == p:
                                left[g] = y
                            elif right[g] == p:
                                right[g] = y
                        colour[y] = colour[p]
                    up = above[x]
            before = colour[x]
            if before:
                period = end - before
                if length[x] >= least * period:
                    found[before - length[x], period] = end
                if right[x]:
                    colour[right[x]] = before
            right[x] = below
            below, x = x, above[x]
        colour[below] = end
    return found


def stretches(words: np.ndarray, least: int, periods: int) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches that can hold runs of ``least`` words and
    ``periods`` periods.  In such a run every sequence of ``gram`` words comes again, a period
    later or earlier."""
    whole = least // periods
    gram = min(least - whole, (periods - 1) * (whole + 1), 8)
    n = len(words) - gram + 1
    if n < 2:
        return
    key = words[:n].astype(np.uint64)  # unlike sequences may get one key, equal ones always do
    for i in range(1, gram):
        key = key * np.uint64(0x9E3779B97F4A7C15) + words[i:n + i].astype(np.uint64)
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    again = np.zeros(n, dtype=np.int64)
    again[order[1:][same]] = again[order[:-1][same]] = 1
    # Steps up and down at the ends of the repeated sequences.
    inside = np.zeros(len(words) + 2, dtype=np.int64)
    inside[1:n + 1] += again
    inside[gram + 1:gram + n + 1] -= again
    edges = np.flatnonzero(np.diff(np.cumsum(inside) > 0))
    for start, end in edges.reshape(-1, 2).tolist():
        if end - start >= least:
            yield start, end


def word_runs(words: list, least: int = MIN_WORDS, periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in ``words``, in this order: a
    stretch of at least ``least`` words and ``periods`` periods that goes on neither before nor after."""
    if len(words) < least:
        return []
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(number) == len(words):
        return []
    numbers = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    found: dict[tuple[int, int], int] = {}
    for at, stop in stretches(numbers, least, periods):
        for (start, period), end in repeats(numbers[at:stop].tolist(), periods).items():
            if end - start >= least:
                run = at + start, end - start
                found[run] = min(period, found.get(run, period))
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with only the first period of every run."""
    if not runs:
        return words
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def _runs(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        runs, rest = [], []
        for text in batch:
            words = (text.as_py() or "").encode().split()  # white space of ASCII only
            found = word_runs(words)
            runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
            rest.append(b" ".join(collapsed(words, found)).decode())
        yield pa.StructArray.from_arrays([pa.array(runs, pa.list_(RUN)), pa.array(rest, pa.string())], ["runs", "collapsed"])


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (``text`` and any other columns) with ``runs``, the word number, length
    and period of every stretch that repeats itself at least four times over six words or more, and
    ``collapsed``, the words with only the first period of each, joined by one space.

    Words are what ASCII white space separates.  A NULL text is an empty one and has no runs.
    Own columns of these two names are replaced.  A text is read whole by one task, which takes
    some 500 bytes for each word of its longest repetitive stretch."""
    found = F.arrow_udf(_runs, f"runs array<{RUN_TYPE}>, collapsed string")("text")
    own = [docs[c] for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(F.struct(*own).alias("own"), found.alias("found")).select("own.*", "found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) the number of its runs, the one with the
    most periods (then the first, then the one of the smallest period), and digests of
    all runs and of the collapsed text."""
    def better(best, run):
        ahead = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | ahead, run).otherwise(best)

    best = F.reduce("runs", F.lit(None).cast(RUN_TYPE), better)
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    written = F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (with_runs(docs.select("doc_id", "text")).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(written, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
