"""Formatting conversations for training, checked by a grammar round trip.

A turn is written as ``<s>role``, a line break, its text and ``</s>``.  A
deterministic parser reads every rendered turn back.  If it does not find the same
role and text, because they hold control strings of the template or the tokenizer,
the turn is rendered again with its content escaped, and read again.  The loss mask
covers the texts of the assistant.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that a text may not hold as they are.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_ESCAPES = {"\\": "\\\\", "<": "\\l", "[": "\\b", "\n": "\\n"}
_PLAIN = {v[1]: k for k, v in _ESCAPES.items()}


def _escape(text: str, kinds: str) -> str:
    return re.sub("[" + re.escape(kinds) + "]", lambda m: _ESCAPES[m[0]], text)


def _plain(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _PLAIN[m[1]], text)


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """The turns of a formatted conversation: role, text, and where the text, as
    written, starts and ends.  Anything that is no turn raises ValueError."""
    at = 0
    while at < len(formatted):
        start, line = at + 3, formatted.find("\n", at)
        end = formatted.find("</s>", line + 1)
        if not formatted.startswith("<s>", at) or line < 0 or end < 0:
            raise ValueError(f"no turn at {at}")
        role, text = formatted[start:line], formatted[line + 1:end]
        if _CONTROL.search(role) or _CONTROL.search(text):
            raise ValueError(f"control string inside the turn at {at}")
        # A role that starts with a backslash marks escaped content.
        if role.startswith("\\"):
            yield _plain(role[1:]), _plain(text), line + 1, end
        else:
            yield role, text, line + 1, end
        at = end + 4


def render(role: str, text: str) -> str:
    """One formatted turn that reads back as ``role`` and ``text``."""
    for formatted in (f"<s>{role}\n{text}</s>",
                      "<s>\\" + _escape(role, "\\<[\n") + "\n" + _escape(text, "\\<[") + "</s>"):
        try:
            if [turn[:2] for turn in parse(formatted)] == [(role, text)]:
                return formatted
        except ValueError:
            pass
    raise ValueError("the turn can't be written reversibly")


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``formatted`` and the loss mask of each row of ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``): the half-open span ``loss_start`` to
    ``loss_end`` in ``formatted``, NULL outside the assistant's turns.

    A conversation's format is its turns' formats, joined in order.  NULL roles and
    texts are written as empty ones."""
    @F.pandas_udf("formatted string, loss_start int, loss_end int")
    def rendered(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for role, text in zip(roles, texts):
            formatted = render(role or "", text or "")
            found, _, start, end = next(parse(formatted))
            learned = found == LEARNED_ROLE
            rows.append((formatted, start if learned else None, end if learned else None))
        out = pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end"])
        return out.astype({"loss_start": "Int32", "loss_end": "Int32"})

    return turns.select("conv_id", "turn", rendered("role", "text").alias("r")).select("conv_id", "turn", "r.*")


def _read_back(batches):
    """Parse formatted turns sorted by conversation, keeping running digests only."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, state = None, None

    def row():
        turns, digest, chars, loss, size = state
        return current, turns, digest.hexdigest(), chars, loss.hexdigest(), size

    for batch in batches:
        done = []
        for conv, formatted, masked in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if state is None or conv != current:
                if state is not None:
                    done.append(row())
                current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, _, _ in parse(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if masked:
                    state[2] += len(text)
                    state[3].update(text.encode())
            state[4] += len(formatted)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row(), kinds)], names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_turns`` reads back as, per conversation: its number
    of turns, a digest of roles and texts, the characters and a digest of the text
    under the loss mask, and the formatted length.

    Turns follow in order of ``turn``, NULL first, then by their formatted text.  A
    digest runs over a conversation from start to end, so one task reads it, but as a
    stream: it holds no conversation whole.  Rows with a NULL conv_id form one."""
    return (formatted.select("conv_id", "formatted", F.col("loss_start").isNotNull().alias("masked"), "turn")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long"))
