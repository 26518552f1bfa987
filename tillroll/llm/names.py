"""Names for columns that an operator adds beside a table's own."""

from __future__ import annotations

from collections.abc import Iterable


def free_name(name: str, columns: Iterable[str]) -> str:
    """``name``, with as many underscores in front as set it apart from ``columns``."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = "_" + name
    return name
