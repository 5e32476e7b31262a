"""The four station codes packed into one text key, and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "/"


def key_concat(*parts: Column) -> Column:
    """Join the parts with ``/``; null as soon as one part is null (unlike
    ``concat_ws``, which would skip it)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(SEPARATOR))
        pieces.append(p)
    return F.concat(*pieces)


def key_split(key: Column, n: int = 4) -> list[Column]:
    """The first ``n`` pieces of ``key`` cut at every ``/``.  A missing piece is
    null, never an error, so a short key is safe under ANSI mode."""
    parts = F.split(key, SEPARATOR, -1)
    return [F.get(parts, i) for i in range(n)]
