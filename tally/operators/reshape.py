"""Reshaping: repeated column blocks to rows, stacking, joining, ordering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.layout import KEY_NAMES, quote


def unpivot_groups(
    df: DataFrame,
    ids: Sequence[Column | str],
    blocks: Sequence[Sequence[Column]],
    names: Sequence[str],
    slot_name: str | None = "slot",
) -> DataFrame:
    """One row per input row and block: the ``ids`` columns, the block number
    (from 1) as ``slot_name``, and the block's columns named ``names``.

    Built as ``inline(array(struct(...)))`` in a single projection: one scan,
    no shuffle, and a block that is all null still gives its row."""
    structs = []
    for s, block in enumerate(blocks, start=1):
        fields = [c.alias(n) for c, n in zip(block, names, strict=True)]
        if slot_name:
            fields = [F.lit(s).alias(slot_name), *fields]
        structs.append(F.struct(*fields))
    id_cols = [F.col(quote(c)) if isinstance(c, str) else c for c in ids]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames of equal width by position, keeping duplicates; names
    come from the first frame."""
    return reduce(DataFrame.union, frames)


def join_station_votes(facts: DataFrame, votes: DataFrame, keys: Sequence[str] = KEY_NAMES) -> DataFrame:
    """Inner equi-join of station counts to candidate votes on ``keys``.
    Ordinary join semantics: null keys never match and a key on m rows of
    each side gives m*m rows."""
    return facts.join(votes, list(keys), "inner")


def sort_long(df: DataFrame, keys: Sequence[str] = (*KEY_NAMES, "surname")) -> DataFrame:
    """Global ascending order by ``keys``, nulls first, by code point.
    Spark compares strings as UTF-8 bytes, which is code point order."""
    return df.orderBy(*[F.col(quote(k)).asc_nulls_first() for k in keys])


def preview(df: DataFrame, n: int = 20, keys: Sequence[str] = (*KEY_NAMES, "surname")) -> DataFrame:
    """The first ``n`` rows in :func:`sort_long` order, as a table.  Planned as
    a top-k, so no full sort takes place."""
    return sort_long(df, keys).limit(n)
