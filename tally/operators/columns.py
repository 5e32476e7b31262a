"""Column-level operators: rename, drop, select, literal columns, null keys.

Each one is a single ``select`` over the input, so a chain of them collapses
into one projection and column pruning still reaches the scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tally.layout import quote


def _keep(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.select(*[F.col(quote(n)) for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by ``mapping`` in one projection.  Names are matched exactly;
    names that are not columns are ignored; order and values are kept."""
    return df.select(*[F.col(quote(c)).alias(mapping.get(c, c)) for c in df.columns])


def drop_by_regex(df: DataFrame, pattern: str) -> DataFrame:
    """Drop every column whose whole name matches ``pattern`` (case-sensitive)."""
    rx = re.compile(pattern)
    return _keep(df, [c for c in df.columns if not rx.fullmatch(c)])


def drop_by_substring(df: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Drop every column whose name contains any of ``substrings``."""
    return _keep(df, [c for c in df.columns if not any(s in c for s in substrings)])


def drop_by_position(
    df: DataFrame, start: int, stride: int, groups: int, offsets: Sequence[int]
) -> DataFrame:
    """Drop ``offsets`` inside each of ``groups`` blocks of ``stride`` columns
    that begin at zero-based position ``start``; names play no part."""
    gone = {start + stride * g + o for g in range(groups) for o in offsets}
    return _keep(df, [c for i, c in enumerate(df.columns) if i not in gone])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns; names that are not present are ignored."""
    gone = set(names)
    return _keep(df, [c for c in df.columns if c not in gone])


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep exactly ``names`` in that order; an unknown name is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return _keep(df, names)


def add_literal(df: DataFrame, name: str, value, data_type: str = "int") -> DataFrame:
    """Append a constant column ``name`` of ``data_type``."""
    return df.withColumn(name, F.lit(value).cast(data_type))


def any_null(names: Sequence[str]):
    """True when any of the named columns is null."""
    cond = F.lit(False)
    for n in names:
        cond = cond | F.col(quote(n)).isNull()
    return cond


def drop_null_keys(df: DataFrame, keys: Sequence[str], observation: Observation | None = None) -> DataFrame:
    """Keep rows whose ``keys`` are all non-null.

    Empty text is not null and is kept.  When an ``observation`` is given it
    receives ``rows`` and ``dropped`` counts once the result is computed, in
    the same pass, so the loss is reported rather than silent."""
    null_key = any_null(keys)
    if observation is not None:
        df = df.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(null_key, 1)).alias("dropped"),
        )
    return df.filter(~null_key)
