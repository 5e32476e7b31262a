"""CSV text records as carried by the result topics.

A record is one line without line end: fields separated by ``,``; a field
holding ``,``, ``"`` or ``\\`` is wrapped in ``"`` with ``"`` and ``\\`` each
preceded by ``\\``; fields are trimmed and a null is an empty field.  Encoding
and decoding are built from Spark's own string functions and ``from_csv`` so
they run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.counts import trim_space

# Reader options of the record dialect.
RECORD_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}

# A quoted field with backslash escapes, used to count fields outside quotes.
_QUOTED_FIELD = r'"(?:\\.|[^"\\])*+"'


def encode_field(c: Column) -> Column:
    """One field of a record: trimmed text, minimally quoted, null as empty."""
    t = trim_space(c.cast("string"))
    quoted = F.concat(F.lit('"'), F.regexp_replace(t, r'(["\\])', r"\\$1"), F.lit('"'))
    return F.coalesce(F.when(t.rlike(r'[,"\\]'), quoted).otherwise(t), F.lit(""))


def encode_record(cols: Sequence[Column]) -> Column:
    """The record text of ``cols`` in order."""
    return F.concat_ws(",", *[encode_field(c) for c in cols])


def _as_text(value: Column) -> Column:
    """Binary payload as text, null when it is not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def decode_record(value: Column, names: Sequence[str]) -> list[Column]:
    """Fields of a record as text columns named ``names``.  Fewer fields give
    trailing nulls, extra fields are dropped, empty fields are null, and a
    payload that is not UTF-8 gives nulls."""
    schema = ", ".join(f"`{n}` string" for n in names)
    parsed = F.from_csv(_as_text(value), schema, RECORD_OPTIONS)
    # The reader leaves white space inside quotes.
    return [F.nullif(trim_space(parsed.getField(n)), F.lit("")).alias(n) for n in names]


def decode_columns(df: DataFrame, names: Sequence[str], value: str = "value",
                   keep: Sequence[str] | None = None) -> DataFrame:
    """``keep`` columns of ``df`` (all by default) followed by the record in
    column ``value`` decoded into text columns ``names``, with the same rules
    as :func:`decode_record`.

    Each record is parsed once.  The parsed struct passes through a
    one-element ``inline``, and Catalyst cannot push a filter on the decoded
    fields below it, so such a filter never parses the record again."""
    keep = list(df.columns) if keep is None else list(keep)
    schema = ", ".join(f"`{n}` string" for n in names)
    parsed = F.from_csv(_as_text(F.col(value)), schema, RECORD_OPTIONS)
    # The reader trims all fields but quoted ones, which few records hold.
    raw = df.select(*keep, F.contains(F.col(value), F.lit(b'"')).alias("_quoted"), F.inline(F.array(parsed)))
    return raw.select(*keep, *[
        F.when(F.col("_quoted"), F.nullif(trim_space(F.col(f"`{n}`")), F.lit(""))).otherwise(F.col(f"`{n}`")).alias(n) for n in names
    ])


def field_count(value: Column) -> Column:
    """Number of fields of a record, quoted separators not counted; null when
    the payload is not UTF-8."""
    text = _as_text(value)
    bare = F.when(F.contains(text, F.lit('"')), F.regexp_replace(text, _QUOTED_FIELD, "")).otherwise(text)
    return F.octet_length(bare) - F.octet_length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def header_text(headers: Column, key: str) -> Column:
    """Text value of the first message header named ``key``, or null."""
    hit = F.filter(headers, lambda h: h["key"] == F.lit(key))
    return F.get(hit, 0)["value"].cast("string")
