"""Station lines and the long table, addressed by position in a wide frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.counts import parse_count
from tally.layout import (
    COUNT_NAMES,
    COUNT_POSITIONS,
    GIVEN_NAME_OFFSET,
    KEY_NAMES,
    KEY_POSITIONS,
    LONG_COLUMNS,
    SURNAME_OFFSET,
    VOTES_OFFSET,
    WideLayout,
    col_at,
    quote,
)
from tally.operators.reshape import unpivot_groups


DIGEST = ("digest_a", "digest_b")


def line_digest(fields: Sequence[Column]) -> list[Column]:
    """Two 64-bit hashes of a line's text fields; a null differs from every text."""
    marked = [F.coalesce(c, F.lit("\x00")) for c in fields]
    return [F.xxhash64(*marked), F.xxhash64(F.lit(1), *marked)]


def key_columns(wide: DataFrame) -> list[Column]:
    """The four station codes of a wide frame, named department .. station."""
    return [col_at(wide, p).alias(n) for p, n in zip(KEY_POSITIONS, KEY_NAMES)]


def count_columns(wide: DataFrame, typed: bool = True) -> list[Column]:
    """The six station counts, parsed to bigint when ``typed``."""
    return [
        (parse_count(col_at(wide, p)) if typed else col_at(wide, p)).alias(n)
        for p, n in zip(COUNT_POSITIONS, COUNT_NAMES)
    ]


def keyed_lines(wide: DataFrame) -> DataFrame:
    """Lines whose four codes are all non-null (the filter reaches the scan)."""
    cond = F.lit(True)
    for p in KEY_POSITIONS:
        cond = cond & col_at(wide, p).isNotNull()
    return wide.filter(cond)


def candidate_blocks(wide: DataFrame, layout: WideLayout, slots: Sequence[int], typed: bool = True) -> list[list[Column]]:
    blocks = []
    for s in slots:
        votes = col_at(wide, layout.position(s, VOTES_OFFSET))
        blocks.append([
            col_at(wide, layout.position(s, SURNAME_OFFSET)),
            col_at(wide, layout.position(s, GIVEN_NAME_OFFSET)),
            parse_count(votes) if typed else votes,
        ])
    return blocks


def long_rows(
    wide: DataFrame,
    layout: WideLayout,
    round_no: int,
    *,
    slots: Sequence[int] | None = None,
    typed: bool = True,
    keep_slot: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The long table of a wide frame: one row per line and slot, the station
    codes and counts carried on every row.  Lines are taken as given; apply
    :func:`keyed_lines` first to drop lines with a null code.  ``carry``
    columns (by name) are kept on every row, after the long columns."""
    slots = tuple(slots or layout.slots)
    ids = [F.lit(round_no).cast("int").alias("round_no"), *key_columns(wide), *count_columns(wide, typed),
           *[F.col(c) for c in carry]]
    out = unpivot_groups(
        wide, ids, candidate_blocks(wide, layout, slots, typed),
        ["surname", "given_name", "votes"], slot_name="slot",
    )
    # Slot numbers follow the requested slots, not their index in the list.
    if slots != tuple(range(1, len(slots) + 1)):
        out = out.withColumn("slot", F.element_at(F.array(*[F.lit(s) for s in slots]), F.col("slot")))
    cols = [*LONG_COLUMNS, "slot"] if keep_slot else list(LONG_COLUMNS)
    return out.select(*cols, *carry)


def slot_array(wide: DataFrame, layout: WideLayout) -> Column:
    """Every slot of a wide frame as ``array<struct<slot, panel, sex, surname,
    given_name, votes>>`` in slot order, votes parsed."""
    return F.array(*[
        F.struct(
            F.lit(s).alias("slot"),
            col_at(wide, layout.position(s, 0)).alias("panel"),
            col_at(wide, layout.position(s, 1)).alias("sex"),
            col_at(wide, layout.position(s, SURNAME_OFFSET)).alias("surname"),
            col_at(wide, layout.position(s, GIVEN_NAME_OFFSET)).alias("given_name"),
            parse_count(col_at(wide, layout.position(s, VOTES_OFFSET))).alias("votes"),
        )
        for s in layout.slots
    ])


def parsed_lines(wide: DataFrame, layout: WideLayout, round_no: int, carry: Sequence[str] = ()) -> DataFrame:
    """``round_no``, the four codes, the six counts and the slot array of each
    line, plus the ``carry`` columns by name.  The wide columns must come
    first in ``wide``, in file order."""
    return wide.select(
        F.lit(round_no).cast("int").alias("round_no"),
        *key_columns(wide),
        *count_columns(wide),
        slot_array(wide, layout).alias("slots"),
        *[F.col(c) for c in carry],
    )


def station_lines(wide: DataFrame, layout: WideLayout, round_no: int, parts: int | None = None) -> DataFrame:
    """Distinct station lines of one round, parsed.

    A station line is a line whose four codes are non-null; identical lines
    (equal on every column) count once.  The result has ``round_no``, the four
    codes, the six counts and ``slots`` (see :func:`slot_array`).  The array
    gives both rounds one schema, so they union by name.

    Lines are compared by a 128-bit digest of all columns, so that only the
    parsed fields cross the shuffle, not the labels and percentages.

    With ``parts`` the lines are dealt by station into that many partitions
    before they are compared, so that a task holds no more lines than one of
    these has."""
    lines = keyed_lines(wide)
    digest = line_digest([F.col(quote(c)) for c in wide.columns])
    names = wide.columns
    parsed = parsed_lines(lines.select(*[quote(c) for c in names], *[d.alias(n) for d, n in zip(digest, DIGEST)]), layout, round_no, carry=DIGEST)
    if parts:
        parsed = parsed.repartition(parts, *KEY_NAMES)
    return parsed.dropDuplicates().drop(*DIGEST)


def candidate_rows(lines: DataFrame) -> DataFrame:
    """One row per station line and slot whose surname is non-null: the
    line's codes and counts with ``slot``, ``surname``, ``given_name`` and
    ``votes``."""
    base = [c for c in lines.columns if c != "slots"]
    return (
        lines.select(*base, F.inline("slots"))
        .drop("panel", "sex")
        .filter(F.col("surname").isNotNull())
    )
