"""Geometry of the wide results files and names of the long table.

A wide file holds one line per polling station: 21 station columns, then one
block of ``stride`` columns per candidate slot.  Everything here is addressed
by position so that the same code reads a file whose header names only some
of its columns, a file with French names, or the typed tables with ASCII names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Station columns of the wide file, positions 0-20, as named in the landed tables.
STATION_COLUMNS = (
    "dept_code", "dept_label", "circ_code", "circ_label", "commune_code",
    "commune_label", "station_code", "registered", "abstentions", "pct_abs_reg",
    "voters", "pct_vot_reg", "blank", "pct_blank_reg", "pct_blank_vot",
    "spoiled", "pct_spoiled_reg", "pct_spoiled_vot", "expressed", "pct_exp_reg",
    "pct_exp_vot",
)

# Fields of one candidate block, offsets 0-6, named gNN_<field> in the landed tables.
BLOCK_FIELDS = (
    "panel", "sex", "surname", "given_name", "votes", "pct_votes_reg", "pct_votes_exp",
)

# Station key: positions of department, constituency, commune and station codes.
KEY_POSITIONS = (0, 2, 4, 6)
KEY_NAMES = ("department", "constituency", "commune", "station")

# Station counts: positions and long-table names.
COUNT_POSITIONS = (7, 8, 10, 12, 15, 18)
COUNT_NAMES = ("registered", "abstentions", "voters", "blank", "spoiled", "expressed")

# Offsets inside a block of the fields the long table keeps.
SURNAME_OFFSET, GIVEN_NAME_OFFSET, VOTES_OFFSET = 2, 3, 4
PANEL_OFFSET, SEX_OFFSET = 0, 1

# The long table: one row per station line and candidate slot.
LONG_COLUMNS = (
    "round_no", *KEY_NAMES, *COUNT_NAMES, "surname", "given_name", "votes",
)
LONG_SCHEMA = (
    "round_no int, department string, constituency string, commune string, "
    "station string, registered bigint, abstentions bigint, voters bigint, "
    "blank bigint, spoiled bigint, expressed bigint, surname string, "
    "given_name string, votes bigint"
)

# French column names of the long table as the original output spelled them.
FRENCH_LONG_NAMES = {
    "round_no": "Tour",
    "department": "Code du département",
    "constituency": "Code de la circonscription",
    "commune": "Code de la commune",
    "station": "Code du b_vote",
    "registered": "Inscrits",
    "abstentions": "Abstentions",
    "voters": "Votants",
    "blank": "Blancs",
    "spoiled": "Nuls",
    "expressed": "Exprimés",
    "surname": "Nom",
    "given_name": "Prénom",
    "votes": "Voix",
}

# Topic that carries each round's station records.
ROUND_TOPICS = {1: "r1_station_records", 2: "r2_station_records"}


@dataclass(frozen=True)
class WideLayout:
    """Positions of the station columns and of the repeated candidate blocks."""

    groups: int
    group_start: int = 21
    stride: int = 7
    header_width: int = 28

    @property
    def width(self) -> int:
        return self.group_start + self.stride * self.groups

    @property
    def slots(self) -> tuple[int, ...]:
        return tuple(range(1, self.groups + 1))

    def position(self, slot: int, offset: int) -> int:
        """Zero-based position of ``offset`` inside block ``slot`` (from 1)."""
        return self.group_start + self.stride * (slot - 1) + offset

    def column_names(self) -> list[str]:
        """Names of all columns as in the landed wide tables."""
        names = list(STATION_COLUMNS)
        for s in self.slots:
            names += [f"g{s:02d}_{f}" for f in BLOCK_FIELDS]
        return names


ROUND1 = WideLayout(groups=12)
ROUND2 = WideLayout(groups=2)
LAYOUTS = {1: ROUND1, 2: ROUND2}


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col_at(df: DataFrame, position: int) -> Column:
    """The column of ``df`` at zero-based ``position``."""
    return F.col(quote(df.columns[position]))
