"""Station lines of both rounds, loaded from the landed wide tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tally.layout import LAYOUTS, KEY_NAMES
from tally.operators.lines import station_lines
from tally.sources.tables import load_table

# Areas an analysis can total over: lists of the codes that identify one.
# A commune is a department and commune pair, since commune codes repeat
# across departments and a commune may span several constituencies.
AREA_LEVELS = {
    "national": [],
    "department": ["department"],
    "constituency": ["department", "constituency"],
    "commune": ["department", "commune"],
    "station": list(KEY_NAMES),
}


# Lines of a round that one task compares; their parsed fields take about 3 KB each.
LINES_A_TASK = 25_000


def wide_table(spark: SparkSession, data_dir: str, round_no: int) -> DataFrame:
    """The landed wide table of a round."""
    return load_table(spark, data_dir, f"wide_r{round_no}")


def election_lines(spark: SparkSession, data_dir: str, rounds: Sequence[int] = (1, 2)) -> DataFrame:
    """Distinct station lines of the given rounds, in one schema.

    The number of partitions follows the longest table's lines, which Parquet
    files state, so that a task's memory does not grow with the tables."""
    wides = {r: wide_table(spark, data_dir, r) for r in rounds}
    parts = 1 + max(w.count() for w in wides.values()) // LINES_A_TASK
    frames = [station_lines(w, LAYOUTS[r], r, parts) for r, w in wides.items()]
    return reduce(DataFrame.unionByName, frames)
