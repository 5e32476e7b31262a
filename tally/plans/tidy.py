"""Wide results file -> long table, for one round or for the whole election.

The whole transform is one scan and one projection: the station counts ride
along inside the unpivot, so no self-join is needed, and the optional global
sort is the only shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.keys import key_concat, key_split
from tally.layout import KEY_NAMES, KEY_POSITIONS, LAYOUTS, LONG_COLUMNS, ROUND1, WideLayout, col_at
from tally.operators.lines import candidate_blocks, count_columns, keyed_lines, long_rows
from tally.operators.reshape import unpivot_groups
from tally.sources.delimited import DELIVERED_DIALECT, read_delimited, read_wide_file, text_schema, write_csv


def sorted_long_rows(lines: DataFrame, layout: WideLayout, round_no: int) -> DataFrame:
    """Long rows of keyed wide lines in global order of the four codes, then
    surname (nulls first).

    A per-line id is the last sort key: rows equal on codes and surname may
    come in any order, and the id lets the range partitioner split even a
    station whose lines make up a large share of the input across tasks."""
    numbered = lines.withColumn("_line", F.monotonically_increasing_id())
    long = long_rows(numbered, layout, round_no, carry=["_line"])
    order = [F.col(k).asc_nulls_first() for k in (*KEY_NAMES, "surname")] + [F.col("_line")]
    return long.orderBy(*order).drop("_line")


def tidy(wide: DataFrame, layout: WideLayout, round_no: int, *, sort: bool = True) -> DataFrame:
    """Long table of a wide frame: lines with a null code are dropped, then one
    row per line and slot with typed counts; sorted by codes then surname."""
    lines = keyed_lines(wide)
    return sorted_long_rows(lines, layout, round_no) if sort else long_rows(lines, layout, round_no)


def tidy_file(
    spark: SparkSession,
    path: str | Sequence[str],
    layout: WideLayout,
    round_no: int,
    *,
    output: str | None = None,
    mode: str = "errorifexists",
    header: bool = False,
    sort: bool = True,
) -> DataFrame:
    """Read a delivered wide file (header shorter than its lines) and return
    its sorted long table; with ``output`` also write it as a CSV folder,
    refusing an existing folder unless ``mode`` says otherwise."""
    long = tidy(read_wide_file(spark, path, layout), layout, round_no, sort=sort)
    if not output:
        return long
    # Computed once, for the file and for the result.
    long = long.persist()
    write_csv(long, output, mode=mode, header=header)
    return long


def tidy_literal(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    layout: WideLayout = ROUND1,
    round_no: int = 1,
    slots: Sequence[int] = tuple(range(1, 12)),
    output: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """The rows the original round-1 transform yields, faults included, for
    comparison: the header is read as data, only slots 1-11 are kept, the codes
    are packed into a ``/`` key and joined back to the counts (a key on m lines
    gives m*m rows per slot), split again, and nothing is parsed."""
    names = [f"_c{i}" for i in range(layout.width)]
    wide = read_delimited(spark, path, text_schema(names), header=False, **DELIVERED_DIALECT)
    key = key_concat(*[col_at(wide, p) for p in KEY_POSITIONS]).alias("station_key")
    facts = wide.select(key, *count_columns(wide, typed=False))
    votes = unpivot_groups(
        wide, [key], candidate_blocks(wide, layout, slots, typed=False),
        ["surname", "given_name", "votes"], slot_name=None,
    )
    joined = facts.join(votes, "station_key", "inner")
    parts = key_split(F.col("station_key"))
    out = joined.select(
        F.lit(round_no).cast("int").alias("round_no"),
        *[p.alias(n) for p, n in zip(parts, KEY_NAMES)],
        *[c for c in LONG_COLUMNS if c not in ("round_no", *KEY_NAMES)],
    )
    if output:
        write_csv(out, output, mode=mode)
    return out


def tidy_rounds(
    spark: SparkSession,
    paths: Mapping[int, str | Sequence[str]],
    output: str,
    *,
    layouts: Mapping[int, WideLayout] = LAYOUTS,
) -> DataFrame:
    """Tidy every round's delivered file and store one long table partitioned
    by ``round_no``.  Only the rounds written are replaced, so rounds can be
    re-run one at a time.  Returns the stored table."""
    for r, p in sorted(paths.items()):
        rows = tidy(read_wide_file(spark, p, layouts[r]), layouts[r], r, sort=False)
        rows.drop("round_no").write.mode("overwrite").parquet(f"{output}/round_no={r}")
    return spark.read.parquet(output).select(*LONG_COLUMNS)
