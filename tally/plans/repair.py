"""Station lines with a missing code, completed from the other round's file.

Both rounds are held at the same stations.  A station that one round knows in
full and the other does not is the likely owner of a line that lacks a code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.counts import parse_count
from tally.layout import COUNT_NAMES, COUNT_POSITIONS, KEY_NAMES, KEY_POSITIONS, LAYOUTS, LONG_COLUMNS, col_at, quote
from tally.operators.lines import key_columns, keyed_lines, long_rows
from tally.plans.election import wide_table
from tally.session import fresh_path


def full_keys(wide: DataFrame) -> DataFrame:
    """The distinct station keys of the lines that have all four codes."""
    return keyed_lines(wide).select(*key_columns(wide)).distinct()


def repaired_lines(wide: DataFrame, other: DataFrame) -> DataFrame:
    """Each distinct line of ``wide`` that lacks a code, in the same columns, with
    ``candidates`` and ``repaired``.

    Candidates are the stations of ``other`` that ``wide`` does not know and that
    agree with every code the line has.  A line with one candidate, which no other
    line claims, gets its codes; all other lines stay as they are.

    Candidates are counted for each combination of known codes at once, by a cube
    over the unclaimed stations, so a line that lacks most codes is never paired
    with all the stations it might be."""
    names = wide.columns
    keys = list(KEY_NAMES)
    free = full_keys(other).join(full_keys(wide), keys, "left_anti").withColumn("station_key", F.struct(*keys))
    choices = free.cube(*keys).agg(F.count("*").alias("candidates"), F.min("station_key").alias("found"))
    whole = reduce(lambda a, b: a & b, [col_at(wide, p).isNotNull() for p in KEY_POSITIONS])
    broken = wide.filter(~whole).dropDuplicates().select(F.struct(*[quote(c) for c in names]).alias("line"), *key_columns(wide))
    matched = broken.alias("b").join(choices.alias("c"), [F.col(f"b.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys], "left").select(
        "line", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(F.col("candidates") == 1, F.col("found")).alias("only"))
    claimed = matched.filter("only IS NOT NULL").groupBy("only").agg(F.count("*").alias("claims")).filter("claims = 1")
    judged = matched.join(claimed, "only", "left").withColumn("repaired", F.col("claims").isNotNull())
    code = dict(zip(KEY_POSITIONS, keys))
    fields = [F.col("line").getField(c) for c in names]
    return judged.select(*[
        (F.when(F.col("repaired"), F.col("only").getField(code[i])).otherwise(f) if i in code else f).alias(c)
        for i, (c, f) in enumerate(zip(names, fields))], "candidates", "repaired")


def repair_report(lines: DataFrame, round_no: int) -> DataFrame:
    """What became of each line of :func:`repaired_lines`."""
    expressed = parse_count(col_at(lines, COUNT_POSITIONS[COUNT_NAMES.index("expressed")]))
    return lines.select(F.lit(round_no).alias("round_no"), *key_columns(lines), "candidates", "repaired", expressed.alias("expressed"))


def repair_rounds(wides: dict[int, DataFrame], place: str) -> DataFrame:
    """Repair two rounds from each other.  Writes to the new folder ``place``:
    ``lines`` (each broken line and its fate) and ``long`` (each round's long table
    with the rows of its repaired lines).  Returns the report of all broken lines."""
    spark = next(iter(wides.values())).sparkSession
    reports = []
    for r, wide in wides.items():
        other = next(w for n, w in wides.items() if n != r)
        repaired_lines(wide, other).write.parquet(f"{place}/lines/round_no={r}")
        lines = spark.read.parquet(f"{place}/lines/round_no={r}")
        won = lines.filter("repaired").select(*[quote(c) for c in wide.columns])
        long = long_rows(keyed_lines(wide).unionByName(won), LAYOUTS[r], r)
        long.drop("round_no").write.parquet(f"{place}/long/round_no={r}")
        reports.append(repair_report(lines, r))
    return reduce(DataFrame.unionByName, reports)


def long_table(spark: SparkSession, place: str) -> DataFrame:
    """The long table that :func:`repair_rounds` wrote."""
    return spark.read.parquet(f"{place}/long").select(*LONG_COLUMNS)


def repair_station_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair both rounds' final files."""
    return repair_rounds({r: wide_table(spark, data_dir, r) for r in LAYOUTS}, fresh_path(spark, "repaired"))
