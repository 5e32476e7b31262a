"""The transform's individual steps, each run on a landed wide table.

These are the building blocks of :mod:`tally.plans.tidy` exposed one by one,
so each can be checked against the table it is applied to.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tally.functions.keys import key_concat, key_split
from tally.layout import KEY_NAMES, LONG_SCHEMA, ROUND1, ROUND2
from tally.operators.columns import (
    add_literal,
    drop_by_position,
    drop_by_regex,
    drop_by_substring,
    drop_columns,
    drop_null_keys,
    rename_columns,
    select_columns,
)
from tally.operators.lines import count_columns, key_columns, keyed_lines, long_rows
from tally.operators.reshape import join_station_votes, preview, union_all, unpivot_groups
from tally.plans.election import wide_table
from tally.plans.tidy import sorted_long_rows
from tally.sources.delimited import write_csv
from tally.session import fresh_path

CODES = ["dept_code", "circ_code", "commune_code", "station_code"]


def rename_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-2 wide table with the four code columns given long-table names."""
    mapping = {
        "dept_code": "department", "circ_code": "constituency", "commune_code": "commune",
        "station_code": "station", "no_such_column": "ignored",
    }
    return rename_columns(wide_table(spark, data_dir, 2), mapping)


def drop_by_regex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-2 wide table without the percentage columns, chosen by a regular expression."""
    return drop_by_regex(wide_table(spark, data_dir, 2), ".*pct_.*")


def drop_by_substring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-2 wide table without percentage and label columns, chosen by substring."""
    return drop_by_substring(wide_table(spark, data_dir, 2), ["pct", "label"])


def drop_by_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-1 wide table without each block's panel, sex and percentage fields, chosen by position."""
    return drop_by_position(wide_table(spark, data_dir, 1), start=21, stride=7, groups=12, offsets=[0, 1, 5, 6])


def drop_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-2 wide table without its label columns; an absent name is ignored."""
    return drop_columns(wide_table(spark, data_dir, 2), ["dept_label", "circ_label", "commune_label", "no_such_column"])


def select_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station code, department code, registered and expressed of every round-1 line."""
    return select_columns(wide_table(spark, data_dir, 1), ["station_code", "dept_code", "registered", "expressed"])


def add_literal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-2 wide table with the round number added to every row."""
    return add_literal(wide_table(spark, data_dir, 2), "round_no", 2, "int")


def drop_null_keys_job(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Rows with all four codes; the number dropped is logged, and lands in
    ``observation`` if one is given."""
    seen, path = observation or Observation(), fresh_path(spark, "keyed")
    drop_null_keys(wide_table(spark, data_dir, 2), CODES, seen).write.parquet(path)
    logging.getLogger(__name__).warning("dropped %d of %d rows without a full key", seen.get["dropped"], seen.get["rows"])
    return spark.read.parquet(path)


def key_concat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four codes of every round-1 line and their packed ``/`` key."""
    wide = wide_table(spark, data_dir, 1)
    return wide.select(*CODES, key_concat(*[F.col(c) for c in CODES]).alias("station_key"))


def key_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed round-1 station keys split back into their four codes."""
    keys = key_concat_job(spark, data_dir).select("station_key")
    parts = key_split(F.col("station_key"))
    return keys.select("station_key", *[p.alias(n) for p, n in zip(parts, KEY_NAMES)])


def join_station_votes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and votes joined back on the station codes: the general join
    for counts and votes that arrive as separate tables."""
    wide = keyed_lines(wide_table(spark, data_dir, 1))
    facts = wide.select(*key_columns(wide), *count_columns(wide))
    votes = long_rows(wide, ROUND1, 1).select(*KEY_NAMES, "surname", "given_name", "votes")
    return join_station_votes(facts, votes, KEY_NAMES)


def count_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the round-1 long table and count its rows in the same pass."""
    long = long_rows(keyed_lines(wide_table(spark, data_dir, 1)), ROUND1, 1)
    seen = Observation()
    long.observe(seen, F.count(F.lit(1)).alias("long_rows")).write.parquet(fresh_path(spark, "long-r1"))
    return spark.createDataFrame([(int(seen.get["long_rows"]),)], "long_rows bigint")


def sort_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The round-2 long table in code and surname order."""
    return sorted_long_rows(keyed_lines(wide_table(spark, data_dir, 2)), ROUND2, 2)


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows of the round-1 long table in code and surname order."""
    return preview(long_rows(keyed_lines(wide_table(spark, data_dir, 1)), ROUND1, 1), 20)


def union_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve per-slot frames of round 1 stacked by position."""
    wide = wide_table(spark, data_dir, 1)
    frames = [
        wide.select(*CODES, *[F.col(f"g{s:02d}_{f}").alias(f"g01_{f}") for f in ("surname", "given_name", "votes")])
        for s in ROUND1.slots
    ]
    stacked = union_all(frames)
    return stacked.toDF(*CODES, "surname", "given_name", "votes")


def unpivot_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-1 wide lines as one row per line and slot, all values as delivered text."""
    wide = wide_table(spark, data_dir, 1)
    ids = [*CODES, "registered", "abstentions", "voters", "blank", "spoiled", "expressed"]
    blocks = [[F.col(f"g{s:02d}_{f}") for f in ("surname", "given_name", "votes")] for s in ROUND1.slots]
    return unpivot_groups(wide, ids, blocks, ["surname", "given_name", "votes"], slot_name="slot")


def sink_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the round-2 long table as headerless CSV and read its lines back."""
    out = fresh_path(spark, "long-r2-csv")
    write_csv(long_rows(keyed_lines(wide_table(spark, data_dir, 2)), ROUND2, 2), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def sink_csv_header_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the round-1 long table as CSV with a header line in every file
    and read it back under the long schema."""
    out = fresh_path(spark, "long-r1-csv")
    write_csv(long_rows(keyed_lines(wide_table(spark, data_dir, 1)), ROUND1, 1), out, header=True)
    return spark.read.schema(LONG_SCHEMA).options(header="true", enforceSchema="false").csv(out)

