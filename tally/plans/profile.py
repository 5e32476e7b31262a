"""What each column of a delivered file holds, before anyone reshapes it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.layout import LAYOUTS, quote
from tally.plans.election import wide_table


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per column of ``table``: ``position`` (from 0), ``column_name``,
    ``lines``, ``nulls``, ``distinct_values``, ``top_value`` (the most frequent
    one, then the first by code point) and ``top_lines``.

    Values are compared as text, exactly as they are.  All columns are counted in
    one pass: equal values of a column meet before the shuffle, so columns with few
    values cost next to nothing.  A table without lines still has all its columns."""
    names = table.columns
    cells = table.select(F.posexplode(F.array(*[F.col(quote(c)).cast("string") for c in names])).alias("position", "value"))
    counted = cells.groupBy("position", "value").agg(F.count("*").alias("n"))
    columns = table.sparkSession.range(1).select(F.posexplode(F.array(*[F.lit(c) for c in names])).alias("position", "column_name"))
    known = F.col("value").isNotNull()
    found = counted.groupBy("position").agg(
        F.sum("n").alias("lines"), F.sum(F.when(~known, F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("minus_lines"), "value"))).alias("top"))
    return columns.join(found, "position", "left").select(
        "position", "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "nulls", "distinct_values")],
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.minus_lines"), F.lit(0)).alias("top_lines"))


def profile_wide_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of both rounds' files."""
    profiles = [profile_columns(wide_table(spark, data_dir, r)).select(F.lit(r).alias("round_no"), "*") for r in LAYOUTS]
    return reduce(DataFrame.unionByName, profiles)
