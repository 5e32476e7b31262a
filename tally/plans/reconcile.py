"""Whether a round's stored file and its topic hold the same lines.

Lines and records are brought into one form and compared by a digest, so one
aggregation over narrow rows replaces a join on every column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.counts import trim_space
from tally.functions.records import decode_columns, field_count
from tally.layout import LAYOUTS, quote
from tally.operators.lines import line_digest
from tally.plans.election import wide_table
from tally.session import fresh_path
from tally.sources.tables import load_table
from tally.sources.topics import delivery_id

SIDE = ["round_no", "digest_a", "digest_b"]


def filed_lines(wide: DataFrame, round_no: int) -> DataFrame:
    """The lines of a wide table: ``round_no``, ``department``, the digest and ``fields``."""
    fields = [F.nullif(trim_space(F.col(quote(c))), F.lit("")) for c in wide.columns]
    return with_digest(wide.select(F.array(*fields).alias("fields")), round_no, len(fields))


def with_digest(rows: DataFrame, round_no: int, width: int, *extra: str) -> DataFrame:
    digest = line_digest([F.col("fields")[i] for i in range(width)])
    return rows.select(F.lit(round_no).alias("round_no"), F.col("fields")[0].alias("department"),
                       *[d.alias(n) for d, n in zip(digest, SIDE[1:])], "fields", *extra)


def published_lines(records: DataFrame, deliveries: DataFrame, round_no: int) -> DataFrame:
    """The records of the round's highest poll in the same form.  One with another
    number of fields, or that is not UTF-8, is known by its bytes, which match no line."""
    width = LAYOUTS[round_no].width
    names = [f"_c{i}" for i in range(width)]
    polls = deliveries.filter(F.col("round_no") == round_no).select("delivery_id", "poll_no")
    mine = records.select("value", delivery_id(F.col("headers")).alias("delivery_id")).join(polls, "delivery_id")
    newest = mine.agg(F.max("poll_no")).first()[0]
    mine = mine.filter(F.col("poll_no") == F.lit(newest)).select("value", (F.coalesce(field_count(F.col("value")), F.lit(0)) == width).alias("complete"))
    decoded = decode_columns(mine, names)
    rows = with_digest(decoded.select(F.array(*names).alias("fields"), "complete", "value"), round_no, width, "complete", "value")
    own = [F.xxhash64(F.lit(k), "value") for k in (2, 3)]
    return rows.select("round_no", "department", *[F.when(F.col("complete"), F.col(n)).otherwise(o).alias(n) for n, o in zip(SIDE[1:], own)],
                       F.when(F.col("complete"), F.col("fields")).otherwise(F.array(F.col("value").cast("string"))).alias("fields"))


def compared(filed: DataFrame, published: DataFrame) -> DataFrame:
    """Each distinct line once: its digest, department and the sides that have it."""
    both = filed.select(*SIDE, "department", F.lit(True).alias("in_file"), F.lit(False).alias("in_topic")).unionByName(
        published.select(*SIDE, "department", F.lit(False).alias("in_file"), F.lit(True).alias("in_topic")))
    return both.groupBy(*SIDE, "department").agg(F.max("in_file").alias("in_file"), F.max("in_topic").alias("in_topic"))


def reconciliation(lines: DataFrame) -> DataFrame:
    """Distinct lines per round and department that both sides or only one has."""
    return lines.groupBy("round_no", "department").agg(
        F.count_if(F.col("in_file") & F.col("in_topic")).alias("matched"),
        F.count_if(~F.col("in_topic")).alias("file_only"), F.count_if(~F.col("in_file")).alias("topic_only"))


def unmatched_lines(lines: DataFrame, filed: DataFrame, published: DataFrame) -> DataFrame:
    """The lines that one side lacks: ``round_no``, ``side`` that has it, ``fields``."""
    found = []
    for side, rows, other in (("file", filed, "in_topic"), ("topic", published, "in_file")):
        alone = lines.filter(~F.col(other)).select(*SIDE)
        found.append(rows.join(alone, SIDE, "left_semi").dropDuplicates(SIDE).select("round_no", F.lit(side).alias("side"), "fields"))
    return found[0].union(found[1])


def reconcile_file_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each round's final file with its final poll; the unmatched lines
    are stored beside the comparison."""
    records, deliveries = load_table(spark, data_dir, "topic_records"), load_table(spark, data_dir, "deliveries")
    filed = reduce(DataFrame.unionByName, [filed_lines(wide_table(spark, data_dir, r), r) for r in LAYOUTS])
    published = reduce(DataFrame.unionByName, [published_lines(records, deliveries, r) for r in LAYOUTS])
    place = fresh_path(spark, "reconciliation")
    compared(filed, published).write.parquet(f"{place}/lines")
    lines = spark.read.parquet(f"{place}/lines")
    unmatched_lines(lines, filed, published).write.parquet(f"{place}/unmatched")
    return reconciliation(lines)
