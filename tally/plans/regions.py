"""Results and checks that use the department reference table: totals per
region, delivered department labels that differ from the reference, and
constituency codes seen per department against the number on record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.counts import basis_points
from tally.operators.lines import keyed_lines
from tally.plans.election import election_lines, wide_table
from tally.plans.results import CANDIDATE, candidate_totals_with_expressed
from tally.sources.tables import load_table


def votes_by_region(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Each candidate's votes and share of expressed ballots per round and
    region.  Department totals are computed first (one row per department
    and candidate), then rolled up through the reference table, so the join
    is between two small aggregates.  Departments missing from the reference
    table fall under a null region."""
    per_dept = candidate_totals_with_expressed(lines, ["department"])
    regions = departments.select(F.col("dept_code").alias("department"), "region_code")
    joined = per_dept.join(regions, "department", "left")
    dept_expressed = joined.select("round_no", "region_code", "department", "expressed").distinct()
    region_expressed = dept_expressed.groupBy("round_no", "region_code").agg(F.sum("expressed").alias("expressed"))
    votes = joined.groupBy("round_no", "region_code", *CANDIDATE).agg(F.sum("votes").alias("votes"))
    return votes.join(region_expressed, ["round_no", "region_code"]).select(
        "round_no", "region_code", *CANDIDATE, "votes", "expressed",
        basis_points(F.col("votes"), F.col("expressed")).alias("share_bp"),
    )


def department_label_mismatches(wide: DataFrame, departments: DataFrame, round_no: int) -> DataFrame:
    """Delivered lines whose department label differs from the reference
    label of their department code (exact text, so stray spaces count), one
    row per distinct (code, delivered label) with the number of lines."""
    ref = departments.select("dept_code", F.col("dept_label").alias("reference_label"))
    lines = keyed_lines(wide).select("dept_code", F.col("dept_label").alias("delivered_label"))
    counted = lines.groupBy("dept_code", "delivered_label").agg(F.count(F.lit(1)).alias("lines"))
    joined = counted.join(ref, "dept_code", "left")
    return joined.filter(~F.col("delivered_label").eqNullSafe(F.col("reference_label"))).select(
        F.lit(round_no).cast("int").alias("round_no"), "dept_code", "delivered_label", "reference_label", "lines",
    )


def constituency_counts(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Per round and department: distinct constituency codes seen in the
    results against the number on record, flagged when they differ."""
    seen = lines.groupBy("round_no", "department").agg(F.countDistinct("constituency").alias("seen"))
    ref = departments.select(F.col("dept_code").alias("department"), F.col("constituencies").cast("bigint").alias("on_record"))
    joined = seen.join(ref, "department", "left")
    return joined.select(
        "round_no", "department", "seen", "on_record",
        (~F.col("seen").eqNullSafe(F.col("on_record"))).alias("differs"),
    )


def votes_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return votes_by_region(election_lines(spark, data_dir), load_table(spark, data_dir, "departments"))


def department_label_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    deps = load_table(spark, data_dir, "departments")
    frames = [department_label_mismatches(wide_table(spark, data_dir, r), deps, r) for r in (1, 2)]
    return frames[0].unionByName(frames[1])


def constituency_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return constituency_counts(election_lines(spark, data_dir), load_table(spark, data_dir, "departments"))
