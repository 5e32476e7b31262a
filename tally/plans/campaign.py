"""Where a beaten candidate could have won: the fewest communes that would have
wiped out the leader's national lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.election import AREA_LEVELS, election_lines
from tally.plans.results import CANDIDATE, candidate_totals


def trailing_candidates(totals: DataFrame) -> DataFrame:
    """Each candidate with fewer votes than the leader of the round, with the
    leader's name and ``lead``.  Of candidates tied for the lead, the first by
    name leads and the others do not trail."""
    national = totals.groupBy("round_no", *CANDIDATE).agg(F.sum("votes").alias("votes"))
    leader = national.groupBy("round_no").agg(F.min(F.struct((-F.col("votes")).alias("minus_votes"), *CANDIDATE)).alias("leader"))
    behind = national.join(leader, "round_no").withColumn("lead", -F.col("leader.minus_votes") - F.col("votes"))
    return behind.filter("lead > 0").select("round_no", *CANDIDATE, "lead", "leader")


def campaign_plan(lines: DataFrame, level: str = "commune") -> DataFrame:
    """For every trailing candidate, the areas where the leader was furthest ahead,
    until drawing level in all of them makes up the national lead: ``position``
    (from 1), the area, ``gap``, ``running_gap`` and ``lead``.

    Equal gaps go by area code.  Areas are ranked in two steps: the distinct gaps
    of a candidate, which are few as they add up to no more than all votes, and
    then the areas that share a gap.  So no task orders all areas of a candidate."""
    area = AREA_LEVELS[level]
    who = ["round_no", *CANDIDATE]
    totals = candidate_totals(lines, area)
    behind = trailing_candidates(totals)
    # The leader's votes in each area against every trailing candidate, listed there or not.
    leaders = behind.select("round_no", "leader.surname", "leader.given_name").distinct()
    ahead = totals.alias("t").join(leaders.alias("l"), [F.col(f"t.{c}").eqNullSafe(F.col(f"l.{c}")) for c in who], "left_semi")
    against = ahead.select("round_no", *area, F.col("votes").alias("gap")).join(behind.drop("leader"), "round_no")
    own = totals.select("round_no", *area, (-F.col("votes")).alias("gap"), *CANDIDATE, F.lit(None).cast("bigint").alias("lead"))
    gaps = against.unionByName(own).groupBy(*who, *area).agg(F.sum("gap").alias("gap"), F.max("lead").alias("lead")).filter("gap > 0")

    larger = Window.partitionBy(*who).orderBy(F.desc("gap")).rowsBetween(Window.unboundedPreceding, -1)
    steps = gaps.groupBy(*who, "gap").agg(F.count("*").alias("areas"), F.max("lead").alias("lead"))
    steps = steps.select(*who, "gap", "lead", F.coalesce(F.sum("areas").over(larger), F.lit(0)).alias("areas_before"),
                         F.coalesce(F.sum(F.col("gap") * F.col("areas")).over(larger), F.lit(0)).alias("gap_before")).filter("gap_before < lead")
    taken = gaps.alias("g").join(steps.alias("s"), [F.col(f"g.{c}").eqNullSafe(F.col(f"s.{c}")) for c in (*who, "gap")]).select(
        "g.*", "areas_before", "gap_before")
    place = F.row_number().over(Window.partitionBy(*who, "gap").orderBy(*area)).cast("bigint")
    taken = taken.withColumn("place", place).withColumn("running_gap", F.col("gap_before") + F.col("place") * F.col("gap"))
    return taken.filter(F.col("running_gap") - F.col("gap") < F.col("lead")).select(
        *who, (F.col("areas_before") + F.col("place")).alias("position"), *area, "gap", "running_gap", "lead")


def campaign_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rounds' plans by commune."""
    return campaign_plan(election_lines(spark, data_dir))
