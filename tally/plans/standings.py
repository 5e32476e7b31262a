"""The national standings as they developed while results were published.

A station's records become signed changes: what its new record adds and what the
one before it takes back.  The standings at any moment are the sum of all changes
until then, so no moment is counted anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.counts import basis_points
from tally.layout import KEY_NAMES
from tally.plans.polls import NEWEST, keyed
from tally.sources.tables import load_table
from tally.sources.topics import record_lines

CANDIDATE = ["surname", "given_name"]


def standings_timeline(records: DataFrame, deliveries: DataFrame, minutes: int = 10) -> DataFrame:
    """Every candidate's votes and share at each full ``minutes`` before which
    records came in: ``round_no``, ``as_of``, ``surname``, ``given_name``,
    ``stations`` (all that had reported), ``votes``, ``share_bp``.

    A station counts by its record of the highest poll, then the latest one.
    Votes and ballots that are no plain number count as 0."""
    step = 60 * minutes
    seconds = F.unix_timestamp("timestamp")
    lines = keyed(record_lines(records, deliveries)).filter("poll_no IS NOT NULL")
    votes = F.transform(F.filter("slots", lambda s: s["surname"].isNotNull()), lambda s: F.struct(
        s["surname"].alias("surname"), s["given_name"].alias("given_name"), F.coalesce(s["votes"], F.lit(0)).alias("votes")))
    lines = lines.select("round_no", *KEY_NAMES, (seconds - F.pmod(seconds, F.lit(step)) + step).alias("as_of"),
                         F.struct(*NEWEST, F.coalesce("expressed", F.lit(0)).alias("expressed"), votes.alias("votes")).alias("r"))
    # Of a station's records in one step only the newest can count.
    newest = lines.groupBy("round_no", *KEY_NAMES, "as_of").agg(F.max("r").alias("r"))
    by_time = Window.partitionBy("round_no", *KEY_NAMES).orderBy("as_of")
    current = newest.withColumn("r", F.max("r").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    current = current.withColumn("before", F.lag("r").over(by_time))
    signed = current.select("round_no", "as_of", F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("r")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("r")))).alias("c"))
    signed = signed.filter("c.r IS NOT NULL").select("round_no", "as_of", "c.sign", "c.r.expressed", "c.r.votes")

    # All rows of one step and candidate, and those of the step as a whole.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("surname"), F.lit(None).cast("string").alias("given_name"), F.col("expressed").alias("votes")))
    changes = signed.select("round_no", "as_of", "sign", F.inline(F.concat("votes", whole)))
    changes = changes.groupBy("round_no", "as_of", *CANDIDATE).agg(F.sum(F.col("sign") * F.col("votes")).alias("votes"), F.sum("sign").alias("listed"))
    so_far = Window.partitionBy("round_no", *CANDIDATE).orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.filter("surname IS NULL").select(
        "round_no", "as_of", F.sum("listed").over(so_far).alias("stations"), F.sum("votes").over(so_far).alias("expressed"))
    # A candidate without a change still has a row at every step.
    candidates = changes.filter("surname IS NOT NULL").select("round_no", *CANDIDATE).distinct()
    own = changes.filter("surname IS NOT NULL")
    rows = totals.join(candidates, "round_no").alias("t").join(
        own.alias("o"), [F.col(f"t.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ("round_no", "as_of", *CANDIDATE)], "left").select(
        "t.*", F.coalesce("o.votes", F.lit(0)).alias("change"), F.coalesce("o.listed", F.lit(0)).alias("listed"))
    rows = rows.withColumn("votes", F.sum("change").over(so_far)).withColumn("lines", F.sum("listed").over(so_far)).filter("lines > 0")
    return rows.select("round_no", F.timestamp_seconds("as_of").alias("as_of"), *CANDIDATE, "stations", "votes",
                       basis_points(F.col("votes"), F.col("expressed")).alias("share_bp"))


def standings_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rounds' standings every ten minutes."""
    return standings_timeline(load_table(spark, data_dir, "topic_records"), load_table(spark, data_dir, "deliveries"))
