"""The final result of the second round while only its first poll is in.

Stations that have reported teach how a first-round vote carries over.  Those
that have not are estimated from their own first round, so a department whose
missing stations differ from the rest is not judged by the rest alone.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.counts import basis_points
from tally.layout import KEY_NAMES, LAYOUTS
from tally.plans.polls import keyed
from tally.session import fresh_path
from tally.sources.tables import load_table
from tally.sources.topics import record_lines

log = logging.getLogger(__name__)

# Ballots that a department must have counted for its own habits to weigh as
# much as the country's.
PRIOR_BALLOTS = 2000
TRAITS = [f"x{i}" for i in range(LAYOUTS[1].groups + 1)]


def poll_stations(records: DataFrame, deliveries: DataFrame, round_no: int, poll_no: int) -> DataFrame:
    """Each station's ``expressed`` and ``votes`` (by slot) in its latest record of
    a poll.  What is no plain number counts as 0."""
    polls = deliveries.filter((F.col("round_no") == round_no) & (F.col("poll_no") == poll_no)).select("delivery_id", "poll_no")
    lines = keyed(record_lines(records, polls, rounds=[round_no])).filter("poll_no IS NOT NULL")
    counts = F.struct(F.coalesce("expressed", F.lit(0)).alias("expressed"), F.transform("slots", lambda s: F.coalesce(s["votes"], F.lit(0))).alias("votes"))
    latest = lines.groupBy(*KEY_NAMES).agg(F.max_by(counts, F.struct("timestamp", "partition", "offset")).alias("r"))
    return latest.select(*KEY_NAMES, "r.*")


def carried_over(stations: DataFrame) -> np.ndarray:
    """How much each first-round share, and a constant, adds to the second round's
    share: least squares over reported stations, weighted by ballots.  One
    aggregation gives the sums; only these reach the driver."""
    n = len(TRAITS)
    y, w = F.col("v") / F.col("e"), F.col("e")
    sums = [F.sum(w * F.col(TRAITS[i]) * F.col(TRAITS[j])) for i in range(n) for j in range(i, n)] + [F.sum(w * F.col(x) * y) for x in TRAITS]
    found = [s or 0.0 for s in stations.filter("e > 0 AND x0 IS NOT NULL").agg(*sums).first()]
    gram = np.zeros((n, n))
    gram[np.triu_indices(n)] = found[:-n]
    gram = np.maximum(gram, gram.T)
    return np.linalg.solve(gram + np.eye(n) * (1e-6 * np.trace(gram) + 1e-9), np.array(found[-n:]))


def project_final_result(first_round: DataFrame, reported: DataFrame) -> DataFrame:
    """The final share of slot 1 in each department: ``department``, ``stations``,
    ``reported``, ``counted_bp`` (so far) and ``projected_bp``.

    Both tables come from :func:`poll_stations`.  A missing station gets its own
    first round carried over, corrected by how the department's reported stations
    differ, and its ballots grow or shrink as theirs did."""
    keys = list(KEY_NAMES)
    before = first_round.select(*keys, F.col("expressed").alias("a"), *[F.try_divide(F.col("votes")[i], F.col("expressed")).alias(x) for i, x in enumerate(TRAITS[:-1])])
    now = reported.select(*keys, F.col("expressed").alias("e"), F.col("votes")[0].alias("v"))
    both = before.join(now, keys, "full").withColumn(TRAITS[-1], F.lit(1.0))
    weights = carried_over(both)
    expected: Column = F.lit(0.0)
    for x, b in zip(TRAITS, weights.tolist()):
        expected = expected + F.col(x) * b
    rows = both.select("department", "a", "e", "v", expected.alias("share"))

    seen = F.col("e").isNotNull()
    paired = seen & (F.col("a") > 0)
    found = rows.filter(paired).agg(F.try_divide(F.sum("e"), F.sum("a")), F.try_divide(F.sum("v"), F.sum("e"))).first()
    usual = [default if x is None else x for x, default in zip(found, (1.0, 0.5))]
    area = rows.groupBy("department").agg(
        F.count("*").alias("stations"), F.count("e").alias("reported"),
        F.coalesce(F.sum("v"), F.lit(0)).alias("votes"), F.coalesce(F.sum("e"), F.lit(0)).alias("ballots"),
        ((F.coalesce(F.sum(F.when(paired, F.col("e"))), F.lit(0)) + usual[0] * PRIOR_BALLOTS) / (F.coalesce(F.sum(F.when(paired, F.col("a"))), F.lit(0)) + PRIOR_BALLOTS)).alias("growth"),
        (F.coalesce(F.sum(F.when(paired & F.col("share").isNotNull(), F.col("v") - F.col("share") * F.col("e"))), F.lit(0.0)) / (F.coalesce(F.sum(F.when(paired, F.col("e"))), F.lit(0)) + PRIOR_BALLOTS)).alias("lean"),
        # Missing stations, by ballots of the first round.
        F.coalesce(F.sum(F.when(~seen, F.col("a"))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.when(~seen, F.col("a") * F.col("share"))), F.lit(0.0)).alias("carried"))
    still = F.col("missing") * F.col("growth")
    votes = F.least(F.greatest((F.col("carried") + F.col("lean") * F.col("missing")) * F.col("growth"), F.lit(0.0)), still)
    share = F.coalesce(F.try_divide(F.col("votes") + votes, F.col("ballots") + still), F.lit(float(usual[1])))
    counted = basis_points(F.col("votes"), F.col("ballots"))
    projected = F.least(F.greatest(F.round(share * 10_000), F.lit(0.0)), F.lit(10_000.0)).cast("bigint")
    return area.select("department", "stations", "reported", counted.alias("counted_bp"),
                       F.when(F.col("stations") == F.col("reported"), F.coalesce(counted, projected)).otherwise(projected).alias("projected_bp"))


def projection_errors(projected: DataFrame, final: DataFrame) -> DataFrame:
    """Mean distance from the final share, in basis points, of the share counted so
    far and of the projection, over departments that have both."""
    shares = final.groupBy("department").agg(basis_points(F.sum(F.col("votes")[0]), F.sum("expressed")).alias("final_bp"))
    judged = projected.join(shares, "department").filter("counted_bp IS NOT NULL AND final_bp IS NOT NULL")
    return judged.agg(F.count("*").alias("departments"), *[F.avg(F.abs(F.col(f"{c}_bp") - F.col("final_bp"))).alias(f"{c}_error_bp") for c in ("counted", "projected")])


def project_final_result_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the second round from its first poll; the final poll only judges."""
    records, deliveries = load_table(spark, data_dir, "topic_records"), load_table(spark, data_dir, "deliveries")
    place = fresh_path(spark, "projection")
    project_final_result(poll_stations(records, deliveries, 1, 2), poll_stations(records, deliveries, 2, 1)).write.parquet(place)
    projected = spark.read.parquet(place)
    errors = projection_errors(projected, poll_stations(records, deliveries, 2, 2)).first()
    log.info("mean error over %s departments: %s bp counted, %s bp projected", *errors)
    return projected
