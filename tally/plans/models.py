"""Models over station results: vote transfers between rounds, clusters of
similar stations, and a predictor of round-2 shares.

The heavy lifting is distributed: feature rows are built with DataFrame
operations, least-squares statistics are one aggregation (a few dozen sums),
and clustering and regression use Spark MLlib.  Only those small statistics
reach the driver.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.counts import basis_points
from tally.layout import KEY_NAMES, LAYOUTS
from tally.plans.election import election_lines

log = logging.getLogger(__name__)


def paired_stations(lines: DataFrame) -> DataFrame:
    """One row per station with one line in each round: both rounds' counts
    and slot votes side by side (``a*`` round 1, ``b*`` round 2).

    One grouping by station finds and pairs the lines, so no table of stations
    is gathered for a join."""
    values, lone = [], F.lit(True)
    for round_no, side in ((1, "a"), (2, "b")):
        mine = F.col("round_no") == round_no
        fields = {c: F.col(c) for c in ("registered", "abstentions", "blank", "spoiled", "expressed")}
        fields |= {f"v{i + 1}": F.get("slots", F.lit(i))["votes"] for i in range(LAYOUTS[round_no].groups)}
        # Of a single line, the largest value is the value.
        values += [F.max(F.when(mine, c)).alias(f"{side}_{name}") for name, c in fields.items()]
        values.append(F.count_if(mine).alias(f"_{side}_lines"))
        lone = lone & (F.col(f"_{side}_lines") == 1)
    stations = lines.dropna(subset=list(KEY_NAMES)).groupBy(*KEY_NAMES).agg(*values)
    return stations.filter(lone).drop("_a_lines", "_b_lines")


def slot_names(lines: DataFrame, round_no: int) -> dict[int, str]:
    """The name most lines give each slot of a round.  Counting and picking
    happen in Spark; one row per slot reaches the driver."""
    counted = (
        lines.filter(F.col("round_no") == round_no)
        .select(F.inline("slots"))
        .filter(F.col("surname").isNotNull())
        .groupBy("slot", "surname", "given_name").count()
    )
    best = counted.groupBy("slot").agg(
        F.max_by(F.struct("surname", "given_name"), F.struct("count", "surname", "given_name")).alias("name")
    )
    return {
        r["slot"]: f"{r['name']['surname']} {r['name']['given_name'] or ''}".strip()
        for r in best.collect()
    }


def vote_transfer_estimate(lines: DataFrame) -> DataFrame:
    """Fraction of each round-1 choice (candidate, abstention, blank or
    spoiled) that went to each round-2 choice, by ecological regression.

    Over stations present once in each round with complete votes, every
    round-2 choice's fraction of registered voters is regressed on the
    round-1 fractions without intercept.  The Gram matrix and right-hand
    sides are one aggregation; the small system is solved on the driver,
    negative transfers are set to 0 and each round-1 row is scaled to sum to 1."""
    g1, g2 = LAYOUTS[1].groups, LAYOUTS[2].groups
    pairs = paired_stations(lines).filter((F.col("a_registered") > 0) & (F.col("b_registered") > 0))
    complete = F.lit(True)
    for c in [*(f"a_v{i}" for i in range(1, g1 + 1)), *(f"b_v{i}" for i in range(1, g2 + 1)),
              "a_abstentions", "a_blank", "a_spoiled", "b_abstentions", "b_blank", "b_spoiled"]:
        complete = complete & F.col(c).isNotNull()
    pairs = pairs.filter(complete)
    x = [F.col(f"a_v{i}") / F.col("a_registered") for i in range(1, g1 + 1)]
    x += [F.col("a_abstentions") / F.col("a_registered"), (F.col("a_blank") + F.col("a_spoiled")) / F.col("a_registered")]
    y = [F.col(f"b_v{i}") / F.col("b_registered") for i in range(1, g2 + 1)]
    y += [F.col("b_abstentions") / F.col("b_registered"), (F.col("b_blank") + F.col("b_spoiled")) / F.col("b_registered")]
    feats = pairs.select(*[c.alias(f"x{i}") for i, c in enumerate(x)], *[c.alias(f"y{j}") for j, c in enumerate(y)])
    nx, ny = len(x), len(y)
    sums = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"xx_{i}_{j}") for i in range(nx) for j in range(i, nx)]
    sums += [F.sum(F.col(f"x{i}") * F.col(f"y{j}")).alias(f"xy_{i}_{j}") for i in range(nx) for j in range(ny)]
    sums.append(F.count(F.lit(1)).alias("n"))
    stats = feats.agg(*sums).first()
    if not stats or not stats["n"]:
        return lines.sparkSession.createDataFrame([], TRANSFER_SCHEMA)
    xtx = np.zeros((nx, nx))
    for i in range(nx):
        for j in range(i, nx):
            xtx[i, j] = xtx[j, i] = stats[f"xx_{i}_{j}"] or 0.0
    xty = np.array([[stats[f"xy_{i}_{j}"] or 0.0 for j in range(ny)] for i in range(nx)])
    coef = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    coef = np.clip(coef, 0.0, None)
    totals = coef.sum(axis=1, keepdims=True)
    coef = np.divide(coef, totals, out=np.zeros_like(coef), where=totals > 0)
    n1, n2 = slot_names(lines, 1), slot_names(lines, 2)
    src = [n1.get(i, f"slot {i}") for i in range(1, g1 + 1)] + ["abstention", "blank or spoiled"]
    dst = [n2.get(j, f"slot {j}") for j in range(1, g2 + 1)] + ["abstention", "blank or spoiled"]
    rows = [(src[i], dst[j], float(coef[i, j]), int(stats["n"])) for i in range(nx) for j in range(ny)]
    return lines.sparkSession.createDataFrame(rows, TRANSFER_SCHEMA)


TRANSFER_SCHEMA = "from_choice string, to_choice string, fraction double, stations bigint"


def share_features(lines: DataFrame, slots: int, prefix: str = "s") -> list:
    return [(F.col("slots")[i]["votes"] / F.col("expressed")).alias(f"{prefix}{i + 1}") for i in range(slots)]


def station_profile_clusters(lines: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster round-1 station lines by their vote-share profile with k-means
    (MLlib, distributed).  Lines need expressed > 0 and every slot's votes."""
    g = LAYOUTS[1].groups
    r1 = lines.filter((F.col("round_no") == 1) & (F.col("expressed") > 0)).filter(
        F.forall("slots", lambda s: s["votes"].isNotNull())
    )
    feats = r1.select(*KEY_NAMES, *share_features(r1, g))
    vec = VectorAssembler(inputCols=[f"s{i}" for i in range(1, g + 1)], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select(*KEY_NAMES, F.col("cluster").cast("int").alias("cluster"))


def round2_examples(lines: DataFrame) -> DataFrame:
    """Stations with one line in each round, expressed > 0 in both and every
    slot's votes present in both: round-1 shares as features, round-2 slot-1
    share as label, and whether the station is held out (round-1 registered
    divisible by 5)."""
    g1 = LAYOUTS[1].groups
    pairs = paired_stations(lines)
    ok = (F.col("a_expressed") > 0) & (F.col("b_expressed") > 0)
    for c in [*(f"a_v{i}" for i in range(1, g1 + 1)), "b_v1", "b_v2"]:
        ok = ok & F.col(c).isNotNull()
    pairs = pairs.filter(ok)
    return pairs.select(
        *KEY_NAMES,
        *[(F.col(f"a_v{i}") / F.col("a_expressed")).alias(f"s{i}") for i in range(1, g1 + 1)],
        (F.col("b_v1") / F.col("b_expressed")).alias("label"),
        basis_points(F.col("b_v1"), F.col("b_expressed")).alias("share_bp"),
        (F.pmod(F.col("a_registered"), F.lit(5)) == 0).alias("held_out"),
    )


def predict_round2_share(lines: DataFrame) -> DataFrame:
    """Fit a linear model of the round-2 slot-1 share on round-1 shares over
    training stations only and predict it, in basis points, for held-out
    stations.  The held-out mean absolute error is logged."""
    g1 = LAYOUTS[1].groups
    ex = round2_examples(lines)
    vec = VectorAssembler(inputCols=[f"s{i}" for i in range(1, g1 + 1)], outputCol="features").transform(ex)
    model = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=1e-6).fit(
        vec.filter(~F.col("held_out"))
    )
    pred = model.transform(vec.filter(F.col("held_out")))
    predicted = F.least(F.greatest(F.round(F.col("prediction") * 10000), F.lit(0)), F.lit(10000)).cast("bigint")
    out = pred.select(*KEY_NAMES, "share_bp", predicted.alias("predicted_bp"))
    mae = out.agg(F.avg(F.abs(F.col("predicted_bp") - F.col("share_bp")))).first()[0]
    log.warning("held-out mean absolute error: %s bp", mae)
    return out


def vote_transfer_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_transfer_estimate(election_lines(spark, data_dir))


def station_profile_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_profile_clusters(election_lines(spark, data_dir, rounds=(1,)), k=8)


def predict_round2_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_round2_share(election_lines(spark, data_dir))
