"""What the results say: totals, shares, ranks, leaders and margins by area.

Every analysis starts from distinct station lines (see
:func:`tally.operators.lines.station_lines`).  Candidate totals come from the
unpivoted slot rows and ballot totals from the lines themselves, each line
once, so station counts are never multiplied by the number of candidates.
Both are partial aggregations, so a department or commune holding a large
share of all stations is combined map-side before any shuffle.  Top-k
selections filter directly on ``row_number``, which Spark plans as a
per-partition group limit before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.counts import basis_points, exact_ratio
from tally.layout import KEY_NAMES
from tally.operators.lines import candidate_rows, key_columns, keyed_lines
from tally.plans.election import AREA_LEVELS, election_lines, wide_table

CANDIDATE = ["surname", "given_name"]


def candidate_totals(lines: DataFrame, area: list[str]) -> DataFrame:
    """Votes per round, area and candidate; 0 when every vote is null."""
    return (
        candidate_rows(lines)
        .groupBy("round_no", *area, *CANDIDATE)
        .agg(F.coalesce(F.sum("votes"), F.lit(0)).alias("votes"))
    )


def ballot_totals(lines: DataFrame, area: list[str]) -> DataFrame:
    """Station counts per round and area, each line counted once."""
    return lines.groupBy("round_no", *area).agg(
        F.count(F.lit(1)).alias("stations"),
        *[F.sum(c).alias(c) for c in ("registered", "abstentions", "voters", "blank", "spoiled", "expressed")],
    )


def candidate_totals_with_expressed(lines: DataFrame, area: list[str]) -> DataFrame:
    """Votes per round, area and candidate together with the area's total of
    expressed ballots, from one pass over the lines.

    Every slot row (named or not) is aggregated; each line's ``expressed``
    rides on its first slot only, so it is counted once per line.  Summing
    those parts over the area's candidates gives the area total; a window on
    the aggregated rows adds it, and unnamed slots are dropped after."""
    base = [c for c in lines.columns if c != "slots"]
    rows = lines.select(*base, F.inline("slots"))
    agg = rows.groupBy("round_no", *area, *CANDIDATE).agg(
        F.coalesce(F.sum("votes"), F.lit(0)).alias("votes"),
        F.sum(F.when(F.col("slot") == 1, F.col("expressed"))).alias("_expressed_part"),
    )
    in_area = Window.partitionBy("round_no", *area)
    return (
        agg.withColumn("expressed", F.sum("_expressed_part").over(in_area))
        .filter(F.col("surname").isNotNull())
        .drop("_expressed_part")
    )


def votes_by_area(lines: DataFrame, level: str = "department") -> DataFrame:
    """Each candidate's votes and share of expressed ballots per round and
    area, from a single aggregation over the lines."""
    area = AREA_LEVELS[level]
    totals = candidate_totals_with_expressed(lines, area)
    return totals.select(
        "round_no", *area, *CANDIDATE, "votes", "expressed",
        basis_points(F.col("votes"), F.col("expressed")).alias("share_bp"),
    )


def votes_all_levels(lines: DataFrame) -> DataFrame:
    """Candidate votes nationally and per department, constituency, commune
    and station in one result, with a ``level`` column.  A commune row leaves
    constituency null because a commune may span constituencies.

    Lines are totalled by station first, and the wider levels start from the
    totals of each commune's part in a constituency, which are far fewer."""
    stations = candidate_totals(lines, list(KEY_NAMES))
    parts = ["round_no", "department", "constituency", "commune", *CANDIDATE]
    communes = stations.groupBy(*parts).agg(F.sum("votes").alias("votes"))
    sets = [
        ["round_no", *CANDIDATE],
        ["round_no", "department", *CANDIDATE],
        ["round_no", "department", "constituency", *CANDIDATE],
        ["round_no", "department", "commune", *CANDIDATE],
    ]
    level = (
        F.when(F.grouping("department") == 1, "national")
        .when(F.grouping("constituency") == 0, "constituency")
        .when(F.grouping("commune") == 0, "commune")
        .otherwise("department")
    )
    wider = communes.groupingSets(sets, *parts).agg(F.sum("votes").alias("votes"), level.alias("level"))
    columns = ["round_no", "level", *KEY_NAMES, *CANDIDATE, "votes"]
    return wider.withColumn("station", F.lit(None).cast("string")).select(*columns).union(
        stations.withColumn("level", F.lit("station")).select(*columns))


def participation_rates(lines: DataFrame, level: str = "department") -> DataFrame:
    """Turnout and abstention over registered voters; blank, spoiled and
    expressed over voters; per round and area, each line once."""
    area = AREA_LEVELS[level]
    t = ballot_totals(lines, area)
    c = F.col
    return t.select(
        "round_no", *area, "stations", "registered", "voters", "abstentions", "blank", "spoiled", "expressed",
        basis_points(c("voters"), c("registered")).alias("turnout_bp"),
        basis_points(c("abstentions"), c("registered")).alias("abstention_bp"),
        basis_points(c("blank"), c("voters")).alias("blank_bp"),
        basis_points(c("spoiled"), c("voters")).alias("spoiled_bp"),
        basis_points(c("expressed"), c("voters")).alias("expressed_bp"),
    )


def rank_candidates(lines: DataFrame, level: str = "department") -> DataFrame:
    """Candidates ranked by votes within each round and area; ties share a
    rank and the next rank skips."""
    area = AREA_LEVELS[level]
    w = Window.partitionBy("round_no", *area).orderBy(F.desc("votes"))
    return candidate_totals(lines, area).select(
        "round_no", *area, *CANDIDATE, "votes", F.rank().over(w).cast("bigint").alias("rank"),
    )


def strongholds(lines: DataFrame, level: str = "department", k: int = 3) -> DataFrame:
    """Each candidate's ``k`` areas of highest share per round; exact ratio
    descending (nulls last), then area codes ascending."""
    area = AREA_LEVELS[level]
    shares = votes_by_area(lines, level)
    w = Window.partitionBy("round_no", *CANDIDATE).orderBy(
        exact_ratio(F.col("votes"), F.col("expressed")).desc_nulls_last(), *[F.asc(a) for a in area]
    )
    ranked = shares.withColumn("position", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("position") <= k).select(
        "round_no", *CANDIDATE, "position", *area, "votes", "expressed", "share_bp",
    )


def campaign_targets(lines: DataFrame, level: str = "department", k: int = 3) -> DataFrame:
    """Each candidate's ``k`` areas where it trails the local leader by the
    fewest votes (gap > 0), then area codes ascending."""
    area = AREA_LEVELS[level]
    totals = candidate_totals(lines, area)
    lead = Window.partitionBy("round_no", *area)
    gaps = totals.withColumn("leader_votes", F.max("votes").over(lead)).withColumn(
        "gap", F.col("leader_votes") - F.col("votes")
    ).filter(F.col("gap") > 0)
    w = Window.partitionBy("round_no", *CANDIDATE).orderBy(F.asc("gap"), *[F.asc(a) for a in area])
    ranked = gaps.withColumn("position", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("position") <= k).select(
        "round_no", *CANDIDATE, "position", *area, "votes", "leader_votes", "gap",
    )


def winner_by_area(lines: DataFrame, level: str = "commune") -> DataFrame:
    """The leading candidate(s) of every area and round, ties all named, when
    the leading total is above 0."""
    area = AREA_LEVELS[level]
    shares = votes_by_area(lines, level)
    top = F.max("votes").over(Window.partitionBy("round_no", *area))
    return (
        shares.withColumn("_top", top)
        .filter((F.col("votes") == F.col("_top")) & (F.col("_top") > 0))
        .select("round_no", *area, *CANDIDATE, "votes", "expressed", "share_bp")
    )


def national_totals(lines: DataFrame) -> DataFrame:
    """Each candidate's national votes, share of expressed ballots and rank."""
    shares = votes_by_area(lines, "national")
    w = Window.partitionBy("round_no").orderBy(F.desc("votes"))
    return shares.select(
        "round_no", *CANDIDATE, "votes", "share_bp", F.rank().over(w).cast("bigint").alias("rank"),
    )


def first_round_qualifiers(lines: DataFrame) -> DataFrame:
    """Outcome of a first round: a candidate with more than half of the
    expressed ballots is elected; otherwise the leader(s) and, if the lead is
    not shared, everyone tied for second go through."""
    everyone = Window.partitionBy("round_no")
    shares = votes_by_area(lines, "national")
    w = Window.partitionBy("round_no").orderBy(F.desc("votes"))
    ranked = shares.select(
        "round_no", *CANDIDATE, "votes", "expressed", "share_bp",
        F.rank().over(w).alias("_rank"),
    ).withColumn("_elected", F.coalesce(F.col("votes") * 2 > F.col("expressed"), F.lit(False)))
    ranked = ranked.withColumn("_any_elected", F.max(F.col("_elected").cast("int")).over(everyone))
    picked = ranked.filter(
        F.when(F.col("_any_elected") == 1, F.col("_elected")).otherwise(F.col("_rank") <= 2)
    )
    return picked.select(
        *CANDIDATE, "votes", "share_bp",
        F.when(F.col("_elected"), "elected").otherwise("qualified").alias("outcome"),
    )


def _top_two(totals: DataFrame, area: list[str]) -> DataFrame:
    """Per round and area: leader name and votes, runner-up votes, number of
    candidates.  Ties are broken by surname, then given name."""
    w = Window.partitionBy("round_no", *area).orderBy(
        F.desc("votes"), F.asc_nulls_first("surname"), F.asc_nulls_first("given_name")
    )
    ranked = totals.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= 2)
    return ranked.groupBy("round_no", *area).agg(
        F.max(F.when(F.col("_pos") == 1, F.col("surname"))).alias("leader_surname"),
        F.max(F.when(F.col("_pos") == 1, F.col("given_name"))).alias("leader_given_name"),
        F.max(F.when(F.col("_pos") == 1, F.col("votes"))).alias("leader_votes"),
        F.max(F.when(F.col("_pos") == 2, F.col("votes"))).alias("second_votes"),
        F.count(F.lit(1)).alias("_candidates"),
        F.max("expressed").alias("expressed"),
    )


def victory_margin(lines: DataFrame, level: str = "department") -> DataFrame:
    """Per round and area: the leader, the runner-up's votes and the margin in
    votes and in basis points of expressed ballots."""
    area = AREA_LEVELS[level]
    top = _top_two(candidate_totals_with_expressed(lines, area), area)
    margin = F.col("leader_votes") - F.col("second_votes")
    return top.select(
        "round_no", *area, "leader_surname", "leader_given_name", "leader_votes", "second_votes",
        margin.alias("margin"), basis_points(margin, F.col("expressed")).alias("margin_bp"),
    )


def close_contests(lines: DataFrame, level: str = "commune", threshold_bp: int = 100) -> DataFrame:
    """Areas where the two leading candidates finished within ``threshold_bp``
    basis points of expressed ballots of each other."""
    area = AREA_LEVELS[level]
    top = _top_two(candidate_totals_with_expressed(lines, area), area)
    margin_bp = basis_points(F.col("leader_votes") - F.col("second_votes"), F.col("expressed"))
    return (
        top
        .select("round_no", *area, "leader_votes", "second_votes", "expressed", margin_bp.alias("margin_bp"),
                "_candidates")
        .filter((F.col("_candidates") >= 2) & (F.col("expressed") > 0) & (F.col("margin_bp") <= threshold_bp))
        .drop("_candidates")
    )


def round_swing(lines: DataFrame, level: str = "department") -> DataFrame:
    """Change of each candidate's share between rounds per area, for
    candidates with slot rows in the area in both rounds."""
    area = AREA_LEVELS[level]
    shares = votes_by_area(lines, level)
    r1 = shares.filter(F.col("round_no") == 1).select(*area, *CANDIDATE, F.col("share_bp").alias("share_r1_bp"))
    r2 = shares.filter(F.col("round_no") == 2).select(*area, *CANDIDATE, F.col("share_bp").alias("share_r2_bp"))
    cond = [r1[a] == r2[a] for a in area] + [r1[c].eqNullSafe(r2[c]) for c in CANDIDATE]
    joined = r1.join(r2, cond, "inner")
    return joined.select(
        *[r1[a] for a in area], *[r1[c] for c in CANDIDATE], "share_r1_bp", "share_r2_bp",
        (F.col("share_r2_bp") - F.col("share_r1_bp")).alias("change_bp"),
    )


def turnout_change(lines: DataFrame, level: str = "department") -> DataFrame:
    """Turnout per area in each round and its change between rounds."""
    area = AREA_LEVELS[level]
    rates = participation_rates(lines, level)
    r1 = rates.filter(F.col("round_no") == 1).select(*area, F.col("turnout_bp").alias("turnout_r1_bp"))
    r2 = rates.filter(F.col("round_no") == 2).select(*area, F.col("turnout_bp").alias("turnout_r2_bp"))
    return r1.join(r2, area, "full_outer").select(
        *area, "turnout_r1_bp", "turnout_r2_bp",
        (F.col("turnout_r2_bp") - F.col("turnout_r1_bp")).alias("change_bp"),
    )


def registration_drift(lines: DataFrame) -> DataFrame:
    """Stations whose registered count differs between rounds or that appear
    in one round only.  Within a round, disagreeing lines give the smallest."""
    keys = list(KEY_NAMES)
    reg = lines.groupBy("round_no", *keys).agg(F.min("registered").alias("registered"))
    r1 = reg.filter(F.col("round_no") == 1).select(*keys, F.col("registered").alias("registered_r1"),
                                                    F.lit(True).alias("_in1"))
    r2 = reg.filter(F.col("round_no") == 2).select(*keys, F.col("registered").alias("registered_r2"),
                                                    F.lit(True).alias("_in2"))
    both = r1.join(r2, keys, "full_outer")
    differs = ~F.col("registered_r1").eqNullSafe(F.col("registered_r2"))
    return both.filter(differs).select(*keys, "registered_r1", "registered_r2")


def split_communes(lines: DataFrame) -> DataFrame:
    """Communes (department and commune code) whose stations belong to more
    than one constituency, with the number of constituencies and stations."""
    return (
        lines.groupBy("department", "commune")
        .agg(F.countDistinct("constituency").alias("constituencies"),
             F.countDistinct("station").alias("stations"))
        .filter(F.col("constituencies") >= 2)
    )


def share_pivot(lines: DataFrame, slots: int = 12, level: str = "department") -> DataFrame:
    """One row per area with each slot's share of expressed ballots as a
    column ``share_sNN_bp``: a grid read straight off the line arrays."""
    area = AREA_LEVELS[level]
    sums = [F.sum(F.col("slots")[i]["votes"]).alias(f"_v{i + 1}") for i in range(slots)]
    agg = lines.groupBy(*area).agg(F.sum("expressed").alias("expressed"), *sums)
    return agg.select(
        *area, "expressed",
        *[basis_points(F.coalesce(F.col(f"_v{s}"), F.lit(0)), F.col("expressed")).alias(f"share_s{s:02d}_bp")
          for s in range(1, slots + 1)],
    )


def station_shares(lines: DataFrame) -> DataFrame:
    """Candidate rows with a share: expressed > 0 and non-null votes."""
    return candidate_rows(lines).filter((F.col("expressed") > 0) & F.col("votes").isNotNull())


def share_distribution(lines: DataFrame, buckets: int = 20) -> DataFrame:
    """Histogram of each candidate's station shares in ``100/buckets``-point
    buckets; a 100% share falls in the top bucket."""
    b = F.least(F.call_function("div", F.col("votes") * buckets, F.col("expressed")), F.lit(buckets - 1))
    return (
        station_shares(lines)
        .groupBy(*CANDIDATE, b.cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("stations"))
    )


def top_stations(lines: DataFrame, k: int = 5) -> DataFrame:
    """Each candidate's ``k`` station lines of highest share, ties broken by
    the codes then expressed ascending."""
    shares = station_shares(lines)
    w = Window.partitionBy(*CANDIDATE).orderBy(
        exact_ratio(F.col("votes"), F.col("expressed")).desc(), *[F.asc(k_) for k_ in KEY_NAMES], F.asc("expressed")
    )
    ranked = shares.withColumn("position", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("position") <= k).select(
        *CANDIDATE, "position", *KEY_NAMES, "votes", "expressed",
        basis_points(F.col("votes"), F.col("expressed")).alias("share_bp"),
    )


def abstention_ranking(lines: DataFrame, level: str = "department") -> DataFrame:
    """Areas ranked by abstention rate per round, highest first; a null rate
    ranks after all others."""
    area = AREA_LEVELS[level]
    t = ballot_totals(lines, area)
    w = Window.partitionBy("round_no").orderBy(exact_ratio(F.col("abstentions"), F.col("registered")).desc_nulls_last())
    return t.select(
        "round_no", *area, "abstentions", "registered",
        basis_points(F.col("abstentions"), F.col("registered")).alias("abstention_bp"),
        F.rank().over(w).cast("bigint").alias("rank"),
    )


def invalid_ballot_hotspots(lines: DataFrame, level: str = "commune", k: int = 10) -> DataFrame:
    """Per round, the ``k`` areas with the highest share of blank and spoiled
    ballots among voters."""
    area = AREA_LEVELS[level]
    t = ballot_totals(lines, area).filter(F.col("voters") != 0)
    invalid = F.coalesce(F.col("blank"), F.lit(0)) + F.coalesce(F.col("spoiled"), F.lit(0))
    w = Window.partitionBy("round_no").orderBy(
        exact_ratio(invalid, F.col("voters")).desc_nulls_last(), *[F.asc(a) for a in area]
    )
    ranked = t.withColumn("position", F.row_number().over(w).cast("bigint")).filter(F.col("position") <= k)
    return ranked.select(
        "round_no", "position", *area, "blank", "spoiled", "voters",
        basis_points(invalid, F.col("voters")).alias("invalid_bp"),
    )


def turnout_outliers(lines: DataFrame, level: str = "department", z_limit: float = 3.0) -> DataFrame:
    """Station lines whose turnout lies more than ``z_limit`` population
    standard deviations from their area's mean.  The area statistics are an
    aggregation joined back, so a large area is never one window partition."""
    area = AREA_LEVELS[level]
    t = lines.filter((F.col("registered") > 0) & F.col("voters").isNotNull()).select(
        "round_no", *KEY_NAMES, (F.col("voters") / F.col("registered")).alias("turnout")
    )
    stats = t.groupBy("round_no", *area).agg(
        F.avg("turnout").alias("dept_mean"), F.stddev_pop("turnout").alias("dept_std")
    )
    z = (F.col("turnout") - F.col("dept_mean")) / F.col("dept_std")
    return (
        t.join(stats, ["round_no", *area])
        .filter(F.col("dept_std") > 0)
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > z_limit)
        .select("round_no", *KEY_NAMES, "turnout", "dept_mean", "dept_std", "z")
    )


def share_quantiles_approx(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each candidate's station
    shares (rank error about ``1/accuracy`` of the count), with the exact count."""
    q = F.percentile_approx(F.col("votes") / F.col("expressed"), [0.1, 0.5, 0.9], accuracy)
    return (
        station_shares(lines)
        .groupBy(*CANDIDATE)
        .agg(F.count(F.lit(1)).alias("stations"), q.alias("_q"))
        .select(*CANDIDATE, "stations", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"))
    )


def distinct_stations_approx(keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations per round and department with a
    HyperLogLog++ sketch (relative standard deviation ``rsd``)."""
    station = F.struct("constituency", "commune", "station")
    return keyed.groupBy("round_no", "department").agg(
        F.approx_count_distinct(station, rsd).alias("stations_approx")
    )


def _candidate_pairs(items: Column) -> Column:
    """Every two elements of an array of candidates, the smaller by (surname,
    given name) first and a missing given name before all others."""
    def key(e: Column) -> Column:
        return F.struct(e["surname"], e["given_name"].isNotNull(), e["given_name"])

    return F.flatten(F.transform(items, lambda a: F.transform(
        F.filter(items, lambda b: key(a) < key(b)), lambda b: F.struct(a.alias("a"), b.alias("b")))))


PAIR = ["surname_a", "given_name_a", "surname_b", "given_name_b"]


def share_correlations(lines: DataFrame) -> DataFrame:
    """Pearson correlation of station shares for every unordered pair of
    candidates, over lines where both have a share; ``a`` is the smaller
    candidate by (surname, given name).

    Pairs are formed inside each line's slots, where the lowest slot naming a
    candidate counts.  A pair without a common line has 0 stations, and the
    correlation is null where either share is constant."""
    def same(e: Column, o: Column) -> Column:
        return (e["surname"] == o["surname"]) & e["given_name"].eqNullSafe(o["given_name"])

    slots = F.col("slots")
    first = F.filter(slots, lambda e, i: e["surname"].isNotNull() & ~F.exists(F.slice(slots, 1, i), lambda o: same(e, o)))
    shares = F.transform(F.filter(first, lambda e: (F.col("expressed") > 0) & e["votes"].isNotNull()), lambda e: F.struct(
        e["surname"].alias("surname"), e["given_name"].alias("given_name"), (e["votes"] / F.col("expressed")).alias("share")))
    named = [F.col(f"{k}.{c}").alias(f"{c}_{k}") for k in "ab" for c in CANDIDATE]
    both = lines.select(F.inline(_candidate_pairs(shares))).select(*named, F.col("a.share").alias("x"), F.col("b.share").alias("y"))
    spread = F.stddev_pop("x") * F.stddev_pop("y")
    found = both.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("stations"), F.try_divide(F.covar_pop("x", "y"), spread).alias("correlation"))
    listed = candidate_rows(lines).select(*CANDIDATE).distinct().agg(F.collect_list(F.struct(*CANDIDATE)).alias("all"))
    pairs = listed.select(F.inline(_candidate_pairs(F.col("all")))).select(*named)
    match = [pairs[c].eqNullSafe(found[c]) for c in PAIR]
    return pairs.join(found, match, "left").select(*[pairs[c] for c in PAIR], F.coalesce("stations", F.lit(0)).alias("stations"), "correlation")


# Jobs over the landed wide tables in ``data_dir``.

def _lines(spark: SparkSession, data_dir: str, rounds=(1, 2)) -> DataFrame:
    return election_lines(spark, data_dir, rounds)


def votes_by_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return votes_by_area(_lines(spark, data_dir), "department")


def votes_all_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return votes_all_levels(_lines(spark, data_dir))


def participation_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return participation_rates(_lines(spark, data_dir), "department")


def participation_by_constituency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnout and ballot rates per round and constituency, the level at
    which campaigns are organised."""
    return participation_rates(_lines(spark, data_dir), "constituency")


def rank_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_candidates(_lines(spark, data_dir), "department")


def strongholds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strongholds(_lines(spark, data_dir), "department", k=3)


def campaign_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_targets(_lines(spark, data_dir), "department", k=3)


def winner_by_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return winner_by_area(_lines(spark, data_dir), "commune")


def national_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return national_totals(_lines(spark, data_dir))


def first_round_qualifiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_round_qualifiers(_lines(spark, data_dir, rounds=(1,)))


def victory_margin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return victory_margin(_lines(spark, data_dir), "department")


def close_contests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_contests(_lines(spark, data_dir), "commune", threshold_bp=100)


def round_swing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_swing(_lines(spark, data_dir), "department")


def turnout_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnout_change(_lines(spark, data_dir), "department")


def registration_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registration_drift(_lines(spark, data_dir))


def split_communes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_communes(_lines(spark, data_dir, rounds=(1,)))


def share_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_pivot(_lines(spark, data_dir, rounds=(1,)), slots=12)


def share_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_distribution(_lines(spark, data_dir, rounds=(1,)))


def top_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_stations(_lines(spark, data_dir, rounds=(1,)), k=5)


def abstention_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return abstention_ranking(_lines(spark, data_dir), "department")


def invalid_ballot_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_ballot_hotspots(_lines(spark, data_dir), "commune", k=10)


def turnout_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnout_outliers(_lines(spark, data_dir), "department", z_limit=3.0)


def share_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_quantiles_approx(_lines(spark, data_dir, rounds=(1,)))


def distinct_stations_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = []
    for r in (1, 2):
        wide = keyed_lines(wide_table(spark, data_dir, r))
        frames.append(wide.select(F.lit(r).cast("int").alias("round_no"), *key_columns(wide)))
    return distinct_stations_approx(frames[0].unionByName(frames[1]))


def share_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_correlations(_lines(spark, data_dir, rounds=(1,)))
