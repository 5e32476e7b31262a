import duckdb
import pytest
from pyspark.sql import functions as F

from tally.plans import results, results_sql
from tally.plans.election import election_lines


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("wide_r1", "wide_r2", "departments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return election_lines(spark, odd_dir)


@pytest.mark.parametrize(
    "job, sql",
    [
        (lambda l: results.votes_by_area(l, "department"), results_sql.VOTES_BY_DEPARTMENT_SQL),
        (lambda l: results.participation_rates(l, "department"), results_sql.PARTICIPATION_BY_DEPARTMENT_SQL),
        (lambda l: results.participation_rates(l, "constituency"), results_sql.PARTICIPATION_BY_CONSTITUENCY_SQL),
        (lambda l: results.rank_candidates(l, "department"), results_sql.CANDIDATE_RANK_BY_DEPARTMENT_SQL),
        (results.national_totals, results_sql.NATIONAL_TOTALS_SQL),
        (results.votes_all_levels, results_sql.VOTES_ALL_LEVELS_SQL),
        (results.turnout_change, results_sql.TURNOUT_CHANGE_BY_DEPARTMENT_SQL),
        (results.registration_drift, results_sql.REGISTRATION_DRIFT_SQL),
        (lambda l: results.split_communes(l.filter("round_no = 1")), results_sql.SPLIT_COMMUNES_SQL),
        (lambda l: results.share_distribution(l.filter("round_no = 1")), results_sql.SHARE_HISTOGRAM_SQL),
        (results.abstention_ranking, results_sql.ABSTENTION_RANKING_SQL),
        (results.invalid_ballot_hotspots, results_sql.INVALID_BALLOT_HOTSPOTS_SQL),
        (lambda l: results.strongholds(l, "department", 3), results_sql.STRONGHOLDS_SQL),
        (lambda l: results.campaign_targets(l, "department", 3), results_sql.CAMPAIGN_TARGETS_SQL),
        (lambda l: results.victory_margin(l, "department"), results_sql.VICTORY_MARGIN_SQL),
        (lambda l: results.round_swing(l, "department"), results_sql.ROUND_SWING_SQL),
        (lambda l: results.share_pivot(l.filter("round_no = 1"), 12), results_sql.SHARE_GRID_SQL),
        (lambda l: results.top_stations(l.filter("round_no = 1"), 5), results_sql.TOP_STATIONS_SQL),
    ],
)
def test_analyses_match_sql(lines, odd_dir, job, sql):
    assert norm(job(lines).collect()) == norm(duck(odd_dir, sql))


def brute_lines(spark, data_dir):
    """Candidate rows and line totals computed row by row in Python."""
    import re

    def num(v):
        if v is None:
            return None
        t = v.strip()
        return int(t) if re.fullmatch(r"[0-9]+", t) else None

    out = []
    for r, groups in ((1, 12), (2, 2)):
        wide = spark.read.parquet(f"{data_dir}/wide_r{r}.parquet").toPandas()
        wide = wide.dropna(subset=["dept_code", "circ_code", "commune_code", "station_code"])
        wide = wide.astype(object).where(wide.notna(), None).drop_duplicates()
        for row in wide.itertuples(index=False):
            d = row._asdict()
            cands = [(d[f"g{s:02d}_surname"], d[f"g{s:02d}_given_name"], num(d[f"g{s:02d}_votes"]))
                     for s in range(1, groups + 1)]
            out.append((r, d["dept_code"], d["commune_code"], num(d["expressed"]), cands))
    return out


def test_winners_and_margins_match_brute_force(spark, odd_dir, lines):
    data = brute_lines(spark, odd_dir)
    votes, expressed = {}, {}
    for r, dept, commune, exp, cands in data:
        area = (r, dept, commune)
        # A total over only nulls stays null, as in SQL.
        if exp is not None or area not in expressed:
            expressed[area] = (expressed.get(area) or 0) + exp if exp is not None else expressed.get(area)
        for sur, given, v in cands:
            if sur is not None:
                votes.setdefault(area, {}).setdefault((sur, given), 0)
                votes[area][(sur, given)] += v or 0
    want = set()
    for area, per in votes.items():
        top = max(per.values())
        if top > 0:
            for (sur, given), v in per.items():
                if v == top:
                    e = expressed[area]
                    want.add((*area, sur, given, v, e, (20000 * v + e) // (2 * e) if e else None))
    got = {tuple(r) for r in results.winner_by_area(lines, "commune").collect()}
    assert got == want
    close = results.close_contests(lines, "commune", 100).collect()
    for row in close:
        per = sorted(votes[(row.round_no, row.department, row.commune)].values(), reverse=True)
        assert (row.leader_votes, row.second_votes) == (per[0], per[1])
        assert row.margin_bp <= 100 and row.expressed > 0


def test_top_k_selections(lines):
    strong = results.strongholds(lines, "department", 3)
    assert strong.groupBy("round_no", "surname", "given_name").count().filter("count > 3").count() == 0
    top = results.top_stations(lines.filter("round_no = 1"), 5).collect()
    by_cand = {}
    for r in top:
        by_cand.setdefault((r.surname, r.given_name), []).append(r)
    for rows in by_cand.values():
        ratios = [r.votes / r.expressed for r in sorted(rows, key=lambda r: r.position)]
        assert ratios == sorted(ratios, reverse=True) and len(rows) <= 5
    targets = results.campaign_targets(lines, "department", 3).collect()
    assert all(t.gap > 0 and t.leader_votes - t.votes == t.gap for t in targets)


def test_all_levels_add_up_to_national(lines):
    levels = results.votes_all_levels(lines)
    sums = levels.groupBy("round_no", "level").agg(F.sum("votes").alias("v")).collect()
    per_round = {}
    for r in sums:
        per_round.setdefault(r.round_no, set()).add(r.v)
    assert all(len(v) == 1 for v in per_round.values())
    assert {r.level for r in sums} == {"national", "department", "constituency", "commune", "station"}


def test_qualifiers_follow_the_rule(lines):
    nat = results.national_totals(lines.filter("round_no = 1")).collect()
    out = results.first_round_qualifiers(lines.filter("round_no = 1")).collect()
    ranks = sorted({r.votes for r in nat}, reverse=True)
    assert {r.outcome for r in out} <= {"elected", "qualified"}
    if out[0].outcome == "qualified":
        leaders = [r for r in nat if r.votes == ranks[0]]
        expected = leaders if len(leaders) > 1 else [r for r in nat if r.votes in ranks[:2]]
        assert {(r.surname, r.given_name) for r in out} == {(r.surname, r.given_name) for r in expected}


def test_correlations_are_symmetric_and_bounded(lines):
    got = results.share_correlations(lines.filter("round_no = 1")).collect()
    assert got, "expected candidate pairs"
    for r in got:
        assert (r.surname_a, r.given_name_a or "") < (r.surname_b, r.given_name_b or "") or r.surname_a < r.surname_b
        assert r.correlation is None or -1.0000001 <= r.correlation <= 1.0000001


def test_approximate_counts_are_close(spark, odd_dir):
    from tally.plans.results import distinct_stations_approx_job

    approx = {(r.round_no, r.department): r.stations_approx for r in distinct_stations_approx_job(spark, odd_dir).collect()}
    lines = election_lines(spark, odd_dir)
    exact = {(r.round_no, r.department): r["n"] for r in
             lines.groupBy("round_no", "department").agg(
                 F.countDistinct("constituency", "commune", "station").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_region_rollups_match_sql(spark, lines, odd_dir):
    from tally.plans import regions
    from tally.sources.tables import load_table

    deps = load_table(spark, odd_dir, "departments")
    got = regions.votes_by_region(lines, deps).collect()
    assert norm(got) == norm(duck(odd_dir, results_sql.VOTES_BY_REGION_SQL))
    got = regions.constituency_counts(lines, deps).collect()
    assert norm(got) == norm(duck(odd_dir, results_sql.CONSTITUENCY_COUNTS_SQL))


def test_label_mismatches_find_padded_labels(spark, odd_dir):
    from tally.plans import regions
    from tally.plans.election import wide_table
    from tally.sources.tables import load_table

    deps = load_table(spark, odd_dir, "departments")
    got = regions.department_label_mismatches(wide_table(spark, odd_dir, 1), deps, 1).collect()
    ref = {r.dept_code: r.dept_label for r in deps.collect()}
    assert got and all(r.delivered_label != ref.get(r.dept_code) for r in got)
    assert any(r.delivered_label is not None and r.delivered_label.rstrip() == ref.get(r.dept_code) for r in got)
