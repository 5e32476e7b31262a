"""Merging corrected rows, quarantining bad lines, and the models' promises."""

import os
import re
from collections import Counter, defaultdict

import pytest

from tally.layout import  LONG_SCHEMA
from tally.plans.election import election_lines
from tally.plans.models import predict_round2_share, round2_examples, station_profile_clusters, vote_transfer_estimate
from tally.plans.polls import ConflictingRows, merge_long
from tally.sources.tables import read_current


def long_rows(spark, votes):
    """Made-up long rows: one per (station, slot) with its votes."""
    rows = [(1, "01", "01", "001", station, *[10] * 6, f"S{slot}", None, n, slot) for (station, slot), n in votes]
    return spark.createDataFrame(rows, LONG_SCHEMA + ", slot int")


def test_merge_updates_inserts_and_keeps(spark, scratch):
    table = f"{scratch}/long"
    stored = lambda: sorted((r.station, r.slot, r.votes) for r in read_current(spark, table).collect())
    merge_long(spark, table, long_rows(spark, [(("0001", 1), 5), (("0001", 2), 6), (("0002", 1), 7)]))
    correction = long_rows(spark, [(("0001", 2), None), (("0003", 1), 9), (("0003", 1), 9)])
    want = [("0001", 1, 5), ("0001", 2, None), ("0002", 1, 7), ("0003", 1, 9)]
    for _ in range(2):
        merge_long(spark, table, correction)
        assert stored() == want
    with pytest.raises(ConflictingRows):
        merge_long(spark, table, long_rows(spark, [(("0001", 1), 1), (("0001", 1), 2)]))
    assert stored() == want


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return election_lines(spark, os.path.join(data_root, "sf0.01")).cache()


def test_second_round_shares_of_held_out_stations(lines):
    rows = predict_round2_share(lines).collect()
    held_out = round2_examples(lines).filter("held_out").collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted((*tuple(r)[:4], r.share_bp) for r in held_out)
    assert all(0 <= r.predicted_bp <= 10_000 for r in rows)
    assert sum(abs(r.predicted_bp - r.share_bp) for r in rows) <= 400 * len(rows)


def test_vote_transfers_share_out_every_choice(lines):
    shares = defaultdict(list)
    for r in vote_transfer_estimate(lines).collect():
        shares[r.from_choice].append(r.fraction)
    assert len(shares) == 14
    assert all(len(f) == 4 and min(f) >= 0 and sum(f) == pytest.approx(1) for f in shares.values())
    assert vote_transfer_estimate(lines.limit(0)).collect() == []


def test_clusters_hold_alike_stations(lines):
    first = lines.filter("round_no = 1")
    usable = first.filter("expressed > 0 AND forall(slots, s -> s.votes IS NOT NULL)")
    found = station_profile_clusters(first, k=4)
    assert Counter(tuple(r)[:4] for r in found.collect()) == Counter(tuple(r) for r in usable.select("department", "constituency", "commune", "station").collect())
    # Stations lie closer to their cluster's mean share than to the mean of all.
    share = usable.selectExpr("department", "constituency", "commune", "station", "inline(transform(slots, s -> struct(s.slot as slot, s.votes / expressed as share)))")
    both = share.join(found, ["department", "constituency", "commune", "station"])
    within = both.groupBy("cluster", "slot").agg({"share": "var_pop", "*": "count"}).selectExpr("sum(`var_pop(share)` * `count(1)`)").first()[0]
    overall = both.groupBy("slot").agg({"share": "var_pop", "*": "count"}).selectExpr("sum(`var_pop(share)` * `count(1)`)").first()[0]
    assert within < overall
