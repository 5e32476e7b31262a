"""Topic-record jobs checked against plain Python over the same records."""

import csv
import re

import pytest

from tally.plans import polls
from tally.sources.tables import load_table

TOPIC_ROUND = {"r1_station_records": 1, "r2_station_records": 2}


def decode(value: bytes):
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    fields = next(csv.reader([text], delimiter=",", quotechar='"', escapechar="\\"))
    return [f.strip() or None for f in fields]


def num(v):
    return int(v) if v is not None and re.fullmatch(r"[0-9]+", v) else None


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    recs = load_table(spark, odd_dir, "topic_records")
    dels = load_table(spark, odd_dir, "deliveries")
    return recs, dels, recs.toPandas(), dels.toPandas()


def parsed(pdf, dels):
    poll = dict(zip(dels.delivery_id, dels.poll_no))
    out = []
    for r in pdf.itertuples(index=False):
        headers = {h["key"]: h["value"] for h in r.headers}
        did = int(headers["delivery.id"]) if "delivery.id" in headers else None
        fields = decode(r.value)
        out.append((r, did, poll.get(did), fields))
    return out


def test_latest_station_results_matches_python(tables):
    recs, dels, pdf, dpdf = tables
    best = {}
    for r, did, poll, f in parsed(pdf, dpdf):
        if f is None or len(f) < 19 or any(f[i] is None for i in (0, 2, 4, 6)):
            continue
        key = (TOPIC_ROUND[r.topic], f[0], f[2], f[4], f[6])
        order = (poll if poll is not None else -1, r.timestamp, r.partition, r.offset)
        counts = tuple(num(f[i]) for i in (7, 8, 10, 12, 15, 18))
        if key not in best or order > best[key][0]:
            best[key] = (order, (poll, did, *counts))
    want = {k: v[1] for k, v in best.items()}
    got = {tuple(r[:5]): tuple(r[5:]) for r in polls.latest_station_results(recs, dels).collect()}
    assert got == want


def test_republished_and_audit_match_python(tables):
    recs, dels, pdf, dpdf = tables
    groups = {}
    for r, did, poll, f in parsed(pdf, dpdf):
        groups.setdefault((r.topic, did, bytes(r.value)), []).append(r.timestamp)
    want = {k: len(v) for k, v in groups.items() if len(v) > 1}
    got = {(r.topic, r.delivery_id, bytes(r.value)): r.copies for r in polls.republished_records(recs).collect()}
    assert got == want
    audit = {r.delivery_id: (r.records, r.stations) for r in polls.delivery_audit(dels, recs).collect()}
    for did in dpdf.delivery_id:
        mine = [(r, f) for r, d, p, f in parsed(pdf, dpdf) if d == did]
        keys = {(f[0], f[2], f[4], f[6]) for _, f in mine
                if f is not None and len(f) >= 7 and all(f[i] is not None for i in (0, 2, 4, 6))}
        assert audit[did] == (len(mine), len(keys))


def test_late_records_match_python(tables):
    recs, dels, pdf, dpdf = tables
    rows = [(r, p) for r, d, p, f in parsed(pdf, dpdf) if p is not None]
    starts = {}
    for r, p in rows:
        starts[(r.topic, p)] = min(starts.get((r.topic, p), r.timestamp), r.timestamp)
    want = set()
    for r, p in rows:
        later = [t for (topic, q), t in starts.items() if topic == r.topic and q > p]
        if later and r.timestamp > min(later):
            want.add((r.topic, r.partition, r.offset))
    got = {(r.topic, r.partition, r.offset) for r in polls.late_records(recs, dels).collect()}
    assert got == want


def test_decode_matches_python_csv(tables):
    from tally.layout import ROUND2
    from tally.sources.topics import decoded_records

    recs, dels, pdf, dpdf = tables
    names = ROUND2.column_names()
    got = {(r.partition, r.offset): tuple(r[n] for n in names)
           for r in decoded_records(recs, 2).select("partition", "offset", *names).collect()}
    for r in pdf[pdf.topic == "r2_station_records"].itertuples(index=False):
        f = decode(r.value)
        want = tuple((f + [None] * 35)[:35]) if f is not None else (None,) * 35
        assert got[(r.partition, r.offset)] == want


def test_poll_coverage_matches_python(tables):
    recs, dels, pdf, dpdf = tables
    keys = {}
    for r, did, poll, f in parsed(pdf, dpdf):
        if poll is None or f is None or len(f) < 7 or any(f[i] is None for i in (0, 2, 4, 6)):
            continue
        keys.setdefault((TOPIC_ROUND[r.topic], poll), set()).add((f[0], f[2], f[4], f[6]))
    final = {rnd: max(p for (r2, p) in keys if r2 == rnd) for rnd, _ in keys}
    want = {}
    for (rnd, poll), ks in keys.items():
        fin = keys[(rnd, final[rnd])]
        depts = {k[0] for k in ks} | {k[0] for k in fin}
        for d in depts:
            n = len({k for k in ks if k[0] == d})
            m = len({k for k in fin if k[0] == d})
            want[(rnd, poll, d)] = (n, m, (20000 * n + m) // (2 * m) if m else None)
    got = {(r.round_no, r.poll_no, r.department): (r.stations, r.final_stations, r.coverage_bp)
           for r in polls.poll_coverage(recs, dels).collect()}
    assert got == want
