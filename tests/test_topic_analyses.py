"""Schema inference, reconciliation, the timeline and the projection against
plain Python over the odd tables."""

import csv
import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tally.plans.history import results_at, station_history, station_history_job
from tally.plans.projection import poll_stations, project_final_result, project_final_result_job, projection_errors
from tally.plans.reconcile import reconcile_file_topic_job
from tally.plans.record_schema import infer_record_schema, infer_record_schema_job, typed_records
from tally.plans.standings import standings_timeline_job

SLOTS = {1: 12, 2: 2}


def fields_of(value):
    """A record's trimmed fields, None for an empty one; None if it is not UTF-8."""
    try:
        text = bytes(value).decode()
    except UnicodeDecodeError:
        return None
    row = next(csv.reader([text], escapechar="\\", doublequote=False), [""])
    return [f.strip() or None for f in row]


def number(text):
    return int(text) if text and re.fullmatch("[0-9]+", text) else 0


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = os.path.join(data_root, "odd")
    polls = {r.delivery_id: (r.round_no, r.poll_no) for r in spark.read.parquet(f"{folder}/deliveries.parquet").collect()}
    records = []
    for r in spark.read.parquet(f"{folder}/topic_records.parquet").collect():
        sent = next((bytes(h.value).decode() for h in r.headers or [] if h.key == "delivery.id"), None)
        records.append((r, fields_of(r.value), polls.get(int(sent)) if sent else None))
    return folder, records


def test_schema_of_odd_records(spark, odd):
    folder, records = odd
    values, width = defaultdict(list), defaultdict(int)
    for r, fields, _ in records:
        if fields is not None:
            width[r.topic] = max(width[r.topic], len(fields))
            for i, f in enumerate(fields):
                values[r.topic, i].append(f)

    def kind(found):
        found = [f for f in found if f is not None]
        whole = [re.fullmatch("-?(0|[1-9][0-9]*)", f) is not None and -(2**63) <= int(f) < 2**63 for f in found]
        if found and all(whole):
            return "bigint"
        return "double" if found and all(w or re.fullmatch(r"-?(0|[1-9][0-9]*)\.[0-9]+", f) for w, f in zip(whole, found)) else "string"

    want = sorted((t, i, f"_c{i}", kind(values[t, i])) for t in width for i in range(width[t]))
    assert sorted(tuple(r) for r in infer_record_schema_job(spark, folder).collect()) == want


def test_schema_by_single_values(spark):
    texts = [b"1,1,-0,01,7", b"2,2.5,3,1,", b'-3,1,"4",1,"1,5",x', b"\xff,a", b"9223372036854775807,1,1,1", b"1"]
    records = spark.createDataFrame([("t", t) for t in texts] + [("u", b"9223372036854775808"), ("w", b"\xff")], "topic string, value binary")
    fields = infer_record_schema(records)
    assert {(r.topic, r.position): r.type for r in fields.collect()} == {
        ("t", 0): "bigint", ("t", 1): "double", ("t", 2): "bigint", ("t", 3): "string", ("t", 4): "string", ("t", 5): "string", ("u", 0): "string"}
    table = typed_records(records, fields, "t")
    assert [t for _, t in table.dtypes] == ["bigint", "double", "bigint", "string", "string", "string"] and table.count() == 5


def test_reconciliation_of_odd_tables(spark, odd):
    folder, records = odd
    sides = {}
    for r in (1, 2):
        last = max(d[1] for _, _, d in records if d and d[0] == r)
        wide = spark.read.parquet(f"{folder}/wide_r{r}.parquet").collect()
        filed = {tuple((f or "").strip() or None for f in row) for row in wide}
        sent = {tuple(f) if f is not None else (None, bytes(m.value)) for m, f, d in records if d == (r, last)}
        for name, lines in (("matched", filed & sent), ("file_only", filed - sent), ("topic_only", sent - filed)):
            for line in lines:
                sides.setdefault((r, line[0]), defaultdict(int))[name] += 1
    want = sorted(((*k, v["matched"], v["file_only"], v["topic_only"]) for k, v in sides.items()), key=str)
    assert sorted((tuple(r) for r in reconcile_file_topic_job(spark, folder).collect()), key=str) == want


def test_timeline_of_odd_records(spark, odd):
    folder, records = odd
    rows = defaultdict(list)
    for r, f, d in records:
        if d and d[1] is not None and f and len(f) > 6 and all(f[i] is not None for i in (0, 2, 4, 6)):
            f = f + [None] * (21 + 7 * SLOTS[d[0]] - len(f))
            rows[d[0]].append((r.timestamp, (d[1], r.timestamp, r.partition, r.offset), tuple(f[i] for i in (0, 2, 4, 6)), f))
    want = []
    for round_no, found in rows.items():
        steps = sorted({t.replace(minute=t.minute // 10 * 10, second=0, microsecond=0) + dt.timedelta(minutes=10) for t, *_ in found})
        for as_of in steps:
            newest = {}
            for t, order, key, f in found:
                if t < as_of and (key not in newest or order > newest[key][0]):
                    newest[key] = (order, f)
            ballots, votes = sum(number(f[18]) for _, f in newest.values()), defaultdict(int)
            for _, f in newest.values():
                for s in range(SLOTS[round_no]):
                    at = 21 + 7 * s
                    if f[at + 2] is not None:
                        votes[f[at + 2], f[at + 3]] += number(f[at + 4])
            want += [(round_no, as_of, *c, len(newest), v, (20000 * v + ballots) // (2 * ballots) if ballots else None) for c, v in votes.items()]
    got = [tuple(r) for r in standings_timeline_job(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_projection_beats_the_count_so_far(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    projected = project_final_result_job(spark, folder)
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("topic_records", "deliveries")]
    errors = projection_errors(projected, poll_stations(*tables, 2, 2)).first()
    assert errors.departments > 50 and errors.projected_error_bp < 0.8 * errors.counted_error_bp
    rows = projected.collect()
    assert all(0 <= r.projected_bp <= 10_000 and r.reported <= r.stations for r in rows)
    assert all(r.projected_bp == r.counted_bp for r in rows if r.reported == r.stations and r.counted_bp is not None)


def test_projection_without_reports(spark, odd):
    folder, _ = odd
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("topic_records", "deliveries")]
    first, none = poll_stations(*tables, 1, 2), poll_stations(*tables, 2, 1).filter(F.lit(False))
    rows = project_final_result(first, none).collect()
    assert rows and all(r.reported == 0 and r.counted_bp is None and 0 <= r.projected_bp <= 10_000 for r in rows)


def test_history_of_odd_records(spark, odd):
    folder, records = odd
    sent = defaultdict(lambda: defaultdict(list))
    for r, fields, poll in records:
        fields = (fields or []) + [None] * (105 - len(fields or []))
        key = tuple(fields[p] for p in (0, 2, 4, 6))
        if poll and None not in key:
            sent[poll[0], *key][r.timestamp].append(((poll[1], r.timestamp, r.partition, r.offset), fields[:105]))
    want = []
    for key, moments in sent.items():
        versions, current = [], None
        for t in sorted(moments):
            newest = max(moments[t] + ([current] if current else []), key=lambda x: x[0])
            if current is None or newest[1] != current[1]:
                versions.append((t, newest[0][0], newest[1][18]))
            current = newest
        ends = [v[0] for v in versions[1:]] + [None]
        for i, ((start, poll, expressed), end) in enumerate(zip(versions, ends), 1):
            want.append((*key, i, start, end, poll, int(expressed) if expressed and re.fullmatch("[0-9]+", expressed) else None))
    assert any(w[5] > 1 for w in want)
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in station_history_job(spark, folder).collect())

    history = station_history(spark.read.parquet(f"{folder}/topic_records.parquet"), spark.read.parquet(f"{folder}/deliveries.parquet"))
    moment = sorted(w[6] for w in want)[len(want) // 2]
    valid = sorted((*w[:6],) for w in want if w[6] <= moment and (w[7] is None or w[7] > moment))
    assert sorted(tuple(r)[:6] for r in results_at(history, moment).collect()) == valid
