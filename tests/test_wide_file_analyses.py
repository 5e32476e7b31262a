"""The campaign plan, column profiles and key repair against plain Python over the
odd tables."""

import re
from collections import Counter, defaultdict

import pytest

from tally.layout import KEY_NAMES, KEY_POSITIONS, LAYOUTS
from tally.operators.lines import keyed_lines
from tally.plans.campaign import campaign_plan_job
from tally.plans.election import wide_table
from tally.plans.profile import profile_columns, profile_wide_columns_job
from tally.plans.repair import long_table, repair_rounds


def number(text, default=None):
    text = (text or "").strip(" \t\n\x0b\f\r")
    return int(text) if re.fullmatch("[0-9]+", text) else default


def code_points(text):
    return (text is not None, text or "")


@pytest.fixture(scope="module")
def files(spark, odd_dir):
    return {r: [tuple(row) for row in wide_table(spark, odd_dir, r).collect()] for r in LAYOUTS}


def key_of(line):
    return tuple(line[p] for p in KEY_POSITIONS)


def test_campaign_plan(spark, odd_dir, files):
    want = []
    for r, lines in files.items():
        votes = defaultdict(Counter)
        for line in {x for x in lines if None not in key_of(x)}:
            for s in LAYOUTS[r].slots:
                at = LAYOUTS[r].position(s, 0)
                if line[at + 2] is not None:
                    votes[line[at + 2], line[at + 3]][line[0], line[4]] += number(line[at + 4], 0)
        ranked = sorted(votes, key=lambda c: (-votes[c].total(), *map(code_points, c)))
        leader = votes[ranked[0]]
        for c in ranked[1:]:
            lead, running = leader.total() - votes[c].total(), 0
            gaps = sorted((votes[c][a] - leader[a], a) for a in leader.keys() | votes[c].keys())
            for i, (gap, area) in enumerate(gaps, 1):
                if running >= lead:
                    break
                running -= gap
                want.append((r, *c, i, *area, -gap, running, lead))
    assert want and Counter(tuple(x) for x in campaign_plan_job(spark, odd_dir).collect()) == Counter(want)


def test_profile_of_every_column(spark, odd_dir, files):
    want = []
    for r, lines in files.items():
        for i, name in enumerate(LAYOUTS[r].column_names()):
            found = Counter(x[i] for x in lines)
            nulls = found.pop(None, 0)
            top = min(found, key=lambda v: (-found[v], v), default=None)
            want.append((r, i, name, len(lines), nulls, len(found), top, found[top]))
    assert sorted(tuple(x) for x in profile_wide_columns_job(spark, odd_dir).collect()) == want


def test_profile_of_empty_and_null_columns(spark):
    table = spark.createDataFrame([("", None), ("b", None), ("a", None), ("b", None), ("a", None)], "`x.y` string, n int")
    assert [tuple(r) for r in profile_columns(table).orderBy("position").collect()] == [(0, "x.y", 5, 0, 3, "a", 2), (1, "n", 5, 5, 0, None, 0)]
    assert [tuple(r) for r in profile_columns(table.limit(0)).orderBy("position").collect()] == [(0, "x.y", 0, 0, 0, None, 0), (1, "n", 0, 0, 0, None, 0)]


def expected_repairs(files):
    keys = {r: {key_of(x) for x in lines if None not in key_of(x)} for r, lines in files.items()}
    for r, lines in files.items():
        free = keys[3 - r] - keys[r]
        broken = {x for x in lines if None in key_of(x)}
        fits = {x: [k for k in free if all(a in (None, b) for a, b in zip(key_of(x), k))] for x in broken}
        claims = Counter(found[0] for found in fits.values() if len(found) == 1)
        for x, found in fits.items():
            repaired = len(found) == 1 and claims[found[0]] == 1
            yield (r, *(found[0] if repaired else key_of(x)), len(found), repaired, number(x[18]))


def check_repairs(spark, wides, files, place):
    report = [tuple(x) for x in repair_rounds(wides, place).collect()]
    assert Counter(report) == Counter(expected_repairs(files))
    slots = {r: LAYOUTS[r].groups for r in wides}
    rows = Counter(tuple(x) for x in long_table(spark, place).select("round_no", *KEY_NAMES).collect())
    want = Counter()
    for r, lines in files.items():
        for k in [key_of(x) for x in lines if None not in key_of(x)] + [x[1:5] for x in report if x[0] == r and x[6]]:
            want[r, *k] += slots[r]
    assert rows == want
    return report


def test_repair_of_odd_files(spark, odd_dir, files, scratch):
    check_repairs(spark, {r: wide_table(spark, odd_dir, r) for r in LAYOUTS}, files, f"{scratch}/out")


def test_repair_of_lines_that_lost_a_code(spark, odd_dir, scratch):
    # Codes are taken out of good lines here, so that some lines can be won back.
    wides = {}
    for r in LAYOUTS:
        good = keyed_lines(wide_table(spark, odd_dir, r)).dropDuplicates(["dept_code", "circ_code", "commune_code", "station_code"])
        lost = f"pmod(crc32(cast(concat(station_code, commune_code, {r}) as binary)), 12)"
        wides[r] = good.selectExpr(*[
            f"if({lost} in ({n}), null, {c}) as {c}" if (n := {"circ_code": "0, 3", "commune_code": "1, 3", "station_code": "2"}.get(c)) else c for c in good.columns])
    files = {r: [tuple(x) for x in w.collect()] for r, w in wides.items()}
    report = check_repairs(spark, wides, files, f"{scratch}/out")
    assert {x[6] for x in report} == {True, False} and max(x[5] for x in report) > 1
