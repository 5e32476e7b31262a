"""Column operators, topic reading and station statistics, from plain values."""

import os
import statistics

import pytest
from pyspark.sql import functions as F

from tally.layout import ROUND2
from tally.operators.columns import (
    add_literal,
    drop_by_position,
    drop_by_regex,
    drop_by_substring,
    drop_columns,
    drop_null_keys,
    rename_columns,
    select_columns,
)
from tally.operators.lines import station_lines
from tally.operators.reshape import preview
from tally.plans.results import share_quantiles_approx, turnout_outliers
from tally.sources.topics import read_topic, read_topic_stream
from tally.streaming.topics import mirror_topic
from tests.test_quality_polls import records, wide, wide_row

ROWS = [("a", None, "1", "x"), ("", "b", "2", None)]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(ROWS, "`pct a` string, `b.c` string, PCT string, apct string")


def same(df, names, rows):
    assert df.columns == names and [tuple(r) for r in df.collect()] == rows


def test_rename_keeps_order_values_and_other_columns(small):
    same(rename_columns(small, {"b.c": "b", "absent": "z"}), ["pct a", "b", "PCT", "apct"], ROWS)


def test_dropping_by_name(small):
    one, last = [r[:1] for r in ROWS], [r[:3] for r in ROWS]
    same(drop_by_regex(small, "pct|.*pct"), ["pct a", "b.c", "PCT"], last)
    same(drop_by_regex(small, "b.c|PCT|apct"), ["pct a"], one)
    same(drop_by_substring(small, ["pct"]), ["b.c", "PCT"], [r[1:3] for r in ROWS])
    same(drop_columns(small, ["apct", "absent"]), ["pct a", "b.c", "PCT"], last)


def test_dropping_by_position(spark):
    df = spark.createDataFrame([tuple(range(8))], [f"c{i}" for i in range(8)])
    same(drop_by_position(df, start=1, stride=3, groups=2, offsets=[0, 2]), ["c0", "c2", "c5", "c7"], [(0, 2, 5, 7)])


def test_selecting_and_adding(small):
    same(select_columns(small, ["PCT", "b.c"]), ["PCT", "b.c"], [("1", None), ("2", "b")])
    with pytest.raises(ValueError):
        select_columns(small, ["absent"])
    same(add_literal(small, "round_no", 2), [*small.columns, "round_no"], [(*r, 2) for r in ROWS])


def test_rows_without_a_key_are_dropped_but_empty_text_is_a_key(small):
    same(drop_null_keys(small, ["pct a", "b.c"]), small.columns, ROWS[1:])
    same(drop_null_keys(small, ["pct a"]), small.columns, ROWS)


def test_preview_is_the_start_of_the_sorted_table(spark):
    rows = [("b", 1), (None, 2), ("a", 3), ("É", 4), ("Z", 5)]
    df = spark.createDataFrame(rows, "k string, v int")
    same(preview(df, 4, keys=["k"]), ["k", "v"], [(None, 2), ("Z", 5), ("a", 3), ("b", 1)])


def test_topic_as_table_and_as_stream(spark, scratch):
    log, store, ckpt = (os.path.join(scratch, n) for n in ("log", "store", "ckpt"))
    sent = records(spark, [(0, 1, 10, 5, wide_row()), (0, 2, 11, 5, wide_row()), (1, 9, 12, 6, wide_row())])
    sent.union(sent.withColumn("topic", F.lit("other"))).repartition(2).write.parquet(log)
    want = sorted((r.partition, r.offset, r.timestamp, bytes(r.value), [(h.key, bytes(h.value)) for h in r.headers]) for r in sent.collect())

    def rows(df):
        return sorted((r.partition, r.offset, r.timestamp, bytes(r.value), [(h.key, bytes(h.value)) for h in r.headers]) for r in df.collect())

    assert rows(read_topic(spark, "r2_station_records", source_format="parquet", path=log)) == want
    for _ in range(2):
        stream = read_topic_stream(spark, "r2_station_records", source_format="parquet", path=log, max_files_per_trigger=1)
        mirror_topic(stream, store, ckpt).awaitTermination()
        assert rows(spark.read.parquet(store)) == want


def test_outliers_and_quantiles(spark):
    voters = [80] * 30 + [81] * 30 + [5]
    rows = [wide_row(station_code=f"{i:04}", voters=str(v), expressed="100", g01_votes=str(i), g02_votes=None) for i, v in enumerate(voters)]
    lines = station_lines(wide(spark, rows), ROUND2, 2)
    found = turnout_outliers(lines).collect()
    mean, spread = statistics.fmean(v / 100 for v in voters), statistics.pstdev(v / 100 for v in voters)
    assert [r.station for r in found] == ["0060"] and abs(found[0].dept_mean - mean) < 1e-9 and abs((0.05 - mean) / spread) > 3
    shares = {r.surname: r for r in share_quantiles_approx(lines).collect()}
    assert abs(shares["VERT"].p50 - 0.30) <= 0.01 and abs(shares["VERT"].p10 - 0.06) <= 0.01 and shares["VERT"].stations == 61
