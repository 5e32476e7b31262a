"""Round trips and structural laws, checked on generated and landed rows."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions import decode_record, encode_record, key_concat, key_split
from tally.layout import KEY_NAMES, ROUND1
from tally.operators.lines import count_columns, key_columns, keyed_lines, long_rows
from tally.operators.reshape import join_station_votes, union_all
from tally.plans.election import wide_table

# Text with separators, quotes, escapes, accents and padding, but no line ends.
FIELD = st.one_of(
    st.none(),
    st.text(alphabet=string.ascii_letters + string.digits + ' ,"\\;éèÎ/-', max_size=12),
)
ROWS = st.lists(st.tuples(FIELD, FIELD, FIELD, FIELD), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def expected_field(v):
    if v is None:
        return None
    t = v.strip()
    return t or None


@SETTINGS
@given(ROWS)
def test_record_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    enc = df.select(encode_record([F.col(c) for c in "abcd"]).cast("binary").alias("value"))
    got = [tuple(r) for r in enc.select(*decode_record(F.col("value"), list("abcd"))).collect()]
    assert got == [tuple(expected_field(v) for v in r) for r in rows]


@SETTINGS
@given(ROWS)
def test_key_split_undoes_key_concat_without_slashes(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    keyed = df.select(*"abcd", key_concat(*[F.col(c) for c in "abcd"]).alias("k"))
    for r in keyed.select(*"abcd", "k", *[p.alias(f"p{i}") for i, p in enumerate(key_split(F.col("k")))]).collect():
        parts = [r.a, r.b, r.c, r.d]
        if any(p is None for p in parts):
            assert r.k is None and r.p0 is None
        else:
            assert r.k == "/".join(parts)
            if not any("/" in p for p in parts):
                assert [r.p0, r.p1, r.p2, r.p3] == parts


def test_long_rows_are_slots_times_keyed_lines(spark, odd_dir):
    wide = wide_table(spark, odd_dir, 1)
    keyed = keyed_lines(wide)
    assert long_rows(keyed, ROUND1, 1).count() == 12 * keyed.count()


def test_unpivot_equals_union_then_join_on_unique_keys(spark, odd_dir):
    wide = keyed_lines(wide_table(spark, odd_dir, 1))
    keys = list(KEY_NAMES)
    named = wide.select(*key_columns(wide), *[F.col(c) for c in wide.columns])
    unique = named.groupBy(*keys).count().filter("count = 1").drop("count")
    one = named.join(unique, keys, "left_semi").select(*wide.columns)
    direct = long_rows(one, ROUND1, 1).drop("round_no")
    facts = one.select(*key_columns(one), *count_columns(one))
    frames = [
        one.select(*key_columns(one), F.col(f"g{s:02d}_surname").alias("surname"),
                   F.col(f"g{s:02d}_given_name").alias("given_name"), F.col(f"g{s:02d}_votes").alias("votes_text"))
        for s in ROUND1.slots
    ]
    votes = union_all(frames)
    joined = join_station_votes(facts, votes, keys)
    via_join = joined.select(
        *keys, "registered", "abstentions", "voters", "blank", "spoiled", "expressed", "surname", "given_name",
        F.when(F.regexp_replace("votes_text", r"^\s+|\s+$", "").rlike("^[0-9]+$"),
               F.regexp_replace("votes_text", r"^\s+|\s+$", "").try_cast("bigint")).alias("votes"),
    )
    assert direct.exceptAll(via_join).count() == 0 and via_join.exceptAll(direct).count() == 0
