from pyspark.sql import functions as F

from tally.functions import (
    basis_points,
    decode_record,
    encode_record,
    field_count,
    key_concat,
    key_split,
    parse_count,
    percent_text,
)


def test_parse_count_keeps_only_digit_text(spark):
    values = [" 37", "1 204", "12.0", "-", "", None, "0042", "abc", "n.c.", "99999999999999999999999", "\t8\t"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_count(F.col("v"))).collect()]
    assert got == [37, None, None, None, None, None, 42, None, None, None, 8]


def test_basis_points_rounds_half_up_and_nulls_on_zero(spark):
    rows = [(1, 3), (2, 3), (1, 8), (0, 5), (5, 0), (None, 4), (4, None), (10**12, 3 * 10**12)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(basis_points(F.col("n"), F.col("d"))).collect()]
    expect = [((20000 * n + d) // (2 * d)) if (n is not None and d) else None for n, d in rows]
    assert got == expect
    text = [r[0] for r in spark.createDataFrame([(705,), (0,), (10000,), (None,)], "b bigint")
            .select(percent_text(F.col("b"))).collect()]
    assert text == ["7,05", "0,00", "100,00", None]


def test_key_concat_is_null_on_any_null_and_split_undoes_it(spark):
    rows = [("01", "02", "003", "0004"), ("01", None, "003", "0004"), ("0/1", "02", "003", "0004")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    keyed = df.select(key_concat(*[F.col(c) for c in "abcd"]).alias("k"))
    parts = keyed.select("k", *[p.alias(f"p{i}") for i, p in enumerate(key_split(F.col("k")))]).collect()
    assert parts[0]["k"] == "01/02/003/0004" and [parts[0][f"p{i}"] for i in range(4)] == list(rows[0])
    assert parts[1]["k"] is None and parts[1]["p0"] is None
    assert [parts[2][f"p{i}"] for i in range(4)] == ["0", "1", "02", "003"]
    short = spark.createDataFrame([("a/b",)], "k string").select(*key_split(F.col("k"))).first()
    assert list(short) == ["a", "b", None, None]


def test_records_round_trip_with_awkward_fields(spark):
    # Made-up field values chosen to exercise quoting and escaping.
    rows = [("Le \"Bourg\", nord", "  padded  ", None, "back\\slash", "plain"),
            ("", "x", "y,z", "\"", "Zoé")]
    cols = ["a", "b", "c", "d", "e"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    enc = df.select(encode_record([F.col(c) for c in cols]).alias("value"))
    values = [r[0] for r in enc.collect()]
    assert values[0] == '"Le \\"Bourg\\", nord",padded,,"back\\\\slash",plain'
    dec = enc.select(F.col("value").cast("binary").alias("value")).select(
        *decode_record(F.col("value"), cols), field_count(F.col("value")).alias("n"))
    got = [tuple(r) for r in dec.collect()]
    assert got[0] == ("Le \"Bourg\", nord", "padded", None, "back\\slash", "plain", 5)
    assert got[1] == (None, "x", "y,z", "\"", "Zoé", 5)


def test_decode_pads_short_records_and_rejects_bad_utf8(spark):
    df = spark.createDataFrame([(b"a,b",), (b"a,b,c,d",), (b"\xff\xfe,x",)], "value binary")
    got = [tuple(r) for r in df.select(*decode_record(F.col("value"), ["x", "y", "z"]),
                                       field_count(F.col("value")).alias("n")).collect()]
    assert got[0] == ("a", "b", None, 2)
    assert got[1] == ("a", "b", "c", 4)
    assert got[2][:3] == (None, None, None)
