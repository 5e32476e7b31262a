"""Laws of landing, correlations and record fields, from plain values made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tally.functions import decode_record
from tally.functions.counts import basis_points
from tally.layout import LAYOUTS
from tally.plans.results import share_correlations
from tally.sources.landing import land_raw, read_landed

SLOTS = "array<struct<slot:int,surname:string,given_name:string,votes:bigint,panel:bigint,sex:string>>"


def line(expressed, **votes):
    return expressed, [(i + 1, n, None, v, None, None) for i, (n, v) in enumerate(votes.items())]


def test_correlations_of_constant_shares_and_of_pairs_that_never_meet(spark):
    rows = [line(10, A=2, B=8, Z=0), line(10, A=4, B=6, Z=0), line(10, A=5, B=5, Z=0), line(10, C=3)]
    many = [line(10, **{f"N{i:02}": 1}) for i in range(70)]
    table = spark.createDataFrame(rows + many, f"expressed bigint, slots {SLOTS}")
    got = {(r.surname_a, r.surname_b): (r.stations, r.correlation) for r in share_correlations(table).collect()}
    assert len(got) == 74 * 73 // 2
    assert got["A", "B"] == (3, pytest.approx(-1)) and got["A", "Z"] == (3, None) and got["A", "C"] == (0, None)


def test_landing_again_replaces_the_round_even_by_nothing(spark, scratch):
    log = spark.createDataFrame([("one.txt", 1), ("two.txt", 2)], "file_name string, round_no int")
    head = ";".join("abcdefg")

    def deliver(name, *lines):
        with open(f"{scratch}/{name}", "w") as f:
            f.write("\n".join([head, *lines, ""]))
        return f"{scratch}/{name}"

    def counts():
        return sorted((r.round_no, r["count"]) for r in read_landed(spark, f"{scratch}/store").groupBy("round_no").count().collect())

    land_raw(spark, deliver("one.txt", "01;x", "02;y"), 1, log, f"{scratch}/store")
    land_raw(spark, deliver("two.txt", "01;x"), 2, log, f"{scratch}/store")
    assert counts() == [(1, 2), (2, 1)]
    with pytest.raises(Exception, match="not in the delivery log"):
        land_raw(spark, deliver("other.txt", "01;x"), 2, log, f"{scratch}/store")
    with pytest.raises(Exception, match="not in the delivery log as a file of round 1"):
        land_raw(spark, f"{scratch}/two.txt", 1, log, f"{scratch}/store")
    assert counts() == [(1, 2), (2, 1)]
    land_raw(spark, deliver("one.txt"), 1, log, f"{scratch}/store")
    assert counts() == [(2, 1)]


def test_quoted_fields_are_trimmed_and_large_counts_have_a_share(spark):
    row = spark.createDataFrame([('"  a, b "," ",c', 999_999_999_999_999)], "v string, n bigint")
    fields = decode_record(F.col("v").cast("binary"), ["x", "y", "z"])
    assert tuple(row.select(*fields, basis_points(F.col("n"), F.col("n") * 2)).first()) == ("a, b", None, "c", 5000)
    assert LAYOUTS[1].width == 105
