import os

import pytest

from tally.layout import LONG_COLUMNS, ROUND1, ROUND2
from tally.operators.reshape import sort_long
from tally.plans.tidy import tidy_file, tidy_literal, tidy_rounds
from tally.sources.delimited import read_short_header

HEADER = (
    "Code du département;Libellé 1;Code de la circonscription;Libellé 3;Code de la commune;Libellé 5;"
    "Code du b.vote;Inscrits;Abstentions;% 9;Votants;% 11;Blancs;% 13;% 14;Nuls;% 16;% 17;Exprimés;% 19;% 20;"
    "Extra 21;Extra 22;Nom;Prénom;Voix;% 26;% 27"
)
# Invented station lines in the round-2 layout.
LINE_2A = "2A;Île;01;Île;004;Île;0001;50;10;0,00;40;0,00;0;0,00;0,00;0;0,00;0,00;40;0,00;0,00;x;x;VERT;Zoé;20;0,00;0,00;x;x;BLEU;Noël;20;0,00;0,00"
LINE_01 = "01;Île;02;Île;001;Île;0001;100;20;0,00;80;0,00;3;0,00;0,00;2;0,00;0,00;75;0,00;0,00;x;x;VERT;Zoé;45;0,00;0,00;x;x;BLEU;Noël;30;0,00;0,00"
GOLDEN = [
    (2, "01", "02", "001", "0001", 100, 20, 80, 3, 2, 75, "BLEU", "Noël", 30),
    (2, "01", "02", "001", "0001", 100, 20, 80, 3, 2, 75, "VERT", "Zoé", 45),
    (2, "2A", "01", "004", "0001", 50, 10, 40, 0, 0, 40, "BLEU", "Noël", 20),
    (2, "2A", "01", "004", "0001", 50, 10, 40, 0, 0, 40, "VERT", "Zoé", 20),
]


def write_latin1(folder, lines, name="results.csv", newline="\n"):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(newline.join(lines).encode("iso-8859-1") + newline.encode())
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_golden_round2_file(spark, scratch):
    folder = write_latin1(scratch, [HEADER, LINE_2A, LINE_01])
    out = os.path.join(scratch, "out")
    got = tidy_file(spark, folder, ROUND2, 2, output=out)
    assert got.columns == list(LONG_COLUMNS)
    assert rows(got) == GOLDEN
    written = sorted(r[0] for r in spark.read.text(out).collect())
    assert written[0] == "2,01,02,001,0001,100,20,80,3,2,75,BLEU,Noël,30"
    with pytest.raises(Exception):
        tidy_file(spark, folder, ROUND2, 2, output=out)
    tidy_file(spark, folder, ROUND2, 2, output=out, mode="overwrite")
    assert spark.read.text(out).count() == 4


def test_short_header_names_the_rest_by_position(spark, scratch):
    folder = write_latin1(scratch, [HEADER, LINE_2A])
    df = read_short_header(spark, folder, 35)
    assert df.columns[:2] == ["Code du département", "Libellé 1"]
    assert df.columns[28:] == [f"_c{i}" for i in range(28, 35)]
    assert df.first()["_c30"] == "BLEU"


@pytest.mark.parametrize(
    "change, expected",
    [
        ("empty_commune", GOLDEN[2:]),
        ("twice", GOLDEN[:2] + GOLDEN[:2] + GOLDEN[2:]),
        ("crlf", GOLDEN),
        ("long_line", GOLDEN),
    ],
)
def test_edge_cases(spark, scratch, change, expected):
    lines = [HEADER, LINE_2A, LINE_01]
    newline = "\n"
    if change == "empty_commune":
        lines[2] = LINE_01.replace(";Île;001;", ";Île;;")
    elif change == "twice":
        lines.append(LINE_01)
    elif change == "crlf":
        newline = "\r\n"
    elif change == "long_line":
        lines[2] = LINE_01 + ";extra"
    got = tidy_file(spark, write_latin1(scratch, lines, newline=newline), ROUND2, 2)
    assert sorted(rows(got), key=str) == sorted(expected, key=str)


def test_bad_votes_short_lines_and_header_only(spark, scratch):
    bad = LINE_01.replace(";VERT;Zoé;45;", ";VERT;Zoé;abc;")
    short = LINE_2A.split(";x;x;BLEU")[0]
    got = rows(tidy_file(spark, write_latin1(scratch, [HEADER, bad, short]), ROUND2, 2))
    assert (2, "01", "02", "001", "0001", 100, 20, 80, 3, 2, 75, "VERT", "Zoé", None) in got
    assert (2, "2A", "01", "004", "0001", 50, 10, 40, 0, 0, 40, None, None, None) in got
    empty = tidy_file(spark, write_latin1(os.path.join(scratch, "h"), [HEADER]), ROUND2, 2)
    assert empty.count() == 0 and empty.columns == list(LONG_COLUMNS)


def test_literal_mode_reproduces_header_rows_and_squares(spark, scratch):
    r1_header = HEADER + ";" + ";".join(["x"] * 0)
    line = LINE_01 + ";" + ";".join(["x;x;N;P;1;0;0"] * 10)
    folder = write_latin1(scratch, [r1_header, line, line], name="r1.csv")
    got = rows(tidy_literal(spark, folder))
    header_rows = [r for r in got if r[1] == "Code du département"]
    assert len(header_rows) == 11
    assert sum(1 for r in header_rows if r[11] is None) == 10
    station_rows = [r for r in got if r[1] == "01"]
    assert len(station_rows) == 2 * 2 * 11
    assert all(isinstance(r[5], str) for r in station_rows)


def test_sort_orders_by_code_point(spark):
    df = spark.createDataFrame(
        [("2A", "b"), ("29", "a"), ("2A", None), ("2A", "Z")], "department string, surname string"
    ).selectExpr("department", "'x' as constituency", "'y' as commune", "'z' as station", "surname")
    got = [(r[0], r[4]) for r in sort_long(df).collect()]
    assert got == [("29", "a"), ("2A", None), ("2A", "Z"), ("2A", "b")]


def test_all_rounds_store_replaces_only_written_rounds(spark, scratch):
    r2 = write_latin1(os.path.join(scratch, "r2"), [HEADER, LINE_2A, LINE_01])
    r1_line = LINE_01 + ";" + ";".join(["x;x;N;P;1;0;0"] * 10)
    r1 = write_latin1(os.path.join(scratch, "r1"), [HEADER, r1_line])
    store = os.path.join(scratch, "store")
    tidy_rounds(spark, {1: r1, 2: r2}, store, layouts={1: ROUND1, 2: ROUND2})
    got = tidy_rounds(spark, {2: r2}, store, layouts={1: ROUND1, 2: ROUND2})
    counts = {r[0]: r[1] for r in got.groupBy("round_no").count().collect()}
    assert counts == {1: 12, 2: 4}


def test_slash_in_station_code_is_kept_and_shifts_a_packed_key(spark, scratch):
    from pyspark.sql import functions as F

    from tally.functions import key_concat, key_split

    line = LINE_2A.replace(";Île;0001;", ";Île;00/1;")
    got = tidy_file(spark, write_latin1(scratch, [HEADER, line]), ROUND2, 2)
    assert {r.station for r in got.collect()} == {"00/1"}
    packed = got.select(key_concat(*[F.col(c) for c in ("department", "constituency", "commune", "station")]).alias("k"))
    parts = packed.select(*key_split(F.col("k"))).first()
    assert list(parts) == ["2A", "01", "004", "00"]
