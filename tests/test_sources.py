import os

from pyspark.sql import functions as F

from tally.layout import ROUND2
from tally.sources.landing import land_raw, read_landed, read_station_columns, tag_source
from tests.test_tidy import HEADER, LINE_01, LINE_2A, write_latin1


def deliveries(spark):
    return spark.createDataFrame(
        [(1, 1, 2, "r1_poll2.csv"), (2, 2, 2, "r2_poll2.csv")],
        "delivery_id bigint, round_no int, poll_no int, file_name string",
    )


def test_tag_source_names_file_and_round(spark, scratch):
    folder = write_latin1(scratch, [HEADER, LINE_2A, LINE_01], name="r2_poll2.csv")
    got = tag_source(read_station_columns(spark, folder), deliveries(spark)).collect()
    assert {(r.round_no, r.source_file) for r in got} == {(2, "r2_poll2.csv")}
    assert sorted(r.dept_code for r in got) == ["01", "2A"]
    assert got[0].dept_label == "Île"


def test_landing_again_replaces_only_that_round(spark, scratch):
    r2 = write_latin1(os.path.join(scratch, "in2"), [HEADER, LINE_2A, LINE_01], name="r2_poll2.csv")
    r1_line = LINE_01 + ";" + ";".join(["x;x;N;P;1;0;0"] * 10)
    r1 = write_latin1(os.path.join(scratch, "in1"), [HEADER, r1_line], name="r1_poll2.csv")
    store = os.path.join(scratch, "store", "raw")
    for path, r in ((r1, 1), (r2, 2), (r1, 1)):
        land_raw(spark, path, r, deliveries(spark), store)
    got = read_landed(spark, store)
    counts = {r.round_no: r["count"] for r in got.groupBy("round_no").count().collect()}
    assert counts == {1: 1, 2: 2}
    widths = {r.round_no: r.w for r in got.select("round_no", F.size("fields").alias("w")).distinct().collect()}
    assert widths == {1: 105, 2: 35}
    assert ROUND2.width == 35


def test_sink_refuses_existing_folder_by_default(spark, scratch):
    from tally.sources.delimited import write_csv

    df = spark.createDataFrame([(1, "a, b"), (2, 'say "hi"')], "n int, s string")
    out = os.path.join(scratch, "out")
    write_csv(df, out)
    try:
        write_csv(df, out)
        raised = False
    except Exception:
        raised = True
    assert raised
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ['1,"a, b"', '2,"say \\"hi\\""']
    write_csv(df.limit(1), out, mode="overwrite", header=True)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ['1,"a, b"', "n,s"]
