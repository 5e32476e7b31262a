import datetime as dt

from pyspark.sql import functions as F

from tally.functions import encode_record
from tally.layout import LAYOUTS, ROUND2
from tally.plans.polls import latest_station_results, poll_corrections, republished_records

NAMES = ROUND2.column_names()


def wide_row(**over):
    base = {n: "1" for n in NAMES}
    base.update({"dept_code": "01", "circ_code": "01", "commune_code": "001", "station_code": "0001",
                 "registered": "100", "abstentions": "20", "voters": "80", "blank": "3", "spoiled": "2",
                 "expressed": "75", "g01_surname": "VERT", "g01_given_name": "Zoé", "g01_votes": "45",
                 "g02_surname": "BLEU", "g02_given_name": "Noël", "g02_votes": "30"})
    base.update(over)
    return tuple(base[n] for n in NAMES)


def wide(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in NAMES))


def records(spark, items):
    """Made-up topic records: (partition, offset, seconds, delivery, wide row)."""
    t0 = dt.datetime(2031, 4, 27, 19, 0, 0)
    rows = []
    for part, off, sec, delivery, row in items:
        df = wide(spark, [row]).select(encode_record([F.col(f"`{n}`") for n in NAMES]).alias("v"))
        value = df.first()["v"].encode()
        rows.append(("r2_station_records", part, off, t0 + dt.timedelta(seconds=sec), 0, None, value,
                     [("delivery.id", str(delivery).encode())]))
    schema = ("topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, "
              "value binary, headers array<struct<key:string,value:binary>>")
    return spark.createDataFrame(rows, schema)


def deliveries(spark):
    return spark.createDataFrame([(5, 2, 1), (6, 2, 2)], "delivery_id bigint, round_no int, poll_no int")


def test_latest_result_ignores_late_older_polls(spark):
    recs = records(spark, [
        (0, 1, 10, 5, wide_row(expressed="70")),
        (0, 2, 20, 6, wide_row(expressed="75")),
        (1, 3, 30, 5, wide_row(expressed="71")),  # a late copy from the older poll
        (0, 4, 5, 5, wide_row(station_code="0002")),
    ])
    got = {r.station: (r.poll_no, r.delivery_id, r.expressed)
           for r in latest_station_results(recs, deliveries(spark)).collect()}
    assert got == {"0001": (2, 6, 75), "0002": (1, 5, 75)}
    corr = poll_corrections(recs, deliveries(spark)).collect()
    assert [(r.station, r.expressed_poll1, r.expressed_poll2, r.slots_changed) for r in corr] == [("0001", 71, 75, 0)]


def test_republished_groups(spark):
    recs = records(spark, [(0, 1, 10, 5, wide_row()), (1, 9, 50, 5, wide_row()), (0, 2, 20, 6, wide_row())])
    got = republished_records(recs).collect()
    assert len(got) == 1 and got[0].copies == 2 and got[0].delivery_id == 5
    assert LAYOUTS[2] is ROUND2
