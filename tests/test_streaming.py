import os

from tally.layout import LONG_COLUMNS, ROUND2
from tally.plans.tidy import tidy_file
from tally.streaming.files import ingest
from tests.test_tidy import HEADER, LINE_01, LINE_2A, write_latin1


def test_ingest_survives_restart_without_repeats(spark, scratch):
    inbox, store, ckpt = (os.path.join(scratch, n) for n in ("inbox", "store", "ckpt"))
    write_latin1(inbox, [HEADER, LINE_2A], name="d1.csv")
    ingest(spark, inbox, ROUND2, 2, store, ckpt).awaitTermination()
    assert spark.read.parquet(store).count() == 2
    write_latin1(inbox, [HEADER, LINE_01, LINE_01], name="d2.csv")
    ingest(spark, inbox, ROUND2, 2, store, ckpt).awaitTermination()
    ingest(spark, inbox, ROUND2, 2, store, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(store).select(*LONG_COLUMNS).collect())
    both = write_latin1(os.path.join(scratch, "all"), [HEADER, LINE_2A, LINE_01, LINE_01])
    want = sorted(tuple(r) for r in tidy_file(spark, both, ROUND2, 2).collect())
    assert got == want


def _write_records(spark, folder, name, recs_df):
    """Add one new file of records to the log folder (``name`` only labels the call)."""
    recs_df.coalesce(1).write.mode("append").parquet(folder)


def test_latest_upsert_keeps_newest_poll_across_restarts(spark, scratch):
    from tally.sources.topics import read_topic_stream
    from tally.streaming.topics import latest_upsert, station_table
    from tests.test_quality_polls import deliveries, records, wide_row

    log = os.path.join(scratch, "log")
    table, ckpt = os.path.join(scratch, "stations"), os.path.join(scratch, "ckpt")
    _write_records(spark, log, "a", records(spark, [(0, 1, 10, 6, wide_row(expressed="75"))]))

    def run():
        stream = read_topic_stream(spark, "r2_station_records", source_format="parquet", path=log,
                                   max_files_per_trigger=1)
        latest_upsert(stream, deliveries(spark), table, ckpt).awaitTermination()

    run()
    # A late record of the older poll arrives after the newer one.
    _write_records(spark, log, "b", records(spark, [(1, 2, 40, 5, wide_row(expressed="70")),
                                                    (0, 3, 41, 5, wide_row(station_code="0002"))]))
    run()
    run()
    got = {r.station: (r.poll_no, r.expressed) for r in station_table(spark, table).collect()}
    assert got == {"0001": (2, 75), "0002": (1, 75)}


def test_quarantine_stream_routes_every_record_once(spark, scratch):
    from tally.sources.topics import read_topic_stream
    from tally.streaming.topics import quarantine_topics
    from tests.test_quality_polls import records, wide_row

    log = os.path.join(scratch, "log")
    good = records(spark, [(0, 1, 10, 5, wide_row()), (0, 2, 11, 5, wide_row(circ_code=None)),
                           (0, 3, 12, 5, wide_row(g01_votes="n.c."))])
    # Made-up broken payloads: invalid UTF-8 and a record that is too short.
    broken = spark.createDataFrame(
        [("r2_station_records", 1, 7, good.first()["timestamp"], 0, None, b"\xff\xfe01", []),
         ("r2_station_records", 1, 8, good.first()["timestamp"], 0, None, b"01,a,02", [])],
        good.schema)
    _write_records(spark, log, "a", good)
    _write_records(spark, log, "b", broken)
    long, quarantine, ckpt = (os.path.join(scratch, n) for n in ("long", "quarantine", "ckpt"))
    for _ in range(2):
        stream = read_topic_stream(spark, ["r1_station_records", "r2_station_records"], source_format="parquet",
                                   path=log, max_files_per_trigger=1)
        quarantine_topics(stream, long, quarantine, ckpt).awaitTermination()
    got = sorted((r.offset, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert got == [(2, "null_key"), (3, "bad_number"), (7, "not_utf8"), (8, "width")]
    assert spark.read.parquet(long).count() == 2


def test_fanout_store_has_no_repeats_after_restart(spark, scratch):
    from tally.streaming.files import fanout

    inbox, store, topics, ckpt = (os.path.join(scratch, n) for n in ("inbox", "store", "topics", "ckpt"))
    write_latin1(inbox, [HEADER, LINE_2A], name="d1.csv")
    fanout(spark, inbox, ROUND2, 2, store, topics, ckpt).awaitTermination()
    write_latin1(inbox, [HEADER, LINE_01], name="d2.csv")
    fanout(spark, inbox, ROUND2, 2, store, topics, ckpt).awaitTermination()
    fanout(spark, inbox, ROUND2, 2, store, topics, ckpt).awaitTermination()
    assert spark.read.parquet(store).count() == 4
    values = sorted(bytes(r.value).decode() for r in spark.read.parquet(topics).collect())
    assert values[0] == "2,01,02,001,0001,100,20,80,3,2,75,BLEU,Noël,30"
    assert {r.topic for r in spark.read.parquet(topics).collect()} == {"r2_station_records"}
