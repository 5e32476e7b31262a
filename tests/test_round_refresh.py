"""Round files and poll progress as streams that stop, lose a commit and go on."""

import os

from tally.layout import LAYOUTS, LONG_COLUMNS, ROUND2
from tally.operators.lines import keyed_lines
from tally.plans.polls import poll_coverage
from tally.plans.tidy import tidy_file
from tally.sources.topics import read_topic_stream
from tally.streaming import refresh
from tally.streaming.progress import poll_progress, progress
from tally.streaming.refresh import in_force, ledger, refresh_rounds, refreshed_long
from tests.test_quality_polls import deliveries, records, wide_row
from tests.test_tidy import HEADER, LINE_01, LINE_2A, write_latin1


def forget_last_commit(checkpoint):
    """Leave the checkpoint as if the session had died before it was complete."""
    folder = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(folder) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.remove(os.path.join(folder, name))


def test_each_file_replaces_its_round_once(spark, scratch):
    inbox, store, topics, ckpt = (os.path.join(scratch, n) for n in ("inbox", "store", "topics", "ckpt"))
    log = spark.createDataFrame([(1, 1, "r1.csv"), (2, 2, "r2a.csv"), (3, 2, "r2b.csv")], "delivery_id long, round_no int, file_name string")
    no_code = ";" + LINE_01.split(";", 1)[1]
    # A made-up round-1 line: the same two blocks, ten more without a name.
    first_round = LINE_2A + ";x;x;;;0;0,00;0,00" * 10

    def run():
        refresh_rounds(spark, inbox, log, store, topics, ckpt).awaitTermination()

    def state():
        rows = sorted(tuple(r)[1:] for r in ledger(spark, store).collect())
        return rows, sorted(tuple(r) for r in refreshed_long(spark, store).filter("round_no = 2").collect())

    write_latin1(inbox, [HEADER, LINE_2A, LINE_2A, no_code], name="r2a.csv")
    run()
    assert state()[0] == [(2, 2, 3, 1, 4, 0)]
    write_latin1(inbox, [HEADER, first_round], name="r1.csv")
    run()
    write_latin1(inbox, [HEADER, LINE_01], name="r2b.csv")
    run()
    want = sorted(tuple(r) for r in tidy_file(spark, write_latin1(os.path.join(scratch, "all"), [HEADER, LINE_01]), ROUND2, 2).select(*LONG_COLUMNS).collect())
    assert state() == ([(1, 1, 1, 0, 12, 0), (2, 2, 3, 1, 4, 0), (3, 2, 1, 0, 2, 4)], want)
    forget_last_commit(ckpt)
    run()
    assert state()[1] == want and ledger(spark, store).count() == 3
    assert spark.read.parquet(topics).count() == 12 + 4 + 2
    raw = {r.round_no: len(r.fields) for r in in_force(spark, store, "raw").collect()}
    assert raw == {r: LAYOUTS[r].width for r in (1, 2)}


def test_long_rows_start_from_the_kept_lines(spark, scratch, monkeypatch):
    inbox, store, topics, ckpt = (os.path.join(scratch, n) for n in ("inbox", "store", "topics", "ckpt"))
    log = spark.createDataFrame([(7, 2, "r2.csv")], "delivery_id long, round_no int, file_name string")
    read = []
    monkeypatch.setattr(refresh, "keyed_lines", lambda wide: read.extend(wide.inputFiles()) or keyed_lines(wide))
    write_latin1(inbox, [HEADER, LINE_01, LINE_2A], name="r2.csv")
    refresh_rounds(spark, inbox, log, store, topics, ckpt).awaitTermination()
    assert read and all("/raw/delivery_id=7/" in f for f in read)
    assert [tuple(r)[1:] for r in ledger(spark, store).collect()] == [(7, 2, 2, 0, 4, 0)]


def test_progress_counts_every_station_once(spark, scratch):
    log, table, ckpt = (os.path.join(scratch, n) for n in ("log", "progress", "ckpt"))
    parts = [
        [(0, 1, 10, 5, wide_row()), (0, 2, 11, 5, wide_row()), (0, 3, 12, 5, wide_row(station_code=None))],
        [(0, 4, 13, 6, wide_row()), (0, 5, 14, 6, wide_row(station_code="0002")), (0, 6, 15, 6, wide_row(dept_code="02"))],
        [(0, 7, 16, 5, wide_row()), (0, 8, 17, 5, wide_row(dept_code="03")), (0, 9, 18, 99, wide_row(dept_code="04"))],
    ]

    def run():
        stream = read_topic_stream(spark, "r2_station_records", source_format="parquet", path=log, max_files_per_trigger=1)
        poll_progress(stream, deliveries(spark), table, ckpt).awaitTermination()

    for rows in parts:
        records(spark, rows).coalesce(1).write.mode("append").parquet(log)
        run()
    forget_last_commit(ckpt)
    run()
    got = sorted(tuple(r) for r in progress(spark, table).collect())
    assert got == [(2, 1, "01", 1, 2, 5000), (2, 1, "02", 0, 1, 0), (2, 1, "03", 1, 0, None), (2, 2, "01", 2, 2, 10000), (2, 2, "02", 1, 1, 10000),]
    assert got == sorted(tuple(r) for r in poll_coverage(records(spark, [x for p in parts for x in p]), deliveries(spark)).collect())
