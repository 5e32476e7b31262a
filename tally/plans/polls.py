"""Topic records across polls: decoding, publishing, the newest result per
station, corrections between polls, coverage, republished and late records,
the delivery audit and merging corrected rows into the stored long table.

A record's poll comes from its ``delivery.id`` header and the delivery log.
"Newest" is decided by (poll, timestamp, partition, offset) with ``max_by``,
a partial aggregation, so arrival order and republished copies do not matter
and a station with very many copies is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.counts import basis_points
from tally.functions.records import decode_columns, encode_record
from tally.layout import COUNT_NAMES, KEY_NAMES, LAYOUTS, LONG_COLUMNS, ROUND1, ROUND_TOPICS
from tally.operators.lines import keyed_lines, long_rows
from tally.plans.election import wide_table
from tally.session import fresh_path
from tally.sources.tables import load_table, read_current, write_version
from tally.sources.topics import decoded_records, delivery_id, publish, read_topic, record_lines


def keyed(lines: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for k in KEY_NAMES:
        cond = cond & F.col(k).isNotNull()
    return lines.filter(cond)


NEWEST = ["poll_no", "timestamp", "partition", "offset"]


def latest_station_results(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per round and station, the counts of the newest poll's record: highest
    poll, then latest timestamp, highest partition, highest offset."""
    lines = keyed(record_lines(records, deliveries))
    chosen = lines.groupBy("round_no", *KEY_NAMES).agg(
        F.max_by(F.struct("poll_no", "delivery_id", *COUNT_NAMES), F.struct(*NEWEST)).alias("r")
    )
    return chosen.select("round_no", *KEY_NAMES, "r.poll_no", "r.delivery_id", *[f"r.{c}" for c in COUNT_NAMES])


def upsert_station_results(records: DataFrame, deliveries: DataFrame, table: str) -> DataFrame:
    """Merge records into the station table at ``table`` (made if missing) and
    return it.  The table keeps each record's time and place in the topic, so
    replaying old records changes nothing."""
    spark = records.sparkSession
    keys = ["round_no", *KEY_NAMES]
    rows = keyed(record_lines(records, deliveries)).select(*keys, *NEWEST, "delivery_id", *COUNT_NAMES)
    write_version(upsert_latest(read_current(spark, table), rows, NEWEST, keys), table)
    return read_current(spark, table).select(*keys, "poll_no", "delivery_id", *COUNT_NAMES)


def upsert_latest(current: DataFrame | None, incoming: DataFrame, order: list[str], keys: list[str]) -> DataFrame:
    """Merge ``incoming`` station rows into ``current``: per key the row that
    is greatest by ``order`` wins, so replaying older rows changes nothing."""
    both = incoming if current is None else current.unionByName(incoming)
    cols = [c for c in both.columns if c not in keys]
    chosen = both.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
    return chosen.select(*keys, *[f"r.{c}" for c in cols])


def poll_corrections(records: DataFrame, deliveries: DataFrame, first: int = 1, final: int = 2) -> DataFrame:
    """Stations present in both polls whose chosen records differ in any count
    or any slot's votes (null equals only null)."""
    lines = keyed(record_lines(records, deliveries)).filter(F.col("poll_no").isin(first, final))
    slot_votes = F.transform("slots", lambda s: s["votes"]).alias("slot_votes")
    chosen = lines.groupBy("round_no", "poll_no", *KEY_NAMES).agg(
        F.max_by(F.struct(*COUNT_NAMES, slot_votes), F.struct("timestamp", "partition", "offset")).alias("r")
    )
    a = chosen.filter(F.col("poll_no") == first).select("round_no", *KEY_NAMES, F.col("r").alias("a"))
    b = chosen.filter(F.col("poll_no") == final).select("round_no", *KEY_NAMES, F.col("r").alias("b"))
    both = a.join(b, ["round_no", *KEY_NAMES])
    changed = F.size(F.filter(
        F.zip_with(F.col("a.slot_votes"), F.col("b.slot_votes"), lambda x, y: ~x.eqNullSafe(y)),
        lambda d: d,
    ))
    count_diff = F.lit(False)
    for c in COUNT_NAMES:
        count_diff = count_diff | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    out = both.select(
        "round_no", *KEY_NAMES,
        F.col("a.expressed").alias("expressed_poll1"), F.col("b.expressed").alias("expressed_poll2"),
        changed.cast("bigint").alias("slots_changed"), count_diff.alias("_counts"),
    )
    return out.filter(F.col("_counts") | (F.col("slots_changed") > 0)).drop("_counts")


def poll_coverage(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Share of each department's final stations already reported by each
    poll: distinct station keys in the poll over those of the round's highest
    poll, per round, poll and department."""
    lines = keyed(record_lines(records, deliveries)).filter(F.col("poll_no").isNotNull())
    per_poll = lines.groupBy("round_no", "poll_no", "department").agg(
        F.countDistinct(*[F.col(k) for k in ("constituency", "commune", "station")]).alias("stations")
    )
    return coverage_of(per_poll)


def coverage_of(per_poll: DataFrame) -> DataFrame:
    """Coverage from the number of ``stations`` per round, poll and department."""
    polls = per_poll.select("round_no", "poll_no").distinct()
    last = polls.groupBy("round_no").agg(F.max("poll_no").alias("final_poll"))
    final = per_poll.join(last, "round_no").filter(F.col("poll_no") == F.col("final_poll")).select(
        "round_no", "department", F.col("stations").alias("final_stations")
    )
    final_rows = polls.join(final, "round_no").select("round_no", "poll_no", "department")
    areas = per_poll.select("round_no", "poll_no", "department").unionByName(final_rows).distinct()
    out = areas.join(per_poll, ["round_no", "poll_no", "department"], "left").join(
        final, ["round_no", "department"], "left"
    )
    return out.select(
        "round_no", "poll_no", "department",
        F.coalesce(F.col("stations"), F.lit(0)).alias("stations"),
        F.coalesce("final_stations", F.lit(0)).alias("final_stations"),
        basis_points(F.coalesce(F.col("stations"), F.lit(0)), F.col("final_stations")).alias("coverage_bp"),
    )


def republished_records(records: DataFrame) -> DataFrame:
    """Groups of records with equal topic, delivery and value bytes that hold
    more than one record, with the number of copies and their time span."""
    return (
        records.select("topic", delivery_id(F.col("headers")).alias("delivery_id"), "value", "timestamp")
        .groupBy("topic", "delivery_id", "value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_timestamp"),
             F.max("timestamp").alias("last_timestamp"))
        .filter(F.col("copies") > 1)
    )


def late_records(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Records of an older poll published after a newer poll of the same
    topic had begun arriving."""
    polls = deliveries.select("delivery_id", "poll_no")
    tagged = records.select("topic", "partition", "offset", "timestamp",
                            delivery_id(F.col("headers")).alias("delivery_id")).join(
        polls, "delivery_id", "inner")
    starts = tagged.groupBy("topic", "poll_no").agg(F.min("timestamp").alias("_start"))
    later = starts.select("topic", F.col("poll_no").alias("_later"), "_start")
    nxt = starts.select("topic", "poll_no").join(later, "topic").filter(F.col("_later") > F.col("poll_no")).groupBy(
        "topic", "poll_no").agg(F.min("_start").alias("next_poll_start"))
    return tagged.join(nxt, ["topic", "poll_no"]).filter(F.col("timestamp") > F.col("next_poll_start")).select(
        "topic", "partition", "offset", "timestamp", "poll_no", "next_poll_start"
    )


def delivery_audit(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """One row per fetch attempt: outcome, records that reached the topic
    from it, distinct stations among them and the publish time span."""
    key_names = ["f1", "f2", "f3", "f4", "f5", "f6", "f7"]
    recs = decode_columns(
        records.select(delivery_id(F.col("headers")).alias("delivery_id"), "timestamp", "value"),
        key_names, keep=["delivery_id", "timestamp"],
    )
    station = F.when(
        F.col("f1").isNotNull() & F.col("f3").isNotNull() & F.col("f5").isNotNull() & F.col("f7").isNotNull(),
        F.struct("f1", "f3", "f5", "f7"),
    )
    per = recs.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct(station).alias("stations"),
        F.min("timestamp").alias("first_published"), F.max("timestamp").alias("last_published"),
    )
    return deliveries.select("delivery_id", "round_no", "poll_no", "http_status").join(per, "delivery_id", "left").select(
        "delivery_id", "round_no", "poll_no", "http_status",
        F.coalesce(F.col("records"), F.lit(0)).alias("records"),
        F.coalesce(F.col("stations"), F.lit(0)).alias("stations"),
        "first_published", "last_published",
    )


LONG_KEY = ["round_no", *KEY_NAMES, "slot"]


class ConflictingRows(ValueError):
    """The source of a merge holds different rows for one key."""


def merge_long(spark: SparkSession, table: str, source: DataFrame) -> DataFrame:
    """Upsert ``source`` long rows into the stored long ``table`` by round,
    codes and slot: matching rows are replaced, new ones added, the rest kept.
    Fails, leaving the table unchanged, when one key has different rows in
    the source.  The merged table is written as a new version."""
    source = source.distinct()
    clashes = source.groupBy(*LONG_KEY).count().filter(F.col("count") > 1).limit(1).count()
    if clashes:
        raise ConflictingRows("source holds different rows for one key")
    current = read_current(spark, table)
    merged = source if current is None else current.join(source.select(*LONG_KEY), LONG_KEY, "left_anti").unionByName(source)
    write_version(merged.select(*LONG_COLUMNS, "slot"), table)
    return read_current(spark, table)


def long_rows_with_slot(lines_wide: DataFrame, round_no: int) -> DataFrame:
    """Distinct long rows with their slot number, from a wide frame."""
    return long_rows(keyed_lines(lines_wide), LAYOUTS[round_no], round_no, keep_slot=True).distinct()


# Jobs over the landed tables in ``data_dir``.

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "topic_records")


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "deliveries")


def records_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-2 topic records decoded into the 35 wide columns, with partition and offset."""
    dec = decoded_records(_records(spark, data_dir), 2)
    return dec.select("partition", "offset", *LAYOUTS[2].column_names())


def records_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-2 wide rows as CSV text records, after one header record."""
    wide = wide_table(spark, data_dir, 2)
    header = spark.createDataFrame([(",".join(wide.columns),)], "value string")
    return header.unionByName(wide.select(encode_record([F.col(c) for c in wide.columns]).alias("value")))


def topic_read_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the round-1 topic holds, as a bounded table."""
    return read_topic(spark, ROUND_TOPICS[1], source_format="parquet", path=f"{data_dir}/topic_records.parquet")


def topic_messages(long: DataFrame, topics=ROUND_TOPICS) -> DataFrame:
    """Long rows as ``topic, value`` messages: the round's topic and the
    row's CSV record as UTF-8 bytes."""
    topic = F.try_element_at(F.create_map(*[x for r, t in topics.items() for x in (F.lit(r), F.lit(t))]), F.col("round_no"))
    return long.select(topic.alias("topic"), encode_record([F.col(c) for c in LONG_COLUMNS]).cast("binary").alias("value"))


def topic_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both rounds' long rows to a message store and read it back."""
    store = fresh_path(spark, "topics")
    for r in (1, 2):
        long = long_rows(keyed_lines(wide_table(spark, data_dir, r)), LAYOUTS[r], r)
        publish(topic_messages(long), sink_format="parquet", path=store)
    return spark.read.parquet(store)


def latest_station_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest counts per station, upserted into a station table."""
    return upsert_station_results(_records(spark, data_dir), _deliveries(spark, data_dir), fresh_path(spark, "stations"))


def poll_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose counts changed between the provisional and the final poll."""
    return poll_corrections(_records(spark, data_dir), _deliveries(spark, data_dir))


def poll_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each department's final stations each poll had reported."""
    return poll_coverage(_records(spark, data_dir), _deliveries(spark, data_dir))


def republished_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records published more than once for the same delivery."""
    return republished_records(_records(spark, data_dir))


def late_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of an older poll published after the next poll began."""
    return late_records(_records(spark, data_dir), _deliveries(spark, data_dir))


def delivery_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per fetch attempt with what reached the topic from it."""
    return delivery_audit(_deliveries(spark, data_dir), _records(spark, data_dir))


def merge_long_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the round-1 long rows published by the provisional poll (poll 1),
    then merge the final file's rows into that table."""
    table = fresh_path(spark, "long-table")
    provisional_ids = _deliveries(spark, data_dir).filter(
        (F.col("round_no") == 1) & (F.col("poll_no") == 1)
    ).select("delivery_id")
    provisional = decoded_records(_records(spark, data_dir), 1).join(provisional_ids, "delivery_id", "left_semi")
    target = long_rows_with_slot(provisional.select(*ROUND1.column_names()), 1)
    write_version(target, table)
    merge_long(spark, table, long_rows_with_slot(wide_table(spark, data_dir, 1), 1))
    return read_current(spark, table)
