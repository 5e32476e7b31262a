"""Topic records as streams: raw messages, tidied long rows, a quarantine,
the newest result per station, and running department totals.

Every stream takes ``every``, the time between two looks at the topic, and
stops once caught up where it is not given."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.records import decode_columns, field_count
from tally.layout import COUNT_NAMES, COUNT_POSITIONS, KEY_NAMES, KEY_POSITIONS, LAYOUTS, ROUND_TOPICS, VOTES_OFFSET
from tally.operators.lines import candidate_rows, long_rows
from tally.plans.polls import keyed, upsert_latest
from tally.sources.tables import read_current, write_version
from tally.sources.topics import decoded_records, record_lines
from tally.streaming.timing import timing


def _start(df: DataFrame, checkpoint: str, path: str | None = None, batch=None, every: str | None = None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(**timing(every))
    if batch is not None:
        return writer.foreachBatch(batch).start()
    return writer.format("parquet").outputMode("append").start(path)


def mirror_topic(messages: DataFrame, store: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Copy a topic stream into a Parquet store, every message once."""
    return _start(messages, checkpoint, store, every=every)


def tidy_topic(messages: DataFrame, round_no: int, store: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append the long rows of every keyed record of a round's topic, with
    slot, partition, offset and delivery id, to a Parquet store."""
    dec = decoded_records(messages, round_no)
    cond = reduce(lambda a, b: a & b, [F.col(dec.columns[p]).isNotNull() for p in KEY_POSITIONS])
    keyed_dec = dec.filter(cond)
    layout = LAYOUTS[round_no]
    carry = ["partition", "offset", "delivery_id"]
    long = long_rows(keyed_dec.select(*layout.column_names(), *carry), layout, round_no, keep_slot=True, carry=carry)
    return _start(long, checkpoint, store, every=every)


def record_reason(messages: DataFrame, round_no: int) -> DataFrame:
    """Each record of a round's topic with the first reason it cannot enter
    the long table, or null: ``not_utf8``, ``width``, ``null_key``,
    ``bad_number``."""
    layout = LAYOUTS[round_no]
    names = layout.column_names()
    mine = messages.filter(F.col("topic") == ROUND_TOPICS[round_no]).select(
        "topic", "partition", "offset", "timestamp", "headers", "value",
        F.try_validate_utf8(F.col("value").cast("string")).isNull().alias("_bad_text"),
        field_count(F.col("value")).alias("_fields"),
    )
    dec = decode_columns(mine, names)
    null_key = reduce(lambda a, b: a | b, [F.col(names[p]).isNull() for p in KEY_POSITIONS])
    numbers = [names[p] for p in COUNT_POSITIONS] + [names[layout.position(s, VOTES_OFFSET)] for s in layout.slots]
    # Decoded fields are already trimmed, so "only decimal digits" is one match.
    bad = reduce(lambda a, b: a | b, [F.col(n).isNotNull() & ~F.col(n).rlike("^[0-9]+$") for n in numbers])
    reason = (
        F.when(F.col("_bad_text"), "not_utf8")
        .when(F.col("_fields") != layout.width, "width")
        .when(null_key, "null_key")
        .when(bad, "bad_number")
    )
    return dec.withColumn("reason", reason)


def quarantine_topics(messages: DataFrame, long_store: str, quarantine_store: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Route each batch of records of both topics: unusable ones to the
    quarantine with their reason, the others as long rows to the long store.
    Each batch is written under its batch id, so a retry leaves no repeats."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for r in sorted(ROUND_TOPICS):
                routed = record_reason(batch, r)
                routed.filter(F.col("reason").isNotNull()).select(
                    F.lit(r).cast("int").alias("round_no"), "topic", "partition", "offset", "reason"
                ).write.mode("overwrite").parquet(f"{quarantine_store}/batch_id={batch_id}/round={r}")
                good = routed.filter(F.col("reason").isNull()).select(*LAYOUTS[r].column_names())
                long_rows(good, LAYOUTS[r], r).write.mode("overwrite").parquet(
                    f"{long_store}/batch_id={batch_id}/round={r}")
        finally:
            batch.unpersist()

    return _start(messages, checkpoint, batch=write_batch, every=every)


STATION_KEYS = ["round_no", *KEY_NAMES]
NEWEST = ["poll_no", "timestamp", "partition", "offset"]


def _station_rows(batch: DataFrame, deliveries: DataFrame) -> DataFrame:
    lines = keyed(record_lines(batch, deliveries))
    return lines.select(*STATION_KEYS, *NEWEST, "delivery_id", *COUNT_NAMES, "slots")


def latest_upsert(messages: DataFrame, deliveries: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep a station table with, per round and station, the record of the
    newest poll (then latest timestamp, partition, offset).  Each batch is
    merged into the table as a new version named by the batch, so a late
    older record never overwrites a newer one and a retried batch rewrites
    the same version."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _station_rows(batch, deliveries)
        merged = upsert_latest(read_current(spark, table, below=batch_id + 1), rows, NEWEST, STATION_KEYS)
        write_version(merged, table, batch_id + 1)

    return _start(messages, checkpoint, batch=write_batch, every=every)


def station_table(spark: SparkSession, table: str) -> DataFrame:
    """The station table in its published shape."""
    return read_current(spark, table).select(*STATION_KEYS, "poll_no", "delivery_id", *COUNT_NAMES)


def area_totals_from(stations: DataFrame) -> DataFrame:
    """Department totals per candidate from current station records."""
    rows = candidate_rows(stations.select(*STATION_KEYS, *COUNT_NAMES, "slots"))
    return rows.groupBy("round_no", "department", "surname", "given_name").agg(
        F.coalesce(F.sum("votes"), F.lit(0)).alias("votes"),
        F.countDistinct(*[F.col(k) for k in KEY_NAMES]).alias("stations"),
    )


def area_totals(messages: DataFrame, deliveries: DataFrame, table: str, totals: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Running per-department candidate totals, each station counted from
    its newest record only: the station table is upserted per batch, then
    the totals table is republished from it."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = upsert_latest(read_current(spark, table, below=batch_id + 1), _station_rows(batch, deliveries), NEWEST, STATION_KEYS)
        write_version(merged, table, batch_id + 1)
        write_version(area_totals_from(read_current(spark, table)), totals, batch_id + 1)

    return _start(messages, checkpoint, batch=write_batch, every=every)

