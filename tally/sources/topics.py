"""Result topics: one topic per round, one CSV text record per station line.

The transport is a parameter.  With ``source_format="kafka"`` the readers
subscribe through Spark's Kafka connector from the earliest offset with
headers; any other format reads a folder of stored messages with the same
columns (``topic, partition, offset, timestamp, key, value, headers``) and
keeps the requested topic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.records import decode_columns, header_text
from tally.layout import LAYOUTS, ROUND_TOPICS, WideLayout
from tally.operators.lines import parsed_lines

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value", "headers"]
MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
    "key binary, value binary, headers array<struct<key:string,value:binary>>"
)


def _kafka_options(topic: str, options: Mapping[str, str] | None, streaming: bool) -> dict[str, str]:
    opts = {"subscribe": topic, "startingOffsets": "earliest", "includeHeaders": "true"}
    if not streaming:
        opts["endingOffsets"] = "latest"
    return {**opts, **(options or {})}


def read_topic(
    spark: SparkSession,
    topic: str,
    *,
    source_format: str = "kafka",
    path: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Everything ``topic`` holds, earliest to latest offset, as a table."""
    if source_format == "kafka":
        df = spark.read.format("kafka").options(**_kafka_options(topic, options, False)).load()
    else:
        df = spark.read.format(source_format).options(**(options or {})).load(path)
        df = df.filter(F.col("topic") == topic)
    return df.select(*MESSAGE_COLUMNS)


def read_topic_stream(
    spark: SparkSession,
    topics: str | list[str],
    *,
    source_format: str = "kafka",
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one or more topics as a stream from the earliest offset,
    headers included.  Offsets (or files) seen are kept in the query's
    checkpoint, so a restart neither repeats nor skips a message."""
    names = [topics] if isinstance(topics, str) else list(topics)
    if source_format == "kafka":
        df = spark.readStream.format("kafka").options(**_kafka_options(",".join(names), options, True)).load()
    else:
        reader = spark.readStream.format(source_format).schema(MESSAGE_SCHEMA).options(**(options or {}))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.load(path).filter(F.col("topic").isin(names))
    return df.select(*MESSAGE_COLUMNS)


def publish(
    messages: DataFrame,
    *,
    sink_format: str = "kafka",
    path: str | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Send ``topic, value`` rows, one message each, without a key.  A failed
    send fails the job."""
    out = messages.select("topic", "value")
    if sink_format == "kafka":
        out.write.format("kafka").options(**(options or {})).save()
    else:
        out.write.mode("append").format(sink_format).options(**(options or {})).save(path)


def delivery_id(headers) -> F.Column:
    """The delivery a message came from, from its ``delivery.id`` header."""
    return header_text(headers, "delivery.id").try_cast("bigint")


def decoded_records(messages: DataFrame, round_no: int, layout: WideLayout | None = None) -> DataFrame:
    """Records of a round's topic decoded to the round's wide columns (in file
    order), followed by ``topic, partition, offset, timestamp, delivery_id``."""
    layout = layout or LAYOUTS[round_no]
    names = layout.column_names()
    mine = messages.filter(F.col("topic") == ROUND_TOPICS[round_no]).select(
        "value", "topic", "partition", "offset", "timestamp", delivery_id(F.col("headers")).alias("delivery_id"),
    )
    carry = ["topic", "partition", "offset", "timestamp", "delivery_id"]
    return decode_columns(mine, names, keep=carry).select(*names, *carry)

RECORD_CARRY = ["topic", "partition", "offset", "timestamp", "delivery_id"]


def record_lines(messages: DataFrame, deliveries: DataFrame | None = None, rounds=(1, 2)) -> DataFrame:
    """Station records of both topics parsed like station lines, keeping
    where each came from; with ``deliveries`` also the record's ``poll_no``.
    The delivery log holds one row per fetch attempt; Spark's size check
    broadcasts it when it is small."""
    frames = [parsed_lines(decoded_records(messages, r), LAYOUTS[r], r, RECORD_CARRY) for r in rounds]
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    if deliveries is not None:
        polls = deliveries.select("delivery_id", "poll_no")
        lines = lines.join(polls, "delivery_id", "left")
    return lines
