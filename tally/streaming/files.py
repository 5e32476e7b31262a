"""Delivered files arriving in a watched folder, tidied as they come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tally.layout import WideLayout
from tally.operators.lines import keyed_lines, long_rows
from tally.plans.polls import topic_messages
from tally.sources.delimited import DELIVERED_DIALECT, text_schema
from tally.sources.topics import publish
from tally.streaming.timing import POLLING, timing


def watch_delivered(spark: SparkSession, folder: str, layout: WideLayout, max_files_per_trigger: int = 1) -> DataFrame:
    """New delivered files in ``folder`` as a stream of wide lines, a bounded
    number of files per batch.  A file already taken is not read again, even
    if it is rewritten, so each delivery needs a new name."""
    names = [f"_c{i}" for i in range(layout.width)]
    return (
        spark.readStream.schema(text_schema(names))
        .options(header="true", mode="PERMISSIVE", **DELIVERED_DIALECT)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .csv(folder)
    )


def ingest(
    spark: SparkSession,
    folder: str,
    layout: WideLayout,
    round_no: int,
    store: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the long rows of each newly delivered file to the Parquet
    ``store``.  The file sink and the checkpoint make it exactly once."""
    long = long_rows(keyed_lines(watch_delivered(spark, folder, layout, max_files_per_trigger)), layout, round_no)
    writer = long.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**timing(None if available_now else POLLING)).start(store)


def fanout(
    spark: SparkSession,
    folder: str,
    layout: WideLayout,
    round_no: int,
    store: str,
    topic_store: str,
    checkpoint: str,
    *,
    topic_format: str = "parquet",
    topic_options: dict | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """For each new delivered file (one per batch): write its long rows to
    the file store and publish them to the round's topic.

    It looks for new files after every ``every``, or stops once caught up.

    The batch is read once and kept while both writes run.  The store write
    replaces the batch's own folder, so a retried batch leaves no repeats;
    the topic is at-least-once and may repeat a retried batch's records."""
    long = long_rows(keyed_lines(watch_delivered(spark, folder, layout, 1)), layout, round_no)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
            publish(topic_messages(batch), sink_format=topic_format, path=topic_store, options=topic_options)
        finally:
            batch.unpersist()

    return (
        long.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**timing(every))
        .start()
    )
