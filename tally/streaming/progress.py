"""How far the polls of each round have got, kept up to date from the topics.

Spark's keyed state remembers which stations each poll has reported, so a batch
carries only stations that are new.  It adds their number to the counts that the
batch before it left, as a version of its own; a repeated batch writes the same
version again and counts nothing twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.records import decode_columns
from tally.layout import KEY_NAMES, KEY_POSITIONS, ROUND_TOPICS, STATION_COLUMNS
from tally.plans.polls import coverage_of
from tally.sources.tables import read_current, write_version
from tally.sources.topics import delivery_id
from tally.streaming.timing import timing

AREA = ["round_no", "poll_no", "department"]


def reported_stations(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``round_no``, ``poll_no`` and the four codes of every record that has them
    all.  Only the fields up to the last code are decoded."""
    names = list(STATION_COLUMNS[: KEY_POSITIONS[-1] + 1])
    rounds = reduce(lambda c, r: c.when(F.col("topic") == ROUND_TOPICS[r], r), ROUND_TOPICS, F)
    tagged = messages.select(rounds.cast("int").alias("round_no"), delivery_id(F.col("headers")).alias("delivery_id"), "value")
    codes = decode_columns(tagged.filter("round_no IS NOT NULL"), names, keep=["round_no", "delivery_id"])
    rows = codes.join(deliveries.select("delivery_id", "poll_no"), "delivery_id").select(
        "round_no", "poll_no", *[F.col(names[p]).alias(n) for p, n in zip(KEY_POSITIONS, KEY_NAMES)])
    return rows.dropna()


def poll_progress(messages: DataFrame, deliveries: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep the number of stations that each poll has reported, by department, in
    the versioned ``table``; :func:`progress` reads it.

    The state holds one small row for each station and poll.  Republished and
    late records, their order and restarts do not change the counts.  Looks at
    the topics after every ``every``, or stops once caught up."""
    new = reported_stations(messages, deliveries).dropDuplicates(["round_no", "poll_no", *KEY_NAMES])

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*AREA).agg(F.count("*").alias("stations"))
        before = read_current(batch.sparkSession, table, below=batch_id + 1)
        if before is not None:
            counts = before.unionByName(counts).groupBy(*AREA).agg(F.sum("stations").alias("stations"))
        write_version(counts, table, batch_id + 1)

    return new.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(**timing(every)).start()


def progress(spark: SparkSession, table: str) -> DataFrame:
    """Each poll's share of the stations that the round's newest poll has, by department."""
    return coverage_of(read_current(spark, table))
