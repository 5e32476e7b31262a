"""Every published version of each station's results and when it was valid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.counts import parse_count
from tally.functions.records import decode_columns
from tally.layout import COUNT_NAMES, COUNT_POSITIONS, KEY_NAMES, KEY_POSITIONS, LAYOUTS, VOTES_OFFSET
from tally.operators.lines import DIGEST, line_digest
from tally.plans.polls import NEWEST, keyed
from tally.session import fresh_path
from tally.sources.tables import load_table
from tally.sources.topics import delivery_id

WIDEST = max(LAYOUTS.values(), key=lambda layout: layout.width)


def station_history(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per round, station and version: ``version`` (from 1), ``valid_from``,
    ``valid_to`` (null for the last), ``poll_no``, the counts, and ``votes`` by slot.

    At any moment a station's record is that of the highest poll so far, then the
    latest one.  A version lasts while no field of it changes, so records sent again
    and late ones of an older poll start none.  Records without a station key, of an
    unknown delivery or not in UTF-8 are left out."""
    names = [f"_c{i}" for i in range(WIDEST.width)]
    polls = deliveries.select("delivery_id", "round_no", "poll_no")
    sent = records.select("value", "timestamp", "partition", "offset", delivery_id(F.col("headers")).alias("delivery_id")).join(polls, "delivery_id")
    fields = decode_columns(sent, names, keep=["round_no", *NEWEST])
    digest = [d.alias(n) for d, n in zip(line_digest([F.col(c) for c in names]), DIGEST)]
    counts = [parse_count(F.col(names[p])).alias(n) for p, n in zip(COUNT_POSITIONS, COUNT_NAMES)]
    votes = F.array(*[parse_count(F.col(names[WIDEST.position(s, VOTES_OFFSET)])) for s in WIDEST.slots]).alias("votes")
    station = ["round_no", *KEY_NAMES]
    lines = keyed(fields.select("round_no", *[F.col(names[p]).alias(k) for p, k in zip(KEY_POSITIONS, KEY_NAMES)], "timestamp",
                                F.struct(*NEWEST, *digest, *counts, votes).alias("r")))
    # Records of one moment appear together, so only the newest of them shows.
    moments = lines.groupBy(*station, "timestamp").agg(F.max("r").alias("r"))
    by_time = Window.partitionBy(*station).orderBy("timestamp")
    current = moments.withColumn("r", F.max("r").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    shown = F.struct(*[F.col(f"r.{d}") for d in DIGEST])
    starts = current.withColumn("same", shown.eqNullSafe(F.lag(shown).over(by_time))).filter("NOT same")
    return starts.select(*station, F.row_number().over(by_time).cast("bigint").alias("version"), F.col("timestamp").alias("valid_from"),
                         F.lead("timestamp").over(by_time).alias("valid_to"), "r.poll_no", *[f"r.{c}" for c in COUNT_NAMES], "r.votes")


def results_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The version of each station that was valid at ``moment``."""
    at = F.lit(moment)
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def station_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both rounds' history and return its spans and expressed ballots."""
    place = fresh_path(spark, "station-history")
    station_history(load_table(spark, data_dir, "topic_records"), load_table(spark, data_dir, "deliveries")).write.parquet(place)
    return spark.read.parquet(place).select("round_no", *KEY_NAMES, "version", "valid_from", "valid_to", "poll_no", "expressed")
