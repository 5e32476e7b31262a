"""Delivered round files taken one by one: stored, tidied and published.

A ledger says what is in force.  For each file, the raw copy, the long rows and
the topic messages are written first, into folders of that file's own, and one
ledger row last.  Readers follow the ledger, so a round changes from its old
file to its new one at that moment and in all places at once.  A file whose
ledger row exists is not taken again, and one that was cut off is written anew
over its own remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.layout import LAYOUTS, LONG_COLUMNS, WideLayout, quote
from tally.operators.lines import keyed_lines, long_rows
from tally.plans.polls import topic_messages
from tally.sources.delimited import source_file
from tally.sources.tables import path_exists
from tally.sources.topics import publish
from tally.streaming.files import watch_delivered
from tally.streaming.timing import timing

LEDGER = "batch_id long, delivery_id long, round_no int, lines long, dropped_lines long, long_rows long, replaced_rows long"


def ledger(spark: SparkSession, store: str) -> DataFrame:
    """One row for each file taken, in :data:`LEDGER`'s columns."""
    folder = f"{store}/ledger"
    return spark.read.parquet(folder).drop("of") if path_exists(spark, folder) else spark.createDataFrame([], LEDGER)


def in_force(spark: SparkSession, store: str, part: str) -> DataFrame | None:
    """The ``part`` (``raw`` or ``long``) of every round's newest file, or None."""
    newest = ledger(spark, store).groupBy("round_no").agg(F.max_by("delivery_id", "batch_id").alias("delivery_id")).collect()
    frames = [spark.read.parquet(f"{store}/{part}/delivery_id={r['delivery_id']}").withColumn("round_no", F.lit(r["round_no"])) for r in newest]
    found = None
    for f in frames:
        found = f if found is None else found.unionByName(f)
    return found


def refreshed_long(spark: SparkSession, store: str) -> DataFrame | None:
    """The long table of all rounds as of their newest files, or None."""
    long = in_force(spark, store, "long")
    return None if long is None else long.select(*LONG_COLUMNS)


def refresh_rounds(
    spark: SparkSession,
    folder: str,
    deliveries: DataFrame,
    store: str,
    topic_store: str,
    checkpoint: str,
    *,
    layouts: dict[int, WideLayout] = LAYOUTS,
    topic_format: str = "parquet",
    topic_options: dict | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Take each new file in ``folder``, one per batch, oldest first: keep its
    raw lines, replace its round's long rows and publish them to the round's topic.

    The delivery log tells the file's round; a file that it lacks stops the
    stream.  A file of a header alone has no lines and changes nothing.  A file
    store as topic holds every message once; a broker gets the messages of an
    interrupted file again.  Runs after every ``every``, or until caught up."""
    widest = max(layouts.values(), key=lambda x: x.width)
    files = deliveries.groupBy(F.col("file_name").alias("source_file")).agg(F.max(F.struct("delivery_id", "round_no")).alias("d")).select("source_file", "d.*")
    lines = watch_delivered(spark, folder, widest, 1).select(source_file().alias("source_file"), "*")

    def take(batch: DataFrame, batch_id: int) -> None:
        name = batch.select("source_file").first()
        if name is None:
            return
        known = files.filter(F.col("source_file") == name[0]).first()
        if known is None:
            raise ValueError(f"not in the delivery log: {name[0]}")
        done = ledger(spark, store)
        if done.filter(F.col("delivery_id") == known["delivery_id"]).isEmpty():
            store_file(batch.drop("source_file"), batch_id, known["delivery_id"], known["round_no"], done)

    def store_file(wide: DataFrame, batch_id: int, delivery: int, round_no: int, done: DataFrame) -> None:
        layout = layouts[round_no]
        names = wide.columns[: layout.width]
        kept = f"{store}/raw/delivery_id={delivery}"
        wide.select(F.array(*[quote(c) for c in names]).alias("fields")).write.mode("overwrite").parquet(kept)
        # The delivered text is parsed once; all else starts from the kept lines.
        raw = spark.read.parquet(kept)
        wide = raw.select(*[F.col("fields")[i].alias(c) for i, c in enumerate(names)])
        place = f"{store}/long/delivery_id={delivery}"
        long_rows(keyed_lines(wide), layout, round_no).drop("round_no").write.mode("overwrite").parquet(place)
        long = spark.read.parquet(place).withColumn("round_no", F.lit(round_no))
        messages = topic_messages(long)
        if topic_format == "kafka":
            publish(messages, options=topic_options)
        else:
            messages.select("topic", "value").write.mode("overwrite").format(topic_format).options(**(topic_options or {})).save(f"{topic_store}/delivery_id={delivery}")
        # Every line with all its codes has one long row for each slot.
        count, rows = raw.count(), long.count()
        before = done.filter(F.col("round_no") == round_no).agg(F.max_by("long_rows", "batch_id")).first()[0] or 0
        row = (batch_id, delivery, round_no, count, count - rows // layout.groups, rows, before)
        spark.createDataFrame([row], LEDGER).coalesce(1).write.mode("overwrite").parquet(f"{store}/ledger/of={delivery}")

    return lines.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(**timing(every)).start()
