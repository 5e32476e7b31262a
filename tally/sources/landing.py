"""Delivered files: tag each row with its file and round, and land raw
copies under their round, replacing the copy landed before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.layout import LAYOUTS, STATION_COLUMNS, WideLayout, quote
from tally.session import fresh_path
from tally.sources.delimited import DELIVERED_DIALECT, read_delimited, source_file, text_schema


def tag_source(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``source_file`` (bare file name) and ``round_no`` (the delivery's
    round for that file name) in front of the columns of a file-read frame.
    The delivery log has one row per fetch attempt, so the join is small;
    Spark's size check broadcasts it when it is."""
    names = deliveries.select(F.col("file_name").alias("source_file"), "round_no").dropDuplicates(["source_file"])
    tagged = df.select(source_file().alias("source_file"), "*")
    return tagged.join(names, "source_file", "left").select(
        "round_no", "source_file", *[quote(c) for c in df.columns]
    )


def read_station_columns(spark: SparkSession, paths: str | Sequence[str], **dialect: str) -> DataFrame:
    """The 21 station columns of delivered files of any round (header skipped)."""
    return read_delimited(spark, paths, text_schema(STATION_COLUMNS), header=True, **{**DELIVERED_DIALECT, **dialect})


def land_raw(
    spark: SparkSession,
    path: str | Sequence[str],
    round_no: int,
    deliveries: DataFrame,
    store: str,
    layout: WideLayout | None = None,
) -> None:
    """Land a round's delivered file(s) in ``store``, partitioned by round.

    Each row keeps the line's fields as an array at the round's full width
    and the file name.  Writing replaces this round's partition completely, even
    by no rows, and no other round's; missing folders are created.  A file that
    the delivery log lacks, or gives to another round, is an error, and the store
    stays as it was."""
    layout = layout or LAYOUTS[round_no]
    names = [f"_c{i}" for i in range(layout.width)]
    raw = read_delimited(spark, path, text_schema(names), header=True, **DELIVERED_DIALECT)
    wrong = F.raise_error(F.concat(F.lit(f"not in the delivery log as a file of round {round_no}: "), "source_file")).cast("boolean")
    rows = tag_source(raw, deliveries).filter(F.when(F.col("round_no") == round_no, True).otherwise(wrong)).select(
        "source_file", F.array(*[quote(n) for n in names]).alias("fields")
    )
    # The rows are computed before the old ones go.
    checked = fresh_path(spark, "landing")
    rows.write.parquet(checked)
    spark.read.parquet(checked).write.mode("overwrite").parquet(f"{store}/round_no={round_no}")


def read_landed(spark: SparkSession, store: str) -> DataFrame:
    """The landed store: ``round_no``, ``source_file``, ``fields``."""
    return spark.read.parquet(store).select("round_no", "source_file", "fields")
