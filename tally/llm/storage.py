"""Intermediate tables, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tally.session import fresh_path


def stored(df: DataFrame, label: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    ``codec`` "zstd" takes less room for whole texts and a little more time.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)
