"""Delimited results files: Latin-1, ``;``-separated, header shorter than rows.

Reading never infers types: codes keep their leading zeros and counts are
parsed later by :func:`tally.functions.parse_count`.  Quoting is off by default
because the delivered files do not quote, and a label may hold a ``"``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.layout import WideLayout

# Dialect of the delivered results files.
DELIVERED_DIALECT = {"sep": ";", "encoding": "ISO-8859-1", "quote": ""}


def text_schema(names: Sequence[str]) -> T.StructType:
    """An all-text, nullable schema with the given column names."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    *,
    header: bool = True,
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    quote: str = "",
) -> DataFrame:
    """Read delimited text under an explicit schema.

    Field ``i`` goes to column ``i``; short lines are padded with nulls, extra
    fields dropped, empty fields null and all other text kept exactly.  With
    ``header`` the first line of every file is skipped (its names are not
    checked against the schema)."""
    return (
        spark.read.schema(schema)
        .options(
            header=str(header).lower(),
            sep=sep,
            encoding=encoding,
            quote=quote,
            mode="PERMISSIVE",
            enforceSchema="true",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
        .csv(path)
    )


def header_names(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    quote: str = "",
) -> list[str]:
    """Column names from the header line of the first file.  Spark reads only
    that line, in a task, so the file never has to sit on this machine."""
    return spark.read.options(header="true", sep=sep, encoding=encoding, quote=quote).csv(path).columns


def read_short_header(
    spark: SparkSession,
    path: str | Sequence[str],
    width: int,
    **dialect: str,
) -> DataFrame:
    """Read a file whose header names fewer columns than its lines hold: the
    header's names first, then ``_c<i>`` up to ``width`` columns."""
    opts = {**DELIVERED_DIALECT, **dialect}
    names = header_names(spark, path, **opts)
    padded = list(names[:width]) + [f"_c{i}" for i in range(len(names), width)]
    return read_delimited(spark, path, text_schema(padded), header=True, **opts)


def read_wide_file(spark: SparkSession, path: str | Sequence[str], layout: WideLayout, **dialect: str) -> DataFrame:
    """A delivered wide results file at the layout's full width."""
    return read_short_header(spark, path, layout.width, **dialect)


def write_csv(df: DataFrame, path: str, *, mode: str = "errorifexists", header: bool = False) -> None:
    """Write a folder of UTF-8 comma-separated files.

    The default mode refuses an existing folder and leaves it unchanged; pass
    ``mode="overwrite"`` to replace it.  With ``header`` every file starts
    with the column names."""
    df.write.mode(mode).option("header", str(header).lower()).csv(path)


def source_file() -> Column:
    """Bare name of the file each row was read from."""
    return F.col("_metadata.file_name")
