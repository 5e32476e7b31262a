"""Named tables stored as Parquet under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, wherever it is stored."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def table_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed versions of a versioned table, oldest first."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, table: str, below: int | None = None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None.  A batch that
    writes version ``below`` starts from the one before it, so that a retry
    never reads what it overwrites."""
    versions = [v for v in table_versions(spark, table) if below is None or v < below]
    if not versions:
        return None
    return spark.read.parquet(f"{table}/v={versions[-1]:06d}")


def write_version(df: DataFrame, table: str, version: int | None = None) -> int:
    """Write ``df`` as the next version of ``table`` (copy on write).

    Readers keep seeing the previous version until this one is committed, so
    an update whose job fails leaves the table unchanged.  Writing a given
    ``version`` again replaces it, which makes a retried batch idempotent."""
    spark = df.sparkSession
    if version is None:
        versions = table_versions(spark, table)
        version = (versions[-1] + 1) if versions else 1
    df.write.mode("overwrite").parquet(f"{table}/v={version:06d}")
    return version
