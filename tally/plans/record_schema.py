"""Names and types for CSV records that come without a column list.

One aggregation per topic and field position looks at every value, so a single
odd value far down a topic still counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.records import decode_columns, field_count
from tally.session import fresh_path
from tally.sources.tables import load_table

# What a field's values allow, from the narrowest type to the widest.
TYPES = ("bigint", "double", "string")
WHOLE = r"^-?(0|[1-9][0-9]*)$"
DECIMAL = r"^-?(0|[1-9][0-9]*)\.[0-9]+$"


def value_type(value: Column) -> Column:
    """The place in :data:`TYPES` of the narrowest type that holds ``value``.  A
    code such as ``01`` is text, and so is a whole number beyond 64 bits."""
    whole = value.rlike(WHOLE) & value.try_cast("bigint").isNotNull()
    return F.when(whole, 0).when(F.contains(value, F.lit(".")) & value.rlike(DECIMAL), 1).otherwise(2)


def infer_record_schema(records: DataFrame) -> DataFrame:
    """``topic``, ``position``, ``name`` and ``type`` of every field up to the last
    one of the topic's longest record.

    A field without any value is text.  Values that are not UTF-8 are left out;
    a topic with none but such values has no fields.  Values are unpivoted in
    the task that decodes them and reduced there to one row per field."""
    widths = records.groupBy("topic").agg(F.max(field_count(F.col("value"))).alias("width")).filter("width IS NOT NULL")
    widest = widths.agg(F.max("width")).first()[0] or 1
    names = [f"_c{i}" for i in range(widest)]
    decoded = decode_columns(records.select("topic", "value"), names, keep=["topic"])
    fields = decoded.select("topic", F.posexplode(F.array(*names)).alias("position", "value")).filter("value IS NOT NULL")
    found = fields.groupBy("topic", "position").agg(F.max(value_type(F.col("value"))).alias("rank"))
    positions = widths.select("topic", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("position"))
    rank = F.coalesce("rank", F.lit(len(TYPES) - 1)) + 1
    return positions.join(found, ["topic", "position"], "left").select(
        "topic", "position", F.concat(F.lit("_c"), "position").alias("name"), F.element_at(F.array(*map(F.lit, TYPES)), rank).alias("type"))


def typed_records(records: DataFrame, fields: DataFrame, topic: str) -> DataFrame:
    """The records of ``topic`` as a table with the names and types that
    ``fields`` gives, in order of position."""
    columns = fields.filter(F.col("topic") == topic).orderBy("position").collect()
    readable = records.filter((F.col("topic") == topic) & F.is_valid_utf8(F.col("value").cast("string")))
    decoded = decode_columns(readable, [c["name"] for c in columns], keep=[])
    return decoded.select(*[F.col(c["name"]).cast(c["type"]) for c in columns])


def infer_record_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of each topic; every record is also stored in one typed table
    per topic."""
    records = load_table(spark, data_dir, "topic_records")
    place = fresh_path(spark, "typed-records")
    infer_record_schema(records).write.parquet(f"{place}/fields")
    fields = spark.read.parquet(f"{place}/fields")
    for row in fields.select("topic").distinct().collect():
        typed_records(records, fields, row["topic"]).write.parquet(f"{place}/topic={row['topic']}")
    return fields
