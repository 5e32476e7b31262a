"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept.  ``run`` writes every stage's result
as Parquet before the next one reads it, so a failure costs one stage at most.

A document without an id gets a hash of its text as one, so that every stage can
judge it.  Of several rows with one id, one is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.packing import pack_documents
from tally.llm.queries import TOXIC, quality_of, tokenizer_file, toxicity_of
from tally.llm.shingle_join import near_duplicates
from tally.llm.storage import stored
from tally.sources.tables import load_table


def identified(docs: DataFrame) -> DataFrame:
    """Give documents without an id a hash of their text as one."""
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(F.coalesce("text", F.lit("")))))


def one_row_each(docs: DataFrame) -> DataFrame:
    """Keep the largest row of each id, so one with a text if there is any.  Only
    rows of repeated ids are shuffled."""
    repeated = stored(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    largest = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(F.struct(*docs.columns)).alias("row")).select("row.*")
    return stored(docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(largest), "one-row-each")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Leave out the documents with these ids.

    The ids are written first.  Spark then knows their size, and where they are
    few it sends them to the texts instead of shuffling the texts."""
    return docs.join(stored(ids.select("doc_id"), "left-out"), "doc_id", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are rated as poor, judged by one row of each id.

    A null or empty text is rated by its source alone.  Columns other than
    ``doc_id``, ``text``, ``source`` and ``lang`` are passed through, whatever
    their names; an empty table stays empty."""
    docs = one_row_each(identified(docs))
    poor = quality_of(docs, load_table(spark, data_dir, "labels")).filter(~F.col("good"))
    return without(docs, poor)


def civil_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out toxic documents.

    A null or empty text holds no toxic word and stays, unless most labelled
    texts are toxic.  Every row of a toxic id goes.  Other columns are passed
    through, and an empty table stays empty."""
    docs = identified(docs)
    toxic = toxicity_of(docs, load_table(spark, data_dir, "labels")).filter(F.col("score") >= TOXIC)
    return without(docs, toxic)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles,
    and one row of each id.

    Texts that are null or without words are copies of nothing and all stay.
    Other columns are passed through, and an empty table stays empty."""
    docs = one_row_each(identified(docs))
    copies = near_duplicates(docs, width=5, percent=80).filter("doc_id <> component_id")
    return without(docs, copies)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens.

    A null or empty text is its end token alone, repeated rows are packed as
    often as they occur, and an empty table gives no sequences.  Only
    ``doc_id`` and ``text`` are read."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near duplicates", distinct_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences.

    Nulls, repeated ids and empty tables are treated as each stage states."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
