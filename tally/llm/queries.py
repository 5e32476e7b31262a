"""Each operation applied to its whole corpus table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.inner_products import top_inner_products
from tally.llm.language import identify_languages, learn_languages
from tally.llm.lexical_search import rank_documents
from tally.llm.main_text import extract_main_text, learn_blocks
from tally.llm.packing import pack_documents
from tally.llm.piece_tokens import piece_tokens
from tally.llm.quality import learn_quality, rate_documents
from tally.llm.shards import balanced_shards
from tally.llm.shingle_join import near_duplicates
from tally.llm.toxicity import learn_toxicity, score_toxicity
from tally.llm.vector_groups import similar_vectors
from tally.llm.web_archive import page_of, payload_digest, read_archives, write_archives
from tally.session import fresh_path
from tally.sources.tables import load_table

TOXIC = 0.3


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = load_table(spark, data_dir, "documents")
    filters = learn_languages(documents.filter(~held_out()))
    return identify_languages(documents, filters).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return near_duplicates(load_table(spark, data_dir, "documents"), width=3, percent=90)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of at most 2048 tokens."""
    return pack_documents(load_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every 20th vector."""
    return top_inner_products(load_table(spark, data_dir, "embeddings"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, as groups."""
    return similar_vectors(load_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return balanced_shards(load_table(spark, data_dir, "documents"))


def toxicity_of(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents by a model of those with a ``toxic`` label."""
    labels = labels.filter(~held_out()).select("doc_id", "toxic")
    return score_toxicity(documents, learn_toxicity(documents, labels))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from three quarters of the labels."""
    scores = toxicity_of(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def quality_of(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rate documents by a model of those with a ``quality`` label."""
    labels = labels.filter(~held_out()).select("doc_id", "quality")
    return rate_documents(documents, learn_quality(documents.select("doc_id", "text").join(labels, "doc_id")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, by its text and by the rest of its source."""
    rated = quality_of(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
    return rated.withColumn("held_out", held_out())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = load_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_blocks(pages))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece tokens of each document and the text that they decode to,
    with checksums of both."""
    return piece_tokens(load_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back from there."""
    folder = fresh_path(spark, "archives")
    write_archives(load_table(spark, data_dir, "pages"), folder)
    held = F.col("record_type") == "response"
    return read_archives(spark, folder).select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes",
        F.when(held, payload_digest(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page_of(F.col("refers_to")).alias("refers_to"))


def documents_of_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
