"""Language identification with bit-sliced Bloom filters of n-grams.

All languages share one table of bit masks, one bit a language and one 64-bit
word a place for every 64 languages.  An n-gram sets
its languages' bits at a few hashed places; the bitwise AND of these places
returns every language that contains it, in one look-up.  A text's language is
the one with the most such n-grams, after taking off those expected by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.text_arrays import mixed, text_slices

SLOT_BITS = 20
HASHES = 2
WIDTH = 4
# Other ASCII characters than letters count as one space.
FOLDED = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)), np.arange(256), 32).astype(np.uint32)
BLANK = 0x20202020
# A language has an n-gram if it is at least this share as frequent there as in
# the language where it is most frequent; passages in other languages fall out.
OWN_SHARE = 0.3


class LanguageFilters(NamedTuple):
    """Languages in the order of their bits, the masks at each place (a row for
    every 64 languages), and each language's share of false positives."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray


def grams(data: np.ndarray) -> np.ndarray:
    """The 4 bytes from each place on, as one number."""
    b = FOLDED[data]
    return (b[:-3] << np.uint32(24)) | (b[1:-2] << np.uint32(16)) | (b[2:-1] << np.uint32(8)) | b[3:]


def places(codes: np.ndarray) -> list[np.ndarray]:
    """The table's places for each n-gram."""
    h = mixed(codes.astype(np.uint64) + np.uint64(1))
    return [((h >> np.uint64(SLOT_BITS * k)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for k in range(HASHES)]


def framed(text: Column) -> Column:
    """Lower case, with spaces around so that short texts have n-grams."""
    return F.concat(F.lit("  "), F.lower(text), F.lit("  "))


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs, by language, in each run of texts."""
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), dtype=object)
        for language in dict.fromkeys(languages.tolist()):
            own = batch.column(1).take(pa.array(np.flatnonzero(languages == language)))
            for _, _, data in text_slices(own, 8 << 20):
                codes, n = np.unique(grams(data), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                    sample: int = 4000, per_language: int = 16_384) -> LanguageFilters:
    """Filters from texts of known language: of about ``sample`` texts of each
    language, chosen by a hash of ``key``, the ``per_language`` most frequent
    n-grams."""
    known = labelled.filter(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(language).cast("string").alias("lang"), F.col(text).cast("string").alias("text"), F.xxhash64(F.col(key)).alias("h"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    masks = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), dtype=np.uint64)
    if languages:
        share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1_000_000, sample * 1_000_000 // n))])[F.col("lang")]
        chosen = known.filter(F.pmod("h", F.lit(1_000_000)) < share).select("lang", framed(F.col("text")))
        counts = chosen.mapInArrow(counted, "lang string, gram bigint, n bigint").filter(F.col("gram") != BLANK).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        rates = counts.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("rate"))
        own = rates.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).filter(F.col("rate") >= OWN_SHARE * F.col("most"))
        first = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("rate"), "gram"))
        table = own.withColumn("first", first).filter(F.col("first") <= per_language).select("lang", "gram").toPandas()
        own_grams = {name: part.to_numpy() for name, part in table.groupby("lang")["gram"]}
        for bit, name in enumerate(languages):
            for at in places(own_grams.get(name, np.zeros(0, np.int64))):
                masks[bit // 64, at] |= np.uint64(1 << bit % 64)
    filled = np.array([((masks[b // 64] >> np.uint64(b % 64)) & np.uint64(1)).mean() for b in range(len(languages))])
    return LanguageFilters(languages, masks, filled**HASHES)


def predicted(batches: Iterator[pa.RecordBatch], filters) -> Iterator[pa.RecordBatch]:
    """The language of each text, and its share of all languages' n-grams."""
    languages, masks, chance = filters.value
    names = np.array([*languages, "und"], dtype=object)
    for batch in batches:
        letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        best, score = np.full(len(letters), len(languages)), np.zeros(len(letters))
        for row, offsets, data in text_slices(batch.column(1)):
            rows = slice(row, row + len(offsets) - 1)
            if len(data) < WIDTH or not languages:
                continue
            codes = grams(data)
            spots = places(codes)
            found = [np.bitwise_and.reduce([word[at] for at in spots]) for word in masks]
            real = codes != BLANK
            for word in found:
                word[~real] = 0
            start = np.minimum(offsets[:-1], len(codes))
            stop = np.clip(offsets[1:] - WIDTH + 1, start, len(codes))

            def within(flags: np.ndarray) -> np.ndarray:
                total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
                return total[stop] - total[start]

            n = within(real)
            hits = np.stack([within((found[b // 64] >> np.uint64(b % 64)) & np.uint64(1)) for b in range(len(languages))], axis=1)
            hits = np.maximum(hits - n[:, None] * chance, 0) / (1 - chance)
            best[rows] = hits.argmax(axis=1)
            score[rows] = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)
        best[~letters], score[~letters] = len(languages), 0
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))], ["doc_id", "lang_pred", "score"])


def identify_languages(documents: DataFrame, filters: LanguageFilters, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred``, ``score``.

    ``score`` is the language's share of the n-grams found, from 0 to 1.  A text
    that is null or has no letter gets ``und`` and 0.  A tie, or a text without
    any known n-gram, goes to the language with more training texts.  Repeated
    rows are all returned, an empty table gives an empty result, and other
    columns are not read."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(filters))
    text = F.col(text_column).cast("string")
    rows = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), framed(text).alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(partial(predicted, filters=shared), "doc_id bigint, lang_pred string, score double")
