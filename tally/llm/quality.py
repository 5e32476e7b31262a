"""Document quality by hierarchical empirical Bayes.

A classifier judges each text by how it is written.  Its evidence is summed for
each site and each section of it, and a document's final probability combines
its own evidence with what the rest of its section suggests.  Sections with few
documents shrink towards their site, and sites towards the whole corpus, by as
much as the groups really differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.fitting import newton
from tally.llm.storage import stored
from tally.llm.text_arrays import text_slices, word_bounds, word_hashes

BYTES = np.arange(256)
UPPER = (BYTES >= 65) & (BYTES <= 90)
LETTER = UPPER | ((BYTES >= 97) & (BYTES <= 122)) | (BYTES >= 128)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
SYMBOL = ~LETTER & ~DIGIT & (BYTES > 32) & ~np.isin(BYTES, list(b".,;:'\"()-?"))
FEATURES = 9


def features(column: pa.Array) -> np.ndarray:
    """How each text is written: shares of capitals, digits and symbols, length
    of words, and how much of it repeats itself."""
    out = [np.zeros((0, FEATURES))]
    for _, offsets, data in text_slices(column):
        starts, ends, first = word_bounds(offsets, data)
        words, counts = word_hashes(data, starts, ends), np.diff(first)
        size = np.maximum(np.diff(offsets), 1)

        def share(flags: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags[data], dtype=np.int64)])
            return total[offsets[1:]] - total[offsets[:-1]]

        letters = share(LETTER)
        pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] if len(words) else words
        single, double = np.ones(len(counts)), np.ones(len(counts))
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            if b - a > 1:
                single[i] = len(np.unique(words[a:b])) / (b - a)
                double[i] = len(np.unique(pairs[a : b - 1])) / (b - a - 1)
        n = np.maximum(counts, 1)
        out.append(np.stack([
            share(UPPER) / np.maximum(letters, 1), share(DIGIT) / size, share(SYMBOL) / n, np.minimum(share(SYMBOL) / size, 0.2) * 5,
            np.minimum(letters / n, 30) / 10, single, double, np.log1p(counts) / 5, (counts == 0) * 1.0], axis=1))
    return np.concatenate(out)


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = features(batch.column(1))
        ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * FEATURES)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], ["label", "x"])


def learn_quality(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", sample: int = 6000) -> np.ndarray:
    """Fit the classifier on about ``sample`` labelled texts, chosen by a hash of
    ``key``.  The weights end with the bias and the share of good texts; without
    texts of both labels all weights are 0."""
    known = labelled.filter(F.col(label).isin(0, 1))
    good, total = known.agg(F.coalesce(F.sum(label), F.lit(0)), F.count("*")).first()
    rate = (good + 0.5) / (total + 1)
    if good in (0, total):
        return np.append(np.zeros(FEATURES), [np.log(rate / (1 - rate)), rate])
    chosen = known.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < sample * 1_000_000 // total)
    rows = chosen.select(F.col(label).cast("int"), F.col(text).cast("string")).mapInArrow(described, "label int, x array<double>").toPandas()
    x, y = np.stack(rows["x"].to_numpy()), np.where(rows["label"].to_numpy() == 1, 1.0, -1.0)
    return np.append(newton(np.hstack([x, x * x]), y, np.ones(len(y)), 0.02, hinge=False), rate)


def judged(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The log-odds of each text, kept between -8 and 8."""
    for batch in batches:
        x = features(batch.column(1))
        x = np.hstack([x, x * x])[:, : len(weights) - 2]
        odds = np.clip(x @ weights[:-2] + weights[-2], -8, 8)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(odds), *batch.columns[2:]], ["doc_id", "odds", *batch.schema.names[2:]])


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def shrunk(groups: DataFrame, overall: float) -> float:
    """How many documents the parent's rate counts for, from how much the
    groups' rates differ beyond chance (method of moments)."""
    rate = F.col("total") / F.col("n")
    row = groups.agg(F.count("*").alias("g"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n").cast("double")).alias("nn"),
                     F.sum(F.col("n") * (rate - overall) ** 2).alias("between"), F.sum("squares").alias("squares"),
                     F.sum(F.col("total") * rate).alias("means")).first()
    spare = (row["n"] or 0) - (row["nn"] or 0) / max(row["n"] or 0, 1)
    if row["g"] < 2 or spare <= 0:
        return 1e6
    within = max((row["squares"] - row["means"]) / max(row["n"] - row["g"], 1), 1e-9)
    true = (row["between"] - (row["g"] - 1) * within) / spare
    return float(np.clip(within / true, 1.0, 1e6)) if true > 0 else 1e6


def rate_documents(documents: DataFrame, weights: np.ndarray, levels: Sequence[str] = ("source", "lang"), id_column: str = "doc_id",
                   text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The probability that each document is good.

    ``levels`` name the site column and, within it, finer ones.  Returns
    ``doc_id``, ``own`` (the text's own probability), ``site`` (what the rest of
    its groups suggests), ``score`` (both combined) and ``good`` (``score`` of at
    least ``least``).

    A null text counts as empty; null sites form a group of their own.  Repeated
    rows are all judged, an empty table gives an empty result, and other columns
    are not read."""
    keys = [f"k{i}" for i in range(len(levels))]
    # Each level's key holds those above it; a null has a hash of its own.
    nested = [F.xxhash64(F.lit(i), *[x for c in levels[: i + 1] for x in (F.col(c), F.col(c).isNull())]).alias(k) for i, k in enumerate(keys)]
    rows = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"), *nested)
    schema = ", ".join(["doc_id bigint", "odds double", *[f"{k} bigint" for k in keys]])
    own = 1 / (1 + F.exp(-F.col("odds")))
    table = stored(rows.mapInArrow(partial(judged, weights=weights), schema).withColumn("own", own), "judged")
    overall = table.agg(F.coalesce(F.avg("own"), F.lit(0.5))).first()[0]
    overall = min(max(overall, 1e-4), 1 - 1e-4)
    site = F.lit(overall)
    for k in keys:
        groups = table.groupBy(k).agg(F.count("*").alias("n"), F.sum("own").alias("total"), F.sum(F.col("own") * F.col("own")).alias("squares"))
        strength = shrunk(groups, overall)
        table = table.join(groups.select(k, F.col("n").alias(f"{k}_n"), F.col("total").alias(f"{k}_total")), k)
        # Without the document itself, whose evidence counts on its own.
        site = (F.col(f"{k}_total") - F.col("own") + strength * site) / (F.col(f"{k}_n") - 1 + strength)
    site = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), site))
    prior = float(np.log(weights[-1] / (1 - weights[-1])))
    return table.withColumn("site", site).withColumn("score", 1 / (1 + F.exp(-(F.col("odds") - prior + logit(F.col("site")))))).select(
        "doc_id", "own", "site", "score", (F.col("score") >= least).alias("good"))
