"""Toxicity by a support vector machine over a subsequence string kernel.

The kernel compares words by their three-letter subsequences, each weighted
down by its gaps, so a word with inserted or changed letters stays close to the
one it hides.  The machine is trained on words of labelled texts through
Nystroem landmarks.  Its decision is linear in the subsequences, so it folds
into one table of weights, and a text is scored by looking up every
subsequence of every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.fitting import balanced, newton
from tally.llm.storage import stored
from tally.llm.text_arrays import shingle_sets, text_slices

LETTERS = 64
START = 63
FEATURES = 4
DECAY = 0.6
GAPS = [(i, j) for j in range(2, 5) for i in range(1, j)]
# a-z by place, bytes of other letters in 36 classes, digits as the letters they
# stand in for; 255 is white space and 254 is left out.
CLASSES = np.full(256, 254, dtype=np.uint8)
CLASSES[97:123] = np.arange(26)
CLASSES[128:] = 26 + np.arange(128) % 36
CLASSES[[48, 49, 51, 52, 53, 55]] = [14, 8, 4, 0, 18, 19]
CLASSES[[9, 10, 11, 12, 13, 32]] = 255


class ToxicityModel(NamedTuple):
    """Weights of subsequences, the last for every word, and the calibration of
    what ``text_features`` finds in a text, with the bias at its end."""

    weights: np.ndarray
    calibration: np.ndarray


def letter_stream(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words, each word after a start mark; the marks' places;
    and the first word of each text.  Single letters in a row make one word."""
    kind = CLASSES[data]
    letter = kind < 254
    at = np.flatnonzero(letter)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    text = np.searchsorted(offsets, at, side="right")
    spaces = np.cumsum(kind == 255)[at]
    new_text = np.concatenate([[True], text[1:] != text[:-1]])
    begins = new_text | np.concatenate([[True], spaces[1:] != spaces[:-1]])
    first = np.flatnonzero(begins)
    single = np.diff(np.append(first, len(at))) == 1
    joined = np.concatenate([[False], single[1:] & single[:-1]]) & ~new_text[first]
    first = first[~joined]
    marks = first + np.arange(len(first))
    stream = np.full(len(at) + len(first), START, dtype=np.int64)
    body = np.ones(len(stream), dtype=bool)
    body[marks] = False
    stream[body] = kind[at]
    return stream, marks, np.searchsorted(at[first], offsets)


def word_scores(stream: np.ndarray, marks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each word's kernel value with what the weights stand for."""
    word = np.zeros(len(stream), dtype=np.int32)
    word[marks] = 1
    word = np.cumsum(word, dtype=np.int32)
    total = np.zeros(len(stream))
    for i, j in GAPS:
        n = len(stream) - j
        if n > 0:
            code = (stream[:n] * LETTERS + stream[i : i + n]) * LETTERS + stream[j:]
            total[:n] += DECAY ** (j - 2) * weights[code] * (word[j:] == word[:n])
    return np.add.reduceat(total, marks) if len(marks) else np.zeros(0)


class Landmarks(NamedTuple):
    """Words that stand for all others: ``table`` holds one row a word, with the
    weights of the subsequences that ``codes`` names in its columns."""

    codes: np.ndarray
    table: np.ndarray


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every three-letter subsequence of each word: the word's index, the code
    and the weight by its gaps.  A word counts from its start mark on."""
    raw = [w.encode() for w in words]
    ends = np.cumsum([0, *map(len, raw)])
    stream, marks, first = letter_stream(ends, np.frombuffer(b"".join(raw), dtype=np.uint8))
    word = np.zeros(len(stream), dtype=np.int64)
    word[marks] = 1
    word = np.flatnonzero(np.diff(first))[np.cumsum(word) - 1]
    found = [(word[:0], stream[:0], np.zeros(0))]
    for i, j in GAPS:
        n = len(stream) - j
        if n > 0:
            own = np.flatnonzero(word[j:] == word[:n])
            codes = (stream[own] * LETTERS + stream[own + i]) * LETTERS + stream[own + j]
            found.append((word[own], codes, np.full(len(own), DECAY ** (j - 2))))
    return tuple(np.concatenate(x) for x in zip(*found))


def landmark_table(words: list[str]) -> Landmarks:
    """The subsequence weights of each word, with unit length.  Only the
    subsequences that occur have a column."""
    word, code, weight = subsequences(words)
    codes, column = np.unique(code, return_inverse=True)
    table = np.zeros((len(words), len(codes)))
    np.add.at(table, (word, column), weight)
    return Landmarks(codes, table / np.maximum(np.sqrt((table * table).sum(axis=1, keepdims=True)), 1e-9))


def kernel_values(words: list[str], marks: Landmarks, step: int = 500) -> np.ndarray:
    """The kernel of every word with every landmark, ``step`` words at a time."""
    out = [np.zeros((0, len(marks.table)))]
    for at in range(0, len(words), step):
        some = words[at : at + step]
        word, code, weight = subsequences(some)
        column = np.minimum(np.searchsorted(marks.codes, code), max(len(marks.codes) - 1, 0))
        known = marks.codes[column] == code if len(marks.codes) else np.zeros(len(code), bool)
        rows = np.zeros((len(some), len(marks.codes)))
        np.add.at(rows, (word[known], column[known]), weight[known])
        out.append(rows @ marks.table.T)
    return np.concatenate(out)


def two_worst(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The two highest word scores of each text; 0 where there are no more words."""
    out = np.zeros((len(first) - 1, 2))
    filled = np.flatnonzero(np.diff(first) > 0)
    left = scores.copy()
    for k in range(2):
        if len(filled):
            top = np.maximum.reduceat(left, first[filled])
            out[filled, k] = np.maximum(top, 0)
            owner = np.repeat(np.arange(len(filled)), np.diff(first)[filled])
            hit = np.flatnonzero(left == top[owner])
            left[hit[np.unique(owner[hit], return_index=True)[1]]] = -np.inf
    return out


def text_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Four minima of hashed word pairs for each text; near copies share some."""
    for batch in batches:
        marks = []
        for _, offsets, data in text_slices(batch.column("t")):
            for pairs in shingle_sets(offsets, data, 2):
                marks.append([int((pairs * np.uint64(2 * k + 0x9E3779B97F4A7C15)).min().view(np.int64)) for k in range(4)] if len(pairs) else [])
        yield pa.RecordBatch.from_arrays([batch.column("o"), pa.array(marks, pa.list_(pa.int64()))], ["o", "marks"])


def different_texts(texts: DataFrame) -> DataFrame:
    """Leave out texts that share a mark with an earlier one: near copies, whose
    words would count as many times.  Texts without words go too."""
    marks = stored(texts.select("o", "t").mapInArrow(text_marks, "o bigint, marks array<bigint>"), "text-marks")
    each = marks.select("o", F.posexplode("marks").alias("k", "mark"))
    first = each.groupBy("k", "mark").agg(F.min("o").alias("o"))
    kept = first.groupBy("o").count().filter("count = 4").select("o")
    return stored(texts.join(kept, "o", "left_semi"), "different-texts")


def parts(word: Column) -> Column:
    """The word's four- and five-letter parts, with a mark at its start."""
    word = F.concat(F.lit("^"), word)

    def cut(n: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(word) - (n - 1), F.lit(1)))
        return F.transform(places, lambda i: F.substring(word, i, F.lit(n)))

    return F.array_distinct(F.filter(F.concat(cut(4), cut(5)), lambda p: F.length(p) >= 4))


def telling_words(words: DataFrame, bad: int, good: int, most: float, least: float = 25.0) -> DataFrame:
    """Words that mark toxic texts, and in how many of these each is: ``word``, ``n``.

    ``words`` holds each text's distinct words (``o``, ``y``, ``word``), ``bad``
    and ``good`` are the numbers of toxic and clean texts.  The word and one of
    its parts must be at most ``most`` times as frequent in clean texts as in
    toxic ones; ``least`` is the log-likelihood ratio asked of the part."""
    a, b = F.sum("y").alias("a"), F.sum(1 - F.col("y")).alias("b")
    tells = F.col("b") * bad < F.col("a") * (most * good)
    both = (F.col("a") + F.col("b")) / (bad + good)
    ratio = 2 * (F.col("a") * F.ln(F.col("a") / (both * bad)) + F.when(F.col("b") > 0, F.col("b") * F.ln(F.col("b") / (both * good))).otherwise(0))
    in_texts = words.select("o", "y", F.explode(parts(F.col("word"))).alias("part")).distinct()
    telling = in_texts.groupBy("part").agg(a, b).filter((F.col("a") > 0) & tells).filter(ratio >= least).select("part")
    chosen = words.groupBy("word").agg(a, b).filter((F.col("a") > 0) & tells)
    own = chosen.select("word", F.col("a").alias("n"), F.explode(parts(F.col("word"))).alias("part"))
    return stored(own.join(telling, "part", "left_semi").select("word", "n").distinct(), "telling-words")


def toxic_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Words that hardly occur in clean texts; then, from the toxic texts that
    have none of these, words that clean texts also hold now and then."""
    sizes = {r["y"]: r["count"] for r in texts.groupBy("y").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    found = telling_words(words, bad, good, 0.02)
    explained = stored(words.filter("y = 1").join(found, "word", "left_semi").select("o").distinct(), "explained")
    left = telling_words(words.join(explained, "o", "left_anti"), max(bad - explained.count(), 1), good, 0.25)
    return found.union(left).groupBy("word").agg(F.sum("n").alias("n"))


def first_words(words: DataFrame, n: int, *order: str) -> list[str]:
    """The first ``n`` words by falling ``order``, then by the word."""
    return [r["word"] for r in words.orderBy(*[F.desc(c) for c in order], "word").limit(n).select("word").collect()]


def learn_toxicity(documents: DataFrame, labels: DataFrame | None = None, text: str = "text", label: str = "toxic", key: str = "doc_id",
                   sample: int = 1500, landmarks: int = 256, others: int = 20_000) -> ToxicityModel:
    """Fit the machine on about ``sample`` texts of each label (0 and 1), chosen
    by a hash of ``key``; ``others`` bounds the clean words it is trained on.
    The labels stand in a table of their own or beside the texts.

    The sample is drawn from the ids alone, so no other text is moved.  Words are
    counted in tasks.  The driver receives at most 3000 toxic and ``others``
    clean words, and four numbers a text.  Rows with a null text or another label
    are ignored.  Without texts of both labels, or without any word that tells
    them apart, every score is the share of toxic texts."""
    filled = documents.filter(F.col(text).isNotNull())
    known = filled.select(key, label) if labels is None else filled.select(key).join(labels.select(key, label), key)
    known = known.filter(F.col(label).isin(0, 1))
    sizes = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    rate = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
    flat = ToxicityModel(np.zeros(LETTERS**3 + 1, dtype=np.float32), np.append(np.zeros(FEATURES), np.log(rate / (1 - rate))))
    if len(sizes) < 2:
        return flat
    share = F.when(F.col(label) == 1, sample * 1_000_000 // sizes[1]).otherwise(sample * 1_000_000 // sizes[0])
    chosen = stored(known.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share).distinct(), "labelled-ids")
    rows = filled.select(key, text).join(chosen, key)
    texts = different_texts(stored(rows.select(F.xxhash64(key, text).alias("o"), F.col(label).cast("int").alias("y"), F.lower(text).alias("t")), "labelled"))
    letters = F.transform(F.split("t", r"(?U)\s+"), lambda w: F.regexp_replace(w, r"[^\p{L}]", ""))
    words = stored(texts.select("o", "y", F.explode(F.array_distinct(letters)).alias("word")).filter("word <> ''"), "labelled-words")
    hits = stored(toxic_words(texts, words), "toxic-words")
    bad = first_words(hits, 3000, "n")
    if not bad:
        return flat
    usual = words.filter("y = 0").join(hits, "word", "left_anti").groupBy("word").count()
    close = hits.orderBy(F.desc("n"), "word").limit(200).select(F.explode(parts(F.col("word"))).alias("part")).distinct()
    like = usual.select("word", "count", F.explode(parts(F.col("word"))).alias("part")).join(close, "part", "left_semi").groupBy("word", "count").agg(F.count("part").alias("shared"))
    good = list(dict.fromkeys(first_words(like, others // 2, "shared", "count") + first_words(usual, others // 2, "count")))
    marks = landmark_table(bad[: landmarks * 3 // 4] + good[: landmarks // 4])
    values, vectors = np.linalg.eigh(marks.table @ marks.table.T)
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    y = np.where(np.arange(len(bad) + len(good)) < len(bad), 1.0, -1.0)
    machine = newton(kernel_values(bad + good, marks) @ root, y, balanced(y) / len(y), 1e-4, hinge=True)
    weights = np.zeros(LETTERS**3 + 1, dtype=np.float32)
    weights[marks.codes] = (root @ machine[:-1]) @ marks.table
    weights[-1] = machine[-1]
    shared = texts.sparkSession.sparkContext.broadcast(weights)
    rows = texts.select("y", "t").mapInArrow(partial(measured, weights=shared), "y int, f array<double>").collect()
    features = np.array([r["f"] for r in rows])
    y = np.where(np.array([r["y"] for r in rows]) == 1, 1.0, -1.0)
    prior = np.where(y > 0, rate / max((y > 0).mean(), 1e-9), (1 - rate) / max((y < 0).mean(), 1e-9))
    return ToxicityModel(weights, newton(features, y, prior, 0.05, hinge=False))


def text_features(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The scores of each text's two worst words, at most 2 each, and how many of
    its words look toxic: as a share and as a number, both as logarithms.

    A long text holds a suspicious word or two by chance, a short one does not."""
    out = [np.zeros((0, FEATURES))]
    for _, offsets, data in text_slices(column):
        stream, marks, first = letter_stream(offsets, data)
        scores = np.minimum(word_scores(stream, marks, weights[:-1]) + float(weights[-1]) + 1, 2)
        total = np.concatenate([[0], np.cumsum(np.clip(scores - 0.5, 0, 1))])
        hits = total[first[1:]] - total[first[:-1]]
        share = np.log((hits + 0.3) / (np.diff(first) + 30)) / 2
        out.append(np.column_stack([two_worst(scores, first), share, np.log1p(hits)]))
    return np.concatenate(out)


def measured(batches: Iterator[pa.RecordBatch], weights) -> Iterator[pa.RecordBatch]:
    """The features of each labelled text."""
    for batch in batches:
        found = pa.array(text_features(batch.column(1), weights.value).tolist(), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), found], ["y", "f"])


def scored(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """The probability of each text to be labelled toxic."""
    weights, calibration = model.value
    for batch in batches:
        odds = text_features(batch.column(1), weights) @ calibration[:-1] + calibration[-1]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely each whole text is to be toxic: ``doc_id``, ``score`` (0 to 1).

    A null or empty text scores as one without any toxic word.  Repeated rows
    are all returned, an empty table gives an empty result, and other columns
    are not read."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    rows = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.lower(F.col(text_column).cast("string")).alias("text"))
    return rows.mapInArrow(partial(scored, model=shared), "doc_id bigint, score double")
