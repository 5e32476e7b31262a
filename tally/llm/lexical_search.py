"""Ranked lexical search with exact results.

Documents are indexed in segments, one after another within a task.  In each
segment a term's posting list is in order of document length and carries a
sparse table that answers the highest impact in any range in constant time.  A
search keeps intervals of documents.  The sum of the terms' range maxima bounds
every score in an interval; the intervals with the highest bounds are split at
their document of maximum impact, which is scored, until no bound reaches the
best scores found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.storage import stored
from tally.llm.text_arrays import text_slices, word_bounds, word_hashes

# A term is a run of ASCII letters, digits and all other characters beyond ASCII.
PARTS_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
QUERY_TERMS = 1_000_000
SEGMENT = 1_000_000
AT_ONCE = 64
NONE = np.zeros(0, dtype=np.int64)


class Queries(NamedTuple):
    """Items as one list of terms: item ``i`` has those from ``first[i]`` on.
    ``weight`` holds a term's weight times its repeats in the item."""

    items: np.ndarray
    first: np.ndarray
    term: np.ndarray
    weight: np.ndarray


class Ranges(NamedTuple):
    """Values and where the highest is: ``best[k][p]`` is its place among the
    ``2**k`` values from ``p`` on, the first one if several are equal."""

    value: np.ndarray
    best: list[np.ndarray]


class Segment(NamedTuple):
    """Documents by length and id, and their postings by term and document.
    ``key`` holds both; ``ids`` finds the smallest id of a range, negated."""

    key: np.ndarray
    impact: Ranges
    ids: Ranges


def text_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: the first row, the hashes of their terms, and where each text's terms begin."""
    for row, offsets, data in text_slices(column):
        starts, ends, first = word_bounds(offsets, data, PARTS_TERMS)
        yield row, word_hashes(data, starts, ends).view(np.int64), first


def counted(text: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms, in order, and how often each occurs."""
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (term[1:] != term[:-1])])) if len(text) else np.zeros(0, np.int64)
    return text[new], term[new], np.diff(np.append(new, len(text)))


def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, terms, first in text_terms(batch.column(1)):
            text, term, times = counted(np.repeat(np.arange(len(first) - 1), np.diff(first)), terms)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + text)), pa.array(term), pa.array(times)], ["item", "term", "times"])


def postings(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """Each document's length in terms and its counts of the terms searched for."""
    known = vocabulary.value
    for batch in batches:
        for row, terms, first in text_terms(batch.column(1)):
            n = len(first) - 1
            place = np.minimum(np.searchsorted(known, terms), max(len(known) - 1, 0))
            hit = known[place] == terms if len(known) else np.zeros(len(terms), bool)
            text, term, times = counted(np.repeat(np.arange(n), np.diff(first))[hit], place[hit])
            ends = pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (term, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), pa.array(np.diff(first)), *lists], ["doc_id", "n", "terms", "times"])


def ranges(value: np.ndarray, longest: int) -> Ranges:
    """Tables for ranges of up to ``longest`` values."""
    best = [np.arange(len(value), dtype=np.int32)]
    while 2 ** len(best) <= longest:
        step = 2 ** (len(best) - 1)
        a, b = best[-1][:-step], best[-1][step:]
        best.append(np.where(value[a] >= value[b], a, b))
    return Ranges(value, best)


def highest(of: Ranges, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The place of the highest value from ``a`` to before ``b``; -1 without any."""
    power = np.frexp(np.maximum(b - a, 1))[1] - 1
    at = np.full(a.shape, -1, dtype=np.int64)
    for k in np.flatnonzero(np.bincount(power.ravel())):
        here = np.nonzero((power == k) & (b > a))
        x, y = of.best[k][a[here]], of.best[k][b[here] - 2**k]
        at[here] = np.where(of.value[x] >= of.value[y], x, y)
    return at


def build_segment(docs: np.ndarray, length: np.ndarray, owner: np.ndarray, term: np.ndarray, times: np.ndarray, count: int, total: int) -> Segment:
    """Index documents; ``owner`` is each posting's document, ``count`` and
    ``total`` are the documents and terms of the corpus."""
    order = np.lexsort((docs, length))
    place = np.empty(len(docs), dtype=np.int64)
    place[order] = np.arange(len(docs))
    key = term.astype(np.int64) * (len(docs) + 1) + place[owner]
    by_key = np.argsort(key)
    times = times[by_key].astype(np.int64)
    norm = 25 + 75 * length.astype(np.int64) * count // max(total, 1)
    impact = 1_000_000_000 * times // (1000 * times + 8 * norm[owner[by_key]])
    longest = int(np.bincount(term).max()) if len(term) else 0
    return Segment(key[by_key], ranges(impact, longest), ranges(-docs[order], len(docs)))


def search_segment(seg: Segment, term: np.ndarray, weight: np.ndarray, k: int, ids: np.ndarray = NONE, scores: np.ndarray = NONE) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest scores above 0, equal ones by id:
    ids and scores.  Those found in other segments count as well."""
    size, impact = len(seg.ids.value), seg.impact.value
    base = term * (size + 1)
    a, b = np.searchsorted(seg.key, base), np.searchsorted(seg.key, base + size)
    own = (b > a) & (weight > 0)
    base, weight = base[own], weight[own]
    # An interval is a row: its first and last document, and where they stand in each posting list.
    low, high, a, b = np.array([0]), np.array([size]), a[own][None, :], b[own][None, :]
    open_rows = (low[:0], high[:0], a[:0], b[:0], NONE, NONE)
    while True:
        at = highest(seg.impact, a, b)
        share = np.where(at >= 0, impact[at], 0) * weight if a.size else np.zeros(a.shape, np.int64)
        bound = share.sum(axis=1)
        split = at[np.arange(len(at)), share.argmax(axis=1)] if a.size else np.zeros(len(a), np.int64)
        low, high, a, b, bound, split = (np.concatenate(x) for x in zip(open_rows, (low, high, a, b, bound, split)))
        least, last = (scores[-1], ids[-1]) if len(ids) == k else (0, -1)
        hope = bound > least
        equal = np.flatnonzero((bound == least) & (bound > 0))
        hope[equal] = -seg.ids.value[highest(seg.ids, low[equal], high[equal])] < last
        low, high, a, b, bound, split = (x[hope] for x in (low, high, a, b, bound, split))
        if not len(bound):
            return ids, scores
        first = np.argpartition(-bound, AT_ONCE)[:AT_ONCE] if len(bound) > AT_ONCE else np.arange(len(bound))
        rest = np.ones(len(bound), dtype=bool)
        rest[first] = False
        open_rows = tuple(x[rest] for x in (low, high, a, b, bound, split))
        low, high, a, b, split = (x[first] for x in (low, high, a, b, split))
        doc = seg.key[split] % (size + 1)
        wanted = base + doc[:, None]
        p = np.searchsorted(seg.key, wanted)
        has = seg.key[np.minimum(p, len(seg.key) - 1)] == wanted
        score = (np.where(has, impact[np.minimum(p, len(impact) - 1)], 0) * weight).sum(axis=1)
        ids, scores = np.concatenate([ids, -seg.ids.value[doc]]), np.concatenate([scores, score])
        best = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[best], scores[best]
        low, high = np.concatenate([low, doc + 1]), np.concatenate([doc, high])
        a, b = np.concatenate([a, p + has]), np.concatenate([p, b])


def segments(batches: Iterator[pa.RecordBatch], limit: int = SEGMENT) -> Iterator[list[np.ndarray]]:
    """Documents gathered until they have ``limit`` postings: ids, lengths, and
    the owner, term and count of each posting."""
    parts, held = [], 0
    for batch in batches:
        ends = batch.column(2).value_lengths().to_numpy()
        parts.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(), ends, batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()))
        held += int(ends.sum())
        if held >= limit:
            yield joined(parts)
            parts, held = [], 0
    if parts:
        yield joined(parts)


def joined(parts: list[tuple]) -> list[np.ndarray]:
    docs, length, ends, term, times = (np.concatenate(x) for x in zip(*parts))
    return [docs, length, np.repeat(np.arange(len(docs)), ends), term, times]


def searched(batches: Iterator[pa.RecordBatch], shared, count: int, total: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for each item."""
    queries = Queries(*shared.value)
    best = [(NONE, NONE)] * len(queries.items)
    for rows in segments(batches):
        seg = build_segment(*rows, count, total)
        for i, (a, b) in enumerate(zip(queries.first[:-1], queries.first[1:])):
            best[i] = search_segment(seg, queries.term[a:b], queries.weight[a:b], k, *best[i])
    for item, (ids, scores) in zip(queries.items, best):
        if len(ids):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item:
    ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``; equal scores by id.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII,
    A-Z in lower case.  The score sums, over the item's terms with repeats, the
    term's weight times its saturated share of the document, all in integers.

    Documents and items without an id are left out.  Each row of a repeated
    document id is a document of its own; of rows with one item id, the largest
    text counts.  A null text has no terms and finds nothing and is never found.
    Other columns are not read, and an empty table gives an empty result.

    Items are searched in groups of about a million terms, which tasks hold at
    once; each group takes one pass over the texts.  Texts are never shuffled."""
    docs = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text")).filter("doc_id IS NOT NULL")
    texts = items.select(F.col(item_column).cast("bigint").alias("item"), F.col(item_text).cast("string").alias("text")).filter("item IS NOT NULL")
    terms = stored(texts.groupBy("item").agg(F.max("text")).mapInArrow(item_terms, "item bigint, term bigint, times bigint"), "item-terms")
    groups = terms.count() // QUERY_TERMS + 1
    found = [best_of_group(docs, terms.filter(F.pmod(F.xxhash64("item"), F.lit(groups)) == g), k) for g in range(groups)]
    best = found[0]
    for other in found[1:]:
        best = best.union(other)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def best_of_group(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """The best documents of each task for a group of items."""
    context = docs.sparkSession.sparkContext
    rows = terms.toPandas().sort_values(["item", "term"])
    known = np.unique(rows["term"].to_numpy(dtype=np.int64))
    lists = stored(docs.mapInArrow(partial(postings, vocabulary=context.broadcast(known)), "doc_id bigint, n bigint, terms array<int>, times array<int>"), "postings")
    sizes = lists.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(known))
    for row in lists.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    weight = np.floor(1000 * np.log((2 * sizes[0] + 2) / (2 * holders + 1))).astype(np.int64)
    term = np.searchsorted(known, rows["term"].to_numpy(dtype=np.int64))
    names, first = np.unique(rows["item"].to_numpy(dtype=np.int64), return_index=True)
    queries = Queries(names, np.append(first, len(rows)), term, weight[term] * rows["times"].to_numpy(dtype=np.int64))
    useful = lists.filter(F.size("terms") > 0)
    return useful.mapInArrow(partial(searched, shared=context.broadcast(tuple(queries)), count=sizes[0], total=sizes[1], k=k), "item_id bigint, doc_id bigint, score bigint")
