"""Exact top-k inner-product search.

Candidates are processed by descending length.  Vectors are rotated so that
their first coordinates carry most of the length (the singular vectors of the
whole table), so a few coordinates and the Cauchy-Schwarz bound on the rest
rule out most candidates; only those left are scored in full, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.storage import stored
from tally.llm.vectors import usable, whole_units

CANDIDATES = 16384
QUERIES = 2048
SEEDS = 2048
STEP = 2048
HEAD = 16


def padded(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, with zeros after the end of shorter ones."""
    sizes = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def moments(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The sum of products of every two coordinates."""
    total = np.zeros((width, width))
    for batch in batches:
        x = padded(batch.column(0), width)
        total += x.T @ x
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "total"])


def floors(batches: Iterator[pa.RecordBatch], width: int, seeds, k: int) -> Iterator[pa.RecordBatch]:
    """For each query a score that at least ``k`` others reach."""
    ids, x = seeds.value
    for batch in batches:
        own, q = batch.column(0).to_numpy(), padded(batch.column(1), width)
        low = np.full(len(own), -np.inf)
        if len(ids) > k:
            scores = np.where(own[:, None] == ids[None, :], -np.inf, q @ x.T)
            low = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low)], [*batch.schema.names, "low"])


def best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best pairs, in order; ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    sorted_query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query) < k]


def searched(batches: Iterator[pa.RecordBatch], width: int, rotation: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best candidates of each unit's queries among its candidates, which
    come in descending order of length."""
    for batch in whole_units(batches, 1):
        unit = batch.column("unit").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(unit[1:] != unit[:-1]) + 1, [len(unit)]])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            part = batch.slice(a, b - a)
            asks = part.column("asks").to_numpy(zero_copy_only=False)
            ids, x = part.column("id").to_numpy(), padded(part.column("vector"), width)
            norm, low = part.column("norm").to_numpy(), part.column("low").to_numpy(zero_copy_only=False)[asks].copy()
            turned = x @ rotation
            rest = np.sqrt(np.maximum((turned[:, HEAD:] ** 2).sum(axis=1), 0))
            q, c = np.flatnonzero(asks), np.flatnonzero(~asks)
            kept = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
            for at in range(0, len(c), STEP):
                some = c[at : at + STEP]
                slack = 1e-6 * (1 + norm[q] * norm[some[0]])
                live = np.flatnonzero(norm[q] * norm[some[0]] + slack >= low)
                if not len(live):
                    break
                bound = turned[q[live], :HEAD] @ turned[some, :HEAD].T + np.outer(rest[q[live]], rest[some])
                open_pairs = bound + slack[live, None] >= low[live, None]
                columns = np.flatnonzero(open_pairs.any(axis=0))
                scores = x[q[live]] @ x[some[columns]].T
                i, j = np.nonzero(open_pairs[:, columns] & (scores >= low[live, None]) & (ids[q[live], None] != ids[some[columns]][None, :]))
                kept = tuple(np.concatenate(p) for p in zip(kept, (live[i], scores[i, j], ids[some[columns[j]]])))
                top = best(*kept, k)
                kept = tuple(p[top] for p in kept)
                full = np.flatnonzero(np.bincount(kept[0], minlength=len(q)) == k)
                last = np.searchsorted(kept[0], full, side="right") - 1
                low[full] = np.maximum(low[full], kept[1][last])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[q[kept[0]]]), pa.array(kept[2]), pa.array(kept[1].astype(np.int64))], ["query_id", "vec_id", "score"])


def top_inner_products(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                       every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best inner products of each query with all other vectors.

    Components count as floor(``scale`` * x).  Queries are the rows whose id is
    divisible by ``every``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; ties go to the smaller id, and a query has fewer rows if
    there are fewer other vectors.

    Vectors that are null or hold null or non-finite components take no part.
    A shorter vector counts as zero after its end, and rows that repeat an id
    count as one.  An empty table gives an empty result, and other columns are
    not read."""
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("v")).filter(usable("v"))
    whole = rows.groupBy("id").agg(F.min("v").alias("v")).select(
        "id", F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    table = stored(whole.withColumn("norm", norm), "integers")
    count, width = table.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()

    cells = table.select("vector").mapInArrow(partial(moments, width=width), "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("t"))
    second = np.zeros(width * width)
    for row in cells.collect():
        second[row["cell"]] = row["t"]
    rotation = np.linalg.eigh(second.reshape(width, width))[1][:, ::-1] if width else np.zeros((0, 0))

    longest = table.orderBy(F.desc("norm"), "id").limit(SEEDS).collect()
    x = np.zeros((len(longest), width))
    for i, row in enumerate(longest):
        x[i, : len(row["vector"])] = row["vector"]
    seeds = spark.sparkContext.broadcast((np.array([r["id"] for r in longest], dtype=np.int64), x))
    schema = "id bigint, vector array<double>, norm double"
    queries = table.filter(F.col("id") % every == 0).mapInArrow(partial(floors, width=width, seeds=seeds, k=k), schema + ", low double")

    # Bands of length, each cut by a hash so that equal lengths cannot pile up.
    bands = min(-(-count // CANDIDATES), 1000)
    edges = table.approxQuantile("norm", [i / bands for i in range(1, bands)], 0.1 / bands) if bands > 1 else []
    band = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e > F.col("norm"))) if edges else F.lit(0)
    cuts = max(1, -(-count // (CANDIDATES * max(bands, 1))))
    groups = -(-count // (every * QUERIES)) or 1
    block = band * cuts + F.pmod(F.xxhash64("id"), F.lit(cuts))
    blocks = F.sequence(F.lit(0), F.lit(max(bands, 1) * cuts - 1))
    candidates = table.withColumn("block", block).withColumn("ask", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumns(
        {"asks": F.lit(False), "low": F.lit(None).cast("double")})
    # A query skips the blocks whose longest vector cannot reach its floor.
    tops = F.array(*[F.lit(float(e)) for e in [longest[0]["norm"] if longest else 0.0, *sorted(edges, reverse=True)]])
    within = F.filter(blocks, lambda b: F.col("norm") * F.get(tops, F.floor(b / cuts).cast("int")) * (1 + 1e-6) + 1e-6 >= F.col("low"))
    asking = queries.withColumn("block", F.explode(within)).withColumn("ask", F.pmod(F.xxhash64("id"), F.lit(groups))).withColumn("asks", F.lit(True))
    units = candidates.unionByName(asking).withColumn("unit", F.col("block") * groups + F.col("ask"))
    sorted_units = units.select("unit", "asks", "id", "vector", "norm", "low").repartition("unit").sortWithinPartitions("unit", F.desc("norm"))
    found = sorted_units.mapInArrow(partial(searched, width=width, rotation=rotation, k=k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
