"""Near-duplicate vectors: sign hashing proposes pairs, exact cosines decide.

Each table cuts space with random hyperplanes through the origin; vectors on
the same sides of all of them meet in one bucket.  The number of planes grows
with the logarithm of the number of vectors, and the number of tables follows
from the share of pairs at the threshold that may be missed.

Equal vectors are compared once, by the one with the smallest id, which counts for
all of them.  So the work grows with the number of copies, not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.storage import stored
from tally.llm.vectors import matrix, usable, whole_units

BLOCK = 1024
SEED = 20_240_607


def plan(vectors: int, cosine: float, missed: float) -> tuple[int, int]:
    """Planes in a table and number of tables for so many vectors."""
    planes = min(max(8, math.ceil(math.log2(max(vectors, 1) / 64))), 60)
    met = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log1p(-met))


def sides(x: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """A number for each vector and table: the sides of its planes."""
    cuts = np.random.default_rng([SEED, x.shape[1]]).standard_normal((x.shape[1], planes * tables))
    bits = (x @ cuts > 0).reshape(len(x), tables, planes)
    return bits @ (np.int64(1) << np.arange(planes, dtype=np.int64))


def hashed(batches: Iterator[pa.RecordBatch], planes: int, tables: int) -> Iterator[pa.RecordBatch]:
    """The bucket numbers of each vector."""
    for batch in batches:
        vectors = batch.column(1)
        sizes = np.diff(np.asarray(vectors.offsets))
        out = np.zeros((len(sizes), tables), np.int64)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            out[at] = sides(matrix(vectors.take(pa.array(at))), planes, tables)
        ends = np.arange(len(out) + 1, dtype=np.int32) * tables
        buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, buckets], ["id", "vector", "label", "copies", "buckets"])


def roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id that it reaches by the links."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    while True:
        low = np.minimum(rank, np.where(linked, rank[None, :], len(ids)).min(axis=1))
        low = np.minimum(low, low[order[low]])
        if (low == rank).all():
            return ids[order[rank]]
        rank = low


def compared(batches: Iterator[pa.RecordBatch], planes: int, tables: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within each unit: for a vector their number, copies included, and the
    smallest id that it reaches.  A pair counts in the first table in which it meets."""
    for batch in whole_units(batches, 1):
        unit = batch.column("unit").to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(unit[1:] != unit[:-1]) + 1, [len(unit)]])
        many = np.flatnonzero(np.diff(starts) > 1)
        found = []
        for a, b in zip(starts[many].tolist(), starts[many + 1].tolist()):
            part = batch.slice(a, b - a)
            table, other = part.column("table")[0].as_py(), part.column("other").to_numpy(zero_copy_only=False)
            ids, x = part.column("id").to_numpy(), matrix(part.column("vector"))
            norms = np.sqrt(np.einsum("ij,ij->i", x, x))
            linked = (x @ x.T) / np.outer(norms, norms) >= cosine
            np.fill_diagonal(linked, False)
            if part.column("across")[0].as_py():
                linked &= other[:, None] != other[None, :]
            if not linked.any():
                continue
            new = linked.copy()
            if table:
                seen = sides(x, planes, tables)
                for t in range(table):
                    new &= seen[:, t, None] != seen[None, :, t]
            rows = np.flatnonzero(linked.any(axis=1))
            found.append((ids[rows], new[rows] @ part.column("copies").to_numpy(), roots(linked[np.ix_(rows, rows)], ids[rows])))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], ["id", "n", "root"])


def equal_vectors(vectors: DataFrame) -> DataFrame:
    """Those that share vector and label with another: ``id``, ``first`` (the smallest
    id among them) and ``copies`` (their number).  Only digests are shuffled."""
    digests = vectors.select("id", F.xxhash64("vector", "label").alias("a"), F.xxhash64(F.lit(1), "vector", "label").alias("b"))
    shared = digests.groupBy("a", "b").agg(F.min("id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    return digests.join(stored(shared, "shared-vectors"), ["a", "b"]).select("id", "first", "copies")


def similar_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", cosine: float = 0.98, missed: float = 1e-5) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Returns for every input row ``vec_id``, ``n_links`` (vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether
    it is that one).  Of the pairs exactly at the threshold a share of about
    ``missed`` is not proposed, of closer ones less.

    Vectors that are null, zero or hold null or non-finite components, and
    those without a label, link with nothing; so do vectors of different
    lengths.  Rows that repeat an id count as one vector.  An empty table gives
    an empty result, and other columns are not read."""
    rows = embeddings.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))
    valid = rows.filter(usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull())
    one = valid.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.vector", F.xxhash64("v.label").alias("label"))
    one = stored(one, "vectors")
    copies = stored(equal_vectors(one), "equal-vectors")
    different = one.join(copies, "id", "left").filter("first IS NULL OR id = first").select("id", "vector", "label", F.coalesce("copies", F.lit(1)).alias("copies"))
    planes, tables = plan(one.count() - copies.filter("id <> first").count(), cosine, missed)
    schema = f"id bigint, vector {one.schema['vector'].dataType.simpleString()}, label bigint, copies bigint, buckets array<bigint>"
    met = different.mapInArrow(partial(hashed, planes=planes, tables=tables), schema).select(
        "id", "vector", "label", "copies", F.posexplode("buckets").alias("table", "bucket")).withColumn(
        "key", F.xxhash64("table", "bucket", "label", F.size("vector")))

    # Buckets over BLOCK rows are cut into blocks, and each pair of blocks is a unit.
    large = met.groupBy("key").count().filter(F.col("count") > BLOCK).select("key", F.ceil(F.col("count") / (BLOCK // 2)).alias("blocks"))
    cut = met.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cut = cut.withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn("mate", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    units = cut.select(
        F.xxhash64("key", F.least("own", "mate"), F.greatest("own", "mate")).alias("unit"), "id", "vector", "copies", "table",
        F.col("own").alias("other"), (F.col("own") != F.col("mate")).alias("across"))
    near = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        partial(compared, planes=planes, tables=tables, cosine=cosine), "id bigint, n bigint, root bigint")
    near = stored(near, "near")
    counts = near.groupBy("id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(near, "id", "root").withColumnRenamed("node", "id")
    linked = stored(counts.join(groups, "id", "full").withColumnRenamed("id", "first"), "linked")
    out = rows.select("id").join(copies, "id", "left").select("id", F.coalesce("first", "id").alias("first"), F.coalesce(F.col("copies") - 1, F.lit(0)).alias("equal"))
    top = F.coalesce("component", "first")
    return out.join(linked, "first", "left").select(
        F.col("id").alias("vec_id"), (F.coalesce("n_links", F.lit(0)) + F.col("equal")).alias("n_links"), top.alias("component_id"), (F.col("id") == top).alias("kept"))
