"""Near-duplicate documents by Jaccard similarity of their word shingles.

The join is exact.  Shingles have one global order, rare before frequent, and
two similar sets must share one of their first few shingles (their prefix).
Documents whose prefix and size agree form one group; only groups are paired,
and the members of the pairs that are left are compared shingle by shingle.

A group of many near copies is never paired in full: its members are first
compared with one of them, and later only pairs that are not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm import text_arrays
from tally.llm.components import connected_components
from tally.llm.storage import stored

SLOT_BITS = 20
BLOCKS = 64
MARKS = 1 << 24
PART = 1 << 15  # bits in one of Spark's bitmaps
SIGNATURE = "doc_id bigint, n_shingles bigint, h1 bigint, h2 bigint, prefix array<bigint>"


def count_slots(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """How many (text, shingle) pairs fall into each of 2**20 slots."""
    counts = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    for batch in batches:
        for _, offsets, data in text_arrays.text_slices(batch.column(0)):
            sets = text_arrays.shingle_sets(offsets, data, width)
            slots = np.concatenate(sets) >> np.uint64(64 - SLOT_BITS)
            counts += np.bincount(slots.astype(np.int64), minlength=len(counts))
    if counts.any():
        parts = [c.astype("<u4").tobytes() for c in np.split(counts.clip(max=2**32 - 1), BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(parts, pa.binary())], ["block", "counts"])


def add_blocks(table: pa.Table) -> pa.Table:
    """The sum of one block's counts."""
    total = np.zeros((1 << SLOT_BITS) // BLOCKS, dtype=np.int64)
    for part in table.column("counts"):
        total += np.frombuffer(part.as_buffer(), dtype="<u4")
    summed = total.clip(max=2**32 - 1).astype("<u4").tobytes()
    return pa.table({"block": table.column("block").slice(0, 1), "counts": pa.array([summed], pa.binary())})


def frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """A level from 0 to 127 for each slot, higher for more frequent shingles.

    The counts cover every text.  They take 4 MB whatever the corpus, and are
    summed in two steps so that no task gets more than a share of them."""
    counts = texts.mapInArrow(partial(count_slots, width=width), "block int, counts binary")
    schema = "block int, counts binary"
    some = counts.withColumn("part", F.spark_partition_id() % 64).groupBy("block", "part").applyInArrow(add_blocks, schema)
    rows = some.groupBy("block").applyInArrow(add_blocks, schema).collect()
    total = np.zeros((BLOCKS, (1 << SLOT_BITS) // BLOCKS), dtype=np.float64)
    for row in rows:
        total[row["block"]] = np.frombuffer(bytes(row["counts"]), dtype="<u4")
    return np.minimum(4 * np.log2(1 + total.ravel()), 127).astype(np.uint8)


def signatures(batches: Iterator[pa.RecordBatch], width: int, percent: int, levels) -> Iterator[pa.RecordBatch]:
    """Size, identity and prefix of every text's shingle set."""
    level = levels.value.astype(np.uint64) << np.uint64(56)
    for batch in batches:
        sizes, first, second, prefixes = [], [], [], []
        for _, offsets, data in text_arrays.text_slices(batch.column(1)):
            for grams in text_arrays.shingle_sets(offsets, data, width):
                n = len(grams)
                kept = n - -(-percent * n // 100) + 1 if n else 0
                keys = level[(grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] | (grams >> np.uint64(8))
                if kept < n:
                    keys = np.partition(keys, kept)[:kept]
                sizes.append(n)
                first.append(grams.sum(dtype=np.uint64))
                second.append(text_arrays.mixed(grams).sum(dtype=np.uint64))
                prefixes.append(np.sort(keys).view(np.int64))
        ends = np.cumsum([0, *map(len, prefixes)])
        flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(np.array(first, dtype=np.uint64).view(np.int64)), pa.array(np.array(second, dtype=np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
            ],
            ["doc_id", "n_shingles", "h1", "h2", "prefix"],
        )


def whole_sets(batches: Iterator[pa.RecordBatch], width: int, marked) -> Iterator[pa.RecordBatch]:
    """The full shingle set of every text whose slot is marked."""
    bits = np.frombuffer(marked.value, dtype=np.uint8)
    for batch in batches:
        slot = batch.column(2).to_numpy()
        batch = batch.filter(pa.array((bits[slot >> 3] >> (slot & 7)) & 1 == 1))
        for row, offsets, data in text_arrays.text_slices(batch.column(1)):
            sets = text_arrays.shingle_sets(offsets, data, width)
            ends = np.cumsum([0, *map(len, sets)])
            flat = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], ["id", "grams"])


def linked_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose whole shingle sets are similar."""
    pairs = stored(pairs, "pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
    # A map of 2 MB, one bit for each slot of ids, spares shuffling the texts.
    slots = ids.select(F.pmod(F.xxhash64("id"), F.lit(MARKS)).alias("slot")).withColumn("part", F.floor(F.col("slot") / PART))
    marks = bytearray(MARKS // 8)
    for row in slots.groupBy("part").agg(F.bitmap_construct_agg(F.col("slot") % PART).alias("bits")).collect():
        marks[row["part"] * PART // 8 : (row["part"] + 1) * PART // 8] = row["bits"]
    marked = texts.sparkSession.sparkContext.broadcast(bytes(marks))
    with_slot = texts.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).alias("slot"))
    sets = stored(with_slot.mapInArrow(partial(whole_sets, width=width, marked=marked), "id bigint, grams array<bigint>").join(ids, "id", "left_semi"), "sets")
    left, right = (sets.select(F.col("id").alias(k), F.col("grams").alias(f"{k}_grams")) for k in "ab")
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    union = F.size("a_grams") + F.size("b_grams") - both
    return stored(pairs.join(left, "a").join(right, "b").filter(100 * both >= percent * union).select("a", "b"), "links")


def may_link(x: str, y: str, percent: int) -> F.Column:
    """Whether two groups can be similar, by their sizes and shared shingles.

    Of the group whose prefix ends first, a prefix shingle that is in no other
    prefix cannot be in the other group at all, so ``most`` bounds what the two
    have in common."""
    most = F.when(F.col(f"{x}last") <= F.col(f"{y}last"), F.col(f"{x}most")).otherwise(F.col(f"{y}most"))
    both = F.least(most, F.col(f"{x}n"), F.col(f"{y}n"))
    return 100 * both >= percent * (F.col(f"{x}n") + F.col(f"{y}n") - both)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of at
    least ``percent`` / 100, directly or through others.

    Words are runs of bytes other than ASCII white space, A-Z in lower case;
    shingles are ``width`` words in a row.  A text with fewer words counts as
    one shingle.  Returns ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id`` (smallest id in the group), one row per input row.

    A null or empty text has no shingles and is linked with nothing.  Repeated
    rows stay and share a group.  An empty table gives an empty result.  Other
    columns of the input are not read."""
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    levels = texts.sparkSession.sparkContext.broadcast(frequency_levels(texts.select("text"), width))
    signed = stored(texts.mapInArrow(partial(signatures, width=width, percent=percent, levels=levels), SIGNATURE), "signatures")

    # Equal sets: one representative each.
    same = ["n_shingles", "h1", "h2"]
    filled = signed.filter("n_shingles > 0")
    reps = filled.groupBy(*same).agg(F.min("doc_id").alias("rep"))
    members = stored(filled.select("doc_id", *same).join(reps, same).select("doc_id", "rep"), "members")
    distinct = filled.join(members.filter("doc_id = rep").select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    # Equal prefixes and sizes: one group each.
    alike = distinct.select(F.col("doc_id").alias("rep"), F.col("n_shingles").alias("n"), F.xxhash64("prefix").alias("p"),
                            F.xxhash64(F.reverse("prefix"), F.lit(1)).alias("q"))
    heads = alike.groupBy("n", "p", "q").agg(F.min("rep").alias("gid"))
    grouped = stored(alike.join(heads, ["n", "p", "q"]).select("rep", "gid", "n"), "groups")
    lists = distinct.join(heads.select(F.col("gid").alias("doc_id")), "doc_id", "left_semi")
    postings = lists.select(F.posexplode("prefix").alias("pos", "token"), F.col("doc_id").alias("gid"))
    facts = lists.select(F.col("doc_id").alias("gid"), F.col("n_shingles").alias("n"), F.array_max("prefix").alias("last"))
    common = postings.groupBy("token").agg(F.min("gid").alias("low"), F.max("gid").alias("high")).filter("low < high")
    shared = stored(postings.join(common.select("token"), "token", "left_semi"), "postings")
    # All but the prefix may be shared, and of the prefix what others have.
    counts = shared.groupBy("gid").agg(F.count("*").alias("found")).join(facts, "gid")
    most = counts.select("gid", "n", "last", (F.ceil(percent * F.col("n") / 100) - 1 + F.col("found")).alias("most"))
    shared = stored(shared.join(most, "gid"), "shared")

    # First each member against its group's head, and each group against the
    # group with the fewest shingles of its own that has the same shingle.
    hubs = shared.groupBy("token").agg(F.min(F.struct((F.col("n") - F.col("most")).alias("own"), "gid", "n", "most", "last")).alias("hub"))
    tried = shared.join(hubs, "token").select("gid", "n", "most", "last", *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("gid", "n", "most", "last")])
    tried = tried.filter("gid <> hub_gid").filter(may_link("", "hub_", percent))
    stars = grouped.filter("rep <> gid").select(F.col("rep").alias("a"), F.col("gid").alias("b")).union(
        tried.select(F.greatest("gid", "hub_gid"), F.least("gid", "hub_gid")).distinct())
    links = linked_pairs(stars, texts, width, percent)
    found = connected_components(links)

    # Then all other pairs of groups that are not connected yet.
    placed = grouped.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "rep", "gid", "n", F.coalesce("component", "rep").alias("component"))
    placed = stored(placed, "placed")
    parts = placed.select("gid", "component").distinct()
    spread = shared.join(parts, "gid")
    split = spread.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_rows = stored(spread.join(split.select("token"), "token", "left_semi"), "open")
    x, y = (open_rows.select("token", *[F.col(c).alias(f"{k}_{c}") for c in ("gid", "n", "most", "last", "pos", "component")]) for k in "xy")
    ends = ["x_gid", "x_component", "y_gid", "y_component"]
    # A pair is proposed at its first common shingle, with all others behind it.
    behind = F.least(F.col("x_n") - F.col("x_pos"), F.col("y_n") - F.col("y_pos"))
    enough = 100 * behind >= percent * (F.col("x_n") + F.col("y_n") - behind)
    across = x.join(y, "token").filter("x_component < y_component").filter(enough).filter(may_link("x_", "y_", percent)).select(*ends).distinct()
    u, v = (parts.select(F.col("gid"), F.col("component").alias(f"{k}_component")) for k in "xy")
    inside = u.join(v, "gid").filter("x_component < y_component").select(F.col("gid").alias("x_gid"), "x_component", F.col("gid").alias("y_gid"), "y_component")
    s, t = (placed.select(F.col("rep").alias(k), F.col("gid").alias(f"{g}_gid"), F.col("component").alias(f"{g}_component")) for k, g in ("ax", "by"))
    rest = across.union(inside).join(s, ["x_gid", "x_component"]).join(t, ["y_gid", "y_component"])
    rest = rest.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    more = linked_pairs(rest.join(stars, ["a", "b"], "left_anti"), texts, width, percent)
    final = connected_components(links.union(more)) if not more.isEmpty() else found

    named = members.dropDuplicates(["doc_id"]).join(final.withColumnRenamed("node", "rep"), "rep", "left").select("doc_id", F.coalesce("component", "rep").alias("component"))
    return signed.select("doc_id", "n_shingles").join(named, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
