"""Shards of nearly equal size by k-d tree partitioning.

The documents are split again and again at the weighted median of the metadata
dimension along which they spread most, until each leaf is one shard.  Medians
come from distributed histograms: each pass sums the bytes of at most 4096
ranges a node and looks closer at the one that holds the median.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.storage import stored

ROW_BYTES = 16
RANGE_BITS = 12
KEY_BITS = 62


def pick(values: Sequence[int | None], node: Column) -> Column:
    """The value of a node in a list by node."""
    return F.element_at(F.array(*[F.lit(v).cast("bigint") for v in values]), (node + 1).cast("int"))


def cuts(atoms: DataFrame, keys: list[str], nodes: list[tuple[int, int]], slack: int) -> tuple[list[int], list[int]]:
    """For each node the dimension to split and the key at which its right part
    starts, exact to ``slack`` bytes.  ``nodes`` are ranges of shards; those of
    one shard are not split."""
    spread = [F.max(k) - F.min(k) for k in keys]
    rows = atoms.groupBy("node").agg(F.sum("bytes").alias("bytes"), *[s.alias(k) for s, k in zip(spread, keys)]).collect()
    found = {r["node"]: r for r in rows}
    dims = [max(range(len(keys)), key=lambda d: found[n][keys[d]] or 0) if n in found else 0 for n in range(len(nodes))]
    wanted = [found[n]["bytes"] * ((b - a) // 2) // (b - a) if n in found else 0 for n, (a, b) in enumerate(nodes)]
    key = F.element_at(F.array(*keys), (pick(dims, F.col("node")) + 1).cast("int"))
    active = atoms.filter(pick([b - a for a, b in nodes], F.col("node")) > 1).select("node", key.alias("key"), "bytes")
    low, before = [0] * len(nodes), [0] * len(nodes)
    for bits in range(KEY_BITS - RANGE_BITS, -RANGE_BITS, -RANGE_BITS):
        bits = max(bits, 0)
        inside = active.withColumn("part", F.shiftright(F.col("key") - pick(low, F.col("node")), bits)).filter(F.col("part").between(0, (1 << RANGE_BITS) - 1))
        sums = inside.groupBy("node", "part").agg(F.sum("bytes").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("part")) + pick(before, F.col("node"))
        over = sums.withColumn("upto", upto).filter(F.col("upto") > pick(wanted, F.col("node")))
        first = over.groupBy("node").agg(F.min(F.struct("part", "upto", "bytes")).alias("m")).select("node", "m.*").collect()
        for r in first:
            n, start = r["node"], r["upto"] - r["bytes"]
            low[n] += r["part"] << bits
            before[n] = start
        fine = bits == 0 or all(r["bytes"] <= slack for r in first)
        if fine:
            for r in first:
                n = r["node"]
                if r["upto"] - wanted[n] < wanted[n] - before[n]:
                    low[n] += 1 << bits
            break
    return dims, low


def balanced_shards(documents: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text",
                    dimensions: Sequence[str] = ()) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    A document counts its text's UTF-8 bytes plus 16.  The dimensions are its
    id, its size and any numeric columns named.  Equal texts go to one shard; a
    group of them over a 32nd of a shard may be cut, where a boundary falls on
    it.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``law`` (always ``bytes``),
    ``shard``, ``slot`` (from 0 without gaps in each shard) and ``grown_shard``
    (always null: one more shard would move documents).

    A null text counts as empty, a null in a dimension as its smallest value.
    Repeated rows all get a slot.  With fewer distinct texts than shards some
    shards stay empty; an empty table gives an empty result."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    size = F.octet_length(text) + F.lit(ROW_BYTES)
    dims = {"d0": F.col(id_column).cast("double"), "d1": F.log2(size)} | {f"d{i + 2}": F.col(c).cast("double") for i, c in enumerate(dimensions)}
    rows = stored(documents.select(F.col(id_column).cast("bigint").alias("doc_id"), size.cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                                   F.xxhash64(text).alias("same"), *[c.alias(k) for k, c in dims.items()]), "sizes")
    ends = rows.agg(F.count("*").alias("n"), F.sum("size").alias("bytes"), *[f(k).alias(f.__name__ + k) for k in dims for f in (F.min, F.max)]).first()
    piece = max((ends["bytes"] or 0) // (32 * shards), 1)

    # Equal texts form one atom; large groups are cut by a hash of the id.
    groups = rows.groupBy("same", "size").agg(F.sum("size").alias("bytes"), *[F.min(k).alias(k) for k in dims])
    large = groups.filter(F.col("bytes") > piece).select("same", "size", F.ceil(F.col("bytes") / piece).alias("pieces"))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), "pieces"), F.lit(0))
    placed = rows.join(large, ["same", "size"], "left").select("doc_id", "size", "text_crc32", "same", part.alias("part"))
    heads = placed.groupBy("same", "size", "part").agg(F.sum("size").alias("bytes"))
    atoms = heads.join(groups.drop("bytes"), ["same", "size"])
    tie = F.shiftleft(F.pmod("same", F.lit(1 << 22)), 10) + F.least("part", F.lit(1023))
    for k in dims:
        low, high = ends[f"min{k}"] or 0.0, ends[f"max{k}"] or 0.0
        scaled = F.coalesce(F.floor((F.col(k) - low) / ((high - low) or 1.0) * ((1 << 29) - 1)), F.lit(0))
        atoms = atoms.withColumn(k, F.shiftleft(scaled, 32) + tie)
    atoms = stored(atoms.withColumn("node", F.lit(0).cast("bigint")), "atoms")

    nodes = [(0, shards)]
    while any(b - a > 1 for a, b in nodes):
        along, starts = cuts(atoms, list(dims), nodes, piece // 16)
        following, left, right = [], [], []
        for a, b in nodes:
            middle = a + (b - a) // 2
            left.append(len(following))
            right.append(len(following) + (b - a > 1))
            following += [(a, middle), (middle, b)] if b - a > 1 else [(a, b)]
        key = F.element_at(F.array(*dims), (pick(along, F.col("node")) + 1).cast("int"))
        node = F.when(key < pick(starts, F.col("node")), pick(left, F.col("node"))).otherwise(pick(right, F.col("node")))
        atoms, nodes = stored(atoms.withColumn("node", node), "nodes"), following
    homes = atoms.select("same", "size", "part", F.col("node").cast("int").alias("shard"))
    homed = stored(placed.join(homes, ["same", "size", "part"]).drop("same", "part"), "homes")

    # Number the rows of a shard in parts, each after those before it.
    parts = max(8, ends["n"] // (shards * 100_000))
    homed = homed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    counts = homed.groupBy("shard", "part").count()
    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    slot = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1 + F.col("earlier")
    return homed.join(counts.select("shard", "part", earlier.alias("earlier")), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", slot.cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
