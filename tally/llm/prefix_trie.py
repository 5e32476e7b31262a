"""The trie of conversation prefixes, with totals over every subtree.

A node is a sequence of first turns, known by two 64-bit hashes: each is the
exclusive or of a hash of every turn with its place, so it needs no order of
work and a parent's key follows from its child's.

Totals over subtrees go by bands of depth.  A node adds its values to the
ancestors in its own band only.  What lies under the lowest nodes of a band is
totalled on a smaller trie that holds just those nodes, in the same way, and
then handed up through the band.  A trie of any depth takes few rounds, and no
node is repeated more often than a band is high.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.storage import stored

CHUNK = 4096
BAND = 8
KEY = ["a", "b"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def with_earlier(rows: DataFrame, total: Column, name: str, join: Column) -> DataFrame:
    """Add ``name``: ``total`` over all earlier chunks of a conversation, null in
    the first.  ``join`` combines totals of chunks.  Only conversations of
    several chunks have such totals."""
    earlier = Window.partitionBy("conv").orderBy(F.col("chunk").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv", "chunk").agg(total.alias("own")).withColumn(name, join.over(earlier))
    late = stored(sums.filter(F.col(name).isNotNull()).select(F.col("conv").alias("c"), F.col("chunk").alias("k"), name), "earlier-chunks")
    return rows.join(late, (F.col("conv") == F.col("c")) & F.col("chunk").eqNullSafe(F.col("k")), "left").drop("c", "k")


def number_turns(turns: DataFrame, conv_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Each turn's place in its conversation: ``conv``, ``position`` (from 0),
    ``role``, ``text``.

    Turns go by number, null first, then by role and text.  A null role or text
    becomes empty, rows without a conversation are left out, and repeated rows
    are turns of their own.  A conversation of any length is spread over tasks,
    by turn numbers."""
    rows = turns.select(F.col(conv_column).cast("bigint").alias("conv"), F.col(turn_column).cast("bigint").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_column, "role"), (text_column, "text"))])
    rows = rows.filter("conv IS NOT NULL").withColumn("chunk", F.floor(F.col("turn") / CHUNK))
    place = F.row_number().over(Window.partitionBy("conv", "chunk").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    before = with_earlier(rows, F.count("*"), "before", F.sum("own"))
    return before.select("conv", (F.coalesce("before", F.lit(0)) + place - 1).cast("bigint").alias("position"), "role", "text")


def prefixes(numbered: DataFrame) -> DataFrame:
    """The node that each turn leads to: ``conv``, ``depth``, ``a`` and ``b`` (its
    key), ``up_a`` and ``up_b`` (its parent's) and ``words`` in the turn's text."""
    rows = numbered.select("conv", F.col("position"), F.floor(F.col("position") / CHUNK).alias("chunk"), F.regexp_count("text", F.lit(r"[^ \t-\r]+")).alias("words"),
                           F.xxhash64("position", "role", "text").alias("x"), F.xxhash64("text", "role", "position").alias("y"))
    rows = stored(rows, "turn-hashes")
    so_far = Window.partitionBy("conv", "chunk").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    for own, key in (("x", "a"), ("y", "b")):
        rows = with_earlier(rows, F.bit_xor(own), f"{key}0", F.bit_xor("own"))
        rows = rows.withColumn(key, F.bit_xor(own).over(so_far).bitwiseXOR(F.coalesce(f"{key}0", F.lit(0))))
    return stored(rows.select("conv", (F.col("position") + 1).alias("depth"), *KEY, F.col("a").bitwiseXOR(F.col("x")).alias("up_a"), F.col("b").bitwiseXOR(F.col("y")).alias("up_b"), "words"), "prefixes")


def subtree_totals(places: DataFrame, own: DataFrame, height: int) -> DataFrame:
    """Totals of ``leaves`` and ``saved`` over each node's subtree but the root's.

    ``places`` tells which node (``a``, ``b``) each conversation passes at each
    ``depth`` from 1; ``own`` has the values of the nodes that have any."""
    depth = F.col("depth")
    band = F.floor((depth - 1) / height)
    # The lowest node of a band is also the top of the next one.
    banded = places.select("conv", F.struct("depth", *KEY).alias("node"), F.explode(F.when(depth % height == 0, F.array(band, band + 1)).otherwise(F.array(band))).alias("band"))
    lines = banded.groupBy("conv", "band").agg(F.sort_array(F.collect_list("node")).alias("line"))
    each = lines.select("conv", "band", "line", F.posexplode("line").alias("i", "node")).filter(F.col("node.depth") > F.col("band") * height)
    path = F.slice("line", 1, F.col("i") + 1)
    first = each.groupBy("node").agg(F.min(F.struct("conv", "band", path.alias("path"))).alias("p"))
    paths = stored(first.select("node.*", "p.band", "p.path"), "paths")
    valued = paths.join(own, KEY)
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    if deepest > height:
        below = valued.filter("band > 0").select(F.col("path")[0].alias("top"), "leaves", "saved").groupBy("top").agg(*sums).select("top.a", "top.b", "leaves", "saved")
        lowest = places.filter(depth % height == 0).withColumn("depth", (depth / height).cast("bigint"))
        own = own.unionByName(subtree_totals(lowest, stored(below, "below-bands"), height)).groupBy(*KEY).agg(*sums)
        valued = paths.join(own, KEY)
    up = F.filter("path", lambda n: n["depth"] > F.col("band") * height)
    return stored(valued.select(F.explode(up).alias("node"), "leaves", "saved").groupBy("node.a", "node.b").agg(*sums), "subtrees")


def hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's conversations, which arrive in order."""
    node, state = None, None
    for batch in batches:
        a, b, conv = (batch.column(i).to_numpy() for i in range(3))
        if not len(a):
            continue
        starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        done = []
        for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(a)]):
            text = ",".join(map(str, conv[i:j].tolist())).encode()
            if node == (a[i], b[i]):
                state.update(b"," + text)
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = (a[i], b[i]), hashlib.sha256(text)
        yield ends_batch(done)
    if node:
        yield ends_batch([(*node, state.hexdigest())])


def ends_batch(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], ["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_column: str = "conv_id", height: int = BAND, **columns: str) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text).

    ``conv_id`` is the smallest conversation that starts with it; with ``depth``,
    the number of turns, it names the node.  ``parent_conv_id`` names the parent,
    null for the root, which all conversations share.  ``n_convs`` counts the
    conversations, ``n_children`` the next turns and ``n_leaves`` the childless
    nodes in the subtree, the node included.  ``saved_tokens`` is what sharing the
    subtree's turns saves: for each node, the words of its last text times the
    conversations beyond the first.  ``ends_sha256`` identifies the conversations
    that end there: the hash of their ids, in order and with commas between.

    ``conversations`` names those that may have no turns; they end at the root.
    Turns are ordered and nulls treated as in :func:`number_turns`; other columns
    are not read.  Without conversations the result is empty.

    Conversations that end at one node are hashed in one task, which keeps none of
    them: SHA-256 cannot be computed in parts."""
    rows = prefixes(number_turns(turns, conv_column, **columns))
    named = turns.select(F.col(conv_column).cast("bigint").alias("conv"))
    if conversations is not None:
        named = named.union(conversations.select(F.col(conv_column).cast("bigint")))
    named = stored(named.filter("conv IS NOT NULL").distinct(), "conversations")
    first, count = named.agg(F.min("conv"), F.count("*")).first()

    nodes = stored(rows.groupBy("depth", *KEY, "up_a", "up_b").agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")), "nodes")
    children = stored(nodes.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children")), "children")
    nodes = nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = stored(nodes.select(*KEY, (F.col("n_children") == 0).cast("bigint").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "own-values")
    totals = subtree_totals(rows.select("conv", "depth", *KEY), own, height)
    leaves, saved = own.agg(F.sum("leaves"), F.sum("saved")).first()

    last = rows.groupBy("conv").agg(F.max_by(F.struct(*KEY), "depth").alias("node")).select("conv", "node.*")
    ends = named.join(last, "conv", "left").select(*[F.coalesce(c, F.lit(0)).alias(c) for c in KEY], "conv")
    ends = stored(ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv").mapInArrow(hashed_ends, "a bigint, b bigint, ends_sha256 string"), "ends")

    at_top = children.filter("a = 0 AND b = 0").select(F.sum("n_children")).first()[0] or 0
    root = named.filter(F.col("conv") == F.lit(first)).select(
        F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"), F.col("conv").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        F.lit(count).alias("n_convs"), F.lit(at_top).alias("n_children"), F.lit(leaves or 1).alias("n_leaves"), F.lit(saved or 0).alias("saved_tokens"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent"))
    deeper = nodes.filter("depth > 1").join(parents, ["up_a", "up_b"]).unionByName(nodes.filter("depth = 1").withColumn("parent", F.lit(first)))
    below = deeper.join(totals, KEY).select(*KEY, "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    return root.unionByName(below).join(ends, KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
