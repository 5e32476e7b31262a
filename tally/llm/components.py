"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has a link: ``node``, ``component``
    (the smallest node reachable).

    ``links`` holds pairs of bigint nodes; direction, repeats and self-links do
    not matter, links with a null end are ignored, and without links the result
    is empty.  Each step points every node at the first of its neighbours in a
    random order and merges the two, which removes a fixed share of the nodes,
    so long chains take few steps.  The first step orders by node id, which
    finishes stars around their smallest node at once.  All steps are grouped
    aggregations and joins; none collects nodes or links."""
    edges = stored(
        links.select(F.col(a).cast("bigint").alias("u"), F.col(b).cast("bigint").alias("v"))
        .filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "links",
    )
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        salt = len(steps)
        order = (lambda c: F.col(c)) if salt == 0 else (lambda c, s=salt: F.xxhash64(F.col(c), F.lit(s)))
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min(F.struct(order("v").alias("o"), F.col("v").alias("v"))).alias("m"))
        own = F.struct(order("u").alias("o"), F.col("u").alias("v"))
        merged = stored(nearest.select("u", F.least("m", own)["v"].alias("root")), "merged")
        steps.append(merged)
        left = merged.select("u", F.col("root").alias("p"))
        right = merged.select(F.col("u").alias("v"), F.col("root").alias("q"))
        moved = edges.join(left, "u").join(right, "v").filter("p <> q")
        edges = stored(moved.select(F.greatest("p", "q").alias("u"), F.least("p", "q").alias("v")).distinct(), "links")
    if not steps:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    found = steps[-1]
    for earlier in reversed(steps[:-1]):
        later = found.select(F.col("u").alias("root"), F.col("root").alias("top"))
        found = earlier.join(later, "root", "left").select("u", F.coalesce("top", "root").alias("root"))
    found = stored(found, "components")
    smallest = found.groupBy("root").agg(F.min(F.least("u", "root")).alias("component"))
    return found.join(smallest, "root").select(F.col("u").alias("node"), "component")
