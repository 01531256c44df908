"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.tables import stored


def components(edges: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """(node, component) for every node on an edge; a component is named by its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest one, then its smaller neighbours. The edge set stays as large as the input and the
    number of rounds grows with the logarithm of the longest chain. No node's neighbours are
    gathered anywhere: the smallest comes from a combining aggregate, the rest from a join that
    adaptive execution splits at busy nodes. Null ends, loops and repeated edges are ignored; no
    edges give an empty result.
    """
    pairs = (
        edges.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
        .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
    )
    now = stored(pairs, "component-edges")
    mark = _mark(now)
    while mark[0]:
        now = stored(_to_smaller(_to_larger(now)), "component-edges")
        last, mark = mark, _mark(now)
        if mark == last:
            break
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def _to_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to the smallest of the node and its neighbours."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    return (
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        .join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
