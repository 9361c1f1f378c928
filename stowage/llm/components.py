"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the ``(a, b)`` links, ``component`` being its smallest reachable node.

    Each round points the neighbours of every node at the smallest of them, first
    the larger neighbours and then the rest, until only stars are left; the number
    of rounds grows with the logarithm of the longest path.  A node with very many
    links is only ever reduced to its minimum, never gathered.  Links with a null
    end are ignored; without links the result is empty.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = links.where(F.col("a") != F.col("b")).select(high.alias("a"), low.alias("b")).distinct()
    edges, seen = materialize(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least).where(F.col("a") != F.col("b")).distinct()
        edges = materialize(edges, "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
