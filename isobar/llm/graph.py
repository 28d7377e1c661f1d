"""Connected components of large graphs given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.session import save


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node, those above it or the others, to the least of all.

    The least neighbour comes from an aggregation and is joined back, so the
    neighbours of one node may be spread over many tasks.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = both.join(least, "a")
    out = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else (
        linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    )
    return out.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: (``node``, ``component``), its least node.

    ``edges`` has integer columns ``a`` and ``b`` in any order; loops and repeats do
    no harm. Large-star and small-star steps alternate until each component is one
    star, which takes a number of rounds that grows with the logarithm of its size.
    """
    edges = save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = save(_star(_star(edges, True), False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct()
    )
