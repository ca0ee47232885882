"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates the two steps of the star method: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each step
    keeps at most one row per edge, however many edges meet in one node, and is
    written to the shared folder, so a lost executor costs no earlier step and
    Spark can split the rows of a well-connected node. Edges with a null end or
    from a node to itself are ignored; without edges the result is empty.
    """
    stars = _stored(_ordered(edges), "edges")
    seen = None
    while (now := _fingerprint(stars)) != seen:
        seen = now
        least = _stored(_smallest_neighbour(stars), "neighbours")
        larger = stars.join(least, stars.a == least.node).select(F.col("least").alias("a"), "b")
        stars = _stored(_ordered(larger), "edges")
        least = _stored(stars.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least")), "neighbours")
        smaller = stars.join(least, stars.b == least.node).select(F.col("least").alias("a"), F.col("a").alias("b"))
        stars = _stored(_ordered(smaller.union(least.select("least", "node"))), "edges")
    members = stars.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.union(stars.select("a", "a").distinct())


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ordered(edges: DataFrame) -> DataFrame:
    return (edges.where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Per smaller end of an edge, the smallest of itself and all its neighbours."""
    below = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least"))
    own = edges.select(F.col("a").alias("node"), F.col("a").alias("least"))
    return below.union(own).groupBy("node").agg(F.min("least").alias("least"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
