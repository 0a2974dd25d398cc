"""Connected components, in a number of rounds that grows with the logarithm
of the longest chain.

Each round makes two passes over the links. The first moves every node's
larger neighbours to the smallest node around it, the second does the same
with its smaller ones; the links turn into stars around the smallest node of
each component. Links are written to the session's shared folder every round, so a
lost executor recomputes at most one round. (A checkpoint would keep the
optimizer's size estimate, which joins multiply from round to round.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etabflow.operators.relational import aggregate_for_join
from etabflow.session import new_work_path


def _written(links: DataFrame) -> DataFrame:
    path = new_work_path(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round over ``links`` (``a`` > ``b``)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = aggregate_for_join(both, ["a"], F.min("b").alias("m"))
    moved = (
        both.join(nearest, "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
        .distinct()
    )
    nearest = aggregate_for_join(moved, ["a"], F.min("b").alias("m"))
    rest = moved.join(nearest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.unionByName(nearest.select("a", F.col("m").alias("b"))).distinct()


def link_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links, whose two columns
    hold nodes; the component is named by its smallest node.

    Links with a null end and links of a node to itself count for nothing.
    """
    a, b = (links[f"`{c}`"] for c in links.columns)
    links = _written(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        # The same links as a round before: every node points to its smallest.
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            break
        state, links = now, _written(_towards_smallest(links))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Components of nodes (for example legal units) that share values (for
    example addresses): ``(node, component)`` for every node of ``edges``, the
    component being its smallest node.

    Linking each node to the smallest one with the same value connects all of
    them, with one link per row however many nodes share a value.
    """
    rows = edges.select(F.col(node).alias("node"), F.col(via).alias("via")).where("node is not null and via is not null")
    rows = _written(rows.distinct())
    first = aggregate_for_join(rows, ["via"], F.min("node").alias("first"))
    linked = link_components(rows.join(first, "via").select("node", "first"))
    return (
        rows.select("node")
        .distinct()
        .join(linked, "node", "left")
        .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
    )
