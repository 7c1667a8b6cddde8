"""Connected components of large graphs, in rounds that grow with the logarithm of the longest chain.

``connected_components`` works on an edge list. Each round first hangs every
node's larger neighbours under its smallest neighbour, then does the same for
its smaller neighbours, so a path halves instead of moving one label one step.
It stops as soon as the edges form stars around the smallest node of each component, which
one aggregation over the nodes tells.
Both steps are a partially aggregated minimum and a join, so a node with very
many neighbours is never gathered in one task. Every round is written to the
shared work folder, which keeps the lineage short and survives lost executors.

``min_label_components`` works on node-to-group memberships. Linking every
member to the smallest member keeps a group of k nodes at k rows rather than k
squared. Several membership frames may be given at once, each with its own
group column type (for example plain keys beside keys compared under a
collation).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _hang_under_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Replace each node's links by links to the smallest node it touches.

    ``edges`` point from ``a`` to ``b``. With ``keep_larger`` only neighbours above ``a`` move
    (their own links to smaller nodes are moved when it is their turn as ``a``).
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = edges.join(smallest, "a")
    if keep_larger:
        moved = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node of ``links``, which point from ``a`` to a smaller ``b``, is the centre of a star or linked once."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out")).union(links.select("b", F.lit(0)))
    roles = ends.groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    return roles.where((F.col("out") > 1) | ((F.col("out") == 1) & (F.col("least") == 0))).isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, component)`` for every node that ``edges`` link to another one.

    ``component`` is the smallest node reachable. Edges have no direction; repeated edges,
    links of a node to itself and links to null change nothing, and nodes with no other link
    are absent from the result.
    """
    links = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a") != F.col("b"))
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang_under_smallest(both, keep_larger=True)
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = materialize(_hang_under_smallest(down, keep_larger=False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", F.col("b").alias("component")).distinct()
    )


def min_label_components(membership: DataFrame | list[DataFrame], node: str = "node", group: str = "group") -> DataFrame:
    """Return ``(node, component)`` where component is the smallest node id of its component.

    Each membership frame holds ``(node, group)`` pairs; a node without groups
    should still appear once with a null group so it forms a component of one.
    """
    frames = [
        f.select(F.col(node).alias("node"), F.col(group).alias("grp")).where(F.col("node").isNotNull())
        for f in (membership if isinstance(membership, list) else [membership])
    ]
    stars = []
    for f in frames:
        members = f.where(F.col("grp").isNotNull())
        first = members.groupBy("grp").agg(F.min("node").alias("first"))
        stars.append(members.join(first, "grp").select("node", "first"))
    linked = connected_components(reduce(DataFrame.union, stars), "node", "first")
    nodes = reduce(DataFrame.union, [f.select("node") for f in frames]).distinct()
    return nodes.join(linked, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component")
    )
