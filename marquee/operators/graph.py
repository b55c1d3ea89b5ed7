"""Graph algorithms as iterated DataFrame joins.

Components come from alternating star steps: every node is linked to the
smallest node it knows of, first on the side of its larger neighbours, then on
that of its smaller ones, until every component is one star.  The number of
steps grows with the logarithm of the longest chain, and there is no limit on
it: the loops end when nothing changes any more.

Minima are stored before they are joined back, so adaptive execution can split
a node that a large part of all links share.  Each step's result is
checkpointed, so lineage stays short and a lost executor costs one step.  Spark's
estimates of sizes are dropped as well, as they would multiply from step to step.
The joins never broadcast: the tables of many steps would add up in Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import cut_lineage, forget_estimate


def _star(links: DataFrame) -> DataFrame:
    """Relink the larger neighbours ``v`` of every ``u`` to the smallest node around ``u``.

    ``links`` holds (u, v) once per direction that is to be seen from ``u``.
    """
    least = cut_lineage(links.groupBy("u").agg(F.min("v").alias("m")))
    return links.join(least.hint("merge"), "u").select("u", "v", F.least("u", "m").alias("m"))


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, component) for every linked node but the smallest of its component.

    ``component`` is the smallest node that can be reached.  Links have no
    direction; repeated ones, null ends and links of a node to itself don't matter.
    """
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges, before = forget_estimate(cut_lineage(edges)), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = cut_lineage(large)
        near = _star(large)
        small = (near.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(near.select("u", F.col("m").alias("v"))).distinct())
        edges = forget_estimate(cut_lineage(small))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state


def connected_components(members: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``members`` holds (node, group) pairs; nodes sharing a group are linked.
    Each node is linked to the smallest of its group, never to all others.
    """
    pairs = members.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    first = cut_lineage(pairs.groupBy("g").agg(F.min("n").alias("first")))
    found = link_components(pairs.join(first, "g"), "n", "first")
    return (pairs.select("n").distinct().join(found, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component")))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``component_size`` to (node, component) rows.

    Sizes are stored before they are joined back, so that a giant component is
    split across tasks at the join.
    """
    sizes = cut_lineage(labels.groupBy("component").agg(F.count("*").alias("component_size")))
    return labels.join(sizes, "component")


def breadth_first_hops(members: DataFrame, source: str, node: str = "node", group: str = "group") -> DataFrame:
    """Fewest links from ``source`` to every reachable node; 0 for the source itself.

    Names are exchanged once, to number them.  Each step then reads only the
    memberships of groups that no earlier step has reached.
    """
    first = members.sparkSession.createDataFrame([(source,)], "name string")
    pairs = members.select(F.col(node).alias("name"), F.col(group).alias("g"))
    names = cut_lineage(pairs.select("name").unionByName(first).distinct().withColumn("n", F.monotonically_increasing_id()))
    edges = cut_lineage(pairs.join(names, "name").select("n", "g"))
    frontier = names.where(F.col("name") == source).select("n")
    visited = cut_lineage(frontier.withColumn("hops", F.lit(0)))
    hops = 0
    while True:
        groups = cut_lineage(edges.join(frontier, "n", "left_semi").select("g").distinct())
        marked = forget_estimate(cut_lineage(edges.join(groups.withColumn("reached", F.lit(True)), "g", "left")))
        new = cut_lineage(marked.where("reached").select("n").distinct().join(visited, "n", "left_anti"))
        if new.limit(1).count() == 0:
            return names.join(visited, "n").select(F.col("name").alias(node), "hops")
        hops += 1
        visited = cut_lineage(visited.unionByName(new.withColumn("hops", F.lit(hops))))
        edges, frontier = marked.where("reached is null").select("n", "g"), new
