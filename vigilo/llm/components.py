"""Connected components of a table of links, computed by Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the component's least node.

    Each round hooks every node to its least neighbour, replaces nodes by the node they hang
    on, and drops links that became loops, so the links left shrink until none is left. Rounds
    are written to the shared folder: no link passes through the driver, and a lost executor
    doesn't repeat earlier rounds. Links of a node with itself only name the node; repeated
    links and an empty table are allowed, links with a null end are left out.
    """
    links = materialize(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b"))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = materialize(nodes.select("node", F.col("node").alias("root")))
    links = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("up"))
        hook = materialize(hook)
        above = hook.select(F.col("a").alias("up"), F.col("up").alias("top"))
        hook = materialize(hook.join(above, "up").select("a", "top"))
        roots = materialize(roots.join(hook, roots.root == hook.a, "left").select("node", F.coalesce("top", "root").alias("root")))
        other = hook.select(F.col("a").alias("b"), F.col("top").alias("b_top"))
        moved = links.join(hook, "a").join(other, "b").where("top <> b_top")
        links = materialize(moved.select(F.least("top", "b_top").alias("a"), F.greatest("top", "b_top").alias("b")).distinct())
    return roots
