"""Ancestors in a parent-link table, safe against cycles.

Each round extends every open chain by one parent link with a join, and an
anti-join against the pairs already found drops any ancestor reached again,
so a cycle ends its chain and every (id, ancestor) pair appears once at its
smallest depth. Rounds stop when no chain grows; the round count is the
longest chain, not the table size. Each round's new pairs are checkpointed,
so the result is a union of short, materialised pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_root


def ancestry(links: DataFrame) -> DataFrame:
    """(genreID, ancestorID, depth) from rows (id, parent).

    ``id`` values are the current nodes; a parent that is null, empty or not
    a current node ends the chain. The node itself is its ancestor at depth 0.
    """
    checkpoint_root(links.sparkSession)
    nodes = links.select("id").where(F.col("id").isNotNull()).distinct()
    edges = links.where(F.col("id").isNotNull() & F.col("parent").isNotNull()).join(
        nodes.select(F.col("id").alias("parent")), "parent"
    ).select(F.col("id").alias("child"), "parent")
    found = nodes.select(F.col("id").alias("genreID"), F.col("id").alias("ancestorID"), F.lit(0).alias("depth"))
    found = found.checkpoint(eager=True)
    frontier = found
    depth = 0
    while True:
        depth += 1
        step = frontier.join(edges, frontier["ancestorID"] == edges["child"]).select(
            "genreID", F.col("parent").alias("ancestorID"), F.lit(depth).alias("depth")
        )
        new = step.join(found, ["genreID", "ancestorID"], "left_anti").distinct().checkpoint(eager=True)
        if new.isEmpty():
            break
        # A union of checkpointed pieces: its lineage stays one step deep.
        found = found.unionByName(new)
        frontier = new
    return found
