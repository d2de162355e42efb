"""A Merkle manifest: proves that a row belongs to a dataset, unchanged, without reading the rest.

Every row is hashed to a leaf. The leaves of a source, in order of doc_id,
form a tree in which each three neighbours have one parent; the roots of all
sources, in order of source, form another one up to the dataset's root.

A tree is built in blocks of 3^7 leaves. Inside a block, the node that covers
``width`` leaves stands in the row of its first one, so its neighbours are
exactly ``width`` rows away: lag and lead with fixed offsets fetch them, and
the slot in the run of three says which of them count. The block's top is a
leaf of the next tier of blocks. No task sees more than a block at a time, so
a source may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.scan import POS, ordered_scan

FANOUT = 3
LEVELS = 7
BLOCK = FANOUT**LEVELS


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The leaf of a row: each value as its number of UTF-8 bytes, a colon and the value; ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _block_levels(nodes: DataFrame) -> DataFrame:
    """``nodes`` (group, place, digest, ...) with the ``steps`` of every node to the top of its block, and that ``top`` in the block's first row.

    Places count from 0 without gaps. A node alone on its level is the root and has no parent.
    """
    others = nodes.columns
    rows = nodes.withColumns({"block": F.floor(F.col("place") / BLOCK), "at": F.col("place") % BLOCK, "node": F.col("digest")})
    order = Window.partitionBy("group", "block").orderBy("at")
    none = F.lit("")
    for level in range(LEVELS):
        width = FANOUT**level
        rows = rows.withColumns({
            "before2": F.lag("node", 2 * width).over(order), "before": F.lag("node", width).over(order),
            "after": F.lead("node", width).over(order), "after2": F.lead("node", 2 * width).over(order)})
        slot = F.floor(F.col("at") / width) % FANOUT
        left = F.when(slot == 2, F.concat("before2", "before")).when(slot == 1, F.col("before")).otherwise(none)
        right = F.when(slot == 2, none).when(slot == 1, F.coalesce("after", none)).otherwise(F.concat(F.coalesce("after", none), F.coalesce("after2", none)))
        root = (F.col("place") == 0) & F.col("after").isNull()
        step = F.when(F.col("node").isNotNull() & ~root, F.struct(left.alias("left"), right.alias("right")))
        parent = F.when(root, F.col("node")).when(slot == 0, digest(F.col("node"), right))
        rows = rows.withColumns({f"step{level}": step, "node": parent})
    # The siblings of a node stand in the row of its first leaf, the last filled row up to any other.
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = F.array(*[F.last(f"step{k}", ignorenulls=True).over(upto) for k in range(LEVELS)])
    return rows.select(*others, "block", "at", F.col("node").alias("top"), F.filter(steps, lambda s: s.isNotNull()).alias("steps"))


def _tops(rows: DataFrame) -> DataFrame:
    return rows.where("at = 0").select("group", F.col("block").alias("place"), F.col("top").alias("digest"))


def tree_roots(nodes: DataFrame, largest: int) -> DataFrame:
    """(group, root) of the trees over ``nodes`` (group, place, digest); ``largest`` is the greatest place."""
    while True:
        nodes = _tops(_block_levels(nodes))
        if largest < BLOCK:
            return nodes.select("group", F.col("digest").alias("root"))
        largest //= BLOCK


def tree_paths(nodes: DataFrame, largest: int, ends: DataFrame) -> DataFrame:
    """``nodes`` with the ``subroot`` of their group, and their ``steps`` to it and on to the dataset's root.

    ``ends`` has a row per group: group, subroot and the steps from there.
    """
    rows = _block_levels(nodes)
    here = F.col("group") == F.col("of")
    if largest >= BLOCK:
        ends = tree_paths(_tops(rows), largest // BLOCK, ends)
        here &= F.col("block") == F.col("of_block")
    else:
        ends = ends.withColumn("place", F.lit(0))
    ends = ends.select(F.col("group").alias("of"), F.col("place").alias("of_block"), "subroot", F.col("steps").alias("more"))
    return rows.join(ends, here).select(*nodes.columns, "subroot", F.concat("steps", "more").alias("steps"))


def build_manifest(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The manifest of ``rows`` (source, doc_id, leaf): these columns, subroot, root and ``steps``.

    ``steps`` has, for each level from the leaf to the root, the siblings to
    the left and to the right as joined hex text. ``keep`` names text columns
    that pass through. Sources sort by their UTF-8 bytes, null first; leaves
    by doc_id, null first, and by leaf where ids are equal. An empty table has
    an empty manifest.
    """
    # A mark before the name keeps null apart from the empty name.
    group = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    kept = {f"kept{k}": F.col(f"`{c}`") for k, c in enumerate(keep)}
    keyed = rows.select(group.alias("group"), F.col("doc_id").isNotNull().alias("has_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                        F.col("leaf").alias("digest"), *[c.alias(k) for k, c in kept.items()])
    leaves = ordered_scan(keyed, ["group"], ["has_id", "id", "digest"]).withColumn("place", F.col(POS) - 1).drop(POS)
    largest = leaves.agg(F.max("place")).first()[0]
    if largest is None:
        largest = 0
    everything = F.lit("").alias("group")
    subroots = tree_roots(leaves.select("group", "place", "digest"), largest).withColumnRenamed("group", "name")
    sources = ordered_scan(subroots.select(everything, "name", F.col("root").alias("digest")), ["group"], ["name"]).withColumn("place", F.col(POS) - 1).drop(POS)
    last = sources.agg(F.max("place")).first()[0] or 0
    root = tree_roots(sources.select("group", "place", "digest"), last).first()
    root = F.lit(root["root"] if root else None).cast("string")
    end = sources.select("group").limit(1).select("group", root.alias("subroot"), F.array().cast("array<struct<left:string,right:string>>").alias("steps"))
    ends = tree_paths(sources, last, end).select(F.col("name").alias("group"), F.col("digest").alias("subroot"), "steps")
    paths = tree_paths(leaves, largest, ends)
    source = F.when(F.col("group") != "", F.substring("group", F.lit(2), F.char_length("group")))
    return paths.select(source.alias("source"), F.when(F.col("has_id"), F.col("id")).alias("doc_id"), F.col("digest").alias("leaf"), "subroot",
                        root.alias("root"), "steps", *[F.col(k).alias(c) for k, c in zip(kept, keep)])


def siblings_digest(steps: Column) -> Column:
    """One digest of all siblings, from the leaf's to the root's level and from left to right."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""))


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root recomputed from a leaf and its siblings; equals the manifest's root if the row is unchanged."""
    return F.aggregate(steps, leaf, lambda node, s: digest(s["left"], node, s["right"]))
