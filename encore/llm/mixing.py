"""Mixing sources to target weights, with a cap on how often any text is repeated.

The targets fill up like connected vessels: every source gets its weight's
share until it reaches its cap, and what it can't take goes to the others by
weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.text_maps import read_documents, row_key
from encore.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
#: Slices of a source by hash, in which the place of the last document taken is looked for.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight), one row each, with their ``target``.

    The targets add up to ``share`` of all sizes, in proportion to the
    weights, except that none exceeds ``max_epochs`` times its source's size.
    If every source is at its cap, the sum stays below.
    """
    cap = F.col("source_size") * max_epochs
    full_at = cap / F.col("weight")  # the level at which a source is full
    everything = Window.partitionBy(F.lit(0))
    by_level = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    levels = sources.withColumn("full_at", full_at).select(
        "*",
        (F.sum("source_size").over(everything) * share).alias("wanted"),
        (F.sum(cap).over(by_level) - cap).alias("full_before"),
        (F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight")).alias("open_weight"),
    )
    # The level if just the sources before this one were full. It rises while that leaves out full ones, then falls.
    level = F.max((F.col("wanted") - F.col("full_before")) / F.col("open_weight")).over(everything)
    return levels.select("source", "source_size", "weight", F.least(cap, F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS, seed: int = 17
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): how often the mix takes it.

    Returns doc_id, row_key (identifies a row by its id and text), size,
    source_size, target, copies and taken (size times copies). Sources in order of code points, null last, get ``weights`` in
    turn. All documents of a source are taken as often as fits its target as a
    whole; for the rest, documents are drawn in the order of a seeded hash
    until their words fill it. Null and empty texts have size 0.
    """
    checkpoint_root(docs.sparkSession)
    drawn = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select("doc_id", row_key().alias("row_key"), "source", word_count(F.col("text")).alias("size"), drawn.alias("place")).checkpoint()
    # Rows that share an id (or have none) still need an order of their own.
    sized = sized.withColumn("row_id", F.monotonically_increasing_id()).withColumn("slice", F.pmod("place", F.lit(SLICES)))

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")).checkpoint()
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    targets = capped_targets(sources.withColumn("weight", weight), share, max_epochs)

    # Whole rounds, then words still wanted; they end inside one slice of the source.
    size = F.greatest(F.col("source_size"), F.lit(1))
    rounds = F.floor(F.col("target") / size)
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", rounds.alias("rounds"), (F.col("target") - rounds * F.col("source_size")).alias("rest"))
    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    plan = slices.withColumn("before", before).join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", F.col("slice").alias("of_slice"), "source_size", "target", "rounds", "rest", "before", "slice_size")
    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("of_slice"))).drop("of", "of_slice")

    split = (F.col("before") < F.col("rest")) & (F.col("rest") < F.col("before") + F.col("slice_size"))
    whole = planned.where(~split).withColumn("once_more", (F.col("before") + F.col("slice_size") <= F.col("rest")).cast("long"))
    inside = Window.partitionBy("source", "slice").orderBy("place", "row_id")
    # A document is in if at least half of it fits.
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    part = planned.where(split).withColumn("once_more", (middle <= F.col("rest")).cast("long"))
    copies = (F.col("rounds") + F.col("once_more")).cast("long")
    return whole.unionByName(part).select("doc_id", "row_key", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its columns.

    Rows equal in id and text are taken equally often.
    """
    copies = mix_sources(docs).groupBy("row_key").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("own_key")).join(copies.hint("shuffle_hash"), F.col("own_key") == F.col("row_key"))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix_sources(read_documents(spark, source_dir)).select("doc_id", "size", "source_size", "target", "taken", "copies")
