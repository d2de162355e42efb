"""Per-key summaries of rating events: totals, means and ordered histories.

Totals are one partial-then-final aggregate, so a hot key is reduced on the
map side before the shuffle. Histories keep every counted event in log order
(repeats included); they are built with ``collect_list`` of (order, entry)
and sorted once per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import order_struct


def mean(sum_col: str = "_sum", count_col: str = "numRatings") -> Column:
    """Unrounded mean of integer values: 64-bit sum / count, as a double."""
    return (F.col(sum_col).cast("double") / F.col(count_col).cast("double")).alias("averageRating")


def totals(df: DataFrame, id_col: str, value_col: str = "rating_value", last_ts: bool = False) -> DataFrame:
    """id, 64-bit sum, count and optionally ``_last_ts`` per non-null id.

    Order sorts by ts first, so the ts of a group's last record by order is
    its greatest ts; keeping only that keeps every buffer fixed-width and the
    aggregate hash-based.
    """
    aggs = [F.sum(F.col(value_col).cast("long")).alias("_sum"), F.count(F.lit(1)).alias("numRatings")]
    if last_ts:
        aggs.append(F.max("ts").alias("_last_ts"))
    return df.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(*aggs)


def totals_with_history(df: DataFrame, id_col: str, entry: Column, value_col: str = "rating_value") -> DataFrame:
    """Totals plus ``songs``: every event's entry in order, repeats included."""
    g = (
        df.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(
            F.sum(F.col(value_col).cast("long")).alias("_sum"),
            F.count(F.lit(1)).alias("numRatings"),
            F.sort_array(F.collect_list(F.struct(order_struct().alias("o"), entry.alias("e")))).alias("_h"),
        )
    )
    return g.select(
        id_col,
        mean(),
        "numRatings",
        F.transform("_h", lambda x: x["e"]).alias("songs"),
    )


def ranked(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """First k rows under a total order, numbered from 1.

    ``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task
    keeps its own top k and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    from pyspark.sql import Window

    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), *df.columns)
