"""Connected components of a graph of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.hot_keys import join_values
from encore.session import checkpoint_root


def _with_least(links: DataFrame, total: int) -> DataFrame:
    """``links`` with the smallest neighbour of ``a``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("links"))
    return join_values(links, least, "a", "links", total)


def _large_star(links: DataFrame, total: int) -> DataFrame:
    """Every node links its larger neighbours to its smallest one, or to itself if none is smaller."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both, 2 * total).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame, total: int) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    found = _with_least(links, total)
    return found.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b), where component is the component's smallest node.

    Alternates two steps that shorten all paths until each component is a
    star; the number of rounds grows with the logarithm of the longest path.
    Links between a node and itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = links.agg(state).first()[0]
    while before[0]:
        links = _large_star(links, before[0]).checkpoint()
        links = _small_star(links, links.count()).checkpoint()
        after = links.agg(state).first()[0]
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
