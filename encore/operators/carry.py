"""As-of lookup by carrying the last version forward.

Events and versions are put in one order by key and time, and a running
``last`` hands every event the version before it. The work grows with the sum
of events and versions of a key, where a join on the key with a time range
compares each event with each version.

A key with a large share of all rows is cut into pieces of time with about
equally many rows, and each piece starts with a copy of the version in force
there, so that pieces need nothing from each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.lookup import VERSION_PREFIX

#: A piece has about one in so many rows, and so has the largest key that stays whole.
PIECES = 500
#: Keys with fewer rows than this are never cut.
LEAST_CUT = 100_000
CUTS = "cut_key string, cuts array<long>"


def busy_keys(rows: DataFrame, pieces: int = PIECES, least: int = LEAST_CUT) -> list[tuple[str, list[int]]]:
    """(key, times in microseconds) for the keys of ``rows`` (key, ts) that are to be cut, and where.

    At most ``pieces`` keys have that many rows, and their cuts add up to at
    most twice that number, whatever the size of the table.
    """
    total = rows.count()
    whole = max(least, total // pieces)
    if total <= whole:
        return []
    busy = rows.where(F.col("key").isNotNull()).groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > whole)
    shares = [k / pieces for k in range(1, pieces)]
    cuts = rows.join(F.broadcast(busy), "key").groupBy("key").agg(
        F.first("n").alias("n"), F.percentile_approx(F.unix_micros("ts"), F.array(*map(F.lit, shares)), F.lit(20 * pieces)).alias("cuts"))
    found = []
    for key, n, times in cuts.collect():
        step = max(1, pieces * whole // n)
        found.append((key, sorted(set(times[step - 1 :: step]))))
    return found


def _piece(rows: DataFrame, cuts: DataFrame | None) -> DataFrame:
    """``rows`` with the number of the piece of their key they fall in."""
    if cuts is None:
        return rows.withColumn("piece", F.lit(0))
    piece = F.size(F.filter("cuts", lambda cut: cut <= F.unix_micros("ts")))
    return rows.join(F.broadcast(cuts), F.col("key") == F.col("cut_key"), "left").withColumn(
        "piece", F.when(F.col("cuts").isNull(), 0).otherwise(piece)).drop("cut_key", "cuts")


def _versions_at_cuts(versions: DataFrame, cuts: DataFrame) -> DataFrame:
    """For every piece after a key's first, the last version of the pieces before it."""
    last = versions.join(F.broadcast(cuts), F.col("key") == F.col("cut_key"), "left_semi").groupBy("key", "piece").agg(
        F.max_by(F.struct("ts", "version"), F.struct("ts", "version.partition", "version.seq")).alias("last"))
    pieces = cuts.select(F.col("cut_key").alias("key"), F.explode(F.sequence(F.lit(0), F.size("cuts"))).alias("piece"))
    before = Window.partitionBy("key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.join(last, ["key", "piece"], "left").withColumn("carried", F.last("last", ignorenulls=True).over(before))
    return carried.where(F.col("carried").isNotNull()).select("key", "carried.*", "piece")


def carry_last_version(
    events: DataFrame, versions: DataFrame, fields: Sequence[str], busy: Sequence[tuple[str, list[int]]] = (), prefix: str = VERSION_PREFIX
) -> DataFrame:
    """``events`` (key, ts, ...) with the last version of their key by order whose ts isn't after theirs.

    ``versions`` has key, ts, partition, seq, deleted and ``fields``; all but
    key and ts come back with ``prefix``, null where there is no version.
    ``busy`` comes from ``busy_keys`` and changes how the work is spread, not
    the result. Keys must not be null.
    """
    names = ["partition", "seq", "deleted", *fields]
    cuts = events.sparkSession.createDataFrame(list(busy), CUTS) if busy else None
    others = [c for c in events.columns if c not in ("key", "ts")]
    version = versions.select("key", "ts", F.struct(*names).alias("version"))
    marked = _piece(version, cuts)
    if cuts is not None:
        marked = marked.unionByName(_versions_at_cuts(marked, cuts))
    asking = _piece(events.select("key", "ts", F.struct(*others).alias("event")), cuts)
    both = marked.unionByName(asking, allowMissingColumns=True)
    # At one instant versions come first, so that they are in force for its events.
    order = [F.col("ts"), F.col("event").isNotNull(), F.col("version.partition"), F.col("version.seq")]
    upto = Window.partitionBy("key", "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("found", F.last("version", ignorenulls=True).over(upto)).where(F.col("event").isNotNull())
    event = [F.col(c) if c in ("key", "ts") else F.col(f"event.{c}").alias(c) for c in events.columns]
    return found.select(*event, *[F.col(f"found.{n}").alias(prefix + n) for n in names])
