"""As-of and snapshot lookups of events against a changelog table.

An event looks up the version of its key that was in force at its ts: the
last version by order with ts at or before the event's. With validity
intervals that is an equi-join on the key plus a range test, planned by
Catalyst as a sort-merge join (or a broadcast join when AQE measures the
version side as small). Skewed event keys are split by AQE's skew-join
handling, which replicates the few versions of a hot key to each split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION_PREFIX = "_v_"


def _prefixed(intervals: DataFrame, prefix: str) -> DataFrame:
    return intervals.select(*[F.col(c).alias(prefix + c) for c in intervals.columns])


def lookup_as_of(
    events: DataFrame,
    intervals: DataFrame,
    event_key: str = "key",
    event_ts: str = "ts",
    prefix: str = VERSION_PREFIX,
) -> DataFrame:
    """Left join each event to the version interval that contains its ts.

    ``intervals`` comes from ``version_intervals``; its columns come back with
    ``prefix``. At most one interval matches an event, so the join keeps one
    row per event.
    """
    v = _prefixed(intervals, prefix)
    ts = F.col(event_ts)
    cond = (
        (F.col(event_key) == F.col(prefix + "key"))
        & (F.col(prefix + "valid_from") <= ts)
        & (F.col(prefix + "valid_to").isNull() | (ts < F.col(prefix + "valid_to")))
    )
    return events.join(v, cond, "left")


def lookup_latest(
    events: DataFrame, latest: DataFrame, event_key: str = "key", prefix: str = VERSION_PREFIX
) -> DataFrame:
    """Left join each event to the current version of its key (tombstones included)."""
    v = _prefixed(latest, prefix)
    return events.join(v, F.col(event_key) == F.col(prefix + "key"), "left")


def found(prefix: str = VERSION_PREFIX) -> Column:
    """A version exists for the event and it is not a tombstone."""
    return F.col(prefix + "partition").isNotNull() & ~F.col(prefix + "deleted")


def filled(fields: Sequence[str], prefix: str = VERSION_PREFIX) -> list[Column]:
    """Looked-up fields: copied on a match (nulls kept), UNKNOWN on a miss."""
    from encore.functions.columns import fill_on_miss

    hit = found(prefix)
    return [fill_on_miss(hit, F.col(prefix + f)).alias(f) for f in fields]
