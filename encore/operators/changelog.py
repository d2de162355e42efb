"""Changelog tables: current state, validity intervals and log compaction.

A changelog topic holds versions of keyed rows. The current table keeps the
last version by order per key and drops keys whose last version is a
tombstone. Validity intervals turn the versions into [valid_from, valid_to)
ranges so that as-of lookups become equi-joins with a range condition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.columns import order_struct


def latest_by_key(versions: DataFrame, fields: Sequence[str], key: str = "key") -> DataFrame:
    """Last version by order per key, tombstones included.

    ``versions`` holds decoded records (key, ts, partition, seq, deleted and
    fields). Null keys are skipped. One partial-then-final aggregate, so a hot
    key is reduced on the map side before the shuffle.
    """
    payload = F.struct(
        F.col("deleted"), *[F.col(f) for f in fields], F.col("ts"), F.col("partition"), F.col("seq")
    )
    last = (
        versions.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(payload, order_struct()).alias("_v"))
    )
    return last.select(key, "_v.*")


def current_table(versions: DataFrame, fields: Sequence[str], key: str = "key") -> DataFrame:
    """Current rows: last write wins per key and a tombstone deletes the key."""
    last = latest_by_key(versions, fields, key)
    return last.where(~F.col("deleted")).select(
        key, *fields, F.col("ts").alias("updated_ts")
    )


def as_of(versions: DataFrame, as_of_ts) -> DataFrame:
    """Only the versions produced at or before the given instant."""
    return versions.where(F.col("ts") <= F.lit(as_of_ts).cast("timestamp"))


def version_intervals(
    versions: DataFrame, fields: Sequence[str], key: str = "key", skew_safe: bool = False
) -> DataFrame:
    """One row per version with its validity interval [valid_from, valid_to).

    valid_to is the ts of the next version of the key by order, or null for
    the last. Versions with equal ts give the earlier one an empty interval,
    so the later one is in force at that instant.

    ``skew_safe`` computes valid_to with the ordered scan instead of a window
    per key: in reverse order, the smallest ts among a version's successors
    is the next version's ts. A key with very many versions is then split
    across tasks, and the checkpointed result reaches a join through a plain
    shuffle, which AQE can split when the other side has a hot key.
    """
    base = versions.where(F.col(key).isNotNull())
    if not skew_safe:
        w = Window.partitionBy(key).orderBy("ts", "partition", "seq")
        return base.select(
            key, "partition", "seq", F.col("ts").alias("valid_from"),
            F.lead("ts").over(w).alias("valid_to"), "deleted", *fields,
        )
    from encore.operators.scan import ordered_scan

    rev = base.select(
        key, "partition", "seq", "ts", "deleted", *fields,
        (-F.unix_micros("ts")).alias("_rev_t"), (-F.col("partition")).alias("_rev_p"), (-F.col("seq")).alias("_rev_s"),
    )
    s = ordered_scan(rev, [key], ["_rev_t", "_rev_p", "_rev_s"], max_cols=["_rev_t"])
    return s.select(
        key, "partition", "seq", F.col("ts").alias("valid_from"),
        F.timestamp_micros(-F.col("_scan_prevmax__rev_t")).alias("valid_to"), "deleted", *fields,
    )


def compact_log(records: DataFrame, key: str = "key") -> DataFrame:
    """What log compaction keeps: the greatest offset per key, values unparsed.

    All records of a key share a partition, so the greatest seq is the newest
    write in the log, even when its ts is older.
    """
    cols = records.columns
    last = (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != key]), F.struct("partition", "seq")).alias("_r"))
    )
    return last.select(key, *[F.col("_r." + c).alias(c) for c in cols if c != key])
