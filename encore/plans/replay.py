"""Comparing published details with a replay of the enrichment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.catalog import decoded_topic, keyed_versions, raw_topic, topic_path
from encore.plans.enrichment import LOOKED_UP, enrich
from encore.schemas import ATTRIBUTES, RATINGS, UNKNOWN

PLACE = ["partition", "seq"]


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def compare_details(expected: DataFrame, published: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per place in the log where ``published`` and ``expected`` ids differ, with a finding.

    ``missing``: not published. ``extra``: published for a rating that isn't
    enriched. ``stale``: a lookup miss, or the ids of an older version of the
    song. ``wrong``: any other ids. ``expected`` is the output of ``enrich``,
    ``versions`` the song attribute versions it used.
    """
    e = expected.select(*PLACE, "key", "version_partition", "version_seq", *[F.col(c).alias(f"expected_{c}") for c in LOOKED_UP], F.lit(True).alias("expected"))
    p = published.select(*PLACE, *[F.col(c).alias(f"published_{c}") for c in LOOKED_UP]).distinct().withColumn("published", F.lit(True))
    same = _all([F.col(f"expected_{c}").eqNullSafe(F.col(f"published_{c}")) for c in LOOKED_UP])
    both = F.col("expected").isNotNull() & F.col("published").isNotNull()
    found = e.join(p, PLACE, "full_outer").where(~(both & same))

    # Older versions with the published ids, for the few rows that differ.
    live = versions.where(~F.col("deleted"))
    used = versions.select(F.col("partition").alias("version_partition"), F.col("seq").alias("version_seq"), F.col("ts").alias("used_ts"))
    older = live.select(F.col("key").alias("v_key"), F.struct("ts", "partition", "seq").alias("v_order"), *[F.col(c).alias(f"v_{c}") for c in LOOKED_UP])
    differ = found.where(both).join(used, ["version_partition", "version_seq"])
    earlier = F.col("v_order") < F.struct(F.col("used_ts").alias("ts"), F.col("version_partition").alias("partition"), F.col("version_seq").alias("seq"))
    match = (F.col("key") == F.col("v_key")) & earlier & _all([F.col(f"v_{c}").eqNullSafe(F.col(f"published_{c}")) for c in LOOKED_UP])
    outdated = differ.join(older, match, "left_semi").select(*PLACE, F.lit(True).alias("outdated"))

    missed = _all([F.col(f"published_{c}").eqNullSafe(F.lit(UNKNOWN)) for c in LOOKED_UP])
    finding = (
        F.when(F.col("published").isNull(), "missing").when(F.col("expected").isNull(), "extra")
        .when(missed | F.col("outdated").isNotNull(), "stale").otherwise("wrong")
    )
    return found.join(outdated, PLACE, "left").select(
        *PLACE, finding.alias("finding"), *[f"expected_{c}" for c in LOOKED_UP], *[f"published_{c}" for c in LOOKED_UP])


def details_replay_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stale, wrong, missing and extra rows of the published details."""
    raw = raw_topic(spark, source_dir, RATINGS)
    ratings, _ = decoded_topic(raw, RATINGS)
    versions, _ = keyed_versions(raw_topic(spark, source_dir, ATTRIBUTES), ATTRIBUTES)
    return compare_details(enrich(ratings, versions, raw), spark.read.parquet(topic_path(source_dir, "published_details")), versions)
