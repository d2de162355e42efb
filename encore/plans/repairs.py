"""Repairing published ratings that missed their song's attributes.

A miss has "UNKNOWN" in all three looked-up ids. It takes the ids of the
attribute version in force at its time or, where there was none or the song
was deleted then, those of the song's next live version. Without either it
stays a miss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.changelog import version_intervals
from encore.operators.lookup import VERSION_PREFIX, lookup_as_of
from encore.operators.scan import ordered_scan
from encore.plans.catalog import keyed_versions, raw_topic
from encore.plans.enrichment import DETAIL_COLUMNS, LOOKED_UP
from encore.plans.summaries import detail_rows
from encore.schemas import ATTRIBUTES, DETAILS, UNKNOWN
from encore.session import new_work_dir

LEVELS = (("genre", "genreID"), ("artist", "artistID"), ("album", "albumID"))
BEGINNING = "0001-01-01T00:00:00Z"


def repair_intervals(versions: DataFrame) -> DataFrame:
    """Live versions, each valid from the end of the live version before it.

    That closes the gaps before a song's first version and after a deletion.
    """
    live = version_intervals(versions, LOOKED_UP, skew_safe=True).where(~F.col("deleted"))
    timed = live.withColumn("_end", F.unix_micros("valid_to"))
    scanned = ordered_scan(timed, ["key"], ["valid_from", "partition", "seq"], max_cols=["_end"])
    start = F.coalesce(F.timestamp_micros("_scan_prevmax__end"), F.lit(BEGINNING).cast("timestamp"))
    return scanned.select("key", start.alias("valid_from"), "valid_to", *LOOKED_UP)


def repaired_details(details: DataFrame, versions: DataFrame) -> DataFrame:
    """All detail rows with their right ids, and ``repaired`` where these are new."""
    miss = F.lit(True)
    for c in LOOKED_UP:
        miss = miss & F.col(c).eqNullSafe(UNKNOWN)
    # Only misses have a lookup key, so no other row can match a version.
    marked = details.withColumn("_song", F.when(miss, F.col("key")))
    joined = lookup_as_of(marked, repair_intervals(versions), event_key="_song")
    hit = F.col(VERSION_PREFIX + "key").isNotNull()
    ids = {c: F.when(hit, F.col(VERSION_PREFIX + c)).otherwise(F.col(c)).alias(c) for c in LOOKED_UP}
    return joined.select(*[ids.get(c, F.col(c)) for c in DETAIL_COLUMNS], "rating_value", hit.alias("repaired"))


def _average(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))


def restated_summaries(repaired: DataFrame) -> DataFrame:
    """Every genre, artist and album whose number of ratings the repair changes, before and after it."""
    counts = (
        repaired.where(F.col("rating_value").isNotNull()).groupBy("repaired", *LOOKED_UP)
        .agg(F.sum(F.col("rating_value").cast("long")).alias("total"), F.count(F.lit(1)).alias("n"))
    )
    none = F.lit(0).cast("long")
    sides = []
    for level, id_col in LEVELS:
        before = F.when(F.col("repaired"), F.lit(UNKNOWN)).otherwise(F.col(id_col))
        for group, old, new in ((before, True, False), (F.col(id_col), False, True)):
            sides.append(F.struct(
                F.lit(level).alias("level"), group.alias("id"),
                (F.col("n") if old else none).alias("old_n"), (F.col("total") if old else none).alias("old_total"),
                (F.col("n") if new else none).alias("new_n"), (F.col("total") if new else none).alias("new_total"),
            ))
    sums = [F.sum(c).alias(c) for c in ("old_n", "old_total", "new_n", "new_total")]
    groups = counts.select(F.inline(F.array(*sides))).where(F.col("id").isNotNull()).groupBy("level", "id").agg(*sums)
    return groups.where(F.col("old_n") != F.col("new_n")).select(
        "level", "id",
        F.col("old_n").alias("old_numRatings"), _average("old_total", "old_n").alias("old_averageRating"),
        F.col("new_n").alias("new_numRatings"), _average("new_total", "new_n").alias("new_averageRating"),
    )


def write_repair(spark: SparkSession, details_raw: DataFrame, attributes_raw: DataFrame, out_dir: str) -> None:
    """Write the repaired ``details`` (all of them) and the ``restated`` summaries under ``out_dir``."""
    versions = keyed_versions(attributes_raw, ATTRIBUTES)[0]
    repaired_details(detail_rows(details_raw)[0], versions).write.parquet(f"{out_dir}/details")
    restated_summaries(spark.read.parquet(f"{out_dir}/details")).write.parquet(f"{out_dir}/restated")


def repaired_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the published details and return the summaries that this changes."""
    out = new_work_dir(spark, "repaired-summaries")
    write_repair(spark, raw_topic(spark, source_dir, DETAILS), raw_topic(spark, source_dir, ATTRIBUTES), out)
    return spark.read.parquet(f"{out}/restated")
