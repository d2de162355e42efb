"""Enrichment: each rating gets the album, artist and genre ids its song had.

The version in force is the attribute record with the rating's key (compared
byte for byte; the songID field plays no part) that is last by order among
those with ts at or before the rating's ts, the attribute side winning ties.
On a miss, or when that version is a tombstone, all three ids are UNKNOWN;
a matched version's null fields stay null. Later versions never revise a
rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import utc_day
from encore.operators.carry import busy_keys, carry_last_version
from encore.operators.changelog import latest_by_key
from encore.operators.lookup import VERSION_PREFIX, filled, lookup_latest
from encore.plans.catalog import decoded_topic, keyed_versions, raw_topic
from encore.schemas import ATTRIBUTE_FIELDS, ATTRIBUTES, RATING_FIELDS, RATINGS

LOOKED_UP = ("albumID", "artistID", "genreID")
DETAIL_COLUMNS = ("key", "ts", "partition", "seq", *RATING_FIELDS, *LOOKED_UP)


def rating_events(ratings: DataFrame) -> DataFrame:
    """Decoded ratings that take part in enrichment: keyed and not deleted."""
    return ratings.where(F.col("key").isNotNull() & ~F.col("deleted")).select(
        "key", "ts", "partition", "seq", *RATING_FIELDS
    )


def enrich(ratings: DataFrame, attribute_versions: DataFrame, ratings_raw: DataFrame | None = None) -> DataFrame:
    """Rating events with the attribute version in force at their ts.

    Keeps the version link (``version_partition``, ``version_seq``,
    ``version_deleted``) next to the detail columns, for audits. Busy songs
    are looked for in ``ratings_raw`` if given, as that needs no decoding.
    """
    busy = busy_keys((ratings if ratings_raw is None else ratings_raw).select("key", "ts"))
    j = carry_last_version(rating_events(ratings), attribute_versions, ATTRIBUTE_FIELDS, busy)
    p = VERSION_PREFIX
    return j.select(
        "key", "ts", "partition", "seq", *RATING_FIELDS,
        *filled(LOOKED_UP),
        F.col(p + "partition").alias("version_partition"),
        F.col(p + "seq").alias("version_seq"),
        F.col(p + "deleted").alias("version_deleted"),
    )


def rating_details_tables(ratings_raw: DataFrame, attributes_raw: DataFrame, on_error: str = "quarantine"):
    """(details, quarantine) from the raw rating and attribute topics."""
    ratings, bad_r = decoded_topic(ratings_raw, RATINGS, on_error)
    versions, bad_a = keyed_versions(attributes_raw, ATTRIBUTES, on_error)
    details = enrich(ratings, versions, ratings_raw).select(*DETAIL_COLUMNS)
    return details, bad_r.unionByName(bad_a)


def write_rating_details(
    spark: SparkSession,
    ratings_path: str,
    attributes_path: str,
    details_path: str,
    quarantine_path: str,
    on_error: str = "quarantine",
) -> None:
    """Batch job: enrich the rating topic and append to the details table.

    Topic and table locations are parameters; malformed records of both
    topics are appended to the quarantine table with topic, envelope and
    reason.
    """
    from encore.sources.topics import read_topic

    details, bad = rating_details_tables(read_topic(spark, ratings_path), read_topic(spark, attributes_path), on_error)
    details.write.mode("append").parquet(details_path)
    bad.write.mode("append").parquet(quarantine_path)


def _inputs(spark: SparkSession, source_dir: str):
    return raw_topic(spark, source_dir, RATINGS), raw_topic(spark, source_dir, ATTRIBUTES)


def rating_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every keyed, decodable, non-deleted rating with the ids in force at its ts."""
    return rating_details_tables(*_inputs(spark, source_dir))[0]


def rating_version_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each enriched rating, the attribute record it used (null if none)."""
    raw = raw_topic(spark, source_dir, RATINGS)
    ratings, _ = decoded_topic(raw, RATINGS)
    versions, _ = keyed_versions(raw_topic(spark, source_dir, ATTRIBUTES), ATTRIBUTES)
    return enrich(ratings, versions, raw).select(
        "partition", "seq", "version_partition", "version_seq", "version_deleted"
    )


def enrich_snapshot(ratings: DataFrame, attribute_versions: DataFrame) -> DataFrame:
    """Rating events joined to the final current attributes, whatever their ts."""
    latest = latest_by_key(attribute_versions, ATTRIBUTE_FIELDS)
    j = lookup_latest(rating_events(ratings), latest)
    return j.select("key", "ts", "partition", "seq", *RATING_FIELDS, *filled(LOOKED_UP))


def rating_details_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrichment against the final current song attributes (a static catalog)."""
    ratings, _ = decoded_topic(raw_topic(spark, source_dir, RATINGS), RATINGS)
    versions, _ = keyed_versions(raw_topic(spark, source_dir, ATTRIBUTES), ATTRIBUTES)
    return enrich_snapshot(ratings, versions)


def enrichment_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings whose ids would differ if looked up against today's attributes.

    Both lookups share one decoded rating table; the comparison is null-safe.
    """
    raw = raw_topic(spark, source_dir, RATINGS)
    ratings, _ = decoded_topic(raw, RATINGS)
    versions, _ = keyed_versions(raw_topic(spark, source_dir, ATTRIBUTES), ATTRIBUTES)
    then = enrich(ratings, versions, raw).select("partition", "seq", "key", *[F.col(c).alias("then_" + c) for c in LOOKED_UP])
    now = enrich_snapshot(ratings, versions).select("partition", "seq", *[F.col(c).alias("now_" + c) for c in LOOKED_UP])
    j = then.join(now, ["partition", "seq"])
    differ = F.lit(False)
    for c in LOOKED_UP:
        differ = differ | ~F.col("then_" + c).eqNullSafe(F.col("now_" + c))
    return j.where(differ).select(
        "partition", "seq", "key",
        *["then_" + c for c in LOOKED_UP],
        *["now_" + c for c in LOOKED_UP],
    )


def lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each UNKNOWN rating missed: deleted, published only later, or never.

    A miss whose in-force version is a tombstone is ``deleted``; otherwise the
    key's first version (if any) came after the rating (``later``), or the key
    has no version at all (``never``).
    """
    raw = raw_topic(spark, source_dir, RATINGS)
    ratings, _ = decoded_topic(raw, RATINGS)
    versions, _ = keyed_versions(raw_topic(spark, source_dir, ATTRIBUTES), ATTRIBUTES)
    e = enrich(ratings, versions, raw)
    misses = e.where(~(F.col("version_partition").isNotNull() & ~F.col("version_deleted")))
    published = versions.groupBy("key").agg(F.lit(True).alias("_published"))
    m = misses.join(published, "key", "left")
    reason = (
        F.when(F.col("version_deleted"), F.lit("deleted"))
        .when(F.col("_published"), F.lit("later"))
        .otherwise(F.lit("never"))
    )
    return m.select("key", "ts", "partition", "seq", reason.alias("reason"))


def daily_lookup_miss_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day: ratings, join misses and their share."""
    raw = raw_topic(spark, source_dir, RATINGS)
    ratings, _ = decoded_topic(raw, RATINGS)
    versions, _ = keyed_versions(raw_topic(spark, source_dir, ATTRIBUTES), ATTRIBUTES)
    e = enrich(ratings, versions, raw)
    miss = ~(F.col("version_partition").isNotNull() & ~F.col("version_deleted"))
    g = e.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("ratings"), F.count(F.when(miss, F.lit(1))).alias("misses")
    )
    return g.select("day", "ratings", "misses", (F.col("misses") / F.col("ratings")).cast("double").alias("miss_share"))
