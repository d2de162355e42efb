"""Topic-level jobs: raw records, decoding, quarantine and producer audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import rating_value, utc_day
from encore.operators.scan import ordered_scan
from encore.plans.catalog import raw_topic
from encore.schemas import DETAILS, GENRES, RATINGS, TOPIC_FIELDS
from encore.sources.codec import decode, decoded_records, encode, rejected
from encore.sources.topics import distinct_records

ALL_TOPICS = (RATINGS, "attribute_records", GENRES, DETAILS)


def topic_records(spark: SparkSession, source_dir: str, topic: str = RATINGS) -> DataFrame:
    """One topic's stored records from the earliest, copies of a record collapsed."""
    return distinct_records(raw_topic(spark, source_dir, topic))


def typed_rows(raw: DataFrame, topic: str) -> DataFrame:
    """Records whose value decodes: envelope, ``deleted`` and the typed fields."""
    cols = ["key", "ts", "partition", "seq", "deleted", *TOPIC_FIELDS[topic]]
    return decode(raw, TOPIC_FIELDS[topic]).select(*cols)


def decoded_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating records as typed rows (userID, songID, rating), deletions marked."""
    return typed_rows(raw_topic(spark, source_dir, RATINGS), RATINGS)


def decoded_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song-attribute changelog records as typed rows, tombstones marked."""
    return typed_rows(raw_topic(spark, source_dir, "attribute_records"), "attribute_records")


def decoded_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre changelog records as typed rows, tombstones marked."""
    return typed_rows(raw_topic(spark, source_dir, GENRES), GENRES)


def decoded_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched-rating records as typed rows with the details schema."""
    return typed_rows(raw_topic(spark, source_dir, DETAILS), DETAILS)


def rejected_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every malformed record of the four topics, with a reason."""
    parts = [
        rejected(raw_topic(spark, source_dir, t), TOPIC_FIELDS[t], t)
        for t in ALL_TOPICS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def typed_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating text of each live detail record, typed or marked invalid."""
    d = typed_rows(raw_topic(spark, source_dir, DETAILS), DETAILS).where(~F.col("deleted"))
    v = rating_value("rating")
    return d.select("partition", "seq", "rating", v.isNotNull().alias("valid"), v.alias("rating_value"))


def quarantine_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed records and invalid ratings per topic, kind and UTC day."""
    parts = []
    for t in ALL_TOPICS:
        d = decoded_records(raw_topic(spark, source_dir, t), TOPIC_FIELDS[t])
        kind = F.when(F.col("reason").isNotNull(), F.lit("malformed"))
        if "rating" in TOPIC_FIELDS[t]:
            kind = kind.when(~F.col("deleted") & rating_value("rating").isNull(), F.lit("invalid_rating"))
        p = d.select(F.lit(t).alias("topic"), kind.alias("kind"), "ts", "partition", "seq").where(F.col("kind").isNotNull())
        parts.append(p)
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("topic", "kind", utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("records"))


def key_field_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live records whose id field is null or differs from the record key."""
    parts = []
    for t in ALL_TOPICS:
        field = "genreID" if t == GENRES else "songID"
        d = decode(raw_topic(spark, source_dir, t), TOPIC_FIELDS[t])
        m = d.where(F.col("key").isNotNull() & ~F.col("deleted") & ~F.col(field).eqNullSafe(F.col("key")))
        parts.append(
            m.select(F.lit(t).alias("topic"), "partition", "seq", "key", F.col(field).alias("field_value"))
            
        )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u


def late_records(spark: SparkSession, source_dir: str, topic: str = RATINGS) -> DataFrame:
    """Records produced earlier than a record ahead of them in their log partition.

    The running maximum of ts per log partition in seq order comes from the
    skew-safe ordered scan: a log partition is a hot group by nature.
    """
    r = distinct_records(raw_topic(spark, source_dir, topic)).select("partition", "seq", "ts")
    s = ordered_scan(r, ["partition"], ["seq"], max_cols=["ts"])
    prev = F.col("_scan_prevmax_ts")
    late = s.where(prev > F.col("ts"))
    secs = (F.unix_micros(prev) - F.unix_micros(F.col("ts"))).cast("double") / F.lit(1_000_000.0)
    return late.select("partition", "seq", "ts", secs.alias("lateness_seconds"))


def redelivered_records(spark: SparkSession, source_dir: str, topic: str = RATINGS) -> DataFrame:
    """Producer retries: distinct records repeating a key, value and ts."""
    r = distinct_records(raw_topic(spark, source_dir, topic)).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    g = r.groupBy("key", "value", "ts").agg(
        F.min("partition").alias("partition"), F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq")
    )
    return g.where(F.col("records") >= 2)


def details_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded details encoded back to keyed JSON (null for deleted rows)."""
    d = typed_rows(raw_topic(spark, source_dir, DETAILS), DETAILS)
    return d.select("key", encode(d, TOPIC_FIELDS[DETAILS]).alias("value"), "ts", "partition", "seq")
