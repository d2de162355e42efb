"""Changelog jobs: current tables, validity intervals, compaction and the
genre hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.changelog import as_of, compact_log, current_table, version_intervals
from encore.operators.hierarchy import ancestry
from encore.operators.lookup import VERSION_PREFIX, found, lookup_as_of
from encore.operators.summaries import mean, totals
from encore.plans.catalog import keyed_versions, raw_topic
from encore.plans.summaries import detail_rows, usable
from encore.schemas import ATTRIBUTE_FIELDS, ATTRIBUTES, DETAILS, GENRE_FIELDS, GENRES, UNKNOWN
from encore.sources.topics import distinct_records


def _versions(spark: SparkSession, source_dir: str, topic: str) -> DataFrame:
    return keyed_versions(raw_topic(spark, source_dir, topic), topic)[0]


def current_song_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current song attributes: last write by order wins, tombstones delete."""
    return current_table(_versions(spark, source_dir, ATTRIBUTES), ATTRIBUTE_FIELDS)


def current_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current genre table: last write by order wins, tombstones delete."""
    return current_table(_versions(spark, source_dir, GENRES), GENRE_FIELDS)


def song_attributes_as_of(spark: SparkSession, source_dir: str, as_of_ts: str = "2025-04-15T00:00:00Z") -> DataFrame:
    """Song attributes as they stood at ``as_of_ts``."""
    return current_table(as_of(_versions(spark, source_dir, ATTRIBUTES), as_of_ts), ATTRIBUTE_FIELDS)


def attribute_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity interval of every song-attribute version."""
    v = version_intervals(_versions(spark, source_dir, ATTRIBUTES), ATTRIBUTE_FIELDS)
    return v.select("key", "partition", "seq", "valid_from", "valid_to", "deleted", *ATTRIBUTE_FIELDS)


def genre_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of genre names and parents per genre id."""
    v = version_intervals(_versions(spark, source_dir, GENRES), GENRE_FIELDS)
    return v.select("key", "partition", "seq", "valid_from", "valid_to", "deleted", "genreName", "parentID")


def compacted_attribute_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The attribute log after compaction: newest offset per key, unparsed."""
    return compact_log(distinct_records(raw_topic(spark, source_dir, ATTRIBUTES)))


def details_with_genre_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each live detail record with the genre name in force at its ts."""
    rows, _ = detail_rows(raw_topic(spark, source_dir, DETAILS), cols=("genreID",))
    d = rows.where(F.col("genreID").isNotNull()).select("partition", "seq", "ts", "genreID")
    intervals = version_intervals(_versions(spark, source_dir, GENRES), GENRE_FIELDS)
    j = lookup_as_of(d, intervals, event_key="genreID", event_ts="ts")
    name = F.when(found(), F.col(VERSION_PREFIX + "genreName")).otherwise(F.lit(UNKNOWN))
    return j.select("partition", "seq", "ts", "genreID", name.alias("genreName"))


def genre_ancestry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ancestor of every current genre, with its depth; cycles end chains."""
    current = current_genres(spark, source_dir)
    return ancestry(current.select(F.col("key").alias("id"), F.col("parentID").alias("parent")))


def genre_rollup_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average and count per current genre over it and all its descendants.

    Ratings are totalled per genre first (map-side partial aggregation), so
    only one row per genre meets the ancestry table.
    """
    current = current_genres(spark, source_dir)
    anc = ancestry(current.select(F.col("key").alias("id"), F.col("parentID").alias("parent")))
    rows, _ = detail_rows(raw_topic(spark, source_dir, DETAILS), cols=("rating", "genreID"))
    counted, _ = usable(rows, "genreID")
    per_genre = totals(counted.select("genreID", "rating_value", "partition", "seq"), "genreID")
    j = per_genre.join(anc, per_genre["genreID"] == anc["genreID"]).select(
        anc["ancestorID"].alias("gid"), "_sum", "numRatings"
    )
    g = j.groupBy("gid").agg(F.sum("_sum").alias("_sum"), F.sum("numRatings").alias("numRatings"))
    named = g.join(current.select(F.col("key").alias("gid"), "genreName"), "gid")
    return named.select(F.col("gid").alias("genreID"), F.col("genreName").alias("name"), mean(), "numRatings")
