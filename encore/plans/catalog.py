"""Locating and loading the topic tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import TOPIC_FIELDS
from encore.sources.codec import split_decoded
from encore.sources.topics import read_topic


def topic_path(source_dir: str, topic: str) -> str:
    """Path of one topic table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{topic}.parquet"


def raw_topic(spark: SparkSession, source_dir: str, topic: str) -> DataFrame:
    """The stored records of one topic, as read (copies not yet collapsed)."""
    return read_topic(spark, topic_path(source_dir, topic))


def decoded_topic(raw: DataFrame, topic: str, on_error: str = "quarantine"):
    """(decoded rows, quarantined rows) of one topic, copies collapsed in both."""
    return split_decoded(raw, TOPIC_FIELDS[topic], topic, on_error)


def keyed_versions(raw: DataFrame, topic: str, on_error: str = "quarantine"):
    """Decoded changelog versions with a non-null key, copies collapsed."""
    good, bad = split_decoded(raw, TOPIC_FIELDS[topic], topic, on_error)
    return good.where(F.col("key").isNotNull()), bad
