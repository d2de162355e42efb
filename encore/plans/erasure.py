"""Erasing all ratings of users who asked for it.

Both topics that name users are written anew without the records of these
users. The summaries that this changes are restated from the new detail topic,
histories included. Records with a null user id and tombstones stay. Malformed
records can't be searched for a user, so they are left out too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import rating_value
from encore.plans.summaries import album_summary, artist_summary, detail_rows, genre_summary, genre_versions, usable
from encore.schemas import DETAIL_FIELDS, DETAILS, ENVELOPE_COLUMNS, RATING_FIELDS, RATINGS
from encore.session import checkpoint_root
from encore.sources.codec import decode_with_reason
from encore.sources.topics import read_topic

LEVEL_IDS = {"genre": "genreID", "artist": "artistID", "album": "albumID"}


def without_users(raw: DataFrame, fields: tuple[str, ...], requests: DataFrame) -> DataFrame:
    """The readable records of a topic that name no user in ``requests`` (userID), copies collapsed.

    Requests are few beside ratings: Spark broadcasts them if they measure
    small, and otherwise splits the records of a very busy user.
    """
    readable = decode_with_reason(raw, fields).where(F.col("reason").isNull()).select(*ENVELOPE_COLUMNS, "userID")
    return readable.join(requests.select("userID").distinct(), "userID", "left_anti").select(*ENVELOPE_COLUMNS).distinct()


def changed_summaries(details_raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Every genre, artist and album that loses ratings: its count and mean before and after the erasure.

    A group without ratings left has 0 and a null mean; its summary is to be deleted.
    """
    live = decode_with_reason(details_raw, DETAIL_FIELDS).where(F.col("reason").isNull() & ~F.col("deleted"))
    rated = live.withColumn("value", rating_value("rating").cast("long")).where(F.col("value").isNotNull())
    ids = list(LEVEL_IDS.values())
    rated = rated.select("partition", "seq", "userID", "value", *ids).distinct()
    asked = requests.select("userID", F.lit(True).alias("erased")).where(F.col("userID").isNotNull()).distinct()
    # Summed up by all three ids first, so that no level shuffles single ratings.
    counts = rated.join(asked, "userID", "left").groupBy("erased", *ids).agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
    levels = [F.struct(F.lit(level).alias("level"), F.col(c).alias("id")) for level, c in LEVEL_IDS.items()]
    left = F.col("erased").isNull()
    groups = counts.select("erased", "total", "n", F.inline(F.array(*levels))).where(F.col("id").isNotNull()).groupBy("level", "id").agg(
        F.sum("n").alias("old_n"), F.sum("total").alias("old_total"),
        F.sum(F.when(left, F.col("n")).otherwise(0)).alias("new_n"), F.sum(F.when(left, F.col("total"))).alias("new_total"))
    return groups.where("old_n != new_n").select(
        "level", "id", F.col("old_n").alias("old_numRatings"), (F.col("old_total") / F.col("old_n")).alias("old_averageRating"),
        F.col("new_n").alias("new_numRatings"), (F.col("new_total") / F.nullif("new_n", F.lit(0))).alias("new_averageRating"))


def erase_users(spark: SparkSession, ratings_raw: DataFrame, details_raw: DataFrame, genres_raw: DataFrame, requests: DataFrame, out_dir: str) -> None:
    """Write both topics without the users in ``requests``, and what that changes, under ``out_dir``.

    ``changed`` lists the summaries with their counts before and after;
    ``genre_averages``, ``artist_averages`` and ``album_averages`` hold the new
    ones of those that still have ratings. Erasing again changes nothing.
    """
    checkpoint_root(spark)
    # Both are read many times. Neither is a table that is kept.
    requests = requests.select("userID").distinct().checkpoint()
    without_users(ratings_raw, RATING_FIELDS, requests).write.parquet(f"{out_dir}/{RATINGS}")
    without_users(details_raw, DETAIL_FIELDS, requests).write.parquet(f"{out_dir}/{DETAILS}")
    changed_summaries(details_raw, requests).write.parquet(f"{out_dir}/changed")

    changed = spark.read.parquet(f"{out_dir}/changed").where("new_numRatings > 0")
    rows = detail_rows(read_topic(spark, f"{out_dir}/{DETAILS}"))[0].checkpoint()
    for level, id_col in LEVEL_IDS.items():
        ids = changed.where(F.col("level") == level).select(F.col("id").alias(id_col))
        counted = usable(rows, id_col)[0].join(ids, id_col, "left_semi")
        if level == "genre":
            summary = genre_summary(counted, genre_versions(genres_raw))
        else:
            summary = artist_summary(counted) if level == "artist" else album_summary(counted)
        summary.write.parquet(f"{out_dir}/{level}_averages")
