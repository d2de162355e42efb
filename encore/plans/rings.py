"""Groups of accounts that rate the same songs alike at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.components import connected_components
from encore.operators.hot_keys import join_values
from encore.operators.numbering import numbered, with_id
from encore.plans.catalog import raw_topic
from encore.plans.summaries import counted_ratings
from encore.schemas import DETAILS


def _telling_songs(ratings: DataFrame, least_songs: int) -> DataFrame:
    """(userID, songID, ratings) without each user's ``least_songs - 1`` most rated songs.

    Two users who agree on ``least_songs`` songs share at least one that is
    left for both: of the songs they agree on, the one that fewest users rated.
    So the songs that nearly everyone rates need not be compared to find pairs.
    ``ratings`` is the user's number of ratings.
    """
    songs = ratings.groupBy("userID", "songID").agg(F.count(F.lit(1)).alias("times"))
    busy = songs.groupBy("userID").agg(F.sum("times").alias("ratings"), F.count(F.lit(1)).alias("songs")).where(F.col("songs") >= least_songs)
    raters = songs.groupBy("songID").agg(F.count(F.lit(1)).alias("raters"))
    ranked = songs.join(busy, "userID").join(raters, "songID").select("userID", "songID", "ratings", "raters")
    place = F.row_number().over(Window.partitionBy("userID").orderBy(F.desc("raters"), F.desc("songID")))
    common = ranked.withColumn("place", place).where(F.col("place") < least_songs).select("userID", "songID")
    return ranked.drop("raters").join(common, ["userID", "songID"], "left_anti")


def linked_users(ratings: DataFrame, least_songs: int = 3, hours: int = 24) -> DataFrame:
    """Pairs of users (``a``, ``b``) who agree on at least ``least_songs`` songs, once each.

    ``ratings`` has userID, songID, rating_value and ts, none of them null. Two
    users agree on a song if both gave it the same value at most ``hours``
    apart. Pairs are found by their telling songs, then all ratings of the user
    with fewer are compared with those of the other.
    """
    span = hours * 3_600_000_000
    ratings = ratings.select("userID", "songID", "rating_value", F.unix_micros("ts").alias("at")).distinct().checkpoint()
    telling = ratings.join(_telling_songs(ratings, least_songs), ["userID", "songID"])
    slot = F.floor(F.col("at") / max(span, 1))
    user = F.struct("ratings", "userID")
    earlier = telling.select("songID", "rating_value", slot.alias("slot"), F.col("at").alias("first"), user.alias("one"))
    later = telling.select("songID", "rating_value", F.explode(F.array(slot, slot - 1)).alias("slot"), F.col("at").alias("second"), user.alias("other"))
    near = earlier.join(later, ["songID", "rating_value", "slot"]).where(F.col("second").between(F.col("first"), F.col("first") + span) & (F.col("one") != F.col("other")))
    pairs = near.select(F.least("one", "other")["userID"].alias("a"), F.greatest("one", "other")["userID"].alias("b")).distinct()

    mine = ratings.select(F.col("userID").alias("a"), "songID", "rating_value", F.col("at").alias("first"))
    theirs = ratings.select(F.col("userID").alias("b"), "songID", "rating_value", F.col("at").alias("second"))
    agreed = pairs.join(mine, "a").join(theirs, ["b", "songID", "rating_value"]).where(F.abs(F.col("first") - F.col("second")) <= span)
    songs = agreed.select("a", "b", "songID").distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("songs"))
    return songs.where(F.col("songs") >= least_songs).select("a", "b")


def rings_of(ratings: DataFrame, least_songs: int = 3, hours: int = 24) -> DataFrame:
    """One row per user linked to another: the smallest userID among all users connected to them, and their number."""
    if least_songs < 1 or hours < 0:
        raise ValueError("least_songs must be at least 1 and hours at least 0")
    ratings, (user_ids, _) = numbered(ratings.select("userID", "songID", "rating_value", "ts"), "userID", "songID")
    users = connected_components(linked_users(ratings, least_songs, hours)).select(F.col("node").alias("userID"), F.col("component").alias("ring")).checkpoint()
    members = users.groupBy("ring").agg(F.count(F.lit(1)).alias("members"))
    sizes = members.withColumn("size", F.col("members"))
    found = join_values(users, sizes.join(user_ids, F.col("ring") == F.col("number")).select("ring", "id", "members", "size"), "ring", "size", users.count())
    return with_id(found.select("userID", F.col("id").alias("ring"), "members"), "userID", user_ids)


def rating_rings(spark: SparkSession, source_dir: str, least_songs: int = 3, hours: int = 24) -> DataFrame:
    """Rings among the users in the detail topic."""
    counted = counted_ratings(raw_topic(spark, source_dir, DETAILS), None, "userID", "songID", "ts")
    known = counted.where(F.col("userID").isNotNull() & F.col("songID").isNotNull())
    return rings_of(known, least_songs, hours)
