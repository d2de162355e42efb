"""Song ratings free of the habits of the users who gave them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.numbering import numbered, with_id
from encore.plans.summaries import latest_rating_per_user_song


def fair_ratings(rated: DataFrame, damping: float = 10.0, tolerance: float = 1e-10) -> DataFrame:
    """Per song its number of ratings, their mean, and the mean it would have from average users.

    ``rated`` has one row per user and song (userID, songID, rating_value);
    values outside 1 to 5 are left out. A rating is taken as the overall mean
    plus an effect of the song plus one of the user. The effects minimise the
    squared errors plus ``damping`` times the squared effects, so that a song
    with few ratings stays near the mean. The equation of every song is solved
    to within ``tolerance`` rating points. An empty table gives no rows.

    The user effects follow from the song effects, which are found by conjugate
    gradients. A round joins the ratings with one number per song, then with one
    per user. Only sums over all songs reach the driver.
    """
    if damping <= 0:
        raise ValueError("damping must be above 0")
    rated = rated.where(F.col("rating_value").between(1, 5)).select("userID", "songID", F.col("rating_value").cast("double").alias("value"))
    rated, (_, song_ids) = numbered(rated, "userID", "songID")
    mean = rated.agg(F.avg("value")).first()[0] or 0.0
    gap = F.col("value") - mean
    weight = F.count(F.lit(1)) + damping

    habits = rated.groupBy("userID").agg((F.sum(gap) / weight).alias("habit"))
    songs = rated.join(habits, "userID").groupBy("songID").agg(
        F.count(F.lit(1)).alias("numRatings"), F.avg("value").alias("averageRating"), weight.alias("weight"), F.sum(gap - F.col("habit")).alias("error"))
    songs = songs.select("*", F.lit(0.0).alias("effect"), (F.col("error") / F.col("weight")).alias("direction")).checkpoint()
    left = F.sum(F.col("error") * F.col("error") / F.col("weight"))
    size = songs.agg(left).first()[0] or 0.0
    # No song's error over its weight is above the root of size over the least weight.
    while size > tolerance**2 * (1 + damping):
        by_user = rated.join(songs.select("songID", "direction"), "songID").groupBy("userID").agg((F.sum("direction") / weight).alias("answer"))
        by_song = rated.join(by_user, "userID").groupBy("songID").agg(F.sum("answer").alias("answer"))
        change = F.col("weight") * F.col("direction") - F.col("answer")
        songs = songs.join(by_song, "songID").withColumn("change", change).drop("answer").checkpoint()
        step = size / songs.agg(F.sum(F.col("direction") * F.col("change"))).first()[0]
        songs = songs.withColumns({"effect": F.col("effect") + step * F.col("direction"), "error": F.col("error") - step * F.col("change")}).drop("change")
        before, size = size, songs.agg(left).first()[0]
        songs = songs.withColumn("direction", F.col("error") / F.col("weight") + size / before * F.col("direction"))
    return with_id(songs.select("songID", "numRatings", "averageRating", (mean + F.col("effect")).alias("fair_rating")), "songID", song_ids)


def fair_song_ratings(spark: SparkSession, source_dir: str, damping: float = 10.0) -> DataFrame:
    """Fair ratings of all songs, from each user's latest rating of each song."""
    return fair_ratings(latest_rating_per_user_song(spark, source_dir), damping)
