"""Summaries of the details topic: per genre, artist, album and song.

Usable records are detail records (copies once) whose value decodes, is not
a tombstone and has a non-null id at the summary's level; records with a
null id are dropped before the rating is checked. Among those, a record
whose rating text is not a valid rating is quarantined and counts nowhere.
Ids compare byte for byte, so "UNKNOWN" and "unknown" are separate groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.columns import detail_entry, order_struct, rating_value, utc_day
from encore.operators.changelog import as_of, latest_by_key, version_intervals
from encore.operators.lookup import VERSION_PREFIX, found, lookup_as_of, lookup_latest
from encore.operators.summaries import mean, ranked, totals, totals_with_history
from encore.plans.catalog import keyed_versions, raw_topic
from encore.schemas import DETAIL_FIELDS, DETAILS, ENVELOPE_COLUMNS, GENRE_FIELDS, GENRES, UNKNOWN
from encore.sources.codec import decode_with_reason

REASON_INVALID_RATING = "invalid rating"


def detail_rows(details_raw: DataFrame, on_error: str = "quarantine", cols=DETAIL_FIELDS):
    """(live detail rows, malformed rows), copies collapsed in both.

    Live rows decode and are not tombstones. Only the fields in ``cols`` are
    kept (with key, ts, partition and seq), and copies are collapsed on that
    narrow projection, so a summary shuffles no field it does not use. With
    ``rating`` among ``cols`` the rows carry ``rating_value``.
    """
    d = decode_with_reason(details_raw, DETAIL_FIELDS)
    bad = d.where(F.col("reason").isNotNull()).select(
        F.lit(DETAILS).alias("topic"), *ENVELOPE_COLUMNS, "reason"
    ).distinct()
    if on_error == "fail":
        msg = F.concat(F.lit("malformed record in detail_records at partition "), F.col("partition").cast("string"),
                       F.lit(" seq "), F.col("seq").cast("string"), F.lit(": "), F.col("reason"))
        ok = F.when(F.col("reason").isNotNull(), F.raise_error(msg)).otherwise(F.lit(True)).cast("boolean")
    elif on_error == "quarantine":
        ok = F.col("reason").isNull()
    else:
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    rows = d.where(ok & ~F.col("deleted")).select("key", "ts", "partition", "seq", *cols).distinct()
    if "rating" in cols:
        rows = rows.withColumn("rating_value", rating_value("rating"))
    return rows, bad


def usable(rows: DataFrame, id_col: str | None, on_error: str = "quarantine"):
    """(counted rows, invalid-rating quarantine) for one summary level.

    ``id_col`` None keeps every row (the rating check then applies to all).
    """
    keyed = rows.where(F.col(id_col).isNotNull()) if id_col else rows
    invalid = keyed.where(F.col("rating_value").isNull())
    quarantine = invalid.select(
        F.lit(DETAILS).alias("topic"), "key", F.lit(None).cast("string").alias("value"),
        "ts", "partition", "seq", F.lit(REASON_INVALID_RATING).alias("reason"),
    )
    if on_error == "fail":
        guard = F.when(
            F.col("rating_value").isNull(),
            F.raise_error(F.concat(F.lit("invalid rating at partition "), F.col("partition").cast("string"),
                                   F.lit(" seq "), F.col("seq").cast("string"))),
        ).otherwise(F.lit(True))
        counted = keyed.where(guard.cast("boolean"))
    else:
        counted = keyed.where(F.col("rating_value").isNotNull())
    return counted, quarantine


def counted_ratings(details_raw: DataFrame, id_col: str | None, *cols: str) -> DataFrame:
    """``rating_value``, the id and ``cols`` of the counted records, for jobs that keep no quarantine.

    Everything is filtered and narrowed before copies are collapsed, so the
    shuffle carries nothing that the job doesn't use.
    """
    d = decode_with_reason(details_raw, DETAIL_FIELDS)
    live = d.where(F.col("reason").isNull() & ~F.col("deleted"))
    if id_col:
        live = live.where(F.col(id_col).isNotNull())
    rated = live.withColumn("rating_value", rating_value("rating")).where(F.col("rating_value").isNotNull())
    kept = dict.fromkeys(["partition", "seq", *([id_col] if id_col else []), *cols, "rating_value"])
    return rated.select(*kept).distinct()


def genre_versions(genres_raw: DataFrame) -> DataFrame:
    """Decoded, keyed genre versions, copies collapsed."""
    return keyed_versions(genres_raw, GENRES)[0]


def name_groups_at_last_rating(groups: DataFrame, genre_versions_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Name each genre group by the genre version in force at its last rating.

    ``groups`` has genreID, _sum, numRatings and _last_ts (the ts of the
    group's last record by order).
    Genres are few, so this join is small; AQE broadcasts it when it is.
    """
    intervals = version_intervals(genre_versions_df, GENRE_FIELDS)
    g = groups.withColumn("_at", F.col("_last_ts"))
    j = lookup_as_of(g, intervals, event_key="genreID", event_ts="_at")
    name = F.when(found(), F.col(VERSION_PREFIX + "genreName")).otherwise(F.lit(UNKNOWN))
    return j.select(*keep, "genreID", name.alias("name"), mean(), "numRatings")


def genre_summary(counted: DataFrame, genre_versions_df: DataFrame) -> DataFrame:
    """genreID, name, averageRating, numRatings from counted detail rows."""
    rows = counted.select("genreID", "rating_value", "ts", "partition", "seq")
    return name_groups_at_last_rating(totals(rows, "genreID", last_ts=True), genre_versions_df)


def genre_averages_tables(details_raw: DataFrame, genres_raw: DataFrame, on_error: str = "quarantine"):
    """(genre averages, quarantine) from the raw details and genre topics."""
    rows, bad = detail_rows(details_raw, on_error, ("rating", "genreID"))
    counted, invalid = usable(rows, "genreID", on_error)
    return genre_summary(counted, genre_versions(genres_raw)), bad.unionByName(invalid)


def genre_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time average and count per genre id, named as of its last rating."""
    return genre_averages_tables(raw_topic(spark, source_dir, DETAILS), raw_topic(spark, source_dir, GENRES))[0]


def genre_averages_as_of(spark: SparkSession, source_dir: str, as_of_ts: str = "2025-04-15T00:00:00Z") -> DataFrame:
    """Genre averages as they stood at ``as_of_ts``: only records up to then count."""
    details = as_of(raw_topic(spark, source_dir, DETAILS), as_of_ts)
    genres = as_of(raw_topic(spark, source_dir, GENRES), as_of_ts)
    return genre_averages_tables(details, genres)[0]


def genre_averages_current_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre averages named by the current genre table instead."""
    counted = counted_ratings(raw_topic(spark, source_dir, DETAILS), "genreID")
    g = totals(counted.select("genreID", "rating_value", "partition", "seq"), "genreID")
    latest = latest_by_key(genre_versions(raw_topic(spark, source_dir, GENRES)), GENRE_FIELDS)
    j = lookup_latest(g, latest, event_key="genreID")
    name = F.when(found(), F.col(VERSION_PREFIX + "genreName")).otherwise(F.lit(UNKNOWN))
    return j.select("genreID", name.alias("name"), mean(), "numRatings")


def _history_rows(counted: DataFrame, id_col: str) -> DataFrame:
    return counted.select(id_col, "ts", "partition", "seq", "rating_value", *[c for c in DETAIL_FIELDS if c != id_col])


def artist_summary(counted: DataFrame) -> DataFrame:
    """artistID, averageRating, numRatings and the ordered history."""
    return totals_with_history(_history_rows(counted, "artistID"), "artistID", detail_entry("artistID"))


def album_summary(counted: DataFrame, album_id_as_artist: bool = False) -> DataFrame:
    """albumID, averageRating, numRatings and the ordered history.

    Each entry carries its record's own artistID; ``album_id_as_artist``
    gives the as-shipped layout of the album changelog instead, with the
    album id in that slot.
    """
    entry = detail_entry("albumID" if album_id_as_artist else "artistID")
    return totals_with_history(_history_rows(counted, "albumID"), "albumID", entry)


def artist_averages_tables(details_raw: DataFrame, on_error: str = "quarantine"):
    rows, bad = detail_rows(details_raw, on_error)
    counted, invalid = usable(rows, "artistID", on_error)
    return artist_summary(counted), bad.unionByName(invalid)


def album_averages_tables(details_raw: DataFrame, on_error: str = "quarantine", album_id_as_artist: bool = False):
    rows, bad = detail_rows(details_raw, on_error)
    counted, invalid = usable(rows, "albumID", on_error)
    return album_summary(counted, album_id_as_artist), bad.unionByName(invalid)


def artist_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time average, count and ordered rating history per artist id."""
    return artist_averages_tables(raw_topic(spark, source_dir, DETAILS))[0]


def album_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time average, count and ordered history per album id, true artist ids."""
    return album_averages_tables(raw_topic(spark, source_dir, DETAILS))[0]


def album_averages_as_shipped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Album averages with the album id in each entry's artist slot."""
    return album_averages_tables(raw_topic(spark, source_dir, DETAILS), album_id_as_artist=True)[0]


def _lean(spark: SparkSession, source_dir: str, id_col: str) -> DataFrame:
    counted = counted_ratings(raw_topic(spark, source_dir, DETAILS), id_col)
    g = totals(counted.select(id_col, "rating_value", "partition", "seq"), id_col)
    return g.select(id_col, mean(), "numRatings")


def artist_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist averages and counts without histories (safe for skewed ids)."""
    return _lean(spark, source_dir, "artistID")


def album_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Album averages and counts without histories (safe for skewed ids)."""
    return _lean(spark, source_dir, "albumID")


def song_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time average and count per decoded songID field."""
    return _lean(spark, source_dir, "songID")


def top_songs(spark: SparkSession, source_dir: str, k: int = 50) -> DataFrame:
    """The k best-rated songs: mean desc, count desc, songID asc."""
    s = song_averages(spark, source_dir)
    return ranked(s, k, [F.desc("averageRating"), F.desc("numRatings"), F.asc("songID")])


def top_artists(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k most-rated artists: count desc, mean desc, artistID asc."""
    s = artist_totals(spark, source_dir)
    return ranked(s, k, [F.desc("numRatings"), F.desc("averageRating"), F.asc("artistID")])


def top_genres(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k most-rated genres with names: count desc, mean desc, genreID asc."""
    s = genre_averages(spark, source_dir)
    return ranked(s, k, [F.desc("numRatings"), F.desc("averageRating"), F.asc("genreID")])


def genre_rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count of each rating value per genre."""
    counted = counted_ratings(raw_topic(spark, source_dir, DETAILS), "genreID")
    r = counted.select("genreID", "rating_value", "partition", "seq")
    return r.groupBy("genreID", "rating_value").agg(F.count(F.lit(1)).alias("ratings"))


def daily_genre_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings and mean rating per genre per UTC day of the record's ts."""
    counted = counted_ratings(raw_topic(spark, source_dir, DETAILS), "genreID", "ts")
    r = counted.select("genreID", "rating_value", "ts", "partition", "seq")
    g = r.groupBy("genreID", utc_day("ts").alias("day")).agg(
        F.sum(F.col("rating_value").cast("long")).alias("_sum"), F.count(F.lit(1)).alias("numRatings")
    )
    return g.select("genreID", "day", mean(), "numRatings")


def latest_rating_per_user_song(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's last rating of each song, with how often they rated it."""
    counted = counted_ratings(raw_topic(spark, source_dir, DETAILS), None, "userID", "songID", "ts")
    r = (
        counted.where(F.col("userID").isNotNull() & F.col("songID").isNotNull())
        .select("userID", "songID", "rating_value", "ts", "partition", "seq")
    )
    g = r.groupBy("userID", "songID").agg(
        F.max_by(F.struct("rating_value", "ts"), order_struct()).alias("_l"), F.count(F.lit(1)).alias("times")
    )
    return g.select("userID", "songID", F.col("_l.rating_value").alias("rating_value"), F.col("_l.ts").alias("ts"), "times")


def user_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: ratings, mean rating, distinct songs rated, first and last rating time.

    Usable records as everywhere (decoded, live, valid rating), with a
    non-null userID. Songs are the decoded songID field; a null songID counts
    as a rating but not as a song. One aggregate, partial on the map side,
    so a user with a great many ratings adds one row per task to the shuffle,
    plus one row per distinct (user, song) pair for the song count.
    """
    counted = counted_ratings(raw_topic(spark, source_dir, DETAILS), "userID", "songID", "ts")
    per_song = counted.groupBy("userID", "songID").agg(
        F.sum(F.col("rating_value").cast("long")).alias("_sum"), F.count(F.lit(1)).alias("_n"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
    )
    g = per_song.groupBy("userID").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("numRatings"), F.count("songID").alias("songs"),
        F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"),
    )
    return g.select("userID", "numRatings", mean(), "songs", "first_ts", "last_ts")


def song_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings and mean per song and UTC day, with the mean over that day and the six before it."""
    counted = counted_ratings(raw_topic(spark, source_dir, DETAILS), "songID", "ts")
    days = counted.groupBy("songID", utc_day("ts").alias("day")).agg(
        F.sum(F.col("rating_value").cast("long")).alias("_sum"), F.count(F.lit(1)).alias("numRatings"))
    week = Window.partitionBy("songID").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    trailing = F.sum("_sum").over(week).cast("double") / F.sum("numRatings").over(week)
    return days.select("songID", "day", "numRatings", mean(), trailing.alias("trailing_mean"))


def genre_popularity_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """All genres of each UTC day by ratings that day, named as of their last rating of the day."""
    counted = counted_ratings(raw_topic(spark, source_dir, DETAILS), "genreID", "ts")
    days = counted.groupBy("genreID", utc_day("ts").alias("day")).agg(
        F.sum(F.col("rating_value").cast("long")).alias("_sum"), F.count(F.lit(1)).alias("numRatings"), F.max("ts").alias("_last_ts"))
    named = name_groups_at_last_rating(days, genre_versions(raw_topic(spark, source_dir, GENRES)), keep=("day",))
    place = Window.partitionBy("day").orderBy(F.desc("numRatings"), F.desc("averageRating"), "genreID")
    return named.select("day", F.row_number().over(place).alias("rank"), "genreID", "name", "averageRating", "numRatings")
