"""Genre averages whose names follow every rename at once.

One stream carries the ratings and the genre changelog. Each micro-batch adds
to a stored table with one row per genre (its totals and its latest version by
order) and publishes the genres that gained a rating or whose name changed.
Both tables are written under the micro-batch's number from the previous
version, so a replayed micro-batch writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.operators.summaries import mean
from encore.schemas import ENVELOPE_COLUMNS, GENRE_FIELDS, GENRES, UNKNOWN
from encore.session import stream_state
from encore.sources.topics import KafkaTopic, read_topic_stream
from encore.streaming.summaries import counted_rows, decoded_stream, once, quarantine_stream
from encore.streaming.upserts import read_stored

STATE = "genreID string, _sum long, numRatings long, version struct<ts timestamp, partition int, seq long, deleted boolean, name string>"


def rating_and_genre_events(details: DataFrame, genres: DataFrame) -> DataFrame:
    """Counted ratings and keyed genre versions as one stream, once each."""
    ratings = counted_rows(details, "genreID").select(
        F.lit("rating").alias("kind"), "partition", "seq", "genreID", "rating_value", F.lit(None).alias("version"))
    version = F.struct("ts", "partition", "seq", "deleted", F.col("genreName").alias("name"))
    versions = genres.where(F.col("reason").isNull() & F.col("key").isNotNull()).select(
        F.lit("genre").alias("kind"), "partition", "seq", F.col("key").alias("genreID"), F.lit(None).cast("int").alias("rating_value"),
        version.alias("version"))
    return ratings.unionByName(versions).dropDuplicates(["kind", "partition", "seq"])


def _name(version: str) -> Column:
    live = F.col(version).isNotNull() & ~F.col(f"{version}.deleted")
    return F.when(live, F.col(f"{version}.name")).otherwise(F.lit(UNKNOWN))


def merge_events(before: DataFrame, events: DataFrame) -> DataFrame:
    """The stored table after a micro-batch, with ``changed`` for the genres to publish."""
    new = events.groupBy("genreID").agg(
        F.coalesce(F.sum(F.col("rating_value").cast("long")), F.lit(0)).alias("sum_new"),
        F.count("rating_value").alias("n_new"), F.max("version").alias("version_new"))
    joined = before.join(new, "genreID", "full").withColumn("latest", F.greatest("version", "version_new"))
    total = F.coalesce("numRatings", F.lit(0)) + F.coalesce("n_new", F.lit(0))
    renamed = ~_name("version").eqNullSafe(_name("latest"))
    return joined.select(
        "genreID", (F.coalesce("_sum", F.lit(0)) + F.coalesce("sum_new", F.lit(0))).alias("_sum"), total.alias("numRatings"),
        F.col("latest").alias("version"), ((F.coalesce("n_new", F.lit(0)) > 0) | (renamed & (total > 0))).alias("changed"))


def start_current_names_stream(
    spark: SparkSession, details_path: str | KafkaTopic, genres_path: str | KafkaTopic, out_dir: str, checkpoint_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the summary and quarantine queries.

    ``out_dir/changelog`` receives the changed genres of each micro-batch,
    ``out_dir/genres`` the stored table and ``out_dir/quarantine`` the
    malformed records and invalid ratings.
    """
    details = decoded_stream(read_topic_stream(spark, details_path, max_files_per_trigger=max_files_per_trigger))
    genres = decoded_stream(read_topic_stream(spark, genres_path, max_files_per_trigger=max_files_per_trigger), GENRE_FIELDS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table = f"{out_dir}/genres"
        before = read_stored(spark, table, (), batch_id)
        if before is None:
            before = spark.createDataFrame([], STATE)
        merge_events(before.select("genreID", "_sum", "numRatings", "version"), batch).write.mode("overwrite").parquet(
            f"{table}/v={batch_id + 1}")
        changed = spark.read.parquet(f"{table}/v={batch_id + 1}").where("changed")
        changed.select("genreID", _name("version").alias("name"), mean(), "numRatings").write.mode("overwrite").parquet(
            f"{out_dir}/changelog/batch_id={batch_id}")

    bad_genres = once(genres.where(F.col("reason").isNotNull())).select(F.lit(GENRES).alias("topic"), *ENVELOPE_COLUMNS, "reason")
    writers = [
        rating_and_genre_events(details, genres).writeStream.option("checkpointLocation", f"{checkpoint_dir}/summary").foreachBatch(merge),
        quarantine_stream(details, "genreID").unionByName(bad_genres).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine").option("path", f"{out_dir}/quarantine"),
    ]
    with stream_state(spark, state_partitions):
        return [(w.trigger(availableNow=True) if available_now else w).start() for w in writers]
