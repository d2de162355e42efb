"""Song charts over the details stream.

``start_top_songs_stream`` keeps per-song totals in the state store and, per
micro-batch, publishes the complete top k over all records read so far. It
ranks the songs that changed against a stored list of the best ones.

``start_heavy_hitters_stream`` tracks the most-rated songs with a fixed
number of counters (a Misra-Gries summary, which is mergeable): each
micro-batch is counted per song with an ordinary partial aggregation, merged
into the stored summary, and cut back to ``capacity`` counters. Each count
is under-estimated by at most N / (capacity + 1), N the records so far. The
summary is stored per batch id, so a replayed batch starts again from the
previous batch's summary and writes the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore.operators.summaries import mean, ranked
from encore.session import stream_state
from encore.sources.topics import read_topic_stream
from encore.streaming.summaries import counted_rows, counted_stream, decoded_stream
from encore.streaming.upserts import read_stored

SUMMARY = T.StructType(
    [T.StructField("songID", T.StringType()), T.StructField("est_count", T.LongType())]
)

PARTITIONS = "partition int, last_seq long, n long"


def _latest_totals(spark: SparkSession, path: str) -> DataFrame:
    """Every song's totals as they stand, from the changes of all micro-batches."""
    changes = spark.read.parquet(f"{path}/totals")
    last = F.max_by(F.struct("averageRating", "numRatings"), "batch_id").alias("last")
    return changes.groupBy("songID").agg(last).select("songID", "last.*")


def chart_writer(path: str, k: int, reserve: int):
    """A ``foreachBatch`` function that publishes the top k after the songs of a micro-batch changed.

    The k + ``reserve`` best songs are stored. All others rank below the last
    of them, so only changed songs can enter. Songs that fall below it leave;
    once fewer than k are left, all songs are ranked again. Each micro-batch
    writes a chart of its own, so readers never miss one.
    """
    place = F.struct((-F.col("averageRating")).alias("mean"), (-F.col("numRatings")).alias("ratings"), F.col("songID").alias("song"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = f"{path}/totals/batch_id={batch_id}"
        batch.select("songID", mean(), "numRatings").write.mode("overwrite").parquet(totals)
        songs, whole = spark.read.parquet(totals), True
        if batch_id:
            stored = spark.read.parquet(f"{path}/best/batch_id={batch_id - 1}")
            last, whole = stored.agg(F.max(place), F.coalesce(F.min("whole"), F.lit(True))).first()
            songs = stored.drop("whole").join(songs, "songID", "left_anti").unionByName(songs)
            if not whole:
                least = F.struct(F.lit(last.mean).alias("mean"), F.lit(last.ratings).cast("long").alias("ratings"), F.lit(last.song).alias("song"))
                songs = songs.where(place <= least)
        if not whole and songs.limit(k).count() < k:
            songs, whole = _latest_totals(spark, path), True
        best = songs.orderBy(place).limit(k + reserve + 1)
        whole = whole and best.count() <= k + reserve
        best.orderBy(place).limit(k + reserve).withColumn("whole", F.lit(whole)).write.mode("overwrite").parquet(f"{path}/best/batch_id={batch_id}")
        chart = ranked(spark.read.parquet(f"{path}/best/batch_id={batch_id}").drop("whole"), k, [F.desc("averageRating"), F.desc("numRatings"), F.asc("songID")])
        chart.write.mode("overwrite").parquet(f"{path}/chart/v={batch_id}")

    return write


def read_chart(spark: SparkSession, path: str) -> DataFrame | None:
    """The last published chart, None before the first."""
    return read_stored(spark, f"{path}/chart", ())


def start_top_songs_stream(
    spark: SparkSession, details_path: str, chart_path: str, checkpoint_dir: str, k: int = 50, reserve: int = 450,
    available_now: bool = True, max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain the k best-rated songs chart under ``chart_path``, see ``read_chart``."""
    decoded = decoded_stream(read_topic_stream(spark, details_path, max_files_per_trigger=max_files_per_trigger))
    totals = counted_stream(decoded, "songID").groupBy("songID").agg(
        F.sum(F.col("rating_value").cast("long")).alias("_sum"), F.count(F.lit(1)).alias("numRatings")
    )
    w = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_dir}/chart")
        .foreachBatch(chart_writer(chart_path, k, reserve))
    )
    with stream_state(spark, state_partitions):
        return (w.trigger(availableNow=True) if available_now else w).start()


def merge_summary(previous: DataFrame, batch_counts: DataFrame, capacity: int) -> DataFrame:
    """Misra-Gries merge: add counts, subtract the (capacity+1)-th largest, keep positives.

    The cut value is one number read back from a top-(capacity+1), so the
    summary never holds more than ``capacity`` counters.
    """
    combined = previous.unionByName(batch_counts).groupBy("songID").agg(F.sum("est_count").alias("est_count"))
    top = combined.orderBy(F.desc("est_count"), F.asc("songID")).limit(capacity + 1).select("est_count").collect()
    floor = top[-1][0] if len(top) > capacity else 0
    out = combined.select("songID", (F.col("est_count") - F.lit(floor)).alias("est_count"))
    return out.where(F.col("est_count") > 0)


def heavy_hitter_writer(spark: SparkSession, store: str, capacity: int):
    """A ``foreachBatch`` function that adds each record's first copy to the stored counters.

    The records of a log partition first arrive by rising seq, so a record at
    or below the partition's greatest seq so far is a copy. The store thus
    holds one row per partition and at most ``capacity`` counters.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            counters = spark.read.parquet(f"{store}/summary/batch_id={batch_id - 1}")
            partitions = spark.read.parquet(f"{store}/partitions/batch_id={batch_id - 1}")
        else:
            counters = spark.createDataFrame([], SUMMARY)
            partitions = spark.createDataFrame([], PARTITIONS)
        seen = partitions.select("partition", "last_seq")
        new = batch.distinct().join(seen, "partition", "left").where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
        # The new counts per song and partition are stored first: both results come from them.
        counts = f"{store}/counts/batch_id={batch_id}"
        new.groupBy("partition", "songID").agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("last_seq")).write.mode(
            "overwrite").parquet(counts)
        counted = spark.read.parquet(counts)
        songs = counted.groupBy("songID").agg(F.sum("n").alias("est_count"))
        merge_summary(counters, songs, capacity).write.mode("overwrite").parquet(f"{store}/summary/batch_id={batch_id}")
        partitions.unionByName(counted.select("partition", "last_seq", "n")).groupBy("partition").agg(
            F.max("last_seq").alias("last_seq"), F.sum("n").alias("n")
        ).write.mode("overwrite").parquet(f"{store}/partitions/batch_id={batch_id}")

    return write


def start_heavy_hitters_stream(
    spark: SparkSession, details_path: str, store: str, checkpoint_dir: str, capacity: int = 1000,
    available_now: bool = True, max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain a bounded heavy-hitter summary of ratings per song."""
    decoded = decoded_stream(read_topic_stream(spark, details_path, max_files_per_trigger=max_files_per_trigger))
    usable = counted_rows(decoded, "songID").select("partition", "seq", "songID")
    w = (
        usable.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/heavy_hitters")
        .foreachBatch(heavy_hitter_writer(spark, store, capacity))
    )
    with stream_state(spark, state_partitions):
        return (w.trigger(availableNow=True) if available_now else w).start()


def heavy_hitters(spark: SparkSession, store: str, share: float = 0.0075) -> DataFrame:
    """Songs whose estimated count is at least ``share`` of all records so far.

    With the default 1000 counters a count is under-estimated by at most 0.1%
    of all records, so a 0.75% cut reports every song above 1% and none
    below 0.5%.
    """
    partitions = spark.read.parquet(f"{store}/partitions")
    last = partitions.agg(F.max("batch_id")).collect()[0][0]
    n = partitions.where(F.col("batch_id") == last).agg(F.sum("n")).collect()[0][0]
    s = spark.read.parquet(f"{store}/summary/batch_id={last}")
    return s.where(F.col("est_count") >= F.lit(n * share)).select("songID", "est_count")
