"""The whole chain: enrichment, then the genre, artist and album summaries.

The details table is written once and the three summaries read it back, as
three independent consumers of one stored intermediate result. Each summary
is written as a changelog table keyed by its id.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import rating_value

from encore.plans.catalog import decoded_topic, keyed_versions
from encore.plans.enrichment import DETAIL_COLUMNS, enrich
from encore.plans.summaries import album_summary, artist_summary, genre_summary, genre_versions, usable
from encore.schemas import ATTRIBUTES, GENRES, RATINGS
from encore.session import new_work_dir
from encore.sources.codec import encode
from encore.sources.topics import read_topic

SUMMARY_COLUMNS = ("level", "id", "name", "averageRating", "numRatings")


def details_as_records(details: DataFrame) -> DataFrame:
    """Stored details read back as decoded, live detail records."""
    return details.withColumn("deleted", F.lit(False)).withColumn("rating_value", rating_value("rating"))


def write_summaries(
    spark: SparkSession, details_path: str, genres_raw: DataFrame, out_dir: str, on_error: str = "quarantine",
    mode: str = "errorifexists",
) -> None:
    """Genre, artist and album changelog tables from a stored details table.

    The three summaries are independent consumers of the stored details, so
    their write jobs are submitted together and share the cluster.
    """
    rows = details_as_records(spark.read.parquet(details_path))
    gv = genre_versions(genres_raw)
    writes = []
    invalid_parts = []
    for level, id_col in (("genre", "genreID"), ("artist", "artistID"), ("album", "albumID")):
        counted, invalid = usable(rows, id_col, on_error)
        if level == "genre":
            out = genre_summary(counted, gv)
        elif level == "artist":
            out = artist_summary(counted)
        else:
            out = album_summary(counted)
        writes.append((out, f"{out_dir}/{level}_averages"))
        invalid_parts.append(invalid)
    invalid = invalid_parts[0].unionByName(invalid_parts[1]).unionByName(invalid_parts[2]).dropDuplicates(["partition", "seq"])
    writes.append((invalid, f"{out_dir}/invalid_ratings"))
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(df.write.mode(mode).parquet, path) for df, path in writes]:
            f.result()


def run_pipeline(
    spark: SparkSession,
    ratings_path: str,
    attributes_path: str,
    genres_path: str,
    out_dir: str,
    on_error: str = "quarantine",
    mode: str = "errorifexists",
) -> None:
    """Enrich once into ``out_dir/details``, then write the three summaries.

    The quarantine is a pass of its own that shuffles only malformed records,
    so nothing decoded has to be kept on executors. ``mode`` is the save mode of
    every table written; by default existing tables are left alone and the
    job fails instead.
    """
    ratings_raw = read_topic(spark, ratings_path)
    ratings, bad_r = decoded_topic(ratings_raw, RATINGS, on_error)
    versions, bad_a = keyed_versions(read_topic(spark, attributes_path), ATTRIBUTES, on_error)
    enrich(ratings, versions, ratings_raw).select(*DETAIL_COLUMNS).write.mode(mode).parquet(f"{out_dir}/details")
    bad_r.unionByName(bad_a).write.mode(mode).parquet(f"{out_dir}/rejected")
    write_summaries(spark, f"{out_dir}/details", read_topic(spark, genres_path), out_dir, on_error, mode)


def read_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The three stored summaries as one (level, id, name, mean, count) table."""
    g = spark.read.parquet(f"{out_dir}/genre_averages").select(
        F.lit("genre").alias("level"), F.col("genreID").alias("id"), "name", "averageRating", "numRatings"
    )
    parts = [g]
    for level in ("artist", "album"):
        parts.append(
            spark.read.parquet(f"{out_dir}/{level}_averages").select(
                F.lit(level).alias("level"), F.col(level + "ID").alias("id"),
                F.lit(None).cast("string").alias("name"), "averageRating", "numRatings",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ratings_to_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole chain from the raw topics; return the summary rows."""
    from encore.plans.catalog import topic_path

    out = new_work_dir(spark, "ratings-to-summaries")
    run_pipeline(
        spark, topic_path(source_dir, RATINGS), topic_path(source_dir, ATTRIBUTES), topic_path(source_dir, GENRES), out
    )
    return read_summaries(spark, out)


def album_summaries_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Album summaries as keyed JSON records for the album-averages changelog."""
    from encore.plans.summaries import album_averages

    a = album_averages(spark, source_dir)
    return a.select(
        F.col("albumID").alias("key"),
        encode(a, ("albumID", "averageRating", "numRatings", "songs"), deleted_col=None).alias("value"),
    )


def artist_summaries_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist summaries as keyed JSON records for the artist-averages changelog."""
    from encore.plans.summaries import artist_averages

    a = artist_averages(spark, source_dir)
    return a.select(
        F.col("artistID").alias("key"),
        encode(a, ("artistID", "averageRating", "numRatings", "songs"), deleted_col=None).alias("value"),
    )


def genre_summaries_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre summaries as keyed JSON records for the genre-averages changelog.

    The genre id is the record key only; the value holds name, averageRating
    and numRatings, with a null name written as null.
    """
    from encore.plans.summaries import genre_averages

    g = genre_averages(spark, source_dir)
    return g.select(
        F.col("genreID").alias("key"),
        encode(g, ("name", "averageRating", "numRatings"), deleted_col=None).alias("value"),
    )
