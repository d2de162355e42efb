"""Flat histories and running values, computed with the skew-safe scan.

These are the forms of the artist and album histories that hold for ids
with very many ratings: one row per history entry, numbered by a
distributed scan instead of one array per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import detail_entry
from encore.operators.scan import POS, ordered_scan
from encore.plans.catalog import raw_topic
from encore.plans.summaries import detail_rows, usable
from encore.schemas import DETAIL_FIELDS, DETAILS

ORDER = ("ts", "partition", "seq")
LEVELS = (("genre", "genreID"), ("artist", "artistID"), ("album", "albumID"))


def history_entries(counted: DataFrame, id_col: str) -> DataFrame:
    """One row per counted record of each id, numbered 1.. in log order."""
    others = [c for c in DETAIL_FIELDS if c != id_col]
    rows = counted.select(id_col, *ORDER, *others)
    s = ordered_scan(rows, [id_col], list(ORDER))
    return s.select(id_col, F.col(POS).alias("position"), "partition", "seq", "ts", *others)


def _counted(spark: SparkSession, source_dir: str, id_col: str | None, cols=DETAIL_FIELDS) -> DataFrame:
    rows, _ = detail_rows(raw_topic(spark, source_dir, DETAILS), cols=cols)
    return usable(rows, id_col)[0]


def artist_history_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat artist histories: (artistID, position) -> the entry and its record."""
    return history_entries(_counted(spark, source_dir, "artistID"), "artistID")


def album_history_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat album histories: (albumID, position) -> the entry and its record."""
    return history_entries(_counted(spark, source_dir, "albumID"), "albumID")


def running_means_of(counted: DataFrame) -> DataFrame:
    """Count and mean after every rating, per genre, artist and album.

    Each rating becomes one row per level, so the topic is read and decoded
    once, and one scan serves the three levels.
    """
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).alias("id")) for level, c in LEVELS])
    stacked = counted.select(*ORDER, "rating_value", F.inline(levels)).where(F.col("id").isNotNull())
    s = ordered_scan(stacked, ["level", "id"], list(ORDER), sum_cols=["rating_value"])
    return s.select(
        "level", "id", "partition", "seq", "ts",
        F.col(POS).alias("running_count"),
        (F.col("_scan_sum_rating_value").cast("double") / F.col(POS).cast("double")).alias("running_mean"),
    )


def running_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running count and mean after each rating at every summary level."""
    return running_means_of(_counted(spark, source_dir, None, ("rating", "genreID", "artistID", "albumID")))


def history_pages(entries: DataFrame, page_size: int = 100) -> DataFrame:
    """artistID, page, pages and songs from flat history entries.

    A page is bounded by ``page_size``, so the longest history is built by
    many tasks.
    """
    numbered = entries.withColumn("page", F.floor((F.col("position") - 1) / page_size) + 1)
    songs = F.sort_array(F.collect_list(F.struct("position", detail_entry().alias("entry"))))
    pages = numbered.groupBy("artistID", "page").agg(songs.alias("songs"))
    counts = numbered.groupBy("artistID").agg(F.max("page").alias("pages"))
    return pages.join(counts, "artistID").select("artistID", "page", "pages", F.transform("songs", lambda s: s["entry"]).alias("songs"))


def write_history_pages(entries: DataFrame, table: str, page_size: int = 100) -> None:
    """Store all pages, sorted so that a lookup of one artist skips the other files' row groups."""
    history_pages(entries, page_size).repartitionByRange("artistID", "page").sortWithinPartitions("artistID", "page").write.mode("overwrite").parquet(table)


def read_history_page(spark: SparkSession, table: str, artist_id: str, page: int) -> DataFrame:
    """One stored page; no row if the artist has no such page."""
    return spark.read.parquet(table).where((F.col("artistID") == artist_id) & (F.col("page") == page))


def artist_rating_history_page(spark: SparkSession, source_dir: str, page_size: int = 100) -> DataFrame:
    """Every artist's rating history in pages of ``page_size`` entries."""
    return history_pages(artist_history_entries(spark, source_dir), page_size)
