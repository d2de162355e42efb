"""Enrichment and attribute merges in repeated batch runs.

Each enrichment run takes the rating records that no finished run has taken,
however late they came and whatever their ts. What has been taken is kept as
places in the log, so gaps between offsets cost nothing. A run reads only the
places of old records, and from the rest of the topic the ranges of offsets in
which new ones lie. It first stores their places in the log, then writes their
details as one part of the table named by the run's number, and last marks the
run as finished. A run that stopped midway has no mark, so the next one has the
same number and replaces its parts.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.catalog import keyed_versions, raw_topic
from encore.plans.enrichment import rating_details_tables
from encore.schemas import ATTRIBUTES, RATINGS
from encore.session import new_work_dir
from encore.streaming.upserts import apply_increments, committed_versions, current_rows, merge_increment, read_current

PLACE = ["partition", "seq"]
#: At most so many ranges of offsets are looked for new records.
RANGES = 64


def finished_runs(spark: SparkSession, progress_dir: str, source: str) -> list[int]:
    """Numbers of the runs over ``source`` that finished."""
    return committed_versions(spark, f"{progress_dir}/{source}")


def take_new_records(spark: SparkSession, raw: DataFrame, progress_dir: str, source: str) -> tuple[int, DataFrame]:
    """The next run's number and the stored places of the records that no finished run has taken."""
    finished = finished_runs(spark, progress_dir, source)
    run = finished[-1] + 1 if finished else 1
    records = f"{progress_dir}/{source}-records"
    new = raw.select(*PLACE).distinct()
    if finished:
        new = new.join(spark.read.parquet(*[f"{records}/run={n}" for n in finished]), PLACE, "left_anti")
    new.write.mode("overwrite").parquet(f"{records}/run={run}")
    # Read back, so that records arriving meanwhile wait for the next run.
    return run, spark.read.parquet(f"{records}/run={run}")


def offsets_near(new: DataFrame, ranges: int = RANGES) -> Column:
    """A filter on ``seq`` that all records in ``new`` pass and most others don't; Parquet files use it to skip what they hold."""
    first, last = new.agg(F.min("seq"), F.max("seq")).first()
    width = (last - first) // ranges + 1
    spans = new.groupBy(F.floor((F.col("seq") - first) / width).alias("at")).agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
    # One row per range at most.
    return reduce(or_, [F.col("seq").between(r["low"], r["high"]) for r in spans.collect()])


def read_records(raw: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of ``raw`` whose places are in ``new``, which isn't empty."""
    return raw.where(offsets_near(new)).join(new, PLACE, "left_semi")


def finish_run(spark: SparkSession, progress_dir: str, source: str, run: int) -> None:
    """Mark a run as finished, after its last write."""
    spark.range(run, run + 1).write.mode("overwrite").parquet(f"{progress_dir}/{source}/v={run}")


def run_enrichment_increment(
    spark: SparkSession, ratings_raw: DataFrame, attributes_raw: DataFrame, table: str, progress_dir: str, source: str = RATINGS
) -> bool:
    """Enrich the records of ``ratings_raw`` that no run has processed yet; False if there are none."""
    run, new = take_new_records(spark, ratings_raw, progress_dir, source)
    if new.isEmpty():
        return False
    details, bad = rating_details_tables(read_records(ratings_raw, new), attributes_raw)
    details.write.mode("overwrite").parquet(f"{table}/run={run}")
    bad.write.mode("overwrite").parquet(f"{table}_quarantine/run={run}")
    finish_run(spark, progress_dir, source, run)
    return True


def _cuts(df: DataFrame, n: int) -> list:
    r = df.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).collect()[0]
    lo, hi = r["lo"], r["hi"]
    return [lo + (hi - lo) * i / n for i in range(1, n)] + [hi]


def rating_details_incremental(spark: SparkSession, source_dir: str, increments: int = 3) -> DataFrame:
    """Enrich the rating topic in ``increments`` runs, each seeing the records up to a later ts."""
    work = new_work_dir(spark, "rating-details-incremental")
    ratings = raw_topic(spark, source_dir, RATINGS)
    attributes = raw_topic(spark, source_dir, ATTRIBUTES)
    cuts = _cuts(ratings, increments)
    for c in cuts:
        run_enrichment_increment(spark, ratings.where(F.col("ts") <= F.lit(c)), attributes, f"{work}/details", f"{work}/progress")
    return spark.read.parquet(f"{work}/details").drop("run")


def song_attribute_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the attribute changelog in three ts increments, the last one twice."""
    work = new_work_dir(spark, "song-attribute-upserts")
    raw = raw_topic(spark, source_dir, ATTRIBUTES)
    cuts = _cuts(raw, 3)[:2]
    table = f"{work}/current"
    apply_increments(spark, raw, table, cuts)
    versions = keyed_versions(raw, ATTRIBUTES)[0]
    merge_increment(spark, table, versions.where(F.col("ts") > F.lit(cuts[-1])), 4)
    return current_rows(read_current(spark, table))
