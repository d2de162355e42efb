"""Genre, artist and album summaries kept current in repeated batch runs.

Each run takes the detail records that no finished run has taken. It writes
one part, named by the run's number, of each table of its level:

- ``changelog``: the new summary of every id that gained a counted rating. The
  current summary of an id is its row of the latest run. After every few runs
  the current rows are stored as a ``snapshot``, so that reading them takes the
  last snapshot and the runs after it.
- ``history`` (artists and albums): the run's counted ratings. All parts
  together are the rating histories, as flat rows.
- ``quarantine``: malformed records and invalid ratings, with the reason.

A run that stopped midway is not marked as finished, so the next one replaces
its parts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import rating_value
from encore.operators.summaries import mean, totals
from encore.plans.incremental import finish_run, finished_runs, read_records, take_new_records
from encore.plans.summaries import genre_versions, name_groups_at_last_rating, usable
from encore.schemas import DETAIL_FIELDS, DETAILS
from encore.sources.codec import decoded_records, split_records
from encore.streaming.upserts import committed_versions

#: Runs from one snapshot to the next.
SNAPSHOT_RUNS = 16
LEVEL_IDS = {"genre": "genreID", "artist": "artistID", "album": "albumID"}


def read_runs(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """One table's rows of all finished runs, with their ``run``; None before the first."""
    runs = finished_runs(spark, f"{out_dir}/progress", DETAILS)
    if not runs:
        return None
    path = f"{out_dir}/{table}"
    return spark.read.option("basePath", path).parquet(*[f"{path}/run={n}" for n in runs])


def current_summaries(changelog: DataFrame, id_col: str) -> DataFrame:
    """Each id's row of its latest run."""
    values = F.struct(*[c for c in changelog.columns if c != id_col])
    return changelog.groupBy(id_col).agg(F.max_by(values, "run").alias("_row")).select(id_col, "_row.*")


def read_current_summaries(spark: SparkSession, out_dir: str, id_col: str) -> DataFrame | None:
    """Each id's current row with the ``run`` that wrote it, from the last snapshot and the runs after it; None before the first run."""
    runs = finished_runs(spark, f"{out_dir}/progress", DETAILS)
    if not runs:
        return None
    snapshots = committed_versions(spark, f"{out_dir}/snapshot")
    covered = snapshots[-1] if snapshots else 0
    path = f"{out_dir}/changelog"
    parts = [spark.read.option("basePath", path).parquet(*[f"{path}/run={n}" for n in runs if n > covered])] if runs[-1] > covered else []
    if covered:
        parts.append(spark.read.parquet(f"{out_dir}/snapshot/v={covered}"))
    return current_summaries(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), id_col)


def _write_run(spark: SparkSession, level: str, records: DataFrame, out_dir: str, run: int, genres_raw: DataFrame | None) -> None:
    """Write the parts of one run from its decoded records."""
    id_col = LEVEL_IDS[level]
    good, bad = split_records(records, DETAILS)
    fields = ("rating", "genreID") if level == "genre" else DETAIL_FIELDS
    rows = good.where(~F.col("deleted")).select("key", "ts", "partition", "seq", *fields, rating_value("rating").alias("rating_value"))
    counted, invalid = usable(rows, id_col)
    bad.unionByName(invalid).write.mode("overwrite").parquet(f"{out_dir}/quarantine/run={run}")
    if level != "genre":
        counted.write.mode("overwrite").parquet(f"{out_dir}/history/run={run}")
        counted = spark.read.parquet(f"{out_dir}/history/run={run}")

    gained = totals(counted, id_col, last_ts=True)
    before = read_current_summaries(spark, out_dir, id_col)
    if before is not None:
        before = before.select(
            id_col, F.col("ratingSum").alias("_sum_before"), F.col("numRatings").alias("_n_before"), F.col("lastRating").alias("_ts_before"))
        gained = gained.join(before, id_col, "left").select(
            id_col,
            (F.col("_sum") + F.coalesce("_sum_before", F.lit(0))).alias("_sum"),
            (F.col("numRatings") + F.coalesce("_n_before", F.lit(0))).alias("numRatings"),
            F.greatest("_last_ts", "_ts_before").alias("_last_ts"),
        )
    kept = gained.withColumns({"ratingSum": F.col("_sum"), "lastRating": F.col("_last_ts")})
    if level == "genre":
        out = name_groups_at_last_rating(kept, genre_versions(genres_raw), keep=("ratingSum", "lastRating"))
    else:
        out = kept.select("ratingSum", "lastRating", id_col, mean(), "numRatings")
    out.write.mode("overwrite").parquet(f"{out_dir}/changelog/run={run}")


def run_summary_increment(
    spark: SparkSession, level: str, details_raw: DataFrame, out_dir: str, genres_raw: DataFrame | None = None, snapshot_runs: int = SNAPSHOT_RUNS
) -> bool:
    """Add the new records of ``details_raw`` to one level's summaries; False if there are none.

    The genre level names its groups from ``genres_raw``.
    """
    if level == "genre" and genres_raw is None:
        raise ValueError("the genre summary needs genres_raw")
    id_col = LEVEL_IDS[level]
    run, new = take_new_records(spark, details_raw, f"{out_dir}/progress", DETAILS)
    if new.isEmpty():
        return False
    # Decoded once, for the quarantine and for the summary.
    records = decoded_records(read_records(details_raw, new), DETAIL_FIELDS).persist(StorageLevel.DISK_ONLY)
    try:
        _write_run(spark, level, records, out_dir, run, genres_raw)
    finally:
        records.unpersist()
    finish_run(spark, f"{out_dir}/progress", DETAILS, run)
    if run % snapshot_runs == 0:
        read_current_summaries(spark, out_dir, id_col).write.mode("overwrite").parquet(f"{out_dir}/snapshot/v={run}")
    return True
