"""Approximate summaries with fixed-size, mergeable sketches.

Each sketch is built map-side and merged after the shuffle, so memory per
group stays fixed however many ratings a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.catalog import raw_topic
from encore.plans.summaries import counted_ratings
from encore.schemas import DETAILS

# 2^14 buckets: a relative standard deviation below 1%. The sketch of a small group stays small.
SKETCH_BITS = 14
# Quantile sketch accuracy: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10_000


def _counted(spark: SparkSession, source_dir: str, id_col: str, cols) -> DataFrame:
    return counted_ratings(raw_topic(spark, source_dir, DETAILS), id_col, *cols)


def approx_distinct_raters_by_album(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact rating count and estimated distinct raters per album."""
    d = _counted(spark, source_dir, "albumID", ["userID"])
    return d.groupBy("albumID").agg(
        F.count(F.lit(1)).alias("numRatings"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("userID", SKETCH_BITS)), F.lit(0)).cast("long").alias("raters"),
    )


def approx_median_rating_by_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact rating count and approximate median rating per artist."""
    d = _counted(spark, source_dir, "artistID", ["rating_value"])
    return d.groupBy("artistID").agg(
        F.count(F.lit(1)).alias("numRatings"),
        F.percentile_approx("rating_value", 0.5, QUANTILE_ACCURACY).cast("int").alias("median_rating"),
    )
