"""Streaming jobs fed from folders: launching, renames, copies, late versions and quarantine."""

import datetime

import pytest
from pyspark.sql import functions as F
from encore.schemas import ATTRIBUTES, DETAILS, ENVELOPE, GENRES, RATINGS
from encore.streaming.charts import heavy_hitter_writer

T0 = datetime.datetime(2025, 4, 1)


def _arrive(spark, folder, *records):
    """Write made-up records (key, value, minute, seq) as one new file of a topic."""
    rows = [(key, value, T0 + datetime.timedelta(minutes=minute), 0, seq) for key, value, minute, seq in records]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def test_heavy_hitters_count_copies_once_with_bounded_state(spark, tmp_path):
    store = str(tmp_path / "store")
    write = heavy_hitter_writer(spark, store, 5)
    log = spark.range(300).select(F.lit(0).alias("partition"), F.col("id").alias("seq"),
                                  F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("songID"))
    write(log.where("seq < 200").union(log.where("seq < 50")), 0)
    for _ in range(2):
        write(log.where("seq >= 150"), 1)
    state = spark.read.parquet(f"{store}/partitions/batch_id=1").collect()
    assert [tuple(r) for r in state] == [(0, 299, 300)]
    counters = {r["songID"]: r["est_count"] for r in spark.read.parquet(f"{store}/summary/batch_id=1").collect()}
    assert len(counters) <= 5 and 100 <= counters["hot"] <= 150
