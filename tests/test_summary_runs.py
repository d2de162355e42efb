"""Summaries kept current in runs: late records, copies, stopped and repeated runs."""

import pytest
from pyspark.sql import functions as F

from encore.plans import summaries
from encore.plans.catalog import raw_topic
from encore.plans.summary_runs import LEVEL_IDS, current_summaries, read_runs, run_summary_increment
from encore.schemas import DETAILS, GENRES
from tests.compare import rows_of

WHOLE = {"genre": summaries.genre_averages, "artist": summaries.artist_totals, "album": summaries.album_totals}


@pytest.mark.parametrize("level", sorted(LEVEL_IDS))
def test_runs_end_at_the_whole_summary(spark, odd, level, tmp_path):
    out, id_col = str(tmp_path / level), LEVEL_IDS[level]
    details, genres = raw_topic(spark, odd, DETAILS), raw_topic(spark, odd, GENRES)
    first = details.where(F.col("seq") % 3 == 0)
    assert run_summary_increment(spark, level, first, out, genres)
    assert not run_summary_increment(spark, level, first, out, genres)
    # A run that stopped after its parts were written, but before it was marked as finished.
    spark.range(3).write.parquet(f"{out}/changelog/run=2")
    assert run_summary_increment(spark, level, details, out, genres)
    log = read_runs(spark, out, "changelog")
    whole = WHOLE[level](spark, odd)
    assert rows_of(current_summaries(log, id_col).select(*whole.columns)) == rows_of(whole)
    assert log.groupBy(id_col, "run").count().where("count > 1").isEmpty()

    rows, bad = summaries.detail_rows(details)
    counted, invalid = summaries.usable(rows, id_col)
    places = ["partition", "seq", "reason"]
    assert rows_of(read_runs(spark, out, "quarantine").select(*places)) == rows_of(bad.unionByName(invalid).select(*places))
    if level != "genre":
        assert rows_of(read_runs(spark, out, "history").select(*counted.columns)) == rows_of(counted)


@pytest.mark.parametrize("level", ["genre", "album"])
def test_a_run_reads_each_new_record_once(spark, odd, level, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def seen(value):
        read.add(1)
        return value

    details = raw_topic(spark, odd, DETAILS).withColumn("value", F.udf(seen, "string")("value"))
    assert run_summary_increment(spark, level, details, str(tmp_path), raw_topic(spark, odd, GENRES))
    assert read.value == details.count()
