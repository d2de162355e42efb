"""What repeated runs read and write: new records only, changed parts only, the last snapshot only. All records are made up."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from encore.operators.changelog import latest_by_key
from encore.plans import summaries
from encore.plans.catalog import raw_topic
from encore.plans.incremental import finish_run, offsets_near, read_records, take_new_records
from encore.plans.summary_runs import current_summaries, read_current_summaries, read_runs, run_summary_increment
from encore.schemas import ATTRIBUTE_FIELDS, DETAILS, ENVELOPE
from encore.streaming.upserts import current_parts, current_rows, merge_increment, read_current
from tests.compare import rows_of

T0 = datetime.datetime(2025, 4, 1)


def _log(spark, folder, places):
    rows = [("k", f"v{p}-{s}", T0, p, s) for p, s in places]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).sortWithinPartitions("seq").write.mode("append").option("parquet.block.size", 4096).parquet(folder)


def test_runs_take_gaps_and_read_few_old_records(spark, tmp_path):
    log, progress = str(tmp_path / "log"), str(tmp_path / "progress")
    old = [(p, s) for p in (0, 1) for s in range(0, 90_000, 3)]
    late = [(0, 4), (1, 32_768), (1, 90_001), (0, 90_000)]
    _log(spark, log, old)
    run, new = take_new_records(spark, spark.read.parquet(log), progress, "r")
    assert (run, new.count()) == (1, len(old))
    finish_run(spark, progress, "r", run)
    _log(spark, log, late + old[:50])
    raw = spark.read.parquet(log)
    run, new = take_new_records(spark, raw, progress, "r")
    assert run == 2 and rows_of(new) == rows_of(spark.createDataFrame(late, "partition int, seq long"))
    assert rows_of(read_records(raw, new).select("value").distinct()) == sorted((f"v{p}-{s}",) for p, s in late)
    near = raw.where(offsets_near(new))
    assert near.count() < 100
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan and "GreaterThanOrEqual(seq" in plan
    finish_run(spark, progress, "r", run)
    assert take_new_records(spark, raw, progress, "r")[1].isEmpty()


def _versions(spark, *rows):
    return spark.createDataFrame([(k, T0 + datetime.timedelta(minutes=m), 0, m, gone, *[k] * 4) for k, m, gone in rows],
                                 "key string, ts timestamp, partition int, seq long, deleted boolean, " + ", ".join(f"{f} string" for f in ATTRIBUTE_FIELDS))


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_merges_write_only_touched_parts(spark, tmp_path):
    table = str(tmp_path / "table")
    first = _versions(spark, *[(f"k{i}", 10, False) for i in range(100)])
    later = _versions(spark, ("k1", 20, False), ("k2", 5, False), ("k3", 20, True), ("new", 1, False))
    merge_increment(spark, table, first, 1, parts=16)
    before = _files(f"{table}/rows/v=1")
    for _ in range(2):  # the second time is a replay
        merge_increment(spark, table, later, 2, parts=16)
        parts = current_parts(spark, table)
        assert len(parts) == 16 and 1 <= sum(v == 2 for v in parts.values()) <= 4
        assert _files(f"{table}/rows/v=1") == before
        want = latest_by_key(first.unionByName(later), ATTRIBUTE_FIELDS)
        assert rows_of(current_rows(read_current(spark, table))) == rows_of(current_rows(want))
    assert rows_of(current_rows(read_current(spark, table, 1))) == rows_of(current_rows(latest_by_key(first, ATTRIBUTE_FIELDS)))
    assert read_current(spark, str(tmp_path / "none")) is None


@pytest.mark.parametrize("every", [1, 2])
def test_snapshots_stand_for_the_runs_before_them(spark, odd, tmp_path, every):
    out, details = str(tmp_path / "artist"), raw_topic(spark, odd, DETAILS)
    for n in range(1, 4):
        run_summary_increment(spark, "artist", details.where(F.col("seq") % 3 < n), out, snapshot_runs=every)
    got = read_current_summaries(spark, out, "artistID")
    whole = summaries.artist_totals(spark, odd)
    assert rows_of(got.select(*whole.columns)) == rows_of(whole)
    assert rows_of(got) == rows_of(current_summaries(read_runs(spark, out, "changelog"), "artistID").select(*got.columns))
    read = {f.split("/artist/")[1].split("/part-")[0] for f in got.inputFiles()}
    assert read == ({"snapshot/v=3"} if every == 1 else {"snapshot/v=2", "changelog/run=3"})


def test_progress_grows_with_the_records_and_not_with_gaps(spark, tmp_path):
    progress = str(tmp_path / "progress")
    log = spark.range(3000).selectExpr("0 AS partition", "id * 1000003 AS seq")
    for n in (2000, 3000):
        run, new = take_new_records(spark, log.where(F.col("seq") < n * 1_000_003), progress, "r")
        assert new.count() == (2000 if n == 2000 else 1000)
        finish_run(spark, progress, "r", run)
    assert sum(os.path.getsize(f) for f in _files(progress)) < 100 * 3000
