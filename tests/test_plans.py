"""Physical plans of the batch jobs: built-in operators, pruned scans."""

import pytest

from encore.plans import enrichment, summaries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [enrichment.rating_details_snapshot, summaries.genre_averages, summaries.artist_averages, summaries.album_totals]
)
def test_no_python_in_batch_plans(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node


def test_as_of_filter_reaches_the_scan(spark, sf01):
    plan = _plan(summaries.genre_averages_as_of(spark, sf01))
    assert "PushedFilters: [IsNotNull(ts), LessThanOrEqual(ts," in plan


def test_compaction_reads_only_the_envelope(spark, sf01):
    from encore.plans.changelogs import compacted_attribute_log

    plan = _plan(compacted_attribute_log(spark, sf01))
    assert "ReadSchema: struct<key:string,value:string,ts:timestamp,partition:int,seq:bigint>" in plan


def test_hot_rating_key_is_cut_into_pieces(spark, sf01, monkeypatch):
    """No join compares ratings with versions, and no task gets all ratings of a busy song; rows are unchanged."""
    from encore.operators import carry
    from tests.compare import rows_of

    whole = enrichment.rating_details(spark, sf01)
    want = rows_of(whole)
    assert "Join" not in _plan(whole)
    found = []
    cut = carry.busy_keys
    monkeypatch.setattr(enrichment, "busy_keys", lambda rows: found.extend(cut(rows, pieces=100, least=50)) or found)
    got = enrichment.rating_details(spark, sf01)
    assert rows_of(got) == want
    hot = max(found, key=lambda f: len(f[1]))
    times = whole.where(whole.key == hot[0]).selectExpr(f"size(filter(array({','.join(f'{t}L' for t in hot[1])}), x -> x <= unix_micros(ts))) AS piece")
    assert len(hot[1]) >= 5
    assert max(r["count"] for r in times.groupBy("piece").count().collect()) < 2.5 * len(want) / 100
