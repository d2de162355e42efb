"""Daily views, history pages, the replay check and incremental runs, against plain Python."""

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from encore.plans import enrichment, histories, incremental, replay, summaries
from encore.plans.catalog import keyed_versions, raw_topic
from encore.schemas import ATTRIBUTES, DETAILS, RATINGS
from tests.compare import rows_of


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _counted(spark, folder, col):
    rows, _ = summaries.detail_rows(raw_topic(spark, folder, DETAILS))
    return [(r[col], r["ts"].date(), r["rating_value"]) for r in summaries.usable(rows, col)[0].collect()]


def test_song_rating_trend(spark, folder):
    days = defaultdict(list)
    for song, day, value in _counted(spark, folder, "songID"):
        days[song, day].append(value)
    got = {(r["songID"], r["day"]): r for r in summaries.song_rating_trend(spark, folder).collect()}
    assert got.keys() == days.keys()
    for (song, day), values in days.items():
        week = [v for k in range(7) for v in days.get((song, day - datetime.timedelta(days=k)), [])]
        r = got[song, day]
        assert (r["numRatings"], r["averageRating"], r["trailing_mean"]) == (len(values), sum(values) / len(values), sum(week) / len(week))


def test_genre_popularity_by_day(spark, folder):
    got = summaries.genre_popularity_by_day(spark, folder).collect()
    counts = defaultdict(list)
    for genre, day, value in _counted(spark, folder, "genreID"):
        counts[day, genre].append(value)
    assert {(r["day"], r["genreID"]): r["numRatings"] for r in got} == {k: len(v) for k, v in counts.items()}
    by_day = defaultdict(list)
    for r in got:
        by_day[r["day"]].append(r)
    for rows in by_day.values():
        want = sorted(rows, key=lambda r: (-r["numRatings"], -r["averageRating"], r["genreID"].encode()))
        assert [r["rank"] for r in want] == list(range(1, len(rows) + 1))
    last = summaries.genre_averages(spark, folder).collect()
    names = {}
    for r in sorted(got, key=lambda r: r["day"]):
        names[r["genreID"]] = r["name"]
    assert names == {r["genreID"]: r["name"] for r in last}


def test_history_pages_join_to_whole_histories(spark, folder, tmp_path):
    entries = histories.artist_history_entries(spark, folder).checkpoint()
    pages = defaultdict(list)
    for r in histories.history_pages(entries, 7).collect():
        pages[r["artistID"]].append((r["page"], r["pages"], r["songs"]))
    for r in summaries.artist_averages(spark, folder).collect():
        own = sorted(pages.pop(r["artistID"]), key=lambda p: p[0])
        assert [p[0] for p in own] == list(range(1, own[0][1] + 1))
        assert all(len(p[2]) == 7 for p in own[:-1])
        assert [s for p in own for s in p[2]] == r["songs"]
    assert not pages
    histories.write_history_pages(entries, str(tmp_path / "pages"), 7)
    artist = entries.first()["artistID"]
    assert histories.read_history_page(spark, str(tmp_path / "pages"), artist, 1).count() == 1
    assert histories.read_history_page(spark, str(tmp_path / "pages"), artist, 10**6).count() == 0


def test_replay_check(spark, folder):
    ids = ("albumID", "artistID", "genreID")
    links = {(r["partition"], r["seq"]): (r["version_partition"], r["version_seq"]) for r in enrichment.rating_version_links(spark, folder).collect()}
    expected = {(r["partition"], r["seq"]): r for r in enrichment.rating_details(spark, folder).collect()}
    published = {(r["partition"], r["seq"]): tuple(r[c] for c in ids) for r in spark.read.parquet(f"{folder}/published_details.parquet").collect()}
    versions = defaultdict(list)
    place = {}
    for r in keyed_versions(raw_topic(spark, folder, ATTRIBUTES), ATTRIBUTES)[0].collect():
        place[r["partition"], r["seq"]] = (r["ts"], r["partition"], r["seq"])
        if not r["deleted"]:
            versions[r["key"]].append((place[r["partition"], r["seq"]], tuple(r[c] for c in ids)))
    want = {}
    for at in expected.keys() | published.keys():
        e, p = expected.get(at), published.get(at)
        if p is None:
            want[at] = "missing"
        elif e is None:
            want[at] = "extra"
        elif tuple(e[c] for c in ids) != p:
            used = place.get(links[at])
            old = used and any(order < used and v == p for order, v in versions[e["key"]])
            want[at] = "stale" if old or p == ("UNKNOWN",) * 3 else "wrong"
    got = replay.details_replay_check(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r["partition"], r["seq"]): r["finding"] for r in got} == want


def test_incremental_runs_lose_and_repeat_nothing(spark, sf001, tmp_path, monkeypatch):
    ratings, attributes = raw_topic(spark, sf001, RATINGS), raw_topic(spark, sf001, ATTRIBUTES)
    cut = ratings.agg(F.percentile_approx(F.unix_micros("ts"), 0.5)).first()[0]
    early = F.unix_micros("ts") <= cut
    late = early & (F.col("seq") % 30 == 0)
    run = lambda part: incremental.run_enrichment_increment(spark, part, attributes, str(tmp_path / "details"), str(tmp_path / "progress"))
    assert run(ratings.where(early & ~late))
    assert not run(ratings.where(early & ~late))

    # A run that stops before it is marked as finished; the next one sees more records.
    with monkeypatch.context() as m:
        m.setattr(type(spark), "range", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
        with pytest.raises(RuntimeError):
            run(ratings.where(early))
    assert run(ratings)
    assert not run(ratings)
    stored = spark.read.parquet(str(tmp_path / "details")).drop("run")
    assert rows_of(stored) == rows_of(enrichment.rating_details(spark, sf001).select(*stored.columns))
