"""The hand-worked timeline, through every batch job of the chain."""

import pytest

from encore.plans.enrichment import rating_details_tables
from encore.plans.histories import running_means_of
from encore.plans.summaries import (
    album_averages_tables,
    artist_averages_tables,
    detail_rows,
    genre_averages_tables,
    usable,
)
from encore.schemas import ENVELOPE
from tests import golden


@pytest.fixture(scope="module")
def topics(spark):
    def df(records):
        return spark.createDataFrame(golden.rows(records), ENVELOPE)

    return {
        "ratings": df(golden.RATINGS),
        "attributes": df(golden.ATTRIBUTES),
        "genres": df(golden.GENRES),
        "details": df(golden.details_records()),
    }


def test_enrichment(topics):
    details, bad = rating_details_tables(topics["ratings"], topics["attributes"])
    got = sorted((r["seq"], r["albumID"], r["artistID"], r["genreID"]) for r in details.collect())
    assert got == golden.DETAILS
    assert bad.count() == 0


def test_genre_summary(topics):
    out, _ = genre_averages_tables(topics["details"], topics["genres"])
    got = {r["genreID"]: (r["name"], r["averageRating"], r["numRatings"]) for r in out.collect()}
    assert got == golden.GENRE_SUMMARY


def _history(df, id_col, seq_of):
    return {
        r[id_col]: (r["averageRating"], r["numRatings"], [seq_of[(e["userID"], e["songID"], e["rating"])].pop(0) for e in r["songs"]])
        for r in df.collect()
    }


def _seq_index():
    import json

    idx = {}
    for t, _, v in golden.details_records():
        d = json.loads(v)
        idx.setdefault((d["userID"], d["songID"], d["rating"]), []).append(t)
    return idx


def test_artist_and_album_histories(topics):
    artists, _ = artist_averages_tables(topics["details"])
    got = _history(artists, "artistID", _seq_index())
    assert {k: (round(a, 12), n, h) for k, (a, n, h) in got.items()} == {
        k: (round(a, 12), n, h) for k, (a, n, h) in golden.ARTIST_SUMMARY.items()
    }
    albums, _ = album_averages_tables(topics["details"])
    assert _history(albums, "albumID", _seq_index()) == golden.ALBUM_SUMMARY
    al1 = [r for r in albums.collect() if r["albumID"] == "al1"][0]
    assert [e["artistID"] for e in al1["songs"]] == ["ar1", "ar2", "ar1"]
    shipped, _ = album_averages_tables(topics["details"], album_id_as_artist=True)
    al1 = [r for r in shipped.collect() if r["albumID"] == "al1"][0]
    assert [e["artistID"] for e in al1["songs"]] == ["al1", "al1", "al1"]


def test_running_means(topics):
    rows, _ = detail_rows(topics["details"])
    counted, _ = usable(rows, None)
    means = running_means_of(counted).where("level = 'artist' AND id = 'ar1'").orderBy("running_count")
    got = [round(r["running_mean"], 12) for r in means.collect()]
    assert got == [round(x, 12) for x in golden.AR1_RUNNING]


def test_fail_mode_raises_on_malformed(spark, topics):
    # A single-quoted value, deliberately malformed and made up for the test.
    bad = spark.createDataFrame([("s1", "{'userID':'u'}", golden.at(30), 0, 30)], ENVELOPE)
    details, _ = rating_details_tables(topics["ratings"].unionByName(bad), topics["attributes"], on_error="fail")
    with pytest.raises(Exception, match="malformed record"):
        details.collect()
