"""Every batch query against its brute-force statement, on sf0.01 and odd rows."""

import pytest

from encore.plans import changelogs, enrichment, histories, pipeline, summaries, topics
from tests import brute
from tests.compare import same_rows

AS_OF = 1744675200 * 1_000_000  # 2025-04-15T00:00:00Z in microseconds


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _decoded_expected(folder, table):
    return brute.decoded_rows(folder, table)


@pytest.mark.parametrize(
    "fn,table",
    [
        (topics.decoded_ratings, "rating_records"),
        (topics.decoded_attributes, "attribute_records"),
        (topics.decoded_genres, "genre_records"),
        (topics.decoded_details, "detail_records"),
    ],
)
def test_decoded(spark, folder, fn, table):
    same_rows(fn(spark, folder), _decoded_expected(folder, table))


def test_rejected_records(spark, folder):
    got = topics.rejected_records(spark, folder).drop("reason")
    same_rows(got, brute.rejected_rows(folder))
    reasons = topics.rejected_records(spark, folder).where("reason is null").count()
    assert reasons == 0


def test_topic_records(spark, folder):
    want = [(r["key"], r["value"], r["t"], r["partition"], r["seq"]) for r in brute.load(folder, "rating_records")]
    same_rows(topics.topic_records(spark, folder), want)


def test_typed_ratings(spark, folder):
    same_rows(topics.typed_ratings(spark, folder), brute.typed_ratings(folder))


def test_quarantine_counts(spark, folder):
    got = topics.quarantine_counts(spark, folder).selectExpr("topic", "kind", "unix_date(day)", "records")
    same_rows(got, brute.quarantine_counts(folder))


def test_key_field_mismatches(spark, folder):
    same_rows(topics.key_field_mismatches(spark, folder), brute.key_field_mismatches(folder))


def test_late_records(spark, folder):
    same_rows(topics.late_records(spark, folder), brute.late_records(folder))


def test_redelivered_records(spark, folder):
    same_rows(topics.redelivered_records(spark, folder), brute.redelivered_records(folder))


def test_current_tables(spark, folder):
    same_rows(changelogs.current_song_attributes(spark, folder), brute.current(folder, "attribute_records"))
    same_rows(changelogs.current_genres(spark, folder), brute.current(folder, "genre_records"))
    same_rows(changelogs.song_attributes_as_of(spark, folder), brute.current(folder, "attribute_records", AS_OF))


def test_version_histories(spark, folder):
    same_rows(
        changelogs.attribute_version_history(spark, folder),
        brute.intervals(folder, "attribute_records", ("songID", "albumID", "artistID", "genreID")),
    )
    same_rows(changelogs.genre_name_history(spark, folder), brute.intervals(folder, "genre_records", ("genreName", "parentID")))


def test_compacted_attribute_log(spark, folder):
    same_rows(changelogs.compacted_attribute_log(spark, folder), brute.compacted(folder))


def test_genre_ancestry_and_rollup(spark, folder):
    same_rows(changelogs.genre_ancestry(spark, folder), brute.ancestry(folder))
    same_rows(changelogs.genre_rollup_averages(spark, folder), brute.rollup(folder))


def test_details_with_genre_names(spark, folder):
    same_rows(changelogs.details_with_genre_names(spark, folder), brute.details_with_genre_names(folder))


def test_enrichment_variants(spark, folder):
    same_rows(enrichment.rating_details_snapshot(spark, folder), brute.rating_details_snapshot(folder))
    same_rows(enrichment.rating_version_links(spark, folder), brute.rating_version_links(folder))
    same_rows(enrichment.enrichment_drift(spark, folder), brute.enrichment_drift(folder))
    same_rows(enrichment.lookup_misses(spark, folder), brute.lookup_misses(folder))
    got = enrichment.daily_lookup_miss_share(spark, folder).selectExpr("unix_date(day)", "ratings", "misses", "miss_share")
    same_rows(got, brute.daily_lookup_miss_share(folder))


def test_lean_summaries_and_charts(spark, folder):
    for fn, col in ((summaries.artist_totals, "artistID"), (summaries.album_totals, "albumID"), (summaries.song_averages, "songID")):
        same_rows(fn(spark, folder), brute.lean(folder, col))
    songs = brute.lean(folder, "songID")
    same_rows(summaries.top_songs(spark, folder), brute.top(songs, 50, lambda r: (-r[1], -r[2], r[0].encode())))
    artists = brute.lean(folder, "artistID")
    same_rows(summaries.top_artists(spark, folder), brute.top(artists, 20, lambda r: (-r[2], -r[1], r[0].encode())))
    genres = brute.genre_averages(folder)
    same_rows(summaries.top_genres(spark, folder), brute.top(genres, 20, lambda r: (-r[3], -r[2], r[0].encode())))


def test_genre_variants(spark, folder):
    same_rows(summaries.genre_rating_histogram(spark, folder), brute.histogram(folder))
    got = summaries.daily_genre_averages(spark, folder).selectExpr("genreID", "unix_date(day)", "averageRating", "numRatings")
    same_rows(got, brute.daily_genre(folder))


def test_latest_rating_per_user_song(spark, folder):
    same_rows(summaries.latest_rating_per_user_song(spark, folder), brute.latest_per_user_song(folder))


def test_history_entries(spark, folder):
    same_rows(histories.artist_history_entries(spark, folder), brute.history_entries(folder, "artistID"))
    same_rows(histories.album_history_entries(spark, folder), brute.history_entries(folder, "albumID"))


def test_running_means(spark, folder):
    same_rows(histories.running_means(spark, folder), brute.running_means(folder))


def test_ratings_to_summaries(spark, folder):
    same_rows(pipeline.ratings_to_summaries(spark, folder), brute.ratings_to_summaries(folder))


def test_summary_json_round_trips(spark, folder):
    import json

    for enc, dec, id_col, cols in (
        (pipeline.album_summaries_json, summaries.album_averages, "albumID", ("albumID", "averageRating", "numRatings", "songs")),
        (pipeline.artist_summaries_json, summaries.artist_averages, "artistID", ("artistID", "averageRating", "numRatings", "songs")),
        (pipeline.genre_summaries_json, summaries.genre_averages, "genreID", ("name", "averageRating", "numRatings")),
    ):
        want = {r[id_col]: r for r in dec(spark, folder).collect()}
        got = enc(spark, folder).collect()
        assert len(got) == len(want)
        for r in got:
            v = json.loads(r["value"])
            assert list(v) == list(cols)
            w = want[r["key"]]
            assert v["averageRating"] == w["averageRating"] and v["numRatings"] == w["numRatings"]
            if "songs" in v:
                assert [tuple(e.values()) for e in v["songs"]] == [tuple(e) for e in w["songs"]]
            else:
                assert v["name"] == w["name"]


def test_details_json_round_trips(spark, folder):
    from encore.schemas import DETAIL_FIELDS
    from encore.sources.codec import decode_with_reason

    enc = topics.details_json(spark, folder)
    back = decode_with_reason(enc, DETAIL_FIELDS).select("partition", "seq", "reason", "deleted", *DETAIL_FIELDS)
    assert back.where("reason is not null").count() == 0
    want = [(r[2], r[3], r[4], *r[5:]) for r in brute.decoded_rows(folder, "detail_records")]
    same_rows(back.drop("reason"), want)


def test_user_rating_summary(spark, folder):
    same_rows(summaries.user_rating_summary(spark, folder), brute.user_rating_summary(folder))


def test_sketches_within_their_bounds(spark, folder):
    from collections import defaultdict

    from encore.plans import sketches

    raters, values = defaultdict(set), defaultdict(list)
    counts = defaultdict(int)
    for r in brute.usable_details(folder, "albumID"):
        counts[r["albumID"]] += 1
        if r["userID"] is not None:
            raters[r["albumID"]].add(r["userID"])
    for r in brute.usable_details(folder, "artistID"):
        values[r["artistID"]].append(r["rv"])
    got = sketches.approx_distinct_raters_by_album(spark, folder).collect()
    assert {r["albumID"] for r in got} == set(counts)
    for r in got:
        n = len(raters[r["albumID"]])
        assert r["numRatings"] == counts[r["albumID"]]
        assert abs(r["raters"] - n) <= max(0.05 * n, 1), (r, n)
    med = sketches.approx_median_rating_by_artist(spark, folder).collect()
    assert {r["artistID"] for r in med} == set(values)
    for r in med:
        vs = values[r["artistID"]]
        n, m = len(vs), r["median_rating"]
        assert r["numRatings"] == n and m in vs
        assert sum(v <= m for v in vs) >= 0.49 * n and sum(v >= m for v in vs) >= 0.49 * n
