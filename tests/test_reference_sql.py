"""Batch queries against their DuckDB statements."""

import os

import duckdb
import pytest

from encore.plans import changelogs, enrichment, histories, pipeline, summaries, topics
from encore.plans.reference_sql import BY_QUERY
from tests.compare import _norm

JOBS = {
    "decoded_ratings": topics.decoded_ratings,
    "decoded_attributes": topics.decoded_attributes,
    "decoded_genres": topics.decoded_genres,
    "decoded_details": topics.decoded_details,
    "rejected_records": topics.rejected_records,
    "typed_ratings": topics.typed_ratings,
    "topic_records": topics.topic_records,
    "compacted_attribute_log": changelogs.compacted_attribute_log,
    "late_records": topics.late_records,
    "redelivered_records": topics.redelivered_records,
    "current_song_attributes": changelogs.current_song_attributes,
    "current_genres": changelogs.current_genres,
    "attribute_version_history": changelogs.attribute_version_history,
    "genre_name_history": changelogs.genre_name_history,
    "key_field_mismatches": topics.key_field_mismatches,
    "rating_details": enrichment.rating_details,
    "rating_version_links": enrichment.rating_version_links,
    "lookup_misses": enrichment.lookup_misses,
    "daily_lookup_miss_share": enrichment.daily_lookup_miss_share,
    "rating_details_snapshot": enrichment.rating_details_snapshot,
    "enrichment_drift": enrichment.enrichment_drift,
    "artist_totals": summaries.artist_totals,
    "album_totals": summaries.album_totals,
    "song_averages": summaries.song_averages,
    "genre_averages": summaries.genre_averages,
    "genre_rating_histogram": summaries.genre_rating_histogram,
    "daily_genre_averages": summaries.daily_genre_averages,
    "latest_rating_per_user_song": summaries.latest_rating_per_user_song,
    "top_songs": summaries.top_songs,
    "top_artists": summaries.top_artists,
    "top_genres": summaries.top_genres,
    "artist_history_entries": histories.artist_history_entries,
    "album_history_entries": histories.album_history_entries,
    "running_means": histories.running_means,
    "quarantine_counts": topics.quarantine_counts,
    "details_with_genre_names": changelogs.details_with_genre_names,
    "user_rating_summary": summaries.user_rating_summary,
    "genre_ancestry": changelogs.genre_ancestry,
    "genre_rollup_averages": changelogs.genre_rollup_averages,
    "song_attributes_as_of": changelogs.song_attributes_as_of,
    "genre_averages_as_of": summaries.genre_averages_as_of,
    "genre_averages_current_names": summaries.genre_averages_current_names,
    "ratings_to_summaries": pipeline.ratings_to_summaries,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_con(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("rating_records", "attribute_records", "genre_records", "detail_records"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def _day(v):
    import datetime

    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return (v - datetime.date(1970, 1, 1)).days
    return _norm(v)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, folder_and_con, name):
    folder, con = folder_and_con
    got = sorted((tuple(_day(x) for x in r) for r in JOBS[name](spark, folder).collect()), key=repr)
    want = sorted((tuple(_day(x) for x in r) for r in con.sql(BY_QUERY[name]).fetchall()), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
