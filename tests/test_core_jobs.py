"""Enrichment and the genre, artist and album summaries against brute force."""

import pytest

from encore.plans import enrichment, summaries
from tests import brute
from tests.compare import same_rows


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_rating_details(spark, folder):
    same_rows(enrichment.rating_details(spark, folder), brute.rating_details(folder))


def test_genre_averages(spark, folder):
    same_rows(summaries.genre_averages(spark, folder), brute.genre_averages(folder))


def test_artist_averages(spark, folder):
    same_rows(summaries.artist_averages(spark, folder), brute.history_summary(folder, "artistID"))


def test_album_averages(spark, folder):
    same_rows(summaries.album_averages(spark, folder), brute.history_summary(folder, "albumID"))


def test_album_averages_as_shipped(spark, folder):
    same_rows(
        summaries.album_averages_as_shipped(spark, folder),
        brute.history_summary(folder, "albumID", artist_slot="albumID"),
    )
