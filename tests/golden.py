"""A hand-worked timeline of ratings, attribute changes and genre renames.

The records are made up for the tests. ``t`` is both the ts (seconds) and the
seq, all on partition 0. Expected outputs were worked out by hand from the
rules.
"""

from __future__ import annotations

import datetime
import json

BASE = datetime.datetime(2025, 3, 1, tzinfo=datetime.timezone.utc)


def at(t: int) -> datetime.datetime:
    return BASE + datetime.timedelta(seconds=t)


def _v(**kw):
    return json.dumps(kw)


GENRES = [
    (1, "g1", _v(genreID="g1", parentID="g0", position="1", genreName="Rock")),
    (2, "g2", _v(genreID="g2", parentID="g1", position="2", genreName="Jazz")),
    (20, "g2", _v(genreID="g2", parentID="g1", position="2", genreName="Blues")),
]
ATTRIBUTES = [
    (3, "s1", _v(songID="s1", albumID="al1", artistID="ar1", genreID="g1")),
    (4, "s2", _v(songID="s2", albumID="al1", artistID="ar2", genreID="g2")),
    (5, "s4", _v(songID="s4", albumID=None, artistID="ar2", genreID="g9")),
    (9, "s3", _v(songID="s3", albumID="al2", artistID="ar1", genreID="g1")),
    (12, "s1", _v(songID="s1", albumID="al2", artistID="ar1", genreID="g2")),
    (14, "s2", None),
]
RATINGS = [
    (6, "s1", _v(userID="u1", songID="s1", rating="5")),
    (7, "s2", _v(userID="u1", songID="s2", rating="2")),
    (8, "s3", _v(userID="u2", songID="s3", rating="4")),
    (10, "s3", _v(userID="u3", songID="s3", rating="3")),
    (11, "s1", _v(userID="u1", songID="s1", rating="5")),
    (13, "s1", _v(userID="u2", songID="s1", rating="1")),
    (15, "s2", _v(userID="u3", songID="s2", rating="2")),
    (16, "s4", _v(userID="u4", songID="s4", rating="+4")),
    (17, None, _v(userID="u5", songID="s1", rating="5")),
    (18, "s1", None),
    (19, "s3", _v(userID="u5", songID="s9", rating="2")),
]

# (t, albumID, artistID, genreID) of each enriched rating.
DETAILS = [
    (6, "al1", "ar1", "g1"),
    (7, "al1", "ar2", "g2"),
    (8, "UNKNOWN", "UNKNOWN", "UNKNOWN"),
    (10, "al2", "ar1", "g1"),
    (11, "al1", "ar1", "g1"),
    (13, "al2", "ar1", "g2"),
    (15, "UNKNOWN", "UNKNOWN", "UNKNOWN"),
    (16, None, "ar2", "g9"),
    (19, "al2", "ar1", "g1"),
]
GENRE_SUMMARY = {
    "g1": ("Rock", 3.75, 4),
    "g2": ("Jazz", 1.5, 2),
    "g9": ("UNKNOWN", 4.0, 1),
    "UNKNOWN": ("UNKNOWN", 3.0, 2),
}
# id -> (mean, count, history as t of each entry)
ARTIST_SUMMARY = {"ar1": (3.2, 5, [6, 10, 11, 13, 19]), "ar2": (3.0, 2, [7, 16]), "UNKNOWN": (3.0, 2, [8, 15])}
ALBUM_SUMMARY = {"al1": (4.0, 3, [6, 7, 11]), "al2": (2.0, 3, [10, 13, 19]), "UNKNOWN": (3.0, 2, [8, 15])}
AR1_RUNNING = [5.0, 4.0, 13 / 3, 3.5, 3.2]


def rows(records):
    return [(k, v, at(t), 0, t) for t, k, v in records]


def details_records():
    """The expected enrichment written back as a details topic."""
    by_t = {t: (k, json.loads(v)) for t, k, v in RATINGS if v is not None and k is not None}
    out = []
    for t, al, ar, g in DETAILS:
        k, r = by_t[t]
        out.append((t, k, json.dumps({**r, "albumID": al, "artistID": ar, "genreID": g})))
    return out
