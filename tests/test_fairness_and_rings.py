"""Fair song ratings against a dense solver, rings of users against plain Python."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from encore.plans.fairness import fair_ratings, fair_song_ratings
from encore.plans.rings import rating_rings, rings_of
from tests import brute
from tests.compare import same_rows

RATED = "userID string, songID string, rating_value int"
TIMED = "userID string, songID string, rating_value int, ts timestamp"


def _solved(rows, damping=10.0):
    users, songs = ({k: i for i, k in enumerate(sorted({r[c] for r in rows}))} for c in (0, 1))
    values = np.array([r[2] for r in rows], float)
    design = np.zeros((len(rows), len(songs) + len(users)))
    for i, (user, song, _) in enumerate(rows):
        design[i, songs[song]] = design[i, len(songs) + users[user]] = 1
    effects = np.linalg.solve(design.T @ design + damping * np.eye(design.shape[1]), design.T @ (values - values.mean()))
    return {s: (int(design[:, i].sum()), values[design[:, i] == 1].mean(), values.mean() + effects[i]) for s, i in songs.items()}


def _same_ratings(found, want):
    found = {r.songID: (r.numRatings, r.averageRating, r.fair_rating) for r in found.collect()}
    assert found.keys() == want.keys()
    for song, numbers in want.items():
        assert found[song] == pytest.approx(numbers, abs=1e-8), song


def test_fair_ratings_of_the_odd_table(spark, odd):
    rows = [(u, s, v) for u, s, v, _, _ in brute.latest_per_user_song(odd) if 1 <= v <= 5]
    _same_ratings(fair_song_ratings(spark, odd), _solved(rows))


def test_a_harsh_user_does_not_mark_a_song_down(spark):
    rows = [("harsh", f"s{i}", 1) for i in range(30)] + [("kind", f"s{i}", 5) for i in range(1, 30)] + [("kind", "t", 5), ("x", "t", 9)]
    found = fair_ratings(spark.createDataFrame(rows, RATED), damping=0.5)
    _same_ratings(found, _solved(rows[:-1], 0.5))
    by_song = {r.songID: r.fair_rating for r in found.collect()}
    assert by_song["t"] - by_song["s0"] < 1.5


def test_fair_ratings_without_ratings_or_differences(spark):
    assert fair_ratings(spark.createDataFrame([], RATED)).count() == 0
    same_rows(fair_ratings(spark.createDataFrame([("u", "s", 4), ("v", "s", 4)], RATED)), [("s", 2, 4.0, 4.0)])


def _rings(rows, least_songs=3, hours=24):
    """``rows``: (user, song, value, microseconds)."""
    by_song, agreed = defaultdict(list), defaultdict(set)
    for user, song, value, at in set(rows):
        by_song[song, value].append((user, at))
    for (song, _), found in by_song.items():
        for (u, s), (v, t) in combinations(found, 2):
            if u != v and abs(s - t) <= hours * 3_600_000_000:
                agreed[min(u, v), max(u, v)].add(song)
    ring = {}
    for (u, v), songs in agreed.items():
        if len(songs) >= least_songs:
            both = ring.get(u, {u}) | ring.get(v, {v})
            ring |= dict.fromkeys(both, both)
    return [(u, min(r), len(r)) for u, r in ring.items()]


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_rings_of_the_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = [(r["userID"], r["songID"], r["rv"], r["t"]) for r in brute.usable_details(folder, "userID") if r["songID"] is not None]
    same_rows(rating_rings(spark, folder), _rings(rows))
    same_rows(rating_rings(spark, folder, 1, 2), _rings(rows, 1, 2))


def test_rings_of_made_up_ratings(spark):
    # Ratings made up for this test: a few accounts share many songs, times lie at and beside the limit.
    start, rng = datetime(2025, 3, 1), np.random.default_rng(3)
    rows = [(f"u{rng.integers(25)}", f"s{int(rng.integers(12) ** 2 / 12)}", int(rng.integers(1, 4)), start + timedelta(hours=int(rng.integers(200)))) for _ in range(400)]
    rows += [(u, s, 5, start + timedelta(hours=h)) for s in "xyz" for u, h in (("edge", 0), ("at", 24), ("past", 49))]
    frame = spark.createDataFrame(rows, TIMED)
    plain = [(u, s, v, int((t - start).total_seconds()) * 1_000_000) for u, s, v, t in rows]
    for least_songs, hours in ((2, 5), (3, 24), (4, 24), (1, 0)):
        want = _rings(plain, least_songs, hours)
        assert want
        same_rows(rings_of(frame, least_songs, hours), want)
    assert rings_of(frame.limit(0)).count() == 0
