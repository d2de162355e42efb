"""The carrying as-of lookup against a direct search, with busy keys cut into pieces."""

import datetime
import random

import pytest

from encore.operators.carry import busy_keys, carry_last_version

START = datetime.datetime(2025, 3, 1, tzinfo=datetime.timezone.utc)


def at(second):
    return START + datetime.timedelta(seconds=second)


def made(seed=4):
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", "c", "d"]
    versions = [(rnd.choice(keys[:-1]), rnd.randint(0, 300), i % 3, i, rnd.random() < 0.1, rnd.choice([None, "x", "y"])) for i in range(300)]
    events = [(rnd.choice(keys[1:]), rnd.randint(-20, 320), i, None if i % 7 else "kept") for i in range(1500)]
    return versions, events


@pytest.mark.parametrize("pieces", [1, 8, 60])
def test_last_version_before_each_event(spark, pieces):
    versions, events = made()
    v = spark.createDataFrame([(k, at(t), *rest) for k, t, *rest in versions], "key string, ts timestamp, partition int, seq long, deleted boolean, albumID string")
    e = spark.createDataFrame([(k, at(t), *rest) for k, t, *rest in events], "key string, ts timestamp, id long, version string")
    busy = busy_keys(e.select("key", "ts"), pieces, least=10)
    assert [k for k, _ in busy if k == "hot"] == ["hot"] * (pieces > 1)
    got = {r["id"]: tuple(r)[3:] for r in carry_last_version(e, v, ["albumID"], busy).collect()}
    assert len(got) == len(events)
    for key, t, i, kept in events:
        before = [x for x in versions if x[0] == key and x[1] <= t]
        last = max(before, key=lambda x: x[1:4])[2:] if before else (None,) * 4
        assert got[i] == (kept, *last)


def test_no_versions_or_events(spark):
    v = spark.createDataFrame([], "key string, ts timestamp, partition int, seq long, deleted boolean, albumID string")
    e = spark.createDataFrame([("a", at(1), 1)], "key string, ts timestamp, id long")
    assert [tuple(r)[2:] for r in carry_last_version(e, v, ["albumID"]).collect()] == [(1, None, None, None, None)]
    assert carry_last_version(e.where("false"), v, ["albumID"]).count() == 0
    assert busy_keys(e.where("false").select("key", "ts")) == []
