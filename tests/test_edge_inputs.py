"""Decoding and rating validation on edge inputs built here."""

import datetime

import pytest
from pyspark.sql import functions as F

from encore.functions.columns import rating_value, utc_day
from encore.schemas import ENVELOPE
from encore.sources.codec import decode_with_reason, encode
from encore.sources.topics import kafka_envelope

FIELDS = ("a", "b")
TS = datetime.datetime(2025, 3, 1, tzinfo=datetime.timezone.utc)

# (raw value, expected: None for malformed, else (deleted, a, b)). The values,
# many deliberately broken, are made up for the test.
CASES = [
    (None, (True, None, None)),
    ("null", (True, None, None)),
    ("", None),
    ("   ", None),
    ("{}", (False, None, None)),
    ('{"a":5,"b":true}', (False, "5", "true")),
    ('{"a":4.50}', (False, "4.5", None)),
    ('{"a":"1","x":1}', None),
    ('{"A":"1"}', None),
    ('{"a":{"z":1}}', None),
    ('{"a":[1]}', None),
    ('{"a":{"z":1,"z":2}}', None),
    ('{"a":[{"z":1,"z":2}]}', None),
    ('{"a":"{x","b":{"z":1,"z":2}}', None),
    ('{"a":"{\\"z\\":1}","b":"[x"}', (False, '{"z":1}', "[x")),
    ('{"a":"{x"}', (False, "{x", None)),
    ('{"a":"[1]"}', (False, "[1]", None)),
    ("{'a':'1'}", None),
    ('[{"a":"1"}]', None),
    ('{"a":', None),
    ('{"a":"1","a":"2"}', (False, "2", None)),
    ('{"a":"1"} junk', (False, "1", None)),
    (' {"a":"1"}', (False, "1", None)),
    ('{"a":null,"b":"x"}', (False, None, "x")),
    ('{"a":NaN}', None),
    ('{"a":007}', None),
    ('"text"', None),
    ("5", None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [("k", v, TS, 0, i) for i, (v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, ENVELOPE)
    return {r["seq"]: r for r in decode_with_reason(df, FIELDS).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decoding(decoded, i):
    r = decoded[i]
    want = CASES[i][1]
    if want is None:
        assert r["reason"] is not None, CASES[i][0]
    else:
        assert r["reason"] is None, (CASES[i][0], r["reason"])
        assert (r["deleted"], r["a"], r["b"]) == want


# Rating texts made up for the test, with the integer each should give.
RATINGS = [
    ("5", 5), ("+4", 4), ("-1", -1), ("007", 7), ("0", 0), ("10", 10), ("-2147483648", -(2**31)),
    (" 5", None), ("5\n", None), ("4.5", None), ("", None), ("abc", None), ("true", None),
    ("2147483648", None), (None, None), ("٥", None), ("+", None), ("+-4", None), ("5 ", None),
]


def test_rating_values(spark):
    df = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(RATINGS)], "i int, rating string")
    got = {r["i"]: r["v"] for r in df.select("i", rating_value("rating").alias("v")).collect()}
    assert got == {i: v for i, (_, v) in enumerate(RATINGS)}


def test_encoding_round_trip(spark):
    rows = [("x", None, False), ('q"uote\\ é \t', "", False), (None, None, True)]
    df = spark.createDataFrame(rows, "a string, b string, deleted boolean")
    enc = df.select("a", "b", "deleted", encode(df, FIELDS).alias("value"))
    back = enc.select(
        "a", "b", "deleted", "value",
        F.from_json("value", "a string, b string").alias("j"),
    ).collect()
    for r in back:
        if r["deleted"]:
            assert r["value"] is None
        else:
            assert '"b":null' in r["value"].replace(" ", "") or r["b"] is not None
            assert (r["j"]["a"], r["j"]["b"]) == (r["a"], r["b"])


def test_kafka_envelope(spark):
    # A Kafka-shaped row, made up for the test: binary key and value.
    df = spark.createDataFrame(
        [(bytearray(b"s1"), bytearray(b'{"a":"1"}'), "songs", 3, 42, TS, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    r = kafka_envelope(df).collect()[0]
    assert (r["key"], r["value"], r["partition"], r["seq"]) == ("s1", '{"a":"1"}', 3, 42)


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime.datetime(2025, 3, 1, 23, 30, tzinfo=datetime.timezone.utc),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_day("ts")).collect()[0][0] == datetime.date(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
