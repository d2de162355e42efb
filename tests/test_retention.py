"""Retention by week against its SQL statement, on the given tables and on made-up ratings."""

import datetime

import duckdb
import pytest

from encore.plans.catalog import raw_topic
from encore.plans.retention import RETENTION_SQL, rater_retention, retention
from encore.plans.summaries import counted_ratings
from encore.schemas import DETAILS
from tests.compare import rows_of


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_retention_against_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("ratings", counted_ratings(raw_topic(spark, folder, DETAILS), "userID", "ts").selectExpr("userID AS user_id", "ts").toArrow())
    want = con.sql(RETENTION_SQL).fetchall()
    got = rater_retention(spark, folder)
    assert rows_of(got) == sorted(((*r[:4], round(r[4], 12)) for r in want), key=repr)
    assert got.where("weeks_later = 0 AND active_share != 1").isEmpty()


def test_weeks_without_ratings(spark):
    days = [("a", 2), ("a", 3), ("b", 3), ("a", 24), (None, 40)]  # the 3rd of March 2025 is a Monday
    rows = spark.createDataFrame([(u, datetime.datetime(2025, 3, 1) + datetime.timedelta(days=d - 1)) for u, d in days], "userID string, ts timestamp")
    got = [tuple(r)[1:] for r in retention(rows).orderBy("cohort", "weeks_later").collect()]
    assert got == [(0, 1, 1, 1.0), (1, 1, 1, 1.0), (2, 1, 0, 0.0), (3, 1, 0, 0.0), (4, 1, 1, 1.0), (0, 1, 1, 1.0), (1, 1, 0, 0.0), (2, 1, 0, 0.0), (3, 1, 0, 0.0)]
    assert retention(rows.where("false")).count() == 0
