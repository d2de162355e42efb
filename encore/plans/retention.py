"""How many users go on rating songs in the weeks after their first rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import utc_day
from encore.plans.catalog import raw_topic
from encore.plans.summaries import counted_ratings
from encore.schemas import DETAILS

#: The same result in DuckDB's SQL, from a table ``ratings`` (user_id, ts) of the counted records.
RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS week FROM ratings WHERE user_id IS NOT NULL),
first AS (SELECT user_id, min(week) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS users FROM first GROUP BY cohort),
grid AS (
    SELECT cohort, users, unnest(range(0, ((SELECT max(week) FROM active) - cohort) // 7 + 1))::INTEGER AS weeks_later FROM sizes
), seen AS (SELECT cohort, (week - cohort) // 7 AS weeks_later, count(*) AS active_users FROM active JOIN first USING (user_id) GROUP BY ALL)
SELECT cohort, weeks_later, users, coalesce(active_users, 0) AS active_users, coalesce(active_users, 0) / users AS active_share
FROM grid LEFT JOIN seen USING (cohort, weeks_later)
"""


def retention(ratings: DataFrame) -> DataFrame:
    """Per cohort of users and week since its start, how many of them rated a song then.

    ``ratings`` has userID and ts. Weeks start on Monday, UTC. A cohort has all
    users whose earliest rating lies in its week. Weeks up to the last one with
    a rating are listed, those without active users too.
    """
    day = utc_day("ts")
    week = F.date_sub(day, F.weekday(day))
    active = ratings.where(F.col("userID").isNotNull()).select("userID", week.alias("week")).distinct()
    first = active.groupBy("userID").agg(F.min("week").alias("cohort"), F.collect_set("week").alias("weeks"))
    # A user has one entry per week, so these lists are short; counts are summed up before the shuffle.
    later = (F.datediff("week", "cohort") / 7).cast("int")
    counts = first.select("cohort", F.explode("weeks").alias("week")).groupBy("cohort", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_users"))
    last = counts.agg(F.max(F.date_add("cohort", F.col("weeks_later") * 7)).alias("last"))
    cohorts = counts.where("weeks_later = 0").select("cohort", F.col("active_users").alias("users")).crossJoin(F.broadcast(last))
    span = (F.datediff("last", "cohort") / 7).cast("int")
    grid = cohorts.select("cohort", "users", F.explode(F.sequence(F.lit(0), span)).alias("weeks_later"))
    found = F.coalesce("active_users", F.lit(0)).cast("long")
    return grid.join(counts, ["cohort", "weeks_later"], "left").select(
        "cohort", "weeks_later", "users", found.alias("active_users"), (found / F.col("users")).alias("active_share"))


def rater_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of the users in the detail topic."""
    return retention(counted_ratings(raw_topic(spark, source_dir, DETAILS), "userID", "ts"))
