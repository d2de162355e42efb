"""Properties: input order and placement do not change results."""

import random

from encore.plans.enrichment import rating_details_tables
from encore.plans.summaries import artist_averages_tables, genre_averages_tables
from encore.schemas import ENVELOPE
from tests import golden
from tests.compare import rows_of


def _df(spark, records, seed, parts):
    rows = golden.rows(records)
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame(rows, ENVELOPE).repartition(parts)


def test_shuffled_and_repartitioned_input_gives_the_same_results(spark):
    base = None
    for seed, parts in ((1, 1), (2, 3), (3, 7)):
        details, _ = rating_details_tables(_df(spark, golden.RATINGS, seed, parts), _df(spark, golden.ATTRIBUTES, seed, parts))
        genres, _ = genre_averages_tables(_df(spark, golden.details_records(), seed, parts), _df(spark, golden.GENRES, seed, parts))
        artists, _ = artist_averages_tables(_df(spark, golden.details_records(), seed, parts))
        got = (rows_of(details), rows_of(genres), rows_of(artists))
        if base is None:
            base = got
        assert got == base


def test_history_length_equals_count_and_counts_add_up(spark):
    details = spark.createDataFrame(golden.rows(golden.details_records()), ENVELOPE)
    artists, _ = artist_averages_tables(details)
    rows = artists.collect()
    assert all(len(r["songs"]) == r["numRatings"] for r in rows)
    assert sum(r["numRatings"] for r in rows) == len(golden.DETAILS)


def test_copies_count_once(spark):
    records = golden.details_records()
    details = spark.createDataFrame(golden.rows(records + records[:4]), ENVELOPE)
    once = spark.createDataFrame(golden.rows(records), ENVELOPE)
    assert rows_of(artist_averages_tables(details)[0]) == rows_of(artist_averages_tables(once)[0])
