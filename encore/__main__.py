"""Run one batch job from the command line and store its result.

    spark-submit --py-files encore.zip encore/__main__.py genre_averages \
        --source /data/topics --out /data/out/genre_averages

or ``python -m encore ... --master local[8]`` for a local session. The source folder holds one
parquet table per topic; the result is written as parquet (or the format
given with ``--format``).
"""

from __future__ import annotations

import argparse

from encore.plans import (
    changelogs, enrichment, histories, incremental, pipeline, recommendations, repairs, replay, sketches, summaries, topics,
)
from encore.session import build_session

JOBS = {
    "rating_details": enrichment.rating_details,
    "rating_details_snapshot": enrichment.rating_details_snapshot,
    "rating_version_links": enrichment.rating_version_links,
    "enrichment_drift": enrichment.enrichment_drift,
    "lookup_misses": enrichment.lookup_misses,
    "daily_lookup_miss_share": enrichment.daily_lookup_miss_share,
    "genre_averages": summaries.genre_averages,
    "genre_averages_as_of": summaries.genre_averages_as_of,
    "genre_averages_current_names": summaries.genre_averages_current_names,
    "artist_averages": summaries.artist_averages,
    "album_averages": summaries.album_averages,
    "album_averages_as_shipped": summaries.album_averages_as_shipped,
    "artist_totals": summaries.artist_totals,
    "album_totals": summaries.album_totals,
    "song_averages": summaries.song_averages,
    "top_songs": summaries.top_songs,
    "top_artists": summaries.top_artists,
    "top_genres": summaries.top_genres,
    "genre_rating_histogram": summaries.genre_rating_histogram,
    "daily_genre_averages": summaries.daily_genre_averages,
    "latest_rating_per_user_song": summaries.latest_rating_per_user_song,
    "user_rating_summary": summaries.user_rating_summary,
    "song_rating_trend": summaries.song_rating_trend,
    "genre_popularity_by_day": summaries.genre_popularity_by_day,
    "details_replay_check": replay.details_replay_check,
    "similar_songs": recommendations.similar_songs,
    "song_recommendations": recommendations.song_recommendations,
    "repaired_summaries": repairs.repaired_summaries,
    "artist_history_entries": histories.artist_history_entries,
    "album_history_entries": histories.album_history_entries,
    "running_means": histories.running_means,
    "approx_distinct_raters_by_album": sketches.approx_distinct_raters_by_album,
    "approx_median_rating_by_artist": sketches.approx_median_rating_by_artist,
    "topic_records": topics.topic_records,
    "decoded_ratings": topics.decoded_ratings,
    "decoded_attributes": topics.decoded_attributes,
    "decoded_genres": topics.decoded_genres,
    "decoded_details": topics.decoded_details,
    "rejected_records": topics.rejected_records,
    "typed_ratings": topics.typed_ratings,
    "quarantine_counts": topics.quarantine_counts,
    "key_field_mismatches": topics.key_field_mismatches,
    "late_records": topics.late_records,
    "redelivered_records": topics.redelivered_records,
    "details_json": topics.details_json,
    "current_song_attributes": changelogs.current_song_attributes,
    "current_genres": changelogs.current_genres,
    "song_attributes_as_of": changelogs.song_attributes_as_of,
    "attribute_version_history": changelogs.attribute_version_history,
    "genre_name_history": changelogs.genre_name_history,
    "compacted_attribute_log": changelogs.compacted_attribute_log,
    "details_with_genre_names": changelogs.details_with_genre_names,
    "genre_ancestry": changelogs.genre_ancestry,
    "genre_rollup_averages": changelogs.genre_rollup_averages,
    "ratings_to_summaries": pipeline.ratings_to_summaries,
    "album_summaries_json": pipeline.album_summaries_json,
    "artist_summaries_json": pipeline.artist_summaries_json,
    "genre_summaries_json": pipeline.genre_summaries_json,
    "rating_details_incremental": incremental.rating_details_incremental,
    "song_attribute_upserts": incremental.song_attribute_upserts,
}


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="encore", description="Run one batch job over a folder of topic tables.")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("--source", required=True, help="folder holding <topic>.parquet tables")
    ap.add_argument("--out", required=True, help="where to write the result")
    ap.add_argument("--format", default="parquet")
    ap.add_argument("--mode", default="errorifexists", help="save mode; existing output is kept unless overwrite is asked for")
    ap.add_argument("--master", default=None, help="master URL when not launched by spark-submit")
    args = ap.parse_args(argv)
    spark = build_session(args.master, f"encore-{args.job}")
    JOBS[args.job](spark, args.source).write.mode(args.mode).format(args.format).save(args.out)


if __name__ == "__main__":
    main()
