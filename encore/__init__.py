"""encore: song-rating analytics on Spark.

Raw keyed topics (ratings, song attributes, genres, enriched details) are
decoded with fixed schemas, enriched with the song attributes in force at
each rating, and summarised per genre, artist, album and song, in batch and
as restartable Structured Streaming queries.

Subpackages:

- ``sources``: reading topics (files or Kafka), strict JSON decoding,
  quarantine of malformed records, JSON encoding and sinks.
- ``functions``: Column expressions shared by every job.
- ``operators``: DataFrame -> DataFrame building blocks (changelog tables,
  as-of lookups, summaries, skew-safe ordered scans, sketches, audits).
- ``plans``: the end-to-end jobs, each callable as ``job(spark, source_dir)``.
- ``streaming``: the continuous forms of the jobs.
"""

__all__ = ["schemas", "session"]
