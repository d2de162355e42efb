"""Schemas of the four topics and of the job outputs.

Every topic record is a string key and a JSON value carried in an envelope
that also holds the producer time and the record's log position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The envelope shared by every topic, in storage order.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]
)
ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE.fields)

# Value fields of each topic, in wire order. All are strings.
RATING_FIELDS = ("userID", "songID", "rating")
ATTRIBUTE_FIELDS = ("songID", "albumID", "artistID", "genreID")
GENRE_FIELDS = ("genreID", "parentID", "position", "genreName")
DETAIL_FIELDS = ("userID", "songID", "rating", "albumID", "artistID", "genreID")

# Table names of the topics as stored, and the fields each one carries.
RATINGS = "rating_records"
ATTRIBUTES = "attribute_records"
GENRES = "genre_records"
DETAILS = "detail_records"
TOPIC_FIELDS = {
    RATINGS: RATING_FIELDS,
    ATTRIBUTES: ATTRIBUTE_FIELDS,
    GENRES: GENRE_FIELDS,
    DETAILS: DETAIL_FIELDS,
}

# Marker written into the looked-up ids when a lookup finds no version.
UNKNOWN = "UNKNOWN"

# Output of the enrichment job (the details topic, decoded).
RATING_DETAIL = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]
    + [T.StructField(f, T.StringType()) for f in DETAIL_FIELDS]
)
