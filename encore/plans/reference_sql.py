"""DuckDB statements of the batch queries, used to test the Spark jobs.

Each constant is a self-contained DuckDB query over the four raw topic
tables (views named ``rating_records``, ``attribute_records``,
``genre_records`` and ``detail_records``). They restate the rules with
DuckDB's own JSON functions and window or as-of joins, independently of the
Spark plans. Decoding follows the same rules: a JSON object (text after it
ignored), known names only, no nested values, a repeated name keeps its
last value, numbers keep their text in shortest form.
"""

from __future__ import annotations

from encore.schemas import ATTRIBUTE_FIELDS, DETAIL_FIELDS, GENRE_FIELDS, RATING_FIELDS


def _decoded(name: str, table: str, fields) -> str:
    """CTEs ending in ``name``: one row per record with deleted, reason and fields."""
    known = ", ".join(f"'{f}'" for f in fields)
    cols = ",\n    ".join(
        f"CASE WHEN names IS NOT NULL AND list_position(list_reverse(names), '{f}') IS NOT NULL "
        f"THEN json_extract_string(list_reverse(vals)[list_position(list_reverse(names), '{f}')], '$') END AS \"{f}\""
        for f in fields
    )
    return f"""{name}_raw AS (
  SELECT DISTINCT ON ("partition", seq) key, value, ts, "partition", seq FROM {table}
),
{name}_j AS (
  SELECT *, (value IS NULL OR value = 'null') AS deleted,
    CASE WHEN value IS NULL OR value = 'null' THEN NULL
         WHEN json_valid(value) THEN value
         WHEN json_valid(regexp_replace(value, '\\}}[^}}]*$', '}}')) THEN regexp_replace(value, '\\}}[^}}]*$', '}}')
    END AS j
  FROM {name}_raw
),
{name}_p AS (
  SELECT *,
    CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS names,
    CASE WHEN json_type(j) = 'OBJECT' THEN json_extract(j, '$.*') END AS vals
  FROM {name}_j
),
{name} AS (
  SELECT key, ts, "partition", seq, value, deleted,
    CASE WHEN deleted THEN NULL
         WHEN value = '' THEN 'empty value'
         WHEN names IS NULL THEN 'not a JSON object'
         WHEN len(list_filter(names, lambda x: NOT list_contains([{known}], x))) > 0
           THEN 'unknown field ' || list_filter(names, lambda x: NOT list_contains([{known}], x))[1]
         WHEN len(list_filter(vals, lambda x: json_type(x) IN ('OBJECT', 'ARRAY'))) > 0 THEN 'nested value'
    END AS reason,
    {cols}
  FROM {name}_p
)"""


RATING_VALUE = "CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+') THEN TRY_CAST(rating AS INTEGER) END"

_R = _decoded("r", "rating_records", RATING_FIELDS)
_A = _decoded("a", "attribute_records", ATTRIBUTE_FIELDS)
_G = _decoded("g", "genre_records", GENRE_FIELDS)
_D = _decoded("d", "detail_records", DETAIL_FIELDS)


def _decoded_select(cte: str, fields) -> str:
    cols = ", ".join(f'"{f}"' for f in fields)
    return f'SELECT key, ts, "partition", seq, deleted, {cols} FROM {cte} WHERE reason IS NULL'


DECODED_RATINGS = f"WITH {_R}\n{_decoded_select('r', RATING_FIELDS)}"
DECODED_ATTRIBUTES = f"WITH {_A}\n{_decoded_select('a', ATTRIBUTE_FIELDS)}"
DECODED_GENRES = f"WITH {_G}\n{_decoded_select('g', GENRE_FIELDS)}"
DECODED_DETAILS = f"WITH {_D}\n{_decoded_select('d', DETAIL_FIELDS)}"

REJECTED_RECORDS = f"""WITH {_R}, {_A}, {_G}, {_D}
SELECT 'rating_records' AS topic, key, value, ts, "partition", seq, reason FROM r WHERE reason IS NOT NULL
UNION ALL SELECT 'attribute_records', key, value, ts, "partition", seq, reason FROM a WHERE reason IS NOT NULL
UNION ALL SELECT 'genre_records', key, value, ts, "partition", seq, reason FROM g WHERE reason IS NOT NULL
UNION ALL SELECT 'detail_records', key, value, ts, "partition", seq, reason FROM d WHERE reason IS NOT NULL"""

TYPED_RATINGS = f"""WITH {_D}
SELECT "partition", seq, rating, ({RATING_VALUE}) IS NOT NULL AS valid, {RATING_VALUE} AS rating_value
FROM d WHERE reason IS NULL AND NOT deleted"""

TOPIC_RECORDS = """SELECT DISTINCT ON ("partition", seq) key, value, ts, "partition", seq FROM rating_records"""

COMPACTED_ATTRIBUTE_LOG = """SELECT key, value, ts, "partition", seq FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, seq DESC) AS rn
  FROM (SELECT DISTINCT ON ("partition", seq) * FROM attribute_records) WHERE key IS NOT NULL
) WHERE rn = 1"""

LATE_RECORDS = """SELECT "partition", seq, ts, epoch_us(prev - ts) / 1e6 AS lateness_seconds FROM (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM (SELECT DISTINCT ON ("partition", seq) * FROM rating_records)
) WHERE prev > ts"""

REDELIVERED_RECORDS = """SELECT key, value, ts, min("partition") AS "partition", count(*) AS records, min(seq) AS first_seq
FROM (SELECT DISTINCT ON ("partition", seq) * FROM rating_records)
WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, value, ts HAVING count(*) >= 2"""


def _current(cte: str, fields) -> str:
    cols = ", ".join(f'"{f}"' for f in fields)
    return f"""SELECT key, {cols}, ts AS updated_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, "partition" DESC, seq DESC) AS rn
  FROM {cte} WHERE reason IS NULL AND key IS NOT NULL
) WHERE rn = 1 AND NOT deleted"""


CURRENT_SONG_ATTRIBUTES = f"WITH {_A}\n{_current('a', ATTRIBUTE_FIELDS)}"
CURRENT_GENRES = f"WITH {_G}\n{_current('g', GENRE_FIELDS)}"


def _history(cte: str, cols) -> str:
    sel = ", ".join(f'"{c}"' for c in cols)
    return f"""SELECT key, "partition", seq, ts AS valid_from,
  lead(ts) OVER (PARTITION BY key ORDER BY ts, "partition", seq) AS valid_to, deleted, {sel}
FROM {cte} WHERE reason IS NULL AND key IS NOT NULL"""


ATTRIBUTE_VERSION_HISTORY = f"WITH {_A}\n{_history('a', ATTRIBUTE_FIELDS)}"
GENRE_NAME_HISTORY = f"WITH {_G}\n{_history('g', ('genreName', 'parentID'))}"

KEY_FIELD_MISMATCHES = f"""WITH {_R}, {_A}, {_G}, {_D}
SELECT 'rating_records' AS topic, "partition", seq, key, songID AS field_value FROM r
  WHERE reason IS NULL AND NOT deleted AND key IS NOT NULL AND songID IS DISTINCT FROM key
UNION ALL SELECT 'attribute_records', "partition", seq, key, songID FROM a
  WHERE reason IS NULL AND NOT deleted AND key IS NOT NULL AND songID IS DISTINCT FROM key
UNION ALL SELECT 'genre_records', "partition", seq, key, genreID FROM g
  WHERE reason IS NULL AND NOT deleted AND key IS NOT NULL AND genreID IS DISTINCT FROM key
UNION ALL SELECT 'detail_records', "partition", seq, key, songID FROM d
  WHERE reason IS NULL AND NOT deleted AND key IS NOT NULL AND songID IS DISTINCT FROM key"""

# Attribute versions in force: among versions of one key with equal ts only
# the last by (partition, seq) can ever be in force, so an as-of join on ts
# alone is then unambiguous.
_IN_FORCE = """av AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key, ts ORDER BY "partition" DESC, seq DESC) AS rn
    FROM a WHERE reason IS NULL AND key IS NOT NULL
  ) WHERE rn = 1
),
rv AS (SELECT * FROM r WHERE reason IS NULL AND NOT deleted AND key IS NOT NULL),
looked AS (
  SELECT rv.key, rv.ts, rv."partition", rv.seq, rv.userID, rv.songID, rv.rating,
    av."partition" AS v_partition, av.seq AS v_seq, av.deleted AS v_deleted,
    av.albumID AS v_albumID, av.artistID AS v_artistID, av.genreID AS v_genreID
  FROM rv ASOF LEFT JOIN av ON rv.key = av.key AND rv.ts >= av.ts
)"""

_FILLED = """CASE WHEN v_partition IS NOT NULL AND NOT v_deleted THEN v_albumID ELSE 'UNKNOWN' END AS albumID,
  CASE WHEN v_partition IS NOT NULL AND NOT v_deleted THEN v_artistID ELSE 'UNKNOWN' END AS artistID,
  CASE WHEN v_partition IS NOT NULL AND NOT v_deleted THEN v_genreID ELSE 'UNKNOWN' END AS genreID"""

RATING_DETAILS = f"""WITH {_R}, {_A}, {_IN_FORCE}
SELECT key, ts, "partition", seq, userID, songID, rating, {_FILLED} FROM looked"""

RATING_VERSION_LINKS = f"""WITH {_R}, {_A}, {_IN_FORCE}
SELECT "partition", seq, v_partition AS version_partition, v_seq AS version_seq, v_deleted AS version_deleted FROM looked"""

LOOKUP_MISSES = f"""WITH {_R}, {_A}, {_IN_FORCE},
published AS (SELECT DISTINCT key FROM a WHERE reason IS NULL AND key IS NOT NULL)
SELECT l.key, l.ts, l."partition", l.seq,
  CASE WHEN l.v_deleted THEN 'deleted' WHEN p.key IS NOT NULL THEN 'later' ELSE 'never' END AS reason
FROM looked l LEFT JOIN published p ON l.key = p.key
WHERE NOT (l.v_partition IS NOT NULL AND NOT l.v_deleted)"""

DAILY_LOOKUP_MISS_SHARE = f"""WITH {_R}, {_A}, {_IN_FORCE}
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS ratings,
  count(*) FILTER (WHERE NOT (v_partition IS NOT NULL AND NOT v_deleted)) AS misses,
  (count(*) FILTER (WHERE NOT (v_partition IS NOT NULL AND NOT v_deleted)))::DOUBLE / count(*) AS miss_share
FROM looked GROUP BY 1"""

_SNAPSHOT = """cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, "partition" DESC, seq DESC) AS rn
    FROM a WHERE reason IS NULL AND key IS NOT NULL
  ) WHERE rn = 1
),
snap AS (
  SELECT rv."partition", rv.seq, rv.key, rv.ts, rv.userID, rv.songID, rv.rating,
    CASE WHEN cur.key IS NOT NULL AND NOT cur.deleted THEN cur.albumID ELSE 'UNKNOWN' END AS albumID,
    CASE WHEN cur.key IS NOT NULL AND NOT cur.deleted THEN cur.artistID ELSE 'UNKNOWN' END AS artistID,
    CASE WHEN cur.key IS NOT NULL AND NOT cur.deleted THEN cur.genreID ELSE 'UNKNOWN' END AS genreID
  FROM rv LEFT JOIN cur ON rv.key = cur.key
)"""

RATING_DETAILS_SNAPSHOT = f"""WITH {_R}, {_A}, {_IN_FORCE}, {_SNAPSHOT}
SELECT key, ts, "partition", seq, userID, songID, rating, albumID, artistID, genreID FROM snap"""

ENRICHMENT_DRIFT = f"""WITH {_R}, {_A}, {_IN_FORCE}, {_SNAPSHOT},
thn AS (SELECT "partition", seq, key, {_FILLED} FROM looked)
SELECT t."partition", t.seq, t.key, t.albumID AS then_albumID, t.artistID AS then_artistID, t.genreID AS then_genreID,
  s.albumID AS now_albumID, s.artistID AS now_artistID, s.genreID AS now_genreID
FROM thn t JOIN snap s ON t."partition" = s."partition" AND t.seq = s.seq
WHERE t.albumID IS DISTINCT FROM s.albumID OR t.artistID IS DISTINCT FROM s.artistID
   OR t.genreID IS DISTINCT FROM s.genreID"""

# Usable detail records with their rating value (ids checked per query).
_USABLE = f"""u AS (
  SELECT *, {RATING_VALUE} AS rv FROM d WHERE reason IS NULL AND NOT deleted
)"""


def _lean(id_col: str) -> str:
    return f"""WITH {_D}, {_USABLE}
SELECT "{id_col}", sum(rv)::DOUBLE / count(*) AS averageRating, count(*) AS numRatings
FROM u WHERE "{id_col}" IS NOT NULL AND rv IS NOT NULL GROUP BY 1"""


ARTIST_TOTALS = _lean("artistID")
ALBUM_TOTALS = _lean("albumID")
SONG_AVERAGES = _lean("songID")

GENRE_AVERAGES = f"""WITH {_D}, {_G}, {_USABLE},
grp AS (
  SELECT genreID, sum(rv)::DOUBLE / count(*) AS averageRating, count(*) AS numRatings,
    max(ts) AS last_ts
  FROM u WHERE genreID IS NOT NULL AND rv IS NOT NULL GROUP BY genreID
),
gv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key, ts ORDER BY "partition" DESC, seq DESC) AS rn
    FROM g WHERE reason IS NULL AND key IS NOT NULL
  ) WHERE rn = 1
)
SELECT grp.genreID,
  CASE WHEN gv.key IS NOT NULL AND NOT gv.deleted THEN gv.genreName ELSE 'UNKNOWN' END AS name,
  grp.averageRating, grp.numRatings
FROM grp ASOF LEFT JOIN gv ON grp.genreID = gv.key AND grp.last_ts >= gv.ts"""

GENRE_RATING_HISTOGRAM = f"""WITH {_D}, {_USABLE}
SELECT genreID, rv AS rating_value, count(*) AS ratings FROM u
WHERE genreID IS NOT NULL AND rv IS NOT NULL GROUP BY 1, 2"""

DAILY_GENRE_AVERAGES = f"""WITH {_D}, {_USABLE}
SELECT genreID, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, sum(rv)::DOUBLE / count(*) AS averageRating,
  count(*) AS numRatings
FROM u WHERE genreID IS NOT NULL AND rv IS NOT NULL GROUP BY 1, 2"""

LATEST_RATING_PER_USER_SONG = f"""WITH {_D}, {_USABLE}
SELECT userID, songID,
  arg_max(rv, (epoch_us(ts), "partition", seq)) AS rating_value,
  max(ts) AS ts, count(*) AS times
FROM u WHERE rv IS NOT NULL AND userID IS NOT NULL AND songID IS NOT NULL GROUP BY 1, 2"""


def _top(inner: str, id_col: str, order: str, k: int, extra: str = "") -> str:
    return f"""WITH base AS ({inner})
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, "{id_col}", {extra}averageRating, numRatings
FROM base ORDER BY {order} LIMIT {k}"""


TOP_SONGS = _top(SONG_AVERAGES, "songID", 'averageRating DESC, numRatings DESC, "songID" COLLATE "C" ASC', 50)
TOP_ARTISTS = _top(ARTIST_TOTALS, "artistID", 'numRatings DESC, averageRating DESC, "artistID" COLLATE "C" ASC', 20)
TOP_GENRES = _top(GENRE_AVERAGES, "genreID", 'numRatings DESC, averageRating DESC, "genreID" COLLATE "C" ASC', 20, "name, ")


def _entries(id_col: str) -> str:
    others = ", ".join(f'"{c}"' for c in DETAIL_FIELDS if c != id_col)
    return f"""WITH {_D}, {_USABLE}
SELECT "{id_col}", row_number() OVER (PARTITION BY "{id_col}" ORDER BY ts, "partition", seq) AS position,
  "partition", seq, ts, {others}
FROM u WHERE "{id_col}" IS NOT NULL AND rv IS NOT NULL"""


ARTIST_HISTORY_ENTRIES = _entries("artistID")
ALBUM_HISTORY_ENTRIES = _entries("albumID")

RUNNING_MEANS = f"""WITH {_D}, {_USABLE},
lv AS (
  SELECT 'genre' AS level, genreID AS id, "partition", seq, ts, rv FROM u WHERE genreID IS NOT NULL AND rv IS NOT NULL
  UNION ALL SELECT 'artist', artistID, "partition", seq, ts, rv FROM u WHERE artistID IS NOT NULL AND rv IS NOT NULL
  UNION ALL SELECT 'album', albumID, "partition", seq, ts, rv FROM u WHERE albumID IS NOT NULL AND rv IS NOT NULL
)
SELECT level, id, "partition", seq, ts,
  count(*) OVER w AS running_count, (sum(rv) OVER w)::DOUBLE / count(*) OVER w AS running_mean
FROM lv WINDOW w AS (PARTITION BY level, id ORDER BY ts, "partition", seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

QUARANTINE_COUNTS = f"""WITH {_R}, {_A}, {_G}, {_D},
k AS (
  SELECT 'rating_records' AS topic, CASE WHEN reason IS NOT NULL THEN 'malformed'
    WHEN NOT deleted AND ({RATING_VALUE}) IS NULL THEN 'invalid_rating' END AS kind, ts FROM r
  UNION ALL SELECT 'attribute_records', CASE WHEN reason IS NOT NULL THEN 'malformed' END, ts FROM a
  UNION ALL SELECT 'genre_records', CASE WHEN reason IS NOT NULL THEN 'malformed' END, ts FROM g
  UNION ALL SELECT 'detail_records', CASE WHEN reason IS NOT NULL THEN 'malformed'
    WHEN NOT deleted AND ({RATING_VALUE}) IS NULL THEN 'invalid_rating' END, ts FROM d
)
SELECT topic, kind, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records
FROM k WHERE kind IS NOT NULL GROUP BY 1, 2, 3"""

DETAILS_WITH_GENRE_NAMES = f"""WITH {_D}, {_G},
gv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key, ts ORDER BY "partition" DESC, seq DESC) AS rn
    FROM g WHERE reason IS NULL AND key IS NOT NULL
  ) WHERE rn = 1
),
dv AS (SELECT * FROM d WHERE reason IS NULL AND NOT deleted AND genreID IS NOT NULL)
SELECT dv."partition", dv.seq, dv.ts, dv.genreID,
  CASE WHEN gv.key IS NOT NULL AND NOT gv.deleted THEN gv.genreName ELSE 'UNKNOWN' END AS genreName
FROM dv ASOF LEFT JOIN gv ON dv.genreID = gv.key AND dv.ts >= gv.ts"""

USER_RATING_SUMMARY = f"""WITH {_D}, {_USABLE}
SELECT userID, count(*) AS numRatings, sum(rv)::DOUBLE / count(*) AS averageRating,
  count(DISTINCT songID) AS songs, min(ts) AS first_ts, max(ts) AS last_ts
FROM u WHERE userID IS NOT NULL AND rv IS NOT NULL GROUP BY userID"""

# Ancestors by a recursive walk up the parent links of current genres; the
# path walked so far stops a cycle, and each pair keeps its smallest depth.
_ANCESTRY = f"""{_G},
cur AS ({_current('g', GENRE_FIELDS)}),
anc(genreID, ancestorID, depth, path) AS (
  SELECT key, key, 0, [key] FROM cur
  UNION ALL
  SELECT a.genreID, c.key, a.depth + 1, list_append(a.path, c.key)
  FROM anc a JOIN cur p ON p.key = a.ancestorID JOIN cur c ON c.key = p.parentID
  WHERE NOT list_contains(a.path, c.key)
),
pairs AS (SELECT genreID, ancestorID, CAST(min(depth) AS INTEGER) AS depth FROM anc GROUP BY 1, 2)"""

GENRE_ANCESTRY = f"""WITH RECURSIVE {_ANCESTRY}
SELECT genreID, ancestorID, depth FROM pairs"""

GENRE_ROLLUP_AVERAGES = f"""WITH RECURSIVE {_ANCESTRY}, {_D}, {_USABLE},
per AS (SELECT genreID, sum(rv) AS s, count(*) AS n FROM u WHERE genreID IS NOT NULL AND rv IS NOT NULL GROUP BY 1)
SELECT pairs.ancestorID AS genreID, cur.genreName AS name, sum(per.s)::DOUBLE / sum(per.n) AS averageRating,
  sum(per.n) AS numRatings
FROM pairs JOIN per ON per.genreID = pairs.genreID JOIN cur ON cur.key = pairs.ancestorID
GROUP BY pairs.ancestorID, cur.genreName"""

AS_OF = "TIMESTAMPTZ '2025-04-15 00:00:00+00'"
_A_AS_OF = _decoded("a", f"(SELECT * FROM attribute_records WHERE ts <= {AS_OF})", ATTRIBUTE_FIELDS)
_D_AS_OF = _decoded("d", f"(SELECT * FROM detail_records WHERE ts <= {AS_OF})", DETAIL_FIELDS)
_G_AS_OF = _decoded("g", f"(SELECT * FROM genre_records WHERE ts <= {AS_OF})", GENRE_FIELDS)

SONG_ATTRIBUTES_AS_OF = f"WITH {_A_AS_OF}\n{_current('a', ATTRIBUTE_FIELDS)}"

_GENRE_AVERAGES_BODY = GENRE_AVERAGES[GENRE_AVERAGES.index(_USABLE) + len(_USABLE):]
GENRE_AVERAGES_AS_OF = f"WITH {_D_AS_OF}, {_G_AS_OF}, {_USABLE}{_GENRE_AVERAGES_BODY}"

GENRE_AVERAGES_CURRENT_NAMES = f"""WITH {_D}, {_G}, {_USABLE},
grp AS (
  SELECT genreID, sum(rv)::DOUBLE / count(*) AS averageRating, count(*) AS numRatings
  FROM u WHERE genreID IS NOT NULL AND rv IS NOT NULL GROUP BY genreID
),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, "partition" DESC, seq DESC) AS rn
    FROM g WHERE reason IS NULL AND key IS NOT NULL
  ) WHERE rn = 1
)
SELECT grp.genreID,
  CASE WHEN last.key IS NOT NULL AND NOT last.deleted THEN last.genreName ELSE 'UNKNOWN' END AS name,
  grp.averageRating, grp.numRatings
FROM grp LEFT JOIN last ON grp.genreID = last.key"""

# The whole chain: enrichment, then the three summaries over its rows.
RATINGS_TO_SUMMARIES = f"""WITH {_R}, {_A}, {_G}, {_IN_FORCE},
det AS (
  SELECT ts, {_FILLED}, {RATING_VALUE} AS rv FROM looked
),
lv AS (
  SELECT 'genre' AS level, genreID AS id, ts, rv FROM det WHERE genreID IS NOT NULL AND rv IS NOT NULL
  UNION ALL SELECT 'artist', artistID, ts, rv FROM det WHERE artistID IS NOT NULL AND rv IS NOT NULL
  UNION ALL SELECT 'album', albumID, ts, rv FROM det WHERE albumID IS NOT NULL AND rv IS NOT NULL
),
grp AS (
  SELECT level, id, sum(rv)::DOUBLE / count(*) AS averageRating, count(*) AS numRatings, max(ts) AS last_ts
  FROM lv GROUP BY level, id
),
gv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key, ts ORDER BY "partition" DESC, seq DESC) AS rn2
    FROM g WHERE reason IS NULL AND key IS NOT NULL
  ) WHERE rn2 = 1
),
named AS (
  SELECT grp.id, CASE WHEN gv.key IS NOT NULL AND NOT gv.deleted THEN gv.genreName ELSE 'UNKNOWN' END AS name
  FROM (SELECT * FROM grp WHERE level = 'genre') grp ASOF LEFT JOIN gv ON grp.id = gv.key AND grp.last_ts >= gv.ts
)
SELECT grp.level, grp.id, CASE WHEN grp.level = 'genre' THEN named.name END AS name, grp.averageRating, grp.numRatings
FROM grp LEFT JOIN named ON grp.level = 'genre' AND grp.id = named.id"""

# Query name -> statement, for the queries whose result these state exactly.
BY_QUERY = {
    "decoded_ratings": DECODED_RATINGS,
    "decoded_attributes": DECODED_ATTRIBUTES,
    "decoded_genres": DECODED_GENRES,
    "decoded_details": DECODED_DETAILS,
    "rejected_records": REJECTED_RECORDS,
    "typed_ratings": TYPED_RATINGS,
    "topic_records": TOPIC_RECORDS,
    "compacted_attribute_log": COMPACTED_ATTRIBUTE_LOG,
    "late_records": LATE_RECORDS,
    "redelivered_records": REDELIVERED_RECORDS,
    "current_song_attributes": CURRENT_SONG_ATTRIBUTES,
    "current_genres": CURRENT_GENRES,
    "attribute_version_history": ATTRIBUTE_VERSION_HISTORY,
    "genre_name_history": GENRE_NAME_HISTORY,
    "key_field_mismatches": KEY_FIELD_MISMATCHES,
    "rating_details": RATING_DETAILS,
    "rating_version_links": RATING_VERSION_LINKS,
    "lookup_misses": LOOKUP_MISSES,
    "daily_lookup_miss_share": DAILY_LOOKUP_MISS_SHARE,
    "rating_details_snapshot": RATING_DETAILS_SNAPSHOT,
    "enrichment_drift": ENRICHMENT_DRIFT,
    "artist_totals": ARTIST_TOTALS,
    "album_totals": ALBUM_TOTALS,
    "song_averages": SONG_AVERAGES,
    "genre_averages": GENRE_AVERAGES,
    "genre_rating_histogram": GENRE_RATING_HISTOGRAM,
    "daily_genre_averages": DAILY_GENRE_AVERAGES,
    "latest_rating_per_user_song": LATEST_RATING_PER_USER_SONG,
    "top_songs": TOP_SONGS,
    "top_artists": TOP_ARTISTS,
    "top_genres": TOP_GENRES,
    "artist_history_entries": ARTIST_HISTORY_ENTRIES,
    "album_history_entries": ALBUM_HISTORY_ENTRIES,
    "running_means": RUNNING_MEANS,
    "quarantine_counts": QUARANTINE_COUNTS,
    "details_with_genre_names": DETAILS_WITH_GENRE_NAMES,
    "user_rating_summary": USER_RATING_SUMMARY,
    "genre_ancestry": GENRE_ANCESTRY,
    "genre_rollup_averages": GENRE_ROLLUP_AVERAGES,
    "song_attributes_as_of": SONG_ATTRIBUTES_AS_OF,
    "genre_averages_as_of": GENRE_AVERAGES_AS_OF,
    "genre_averages_current_names": GENRE_AVERAGES_CURRENT_NAMES,
    "ratings_to_summaries": RATINGS_TO_SUMMARIES,
}

# Stream and incremental forms whose final result equals a batch query's.
SAME_AS_BATCH = {
    "rating_details_incremental": "rating_details",
    "current_song_attributes_stream": "current_song_attributes",
    "song_attribute_upserts": "current_song_attributes",
    "top_songs_stream": "top_songs",
}
