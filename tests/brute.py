"""Brute-force, row-at-a-time statements of the job rules, for tests only.

Each function reads the parquet tables with pyarrow and applies the rules
literally in plain Python, independent of the Spark code under test.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

FIELDS = {
    "rating_records": ("userID", "songID", "rating"),
    "attribute_records": ("songID", "albumID", "artistID", "genreID"),
    "genre_records": ("genreID", "parentID", "position", "genreName"),
    "detail_records": ("userID", "songID", "rating", "albumID", "artistID", "genreID"),
}
DETAIL = FIELDS["detail_records"]
UNKNOWN = "UNKNOWN"


def micros(ts) -> int:
    return int(ts.timestamp() * 1_000_000) if ts.tzinfo else int(
        (ts - ts.__class__(1970, 1, 1)).total_seconds() * 1_000_000
    )


def load(folder: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        ident = (r["partition"], r["seq"])
        if ident in seen:
            continue
        seen.add(ident)
        r["t"] = micros(r["ts"])
        out.append(r)
    return out


def order(r) -> tuple:
    return (r["t"], r["partition"], r["seq"])


def _no_constants(name):
    raise ValueError(name)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    raise ValueError("nested")


def decode(value, fields):
    """('tomb', None), ('ok', dict) or ('bad', None)."""
    if value is None or value == "null":
        return "tomb", None
    text = value.lstrip(" \t\r\n")
    if not text:
        return "bad", None
    try:
        obj, _ = json.JSONDecoder(parse_constant=_no_constants).raw_decode(text)
    except (ValueError, json.JSONDecodeError):
        return "bad", None
    if not isinstance(obj, dict):
        return "bad", None
    out = {}
    for k, v in obj.items():
        if k not in fields:
            return "bad", None
        try:
            out[k] = _text(v)
        except ValueError:
            return "bad", None
    return "ok", {f: out.get(f) for f in fields}


def rating_value(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s) or not s.isascii():
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def decoded(folder, table):
    """Decodable records with fields; tombstones have deleted=True."""
    out = []
    for r in load(folder, table):
        kind, f = decode(r["value"], FIELDS[table])
        if kind == "bad":
            continue
        row = {k: r[k] for k in ("key", "t", "partition", "seq")}
        row["deleted"] = kind == "tomb"
        row.update(f or {x: None for x in FIELDS[table]})
        out.append(row)
    return out


def versions_by_key(rows):
    by = defaultdict(list)
    for r in rows:
        if r["key"] is not None:
            by[r["key"]].append(r)
    for v in by.values():
        v.sort(key=order)
    return by


def in_force(versions, t):
    best = None
    for v in versions:
        if v["t"] <= t:
            best = v
    return best


def rating_details(folder):
    attrs = versions_by_key(decoded(folder, "attribute_records"))
    out = []
    for r in decoded(folder, "rating_records"):
        if r["key"] is None or r["deleted"]:
            continue
        v = in_force(attrs.get(r["key"], []), r["t"])
        hit = v is not None and not v["deleted"]
        out.append(
            (r["key"], r["t"], r["partition"], r["seq"], r["userID"], r["songID"], r["rating"])
            + tuple(v[c] if hit else UNKNOWN for c in ("albumID", "artistID", "genreID"))
        )
    return out


def usable_details(folder, id_col):
    out = []
    for r in decoded(folder, "detail_records"):
        if r["deleted"] or (id_col and r[id_col] is None):
            continue
        rv = rating_value(r["rating"])
        if rv is None:
            continue
        r["rv"] = rv
        out.append(r)
    return out


def grouped(rows, id_col):
    g = defaultdict(list)
    for r in rows:
        g[r[id_col]].append(r)
    for v in g.values():
        v.sort(key=order)
    return g


def genre_averages(folder):
    genres = versions_by_key(decoded(folder, "genre_records"))
    out = []
    for gid, rows in grouped(usable_details(folder, "genreID"), "genreID").items():
        v = in_force(genres.get(gid, []), rows[-1]["t"])
        name = v["genreName"] if v is not None and not v["deleted"] else UNKNOWN
        out.append((gid, name, sum(r["rv"] for r in rows) / len(rows), len(rows)))
    return out


def history_summary(folder, id_col, artist_slot="artistID"):
    out = []
    for gid, rows in grouped(usable_details(folder, id_col), id_col).items():
        songs = tuple(
            tuple(r[artist_slot] if f == "artistID" else r[f] for f in DETAIL) for r in rows
        )
        out.append((gid, sum(r["rv"] for r in rows) / len(rows), len(rows), songs))
    return out


# ---- topics -------------------------------------------------------------

TOPICS = ("rating_records", "attribute_records", "genre_records", "detail_records")


def decoded_rows(folder, table):
    f = FIELDS[table]
    return [
        (r["key"], r["t"], r["partition"], r["seq"], r["deleted"]) + tuple(r[c] for c in f)
        for r in decoded(folder, table)
    ]


def rejected_rows(folder):
    out = []
    for t in TOPICS:
        for r in load(folder, t):
            if decode(r["value"], FIELDS[t])[0] == "bad":
                out.append((t, r["key"], r["value"], r["t"], r["partition"], r["seq"]))
    return out


def typed_ratings(folder):
    out = []
    for r in decoded(folder, "detail_records"):
        if r["deleted"]:
            continue
        v = rating_value(r["rating"])
        out.append((r["partition"], r["seq"], r["rating"], v is not None, v))
    return out


def day_of(t):
    return t // 86_400_000_000


def quarantine_counts(folder):
    c = defaultdict(int)
    for t in TOPICS:
        for r in load(folder, t):
            kind, f = decode(r["value"], FIELDS[t])
            if kind == "bad":
                c[(t, "malformed", day_of(r["t"]))] += 1
            elif kind == "ok" and "rating" in FIELDS[t] and rating_value(f["rating"]) is None:
                c[(t, "invalid_rating", day_of(r["t"]))] += 1
    return [k + (v,) for k, v in c.items()]


def key_field_mismatches(folder):
    out = []
    for t in TOPICS:
        field = "genreID" if t == "genre_records" else "songID"
        for r in decoded(folder, t):
            if r["key"] is None or r["deleted"]:
                continue
            if r[field] is None or r[field] != r["key"]:
                out.append((t, r["partition"], r["seq"], r["key"], r[field]))
    return out


def late_records(folder):
    by = defaultdict(list)
    for r in load(folder, "rating_records"):
        by[r["partition"]].append(r)
    out = []
    for rs in by.values():
        rs.sort(key=lambda r: r["seq"])
        m = None
        for r in rs:
            if m is not None and m > r["t"]:
                out.append((r["partition"], r["seq"], r["t"], (m - r["t"]) / 1e6))
            m = r["t"] if m is None else max(m, r["t"])
    return out


def redelivered_records(folder):
    g = defaultdict(list)
    for r in load(folder, "rating_records"):
        if r["key"] is not None and r["value"] is not None:
            g[(r["key"], r["value"], r["t"])].append(r)
    return [
        k + (min(r["partition"] for r in rs), len(rs), min(r["seq"] for r in rs))
        for k, rs in g.items()
        if len(rs) >= 2
    ]


# ---- changelogs ---------------------------------------------------------


def current(folder, table, as_of=None):
    f = FIELDS[table]
    out = []
    for key, vs in versions_by_key(decoded(folder, table)).items():
        if as_of is not None:
            vs = [v for v in vs if v["t"] <= as_of]
        if not vs or vs[-1]["deleted"]:
            continue
        v = vs[-1]
        out.append((key,) + tuple(v[c] for c in f) + (v["t"],))
    return out


def intervals(folder, table, cols):
    out = []
    for key, vs in versions_by_key(decoded(folder, table)).items():
        for i, v in enumerate(vs):
            nxt = vs[i + 1]["t"] if i + 1 < len(vs) else None
            out.append((key, v["partition"], v["seq"], v["t"], nxt, v["deleted"]) + tuple(v[c] for c in cols))
    return out


def compacted(folder):
    best = {}
    for r in load(folder, "attribute_records"):
        if r["key"] is None:
            continue
        b = best.get(r["key"])
        if b is None or (r["partition"], r["seq"]) > (b["partition"], b["seq"]):
            best[r["key"]] = r
    return [(r["key"], r["value"], r["t"], r["partition"], r["seq"]) for r in best.values()]


def ancestry(folder):
    cur = {row[0]: row for row in current(folder, "genre_records")}
    out = []
    for g in cur:
        seen = {g: 0}
        node, d = g, 0
        while True:
            parent = cur[node][2]
            if parent is None or parent not in cur or parent in seen:
                break
            d += 1
            seen[parent] = d
            node = parent
        out.extend((g, a, dd) for a, dd in seen.items())
    return out


def rollup(folder):
    cur = {row[0]: row for row in current(folder, "genre_records")}
    anc = ancestry(folder)
    per = defaultdict(list)
    for r in usable_details(folder, "genreID"):
        per[r["genreID"]].append(r["rv"])
    tot = defaultdict(lambda: [0, 0])
    for g, a, _ in anc:
        if g in per:
            tot[a][0] += sum(per[g])
            tot[a][1] += len(per[g])
    return [(a, cur[a][4], s / n, n) for a, (s, n) in tot.items()]


def details_with_genre_names(folder):
    genres = versions_by_key(decoded(folder, "genre_records"))
    out = []
    for r in decoded(folder, "detail_records"):
        if r["deleted"] or r["genreID"] is None:
            continue
        v = in_force(genres.get(r["genreID"], []), r["t"])
        out.append((r["partition"], r["seq"], r["t"], r["genreID"],
                    v["genreName"] if v is not None and not v["deleted"] else UNKNOWN))
    return out


# ---- enrichment variants ------------------------------------------------


def enrich_links(folder):
    attrs = versions_by_key(decoded(folder, "attribute_records"))
    out = []
    for r in decoded(folder, "rating_records"):
        if r["key"] is None or r["deleted"]:
            continue
        vs = attrs.get(r["key"], [])
        v = in_force(vs, r["t"])
        snap = vs[-1] if vs else None
        out.append((r, v, snap, bool(vs)))
    return out


def ids(v):
    hit = v is not None and not v["deleted"]
    return tuple(v[c] if hit else UNKNOWN for c in ("albumID", "artistID", "genreID"))


def rating_details_snapshot(folder):
    return [
        (r["key"], r["t"], r["partition"], r["seq"], r["userID"], r["songID"], r["rating"]) + ids(s)
        for r, _, s, _ in enrich_links(folder)
    ]


def rating_version_links(folder):
    return [
        (r["partition"], r["seq"], v["partition"] if v else None, v["seq"] if v else None, v["deleted"] if v else None)
        for r, v, _, _ in enrich_links(folder)
    ]


def enrichment_drift(folder):
    out = []
    for r, v, s, _ in enrich_links(folder):
        a, b = ids(v), ids(s)
        if a != b:
            out.append((r["partition"], r["seq"], r["key"]) + a + b)
    return out


def lookup_misses(folder):
    out = []
    for r, v, _, published in enrich_links(folder):
        if v is not None and not v["deleted"]:
            continue
        reason = "deleted" if v is not None else ("later" if published else "never")
        out.append((r["key"], r["t"], r["partition"], r["seq"], reason))
    return out


def daily_lookup_miss_share(folder):
    c = defaultdict(lambda: [0, 0])
    for r, v, _, _ in enrich_links(folder):
        d = c[day_of(r["t"])]
        d[0] += 1
        d[1] += 0 if (v is not None and not v["deleted"]) else 1
    return [(k, n, m, m / n) for k, (n, m) in c.items()]


# ---- detail summaries ---------------------------------------------------


def lean(folder, id_col):
    return [(g, sum(r["rv"] for r in rs) / len(rs), len(rs)) for g, rs in grouped(usable_details(folder, id_col), id_col).items()]


def top(rows, k, key):
    rows = sorted(rows, key=key)[:k]
    return [(i + 1,) + r for i, r in enumerate(rows)]


def histogram(folder):
    c = defaultdict(int)
    for r in usable_details(folder, "genreID"):
        c[(r["genreID"], r["rv"])] += 1
    return [k + (v,) for k, v in c.items()]


def daily_genre(folder):
    c = defaultdict(list)
    for r in usable_details(folder, "genreID"):
        c[(r["genreID"], day_of(r["t"]))].append(r["rv"])
    return [k + (sum(v) / len(v), len(v)) for k, v in c.items()]


def latest_per_user_song(folder):
    g = defaultdict(list)
    for r in usable_details(folder, None):
        if r["userID"] is not None and r["songID"] is not None:
            g[(r["userID"], r["songID"])].append(r)
    out = []
    for k, rs in g.items():
        last = max(rs, key=order)
        out.append(k + (last["rv"], last["t"], len(rs)))
    return out


def history_entries(folder, id_col):
    others = [c for c in DETAIL if c != id_col]
    out = []
    for g, rs in grouped(usable_details(folder, id_col), id_col).items():
        for i, r in enumerate(rs, 1):
            out.append((g, i, r["partition"], r["seq"], r["t"]) + tuple(r[c] for c in others))
    return out


def running_means(folder):
    out = []
    rows = usable_details(folder, None)
    for level, col in (("genre", "genreID"), ("artist", "artistID"), ("album", "albumID")):
        for g, rs in grouped([r for r in rows if r[col] is not None], col).items():
            s = 0
            for i, r in enumerate(rs, 1):
                s += r["rv"]
                out.append((level, g, r["partition"], r["seq"], r["t"], i, s / i))
    return out


def ratings_to_summaries(folder):
    """The chain: enrichment, then summaries over the details rows."""
    details = rating_details(folder)
    genres = versions_by_key(decoded(folder, "genre_records"))
    rows = []
    for d in details:
        rv = rating_value(d[6])
        if rv is None:
            continue
        rows.append({"t": d[1], "partition": d[2], "seq": d[3], "rv": rv,
                     "albumID": d[7], "artistID": d[8], "genreID": d[9]})
    out = []
    for level, col in (("genre", "genreID"), ("artist", "artistID"), ("album", "albumID")):
        for g, rs in grouped([r for r in rows if r[col] is not None], col).items():
            name = None
            if level == "genre":
                v = in_force(genres.get(g, []), rs[-1]["t"])
                name = v["genreName"] if v is not None and not v["deleted"] else UNKNOWN
            out.append((level, g, name, sum(r["rv"] for r in rs) / len(rs), len(rs)))
    return out


def user_rating_summary(folder):
    g = defaultdict(list)
    for r in usable_details(folder, "userID"):
        g[r["userID"]].append(r)
    return [
        (u, len(rs), sum(r["rv"] for r in rs) / len(rs), len({r["songID"] for r in rs if r["songID"] is not None}),
         min(r["t"] for r in rs), max(r["t"] for r in rs))
        for u, rs in g.items()
    ]
