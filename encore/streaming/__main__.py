"""Run one of the always-on jobs: enrichment, or a genre, artist or album summary.

    python -m encore.streaming details --servers broker:9092 \
        --ratings kafka:songs --attributes kafka:songattributes \
        --out kafka:details --work /shared/details
    python -m encore.streaming genre --details /data/details --genres /data/genres --work /shared/genres

A topic is ``kafka:NAME`` or a folder of record files. ``--work`` holds the
checkpoint and the quarantine and, without ``--out``, the result. The job
runs until it is stopped, or until it has read all there is with
``--until-caught-up``. ``--limit`` bounds what a micro-batch takes in: files
of a folder, or records of a Kafka topic. A summary started with ``--strict``
stops at a record it can't read, until it is started again without it.
"""

from __future__ import annotations

import argparse

from encore.session import build_session
from encore.sources.topics import KafkaTopic
from encore.streaming.enrichment import start_enrichment_stream
from encore.streaming.summaries import LEVEL_IDS, start_summary_stream

INPUTS = {"details": ("ratings", "attributes"), "genre": ("details", "genres"), "artist": ("details",), "album": ("details",)}


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="encore.streaming", description="Run one streaming job.")
    ap.add_argument("job", choices=["details", *LEVEL_IDS])
    for name in ("ratings", "attributes", "details", "genres"):
        ap.add_argument(f"--{name}", help=f"topic of {name}: kafka:NAME or a folder")
    ap.add_argument("--out", help="kafka:NAME to publish the result to")
    ap.add_argument("--work", required=True, help="shared folder of the checkpoint, the quarantine and the result")
    ap.add_argument("--servers", help="Kafka bootstrap servers")
    ap.add_argument("--hot-key", action="append", default=[], help="song whose ratings are spread over several tasks")
    ap.add_argument("--limit", type=int, help="files or Kafka records per micro-batch")
    ap.add_argument("--strict", action="store_true", help="stop a summary at the first malformed record or invalid rating")
    ap.add_argument("--album-id-as-artist", action="store_true", help="put the album id in the artistID of album history entries")
    ap.add_argument("--until-caught-up", action="store_true")
    ap.add_argument("--master", help="master URL when not launched by spark-submit")
    args = ap.parse_args(argv)

    def place(text: str | None) -> str | KafkaTopic | None:
        if text is None or not text.startswith("kafka:"):
            return text
        if not args.servers:
            ap.error("a Kafka topic needs --servers")
        return KafkaTopic(args.servers, text.removeprefix("kafka:"))

    missing = [f"--{name}" for name in INPUTS[args.job] if getattr(args, name) is None]
    if missing:
        ap.error(f"{args.job} needs {' and '.join(missing)}")
    out = place(args.out)
    if out is not None and not isinstance(out, KafkaTopic):
        ap.error("--out takes kafka:NAME; without it the result is stored under --work")
    spark = build_session(args.master, f"encore-{args.job}-stream")
    checkpoint = f"{args.work}/checkpoint"
    if args.job == "details":
        queries = start_enrichment_stream(
            spark, place(args.ratings), place(args.attributes), out or f"{args.work}/details", f"{args.work}/quarantine", checkpoint,
            available_now=args.until_caught_up, hot_keys=args.hot_key, max_files_per_trigger=args.limit)
    else:
        queries = start_summary_stream(
            spark, args.job, place(args.details), args.work, checkpoint, genres_path=place(args.genres),
            available_now=args.until_caught_up, changelog=out, max_files_per_trigger=args.limit, album_id_as_artist=args.album_id_as_artist,
            on_error="fail" if args.strict else "quarantine")
    for q in queries:
        q.awaitTermination()


if __name__ == "__main__":
    main()
