"""Command-line entry: ``python -m postlens <job> [options]``."""

from __future__ import annotations

import argparse

from postlens.plans import jobs
from postlens.plans.catalog import QUERIES
from postlens.session import build_session
from postlens.sources import sinks
from postlens.sources.archive import scan_files
from postlens.streaming import jobs as stream_jobs
from postlens.streaming.archive_stream import read_archive_stream

STREAM_JOBS = {
    "ingest": stream_jobs.start_ingest,
    "city-counts": stream_jobs.start_city_counts,
    "minute-volume": stream_jobs.start_minute_volume,
    "hashtag-windows": stream_jobs.start_hashtag_windows,
    "dedupe": stream_jobs.start_dedupe,
    "state-word-counts": stream_jobs.start_state_word_counts,
}


def _run_query(spark, args) -> None:
    df = QUERIES[args.name](spark, args.tables)
    if not args.dest:
        df.show(args.n, truncate=False)
    elif args.format == "parquet":
        sinks.write_parquet(df, args.dest)
    elif args.format == "json":
        sinks.write_json_lines(df, args.dest)
    else:
        df.write.mode("overwrite").option("header", "true").csv(args.dest)


def _run_stream(spark, args) -> None:
    lines = read_archive_stream(spark, args.landing, args.max_files)
    trigger = {"processingTime": args.every} if args.every else stream_jobs.AVAILABLE_NOW
    if args.name == "state-word-counts":
        vocabulary = spark.read.parquet(args.vocabulary)
        query = stream_jobs.start_state_word_counts(lines, vocabulary, args.out, args.checkpoint, trigger)
    else:
        query = STREAM_JOBS[args.name](lines, args.out, args.checkpoint, trigger)
    query.awaitTermination()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="postlens", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("ingest", help="archive -> typed posts table")
    p.add_argument("--src", required=True)
    p.add_argument("--dest", required=True)
    p.add_argument("--rejects")
    p.add_argument("--source", choices=[jobs.ARCHIVE_FILES, jobs.LINE_TABLE], default=jobs.ARCHIVE_FILES)

    p = sub.add_parser("features", help="archive -> posts, tagged posts and every feature, in one run")
    for name in ("src", "vocabulary", "dest"):
        p.add_argument(f"--{name}", required=True)

    p = sub.add_parser("apply-deletions", help="posts without those that the archive deletes")
    for name in ("posts", "archive", "dest"):
        p.add_argument(f"--{name}", required=True)

    p = sub.add_parser("list-files", help="list archive files whose base name matches a pattern")
    p.add_argument("--src", required=True)
    p.add_argument("--pattern", default=r"\.json\.gz")

    p = sub.add_parser("resume-ingest", help="ingest files not yet committed in the log")
    for name in ("lines", "log", "posts", "log-dest"):
        p.add_argument(f"--{name}", required=True)
    p.add_argument("--rejects")

    p = sub.add_parser("merge-posts", help="upsert freshly ingested posts by id")
    for name in ("posts", "lines", "dest"):
        p.add_argument(f"--{name}", required=True)
    p.add_argument("--rejects")

    p = sub.add_parser("tag", help="store place-tagged posts")
    p.add_argument("--kind", choices=["city", "state", "state_by_name"], default="city")
    p.add_argument("--src", required=True)
    p.add_argument("--dest", required=True)
    p.add_argument("--partition-by-key", action="store_true")

    p = sub.add_parser("count", help="print the number of posts")
    p.add_argument("--src", required=True)

    p = sub.add_parser("top-keys", help="print the most frequent keys of a tagged table")
    p.add_argument("--src", required=True)
    p.add_argument("-n", type=int, default=100)

    p = sub.add_parser("word-counts", help="vocabulary word counts per key as JSON lines")
    for name in ("src", "vocabulary", "dest"):
        p.add_argument(f"--{name}", required=True)

    p = sub.add_parser("length-histogram", help="text-length histogram as one ordered CSV")
    p.add_argument("--src", required=True)
    p.add_argument("--dest", required=True)
    p.add_argument("--column", default="body")

    p = sub.add_parser("years", help="year mentions with context as JSON lines")
    p.add_argument("--src", required=True)
    p.add_argument("--dest", required=True)

    p = sub.add_parser("export", help="tagged posts of chosen keys as JSON lines")
    p.add_argument("keys", nargs="*")
    p.add_argument("--src", required=True)
    p.add_argument("--dest", required=True)
    p.add_argument("--max-files", type=int, default=100)

    p = sub.add_parser("sample-locations", help="repeatable sample of profile locations as text")
    p.add_argument("--src", required=True)
    p.add_argument("--dest", required=True)
    p.add_argument("--fraction", type=float, default=0.1)
    p.add_argument("--method", choices=["hash", "bernoulli"], default="hash")
    p.add_argument("--seed", type=int, default=42)

    p = sub.add_parser("by-day", help="rewrite posts partitioned by day")
    p.add_argument("--src", required=True)
    p.add_argument("--dest", required=True)

    p = sub.add_parser("quarantine-geo", help="split posts with unusable coordinates")
    for name in ("src", "quarantine", "clean"):
        p.add_argument(f"--{name}", required=True)

    p = sub.add_parser("query", help="run a named query on a table folder; show it or write it")
    p.add_argument("name")
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    p.add_argument("--dest", help="write here instead of showing")
    p.add_argument("--format", choices=["parquet", "json", "csv"], default="parquet")
    p.add_argument("-n", type=int, default=20, help="rows to show")

    p = sub.add_parser("stream", help="run a continuous job over a landing archive folder")
    p.add_argument("name", choices=sorted(STREAM_JOBS))
    p.add_argument("--landing", required=True, help="folder where gzip JSON-lines files land")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--vocabulary", help="vocabulary table (state-word-counts only)")
    p.add_argument("--every", help="processing-time trigger, e.g. '1 minute'; default: process what landed and stop")
    p.add_argument("--max-files", type=int, help="files per micro-batch")

    args = parser.parse_args(argv)
    spark = build_session(f"postlens-{args.job}")
    if args.job == "query":
        _run_query(spark, args)
        return
    if args.job == "stream":
        _run_stream(spark, args)
        return
    if args.job == "list-files":
        for row in scan_files(spark, args.src, args.pattern).orderBy("path").toLocalIterator():
            print(*row, sep="\t")
    elif args.job == "ingest":
        jobs.ingest_archive(spark, args.src, args.dest, args.rejects, args.source)
    elif args.job == "features":
        jobs.run_features(spark, args.src, args.vocabulary, args.dest).show(truncate=False)
    elif args.job == "apply-deletions":
        jobs.apply_deletions(spark, args.posts, args.archive, args.dest)
    elif args.job == "resume-ingest":
        jobs.resume_ingest(spark, args.lines, args.log, args.posts, args.log_dest, args.rejects)
    elif args.job == "merge-posts":
        jobs.merge_posts(spark, args.posts, args.lines, args.dest, args.rejects)
    elif args.job == "tag":
        jobs.tag_places(spark, args.src, args.dest, args.kind, args.partition_by_key)
    elif args.job == "count":
        jobs.count_posts(spark, args.src)
    elif args.job == "top-keys":
        jobs.print_top_keys(spark, args.src, args.n)
    elif args.job == "word-counts":
        jobs.word_counts(spark, args.src, args.vocabulary, args.dest)
    elif args.job == "length-histogram":
        jobs.length_histogram(spark, args.src, args.dest, args.column)
    elif args.job == "years":
        jobs.year_candidates(spark, args.src, args.dest)
    elif args.job == "export":
        jobs.export_subset(spark, args.src, args.keys, args.dest, args.max_files)
    elif args.job == "sample-locations":
        jobs.sample_locations(spark, args.src, args.dest, args.fraction, args.method, args.seed)
    elif args.job == "by-day":
        jobs.posts_by_day(spark, args.src, args.dest)
    elif args.job == "quarantine-geo":
        jobs.split_bad_geo(spark, args.src, args.quarantine, args.clean)


if __name__ == "__main__":
    main()
