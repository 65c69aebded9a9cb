"""Named queries that read the raw activity archive (as a line table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postlens.operators import coverage, dedupe, ingest
from postlens.session import configure
from postlens.sources import archive, tables

LATE_AFTER_SECONDS = 600


def _lines(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return tables.activity_lines(spark, root)


def _lines_to_parse(spark: SparkSession, root: str) -> DataFrame:
    """Selected lines, spread over the cluster when the scan is narrow (parsing is heavy)."""
    return tables.spread(archive.select_ingest_lines(_lines(spark, root)))


def scan_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the files the ingest selects: path, line_no, line."""
    return archive.scan_archive_lines(_lines(spark, root))


def list_archive_files(spark: SparkSession, root: str, pattern: str = archive.DEFAULT_LIST_PATTERN) -> DataFrame:
    """Files whose base name matches ``pattern``: path, lines, arrived_at."""
    return archive.list_archive_files(_lines(spark, root), pattern)


def ingest_activity(spark: SparkSession, root: str) -> DataFrame:
    """Typed posts from the archive's selected files."""
    return ingest.ingest_posts(_lines_to_parse(spark, root))


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines of selected files that the ingest rejects, with a reason."""
    return ingest.ingest_rejects(_lines_to_parse(spark, root))


def pending_lines(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Lines of selected files not logged as committed.

    The log is reduced to its distinct committed paths before an anti join, so
    retries in the log change nothing and paths absent from the archive match
    nothing.
    """
    committed = log.filter(F.col("status") == "committed").select("path").distinct()
    return archive.select_ingest_lines(lines).join(committed, "path", "left_anti")


def resume_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed posts from the selected files an earlier, stopped run did not commit."""
    lines = tables.spread(_lines(spark, root))
    return ingest.ingest_posts(pending_lines(lines, tables.ingest_log(spark, root)))


def merge_posts_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Posts table upserted by id with freshly ingested archive posts."""
    fresh = ingest.ingest_posts(_lines_to_parse(spark, root), keep=("arrived_at", "path", "line_no"))
    return dedupe.merge_by_id(tables.posts(spark, root), fresh)


def delivery_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival hour: ingested posts, those over 10 minutes late, worst lag."""
    posts = ingest.ingest_posts(_lines_to_parse(spark, root), keep=("arrived_at",))
    lag_us = F.unix_micros("arrived_at") - F.unix_micros("posted_time")
    return (posts.groupBy(F.date_trunc("hour", "arrived_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(lag_us > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
                 F.max(F.floor(lag_us / 1_000_000)).cast("bigint").alias("max_lag_seconds")))


def archive_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of minutes for which a feed of the archive lacks a file, to request them again."""
    return coverage.coverage_gaps(tables.activity_archive_files(configure(spark), root).select("path"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL stating what the queries above return.

SCAN_ARCHIVE_LINES_SQL = """
SELECT path, line_no, line FROM activity_lines
WHERE regexp_extract(path, '[^/]*$') LIKE '%.json.gz'
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')"""

LIST_ARCHIVE_FILES_SQL = """
SELECT path, count(*) AS lines, min(timezone('UTC', arrived_at)) AS arrived_at FROM activity_lines
WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '\\.json\\.gz')
GROUP BY path"""


ARCHIVE_COVERAGE_GAPS_SQL = """
WITH covered AS (
  SELECT DISTINCT regexp_extract(path, '(?s)^(.*)/\\d{4}/\\d\\d/\\d\\d/\\d\\d/\\d\\d\\.json\\.gz$', 1) AS feed,
         try_strptime(regexp_extract(path, '/(\\d{4}/\\d\\d/\\d\\d/\\d\\d/\\d\\d)\\.json\\.gz$', 1), '%Y/%m/%d/%H/%M') AS m
  FROM activity_archive_files),
steps AS (SELECT feed, m, lead(m) OVER (PARTITION BY feed ORDER BY m) AS next FROM covered WHERE m IS NOT NULL)
SELECT feed, m + INTERVAL 1 MINUTE AS gap_start, next - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', m, next) - 1 AS minutes
FROM steps WHERE next > m + INTERVAL 1 MINUTE"""
