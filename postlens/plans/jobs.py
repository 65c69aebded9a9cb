"""Jobs that read tables or archives and write their outputs.

Every job takes explicit source and destination paths and replaces earlier
output unless it says it appends. ``postlens.__main__`` exposes them on the
command line.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from postlens.operators import activity, dedupe, geo, ingest, quality, stats, words, years
from postlens.plans import features, reports
from postlens.plans.ingest import pending_lines
from postlens.schemas import POST_COLUMNS, POSTS, TAGGED
from postlens.session import configure, scratch_path
from postlens.sources import archive, damaged, sinks, tables

ARCHIVE_FILES = "files"
LINE_TABLE = "table"

# What a feature run writes, and how.
FEATURE_OUTPUTS = {"posts": "parquet", "rejects": "json", "city_posts": "parquet", "state_posts": "parquet",
                   "year_candidates": "json", "text_length_histogram": "csv", "state_word_counts": "json"}


def _archive_lines(spark: SparkSession, src: str, source: str) -> DataFrame:
    if source == ARCHIVE_FILES:
        return archive.read_archive_lines(spark, src)
    return archive.select_ingest_lines(spark.read.parquet(src))


def _accepted_and_rejected(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posts and rejects of archive lines, which are read and parsed once for both."""
    path = scratch_path(lines.sparkSession, "classified")
    classified = ingest.classify(lines).withColumn("line", F.when(F.col("status") == ingest.REJECTED, F.col("line")))
    classified.write.partitionBy("status").parquet(path)
    stored = lines.sparkSession.read.schema(classified.schema).parquet(path)
    return (stored.filter(F.col("status") == ingest.POST).select(POST_COLUMNS),
            stored.filter(F.col("status") == ingest.REJECTED).select("path", "line_no", "line", "reason"))


def ingest_archive(spark: SparkSession, src: str, dest: str, rejects_dest: str | None = None,
                   source: str = ARCHIVE_FILES) -> None:
    """Archive (gzip files under ``src``, or a line table) to the typed posts table.

    Rejected lines with their reason go to ``rejects_dest`` as JSON lines.
    """
    lines = _archive_lines(configure(spark), src, source)
    if rejects_dest:
        posts, rejects = _accepted_and_rejected(lines)
        sinks.write_json_lines(rejects, rejects_dest)
    else:
        posts = ingest.ingest_posts(lines)
    sinks.write_parquet(posts, dest)


def run_features(spark: SparkSession, src: str, vocabulary_src: str, dest: str) -> DataFrame:
    """From the gzip archive under ``src`` to every published feature, each in a folder of ``dest``.

    The archive is read and parsed once. Returns output and rows: how many rows each
    output has. Outputs of an earlier run are replaced, by empty ones if need be.
    """
    posts, rejects = _accepted_and_rejected(archive.read_archive_lines(configure(spark), src))
    at = {name: f"{dest.rstrip('/')}/{name}" for name in FEATURE_OUTPUTS}
    sinks.write_parquet(posts, at["posts"])
    sinks.write_json_lines(rejects, at["rejects"])
    posts = spark.read.schema(posts.schema).parquet(at["posts"])
    for kind, tagged in (("city_posts", geo.tag_cities(posts)), ("state_posts", geo.tag_states(posts))):
        sinks.write_parquet(tagged, at[kind])
    states = spark.read.schema(TAGGED).parquet(at["state_posts"])
    sinks.write_json_lines(words.word_counts_by_key(states, spark.read.parquet(vocabulary_src)), at["state_word_counts"])
    year_candidates(spark, at["posts"], at["year_candidates"])
    length_histogram(spark, at["posts"], at["text_length_histogram"])

    def rows(name: str) -> DataFrame:
        kind = FEATURE_OUTPUTS[name]
        written = (spark.read.schema("one string").option("header", "true").csv(at[name]) if kind == "csv"
                   else spark.read.text(at[name]) if kind == "json" else spark.read.schema("id string").parquet(at[name]))
        return written.agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"))

    return functools.reduce(DataFrame.unionAll, map(rows, FEATURE_OUTPUTS))


def apply_deletions(spark: SparkSession, posts_src: str, archive_src: str, dest: str) -> None:
    """Write ``posts_src`` to ``dest`` without the posts that delete activities of the archive name."""
    deleted = ingest.deleted_ids(archive.read_archive_lines(configure(spark), archive_src))
    sinks.write_parquet(dedupe.without_deleted(spark.read.schema(POSTS).parquet(posts_src), deleted), dest)


def salvage_posts(files: DataFrame, dest: str) -> None:
    """Write the posts that only left-out or unsound archive files hold, replacing earlier output.

    ``files`` has path, arrived_at and content, one row per file.
    """
    sinks.write_parquet(ingest.salvaged_posts(damaged.readable_lines(files)), dest)


def resume_ingest(spark: SparkSession, lines_src: str, log_src: str, posts_dest: str, log_dest: str,
                  rejects_dest: str | None = None) -> None:
    """Ingest the files that the log does not mark as committed.

    Posts go to a folder of their own, ``posts_dest/batch=<name>``, and so do rejects. The
    log rows, which name the batch, come last and in one file: they commit posts, rejects
    and log together. ``read_ingested`` reads committed batches only, so a batch that a
    stop left behind counts for nothing, and the next run ingests its files again.
    """
    configure(spark)
    todo = pending_lines(spark.read.parquet(lines_src), spark.read.parquet(log_src))
    batch = uuid.uuid4().hex
    ingest.ingest_posts(todo).write.parquet(f"{posts_dest}/batch={batch}")
    if rejects_dest:
        ingest.ingest_rejects(todo).write.option("ignoreNullFields", "false").json(f"{rejects_dest}/batch={batch}")
    files = todo.groupBy("path").agg(F.count(F.lit(1)).alias("line_count"))
    _log_batch(files.select("path", F.current_timestamp().alias("committed_at"), "line_count",
                            F.lit("committed").alias("status"), F.lit(batch).alias("batch")), log_dest)


def _log_batch(rows: DataFrame, log_dest: str) -> None:
    rows.repartition(1).write.mode("append").parquet(log_dest)


def read_ingested(spark: SparkSession, posts_dest: str, log_dest: str) -> DataFrame:
    """The posts of every batch that the log of ``resume_ingest`` has committed."""
    log = spark.read.schema("status string, batch string").parquet(log_dest)
    committed = log.filter((F.col("status") == "committed") & F.col("batch").isNotNull()).select("batch").distinct()
    posts = spark.read.schema(T.StructType([*POSTS.fields, T.StructField("batch", T.StringType())])).parquet(posts_dest)
    return posts.join(committed, "batch", "left_semi").select(POST_COLUMNS)


def merge_posts(spark: SparkSession, posts_src: str, lines_src: str, dest: str,
                rejects_dest: str | None = None) -> None:
    """Write ``posts_src`` upserted by id with posts ingested from a line table to ``dest``."""
    configure(spark)
    lines = archive.select_ingest_lines(spark.read.parquet(lines_src))
    fresh = ingest.ingest_posts(lines, keep=("arrived_at", "path", "line_no"))
    sinks.write_parquet(dedupe.merge_by_id(spark.read.parquet(posts_src), fresh), dest)
    if rejects_dest:
        sinks.write_json_lines(ingest.ingest_rejects(lines), rejects_dest)


def tag_places(spark: SparkSession, src: str, dest: str, kind: str = "city",
               partition_by_key: bool = False, rows_per_file: int = 1_000_000) -> None:
    """Store city- or state-tagged posts (key, location, text) as Parquet.

    ``kind`` is 'city', 'state' (the original matcher) or 'state_by_name'.
    With ``partition_by_key`` the table is laid out in one folder per key, so
    jobs that filter on keys (subset exports) read only those folders.
    """
    configure(spark)
    posts = spark.read.parquet(src)
    tagged = {"city": lambda: geo.tag_cities(posts), "state": lambda: geo.tag_states(posts),
              "state_by_name": lambda: geo.tag_states(posts, by_name=True)}[kind]()
    if partition_by_key:
        sinks.write_parquet(spread_keys(tagged, rows_per_file), dest, partition_by=["key"])
    else:
        sinks.write_parquet(tagged, dest)


def spread_keys(rows: DataFrame, rows_per_file: int, key: str = "key",
                by: Sequence[str] = ("location", "text")) -> DataFrame:
    """Group rows by key for a write partitioned by it, splitting big keys.

    Each key is cut into ceil(rows / rows_per_file) slices by a hash of the columns
    ``by``, taken from a count per key (a small aggregate over the key set), so
    a key holding a third of all rows spreads over many tasks and files while
    a small key stays in one. Keys are places or days, so the slice table is small
    whatever the number of rows, and is broadcast.
    """
    slices = (rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
              .select("_key", F.greatest(F.ceil(F.col("_n") / rows_per_file), F.lit(1)).alias("_slices")))
    salted = (rows.join(F.broadcast(slices), F.col(key).eqNullSafe(F.col("_key")))
              .withColumn("_slice", F.pmod(F.xxhash64(*by), F.col("_slices"))))
    return salted.repartition(key, "_slice").select(rows.columns)


def count_posts(spark: SparkSession, src: str) -> int:
    """Print and return the number of rows of a posts table."""
    n = stats.count_rows(spark.read.parquet(src)).first()["count"]
    print(n)
    return n


def print_top_keys(spark: SparkSession, src: str, n: int = 100) -> DataFrame:
    """Print the ``n`` most frequent keys of a tagged table to the console."""
    ranked = stats.top_keys(spark.read.parquet(src), n)
    ranked.show(n, truncate=False)
    return ranked


def word_counts(spark: SparkSession, src: str, vocabulary_src: str, dest: str) -> None:
    """Vocabulary word counts per key of a tagged table, as JSON lines."""
    configure(spark)
    counts = words.word_counts_by_key(spark.read.parquet(src), spark.read.parquet(vocabulary_src))
    sinks.write_json_lines(counts, dest)


def length_histogram(spark: SparkSession, src: str, dest: str, column: str = "body") -> None:
    """One CSV file with header text_len,count in ascending length order."""
    hist = stats.length_histogram(spark.read.parquet(src), column)
    sinks.write_ordered_csv(hist, dest, ["text_len"])


def year_candidates(spark: SparkSession, src: str, dest: str, padding: int = 30) -> None:
    """Year mentions of English-account posts with context, as JSON lines."""
    configure(spark)
    posts = spark.read.parquet(src).filter(geo.is_english() & F.col("body").isNotNull())
    sinks.write_json_lines(years.year_mentions(posts, "body", padding), dest)


def export_subset(spark: SparkSession, src: str, keys: Sequence[str], dest: str, max_files: int = 100) -> None:
    """Rows of a tagged table whose key is one of ``keys``, as at most ``max_files`` JSON files."""
    rows = features.select_keys(spark.read.parquet(src), keys).select("key", "location", "text")
    sinks.write_json_lines(rows, dest, max_files=max_files)


def sample_locations(spark: SparkSession, src: str, dest: str, fraction: float = 0.1,
                     method: str = "hash", seed: int = 42) -> None:
    """Sample of English accounts' profile locations as plain text.

    ``method='hash'`` keeps a row when the MD5 of its id falls below
    ``fraction`` (repeatable, and rows of one id are in or out together);
    ``method='bernoulli'`` is Spark's seeded row sample.
    """
    posts = spark.read.parquet(src)
    eligible = posts.filter((F.col("actor.language") == "en") & F.col("actor.location").isNotNull())
    if method == "hash":
        sample = eligible.filter(reports.sample_fraction_test(F.col("id"), fraction))
    else:
        sample = eligible.sample(withReplacement=False, fraction=fraction, seed=seed)
    sinks.write_text(sample.select(F.col("actor.location").alias("location")), dest)


def posts_by_day(spark: SparkSession, src: str, dest: str, rows_per_file: int = 1_000_000) -> None:
    """Rewrite a posts table partitioned by UTC posting day, in files of about ``rows_per_file`` rows."""
    days = configure(spark).read.parquet(src).withColumn("day", activity.utc_day())
    sinks.write_parquet(spread_keys(days, rows_per_file, "day", ("id", "body")), dest, partition_by=["day"])


def split_bad_geo(spark: SparkSession, src: str, quarantine_dest: str, clean_dest: str) -> None:
    """Write posts with unusable coordinates to a quarantine and the rest to a clean table."""
    posts = spark.read.parquet(src)
    sinks.write_parquet(quality.quarantine_bad_geo(posts), quarantine_dest)
    sinks.write_parquet(quality.clean_geo(posts), clean_dest)


def write_posts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the posts table by day into a scratch folder and read it back."""
    dest = scratch_path(spark, "posts-by-day")
    posts_by_day(spark, f"{root.rstrip('/')}/posts.parquet", dest)
    return spark.read.parquet(dest)


def salvage_archive_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts recovered from archive files that are broken off, damaged or set aside."""
    dest = scratch_path(configure(spark), "salvaged-posts")
    salvage_posts(tables.spread(tables.activity_archive_files(spark, root)), dest)
    return spark.read.parquet(dest)
