"""Continuous jobs over a landing archive folder.

Every job takes a streaming line table (path, line_no, arrived_at, line) from
``postlens.streaming.archive_stream``, applies the batch operators of the
library, and writes through ``foreachBatch`` into one sub-folder per
micro-batch (``batch=<id>``), overwritten if the batch is replayed after a
failure. With the query checkpoint this makes each output exactly-once: a
restart replays at most the last uncommitted batch into the same folder.

Aggregating jobs keep their running totals in Spark's state store and emit,
per batch, only the keys that changed (update mode). The current result is
the latest emitted row per key (``read_latest``); counts only grow and the
minimum only shrinks, so the latest row is the current value.

``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"availableNow": True}``
processes everything that has landed and stops; ``{"processingTime": "1 minute"}``
keeps running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import text
from postlens.operators import geo, ingest, words
from postlens.schemas import POST_COLUMNS, POSTS
from postlens.session import configure

AVAILABLE_NOW = {"availableNow": True}


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def prepare_output(spark: SparkSession, root: str, schema: T.StructType | str) -> None:
    """Write an empty batch, so that a job over an empty archive has a result with columns."""
    empty = spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")
    empty.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch=-1")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All rows written by ``write_batch`` under ``root``, without the batch column."""
    return spark.read.parquet(root).drop("batch")


def _snapshots(root: str) -> str:
    return f"{root.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, root: str) -> int | None:
    """Highest batch id covered by a compacted snapshot, or None."""
    try:
        snaps = spark.read.parquet(_snapshots(root))
    except Exception:
        return None
    return snaps.select(F.max("upto")).first()[0]


def _updates_since_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Emitted rows with their batch id: the latest snapshot (as batch = its
    ``upto``) plus the batch folders written after it."""
    batches = spark.read.parquet(root)
    upto = _latest_snapshot(spark, root)
    if upto is None:
        return batches
    snap = (spark.read.parquet(_snapshots(root)).filter(F.col("upto") == upto)
            .withColumnRenamed("upto", "batch"))
    return batches.filter(F.col("batch") > upto).unionByName(snap)


def read_latest(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch that emitted it.

    Reads the newest compacted snapshot (see ``compact``) and only the batch
    folders written after it; the batch filter prunes the older folders.
    """
    df = _updates_since_snapshot(spark, root)
    values = [c for c in df.columns if c not in keys and c != "batch"]
    latest = F.max_by(F.struct(*values), F.col("batch"))
    return df.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, root: str, keys: Sequence[str]) -> int | None:
    """Fold every batch written so far into a snapshot of the current result.

    The snapshot goes to ``<root>_snapshots/upto=<batch>``; ``read_latest``
    then starts from it. Batch folders are left in place (the stream may
    still replay its last batch), so compaction can run while the job runs.
    Returns the batch id the snapshot covers.
    """
    upto = spark.read.parquet(root).select(F.max("batch")).first()[0]
    if upto is None or upto == _latest_snapshot(spark, root):
        return upto
    current = read_latest(spark, root, keys)
    current.write.mode("overwrite").parquet(f"{_snapshots(root)}/upto={upto}")
    return upto


def _start(df: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None, mode: str = "append", name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def _updates(df: DataFrame, out: str, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    prepare_output(df.sparkSession, out, df.schema)
    return _start(df, lambda batch, batch_id: write_batch(batch, out, batch_id), checkpoint, trigger,
                  mode="update", name=name)


def _posts(lines: DataFrame, keep: Sequence[str] = (), columns: Sequence[str] = POST_COLUMNS) -> DataFrame:
    configure(lines.sparkSession)
    return ingest.ingest_posts(lines, keep, columns)


def start_ingest(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Typed posts to ``out/posts``, rejects to ``out/rejects``, per-file quality to ``out/files``.

    Each batch is classified once (kept for the batch's three writes only, without the
    lines that none of them needs).
    A file lies wholly in one batch, so the per-file counts are final.
    """
    spark = configure(lines.sparkSession)
    prepare_output(spark, f"{out}/posts", POSTS)
    prepare_output(spark, f"{out}/rejects", "path string, line_no bigint, line string, reason string")
    prepare_output(spark, f"{out}/files",
                   "path string, arrived_at timestamp, lines bigint, posts bigint, skipped bigint, rejects bigint")

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = ingest.rejected_text_only(ingest.classify(batch)).persist()
        try:
            write_batch(ingest.with_status(classified, ingest.POST, POST_COLUMNS), f"{out}/posts", batch_id)
            write_batch(ingest.with_status(classified, ingest.REJECTED, ["path", "line_no", "line", "reason"]),
                        f"{out}/rejects", batch_id)
            write_batch(ingest.summarize_files(classified), f"{out}/files", batch_id)
        finally:
            classified.unpersist()

    return _start(lines, each, checkpoint, trigger, name="ingest")


def start_city_counts(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running city-tagged post counts per city (key, count)."""
    posts = _posts(lines)
    counts = geo.tag_cities(posts).groupBy("key").agg(F.count(F.lit(1)).alias("count"))
    return _updates(counts, out, checkpoint, trigger, "city_counts")


def start_minute_volume(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running post counts per minute of posting time; late posts count in their minute."""
    posts = _posts(lines, columns=["posted_time"])
    counts = (posts.groupBy(F.window("posted_time", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("posts"))
              .select(F.col("w.start").alias("minute"), "posts"))
    return _updates(counts, out, checkpoint, trigger, "minute_volume")


def start_hashtag_windows(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                          length: str = "1 hour", slide: str = "15 minutes") -> StreamingQuery:
    """Running hashtag counts in sliding windows of posting time."""
    posts = _posts(lines, columns=["posted_time", "body"])
    tags = posts.select("posted_time", F.explode(text.hashtags_in(F.col("body"))).alias("tag"))
    counts = (tags.groupBy(F.window("posted_time", length, slide).alias("w"), "tag")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "count"))
    return _updates(counts, out, checkpoint, trigger, "hashtag_windows")


def start_dedupe(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """First delivery of each post id (earliest arrival, then path, then line).

    The state keeps the best delivery per id, so the result does not depend
    on how files are grouped into batches.
    """
    posts = _posts(lines, keep=("arrived_at", "path", "line_no"))
    first = (posts.groupBy("id").agg(F.min(F.struct("arrived_at", "path", "line_no", "posted_time")).alias("f"))
             .select("id", "f.path", "f.line_no", "f.posted_time"))
    return _updates(first, out, checkpoint, trigger, "dedupe")


def start_state_word_counts(lines: DataFrame, vocabulary: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Running vocabulary word counts per state: ingest, tag by state, tokenize, count."""
    posts = _posts(lines, columns=["id", "body", "actor"])
    counts = words.word_counts_by_key(geo.tag_states(posts), vocabulary)
    return _updates(counts, out, checkpoint, trigger, "state_word_counts")
