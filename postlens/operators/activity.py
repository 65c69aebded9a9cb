"""Account and time reports over the posts table.

Distinct counts are planned by Spark as two aggregations (first by group and
distinct value, then by group), each with map-side partial aggregation, so the
bot account that writes a tenth of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from postlens.operators import stats


def _time() -> Column:
    return F.col("posted_time")


def _actor() -> Column:
    return F.col("actor.id")


def utc_day(ts: Column | None = None) -> Column:
    """UTC calendar date (the jobs run with a UTC session time zone)."""
    return F.to_date(_time() if ts is None else ts)


def hourly_volume(posts: DataFrame) -> DataFrame:
    return (posts.groupBy(F.date_trunc("hour", _time()).alias("hour"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("id").alias("distinct_posts"),
                 F.count_distinct(_actor()).alias("actors")))


def language_counts(posts: DataFrame) -> DataFrame:
    return (posts.groupBy(F.col("actor.language").alias("language"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("id").alias("distinct_posts"),
                 F.count_distinct(_actor()).alias("actors")))


def actor_summary(posts: DataFrame) -> DataFrame:
    return (posts.groupBy(_actor().alias("actor_id"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("id").alias("distinct_posts"),
                 F.min(_time()).alias("first_posted"), F.max(_time()).alias("last_posted"),
                 F.count_distinct("actor.location").alias("locations")))


def top_posting_actors(posts: DataFrame, n: int = 100) -> DataFrame:
    """Accounts with the most distinct post ids, with their latest username.

    The username is taken from the account's latest row (ties: smallest
    username); rows with a username are preferred.
    """
    latest = F.min(F.struct(
        (-F.unix_micros(_time())).alias("t"),
        F.col("actor.preferred_username").isNull().alias("missing"),
        F.col("actor.preferred_username").alias("username")))
    per_actor = (posts.groupBy(_actor().alias("actor_id"))
                 .agg(F.count_distinct("id").alias("distinct_posts"), latest.alias("latest")))
    return (per_actor.orderBy(F.desc("distinct_posts"), F.asc("actor_id")).limit(n)
            .select("actor_id", F.col("latest.username").alias("username"), "distinct_posts"))


def duplicate_bodies(posts: DataFrame) -> DataFrame:
    """Bodies used by at least two distinct post ids, with their account count.

    Most bodies stand in one row only. A count by text hash finds the others, so
    just their rows go through the distinct counts; texts that share a hash are
    told apart there.
    """
    texts = (posts.filter(F.col("body").isNotNull() & (F.col("body") != ""))
             .select("id", "body", _actor().alias("actor_id"), F.xxhash64("body").alias("text_hash")))
    return (stats.with_repeated(texts, "text_hash", "repeated").filter("repeated")
            .groupBy("body")
            .agg(F.count_distinct("id").alias("posts"), F.count_distinct("actor_id").alias("actors"))
            .filter(F.col("posts") >= 2))


def new_actor_daily_counts(posts: DataFrame) -> DataFrame:
    """Per day: accounts posting for the first time, and all active accounts."""
    first = (posts.groupBy(_actor().alias("actor_id")).agg(F.min(_time()).alias("first"))
             .groupBy(utc_day(F.col("first")).alias("day")).agg(F.count(F.lit(1)).alias("new_actors")))
    active = posts.groupBy(utc_day().alias("day")).agg(F.count_distinct(_actor()).alias("active_actors"))
    return first.join(active, "day").select("day", "new_actors", "active_actors")


def sessions(posts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each account's history into sessions separated by gaps > ``gap_minutes``.

    Skew-safe plan: posts fall into fixed buckets of ``gap_minutes``; all posts
    of one (account, bucket) lie closer than the gap, so they share a session
    and collapse into one summary row by a partial aggregation. Only the
    bucket summaries, at most one per gap interval of the time span, are
    ordered per account to find the session breaks. Posts then join their
    bucket's session (keyed by account and bucket, so a hot account spreads
    over its buckets) for the session end and distinct post count.
    """
    gap = gap_minutes * 60 * 1_000_000
    triples = (posts.select(_actor().alias("actor_id"), "id", _time().alias("t"))
               .filter(F.col("actor_id").isNotNull() & F.col("t").isNotNull())
               .withColumn("bucket", F.floor(F.unix_micros(F.col("t")) / gap)))
    buckets = (triples.groupBy("actor_id", "bucket")
               .agg(F.min("t").alias("b_start"), F.max("t").alias("b_end")))
    w = Window.partitionBy("actor_id").orderBy("bucket")
    starts = (buckets
              .withColumn("prev_end", F.lag("b_end").over(w))
              .withColumn("new", F.col("prev_end").isNull()
                          | (F.unix_micros(F.col("b_start")) - F.unix_micros(F.col("prev_end")) > gap))
              .withColumn("session_start", F.max(F.when(F.col("new"), F.col("b_start"))).over(
                  w.rowsBetween(Window.unboundedPreceding, 0)))
              .select("actor_id", "bucket", "session_start"))
    return (triples.join(starts, ["actor_id", "bucket"])
            .groupBy("actor_id", "session_start")
            .agg(F.max("t").alias("session_end"), F.count_distinct("id").alias("posts"))
            .select("actor_id", "session_start", "session_end", "posts"))


def location_changes(posts: DataFrame, bucket_seconds: int = 1) -> DataFrame:
    """Each change of an account's profile location between consecutive rows.

    Rows of an account are ordered by (posted_time, id, location); a change is
    a row whose location differs (NULL-safely) from the previous row's. Output:
    actor_id, changed_at (time of the first row with the new value),
    old_location, new_location.

    Skew-safe plan: rows are ordered only within (account, time bucket), which
    finds changes inside buckets and each bucket's first and last row; the
    per-account ordering then runs over bucket summaries, at most one per
    bucket of the time span, to find changes across bucket boundaries.
    """
    width = bucket_seconds * 1_000_000
    rows = (posts.select(_actor().alias("actor_id"), _time().alias("t"), "id",
                         F.col("actor.location").alias("loc"))
            .filter(F.col("actor_id").isNotNull() & F.col("t").isNotNull())
            .withColumn("bucket", F.floor(F.unix_micros(F.col("t")) / width)))
    inner = Window.partitionBy("actor_id", "bucket").orderBy("t", "id", "loc")
    within = (rows.withColumn("prev", F.lag("loc").over(inner))
              .withColumn("n", F.row_number().over(inner))
              .filter((F.col("n") > 1) & ~F.col("prev").eqNullSafe(F.col("loc")))
              .select("actor_id", F.col("t").alias("changed_at"), F.col("prev").alias("old_location"),
                      F.col("loc").alias("new_location")))
    edges = rows.groupBy("actor_id", "bucket").agg(
        F.min(F.struct("t", "id", "loc")).alias("first"), F.max(F.struct("t", "id", "loc")).alias("last"))
    outer = Window.partitionBy("actor_id").orderBy("bucket")
    across = (edges.withColumn("prev_last", F.lag("last").over(outer))
              .filter(F.col("prev_last").isNotNull() & ~F.col("prev_last.loc").eqNullSafe(F.col("first.loc")))
              .select("actor_id", F.col("first.t").alias("changed_at"),
                      F.col("prev_last.loc").alias("old_location"), F.col("first.loc").alias("new_location")))
    return within.unionByName(across)
