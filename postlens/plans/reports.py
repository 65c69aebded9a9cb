"""Named queries over the typed posts table.

Each function takes a session and a table folder and returns a lazy
DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postlens.functions import text
from postlens.operators import activity, bursts, dedupe, geo, graph, quality, sketches, stats, words
from postlens.plans import sqlparts
from postlens.session import configure
from postlens.sources import tables


def _posts(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return tables.posts(spark, root)


def count_posts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the posts table (sanity check after ingest)."""
    return stats.count_rows(_posts(spark, root))


def language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts, distinct posts and accounts per account language (NULL its own row)."""
    return activity.language_counts(_posts(spark, root))


def hourly_post_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct posts and accounts per UTC hour of posting."""
    return activity.hourly_volume(_posts(spark, root))


def actor_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per account: rows, distinct posts, first/last time, locations used."""
    return activity.actor_summary(_posts(spark, root))


def top_posting_actors(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` accounts with the most distinct posts, with their latest username."""
    return activity.top_posting_actors(_posts(spark, root), n)


def duplicate_body_groups(spark: SparkSession, root: str) -> DataFrame:
    """Bodies posted under at least two distinct ids (copy-paste campaigns, bots)."""
    return activity.duplicate_bodies(_posts(spark, root))


def text_length_stats_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Body length statistics (code points) per account language."""
    posts = _posts(spark, root).select(F.col("actor.language").alias("language"), "body")
    return stats.length_stats(posts, "language")


def new_actor_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts posting for the first time, and all active accounts, per UTC day."""
    return activity.new_actor_daily_counts(_posts(spark, root))


def actor_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Posting sessions per account, split at gaps longer than ``gap_minutes``."""
    return activity.sessions(_posts(spark, root), gap_minutes)


def actor_location_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of an account's profile location between consecutive posts.

    Shows how stable profile places are, which bounds how far tags derived
    from them can be trusted over time.
    """
    return activity.location_changes(_posts(spark, root))


def validate_posts(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each data-quality check; all checks always listed."""
    return quality.validate_posts(_posts(spark, root))


def quarantine_bad_geo(spark: SparkSession, root: str) -> DataFrame:
    """Rows with unusable coordinates and the reason."""
    return quality.quarantine_bad_geo(_posts(spark, root))


def place_country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts and distinct place types per (upper-cased, trimmed) place country."""
    posts = _posts(spark, root).filter(F.col("location.platform_country_code").isNotNull())
    return (posts.groupBy(F.upper(F.trim(F.col("location.platform_country_code"))).alias("country"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_distinct("location.platform_place_type").alias("place_types")))


def geo_grid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts and distinct posts per one-degree cell of usable coordinates."""
    posts = _posts(spark, root).filter(quality.usable_point())
    return (posts.groupBy(F.floor("geo.lat").cast("int").alias("lat_cell"),
                          F.floor("geo.lon").cast("int").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("id").alias("distinct_posts")))


def dedupe_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post id, the earliest posted delivery."""
    return dedupe.dedupe_posts(_posts(spark, root))


def location_string_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts and accounts per normalised profile location."""
    posts = _posts(spark, root).select(text.normalize_place(F.col("actor.location")).alias("norm"),
                                       F.col("actor.id").alias("actor_id"))
    return (posts.filter(F.col("norm").isNotNull() & (F.col("norm") != ""))
            .groupBy("norm")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("actor_id").alias("actors")))


def sample_fraction_test(key, fraction: float):
    """Repeatable sampling: MD5 of the key, first 8 hex digits / 2^32 < fraction."""
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / float(1 << 32)
    return h < F.lit(fraction)


def sample_profile_locations(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """Profile locations of a repeatable sample of English posts (by id hash)."""
    posts = _posts(spark, root)
    return (posts.filter((F.col("actor.language") == "en") & F.col("actor.location").isNotNull()
                         & sample_fraction_test(F.col("id"), fraction))
            .select(F.col("actor.location").alias("location")))


def post_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence of every body: id, pos, token."""
    return words.post_tokens(_posts(spark, root))


def top_hashtags(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` most used hashtags, ties by tag."""
    tags = _posts(spark, root).select(F.explode(text.hashtags_in(F.col("body"))).alias("tag"))
    return stats.top_n(tags.groupBy("tag").agg(F.count(F.lit(1)).alias("count")), n, "count", "tag")


def top_mentions(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` most mentioned names ('@' kept), ties by name."""
    m = _posts(spark, root).select(F.explode(text.mentions_in(F.col("body"))).alias("mention"))
    return stats.top_n(m.groupBy("mention").agg(F.count(F.lit(1)).alias("count")), n, "count", "mention")


def url_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Links and distinct posts per linked host name."""
    links = _posts(spark, root).select("id", F.explode(text.link_hosts(F.col("body"))).alias("host"))
    return links.groupBy("host").agg(F.count(F.lit(1)).alias("links"), F.count_distinct("id").alias("posts"))


def vocabulary_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and distinct posts of each vocabulary word over all bodies.

    A post in a single row counts where a word first occurs in it. Only the words
    of redelivered posts are compared by id.
    """
    posts = stats.with_repeated(_posts(spark, root), "id", "redelivered").withColumn("post", F.struct("id", "redelivered"))
    toks = words.in_vocabulary(words.post_tokens(posts, id_col="post", first="first"),
                               tables.vocabulary(spark, root))
    post_id, redelivered = F.col("post.id"), F.col("post.redelivered")
    counts = toks.groupBy(F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        (F.count_if(F.col("first") & ~redelivered & post_id.isNotNull())
         + F.count_distinct(F.when(redelivered, post_id))).alias("posts"))
    vocab = tables.vocabulary(spark, root).select("word", "rank")
    return counts.join(vocab, "word").select("word", "rank", "occurrences", "posts")


def approx_heavy_hitter_tokens(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    """Tokens making up at least ``support`` of all token occurrences."""
    toks = words.post_tokens(_posts(spark, root)).select("token")
    return sketches.heavy_hitters(toks, "token", support)


def approx_body_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of body length."""
    lengths = _posts(spark, root).filter(F.col("body").isNotNull()).select(
        text.code_points(F.col("body")).alias("n"))
    return sketches.approx_quantiles(lengths, "n")


def approx_daily_distinct_actors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts per UTC day."""
    posts = _posts(spark, root).select(activity.utc_day().alias("day"), F.col("actor.id").alias("actor_id"))
    return sketches.approx_distinct_by(posts, "day", "actor_id", "actors")


def mention_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """Who mentions whom: source, target, mentions, posts."""
    return graph.mention_edges(_posts(spark, root))


def _mention_pairs(spark: SparkSession, root: str) -> DataFrame:
    return mention_graph_edges(spark, root).select(F.col("source").alias("src"), F.col("target").alias("dst"))


def mention_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of accounts over distinct mention edges (self-mentions left out)."""
    return graph.pagerank(_mention_pairs(spark, root).filter(F.col("src") != F.col("dst")))


def mention_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected communities of the (undirected) mention graph."""
    return graph.connected_components(_mention_pairs(spark, root))


def infer_states_from_mentions(spark: SparkSession, root: str) -> DataFrame:
    """States of accounts, taken from their profiles or else from those they exchange mentions with.

    An account's own state is the one that its profile location names in most of its posts.
    """
    posts = geo.eligible(_posts(spark, root)).select(F.col("actor.location").alias("location"),
                                                     F.lower(F.col("actor.preferred_username")).alias("node"))
    named = geo.only_tagged(geo.with_state(posts, by_name=True), "state").filter(F.col("node").isNotNull())
    seeds = (named.groupBy("node", "state").agg((-F.count(F.lit(1))).alias("n"))
             .groupBy("node").agg(F.min(F.struct("n", "state"))["state"].alias("label")))
    return graph.spread_labels(_mention_pairs(spark, root), seeds).withColumnRenamed("label", "state")


def word_bursts(spark: SparkSession, root: str) -> DataFrame:
    """When each vocabulary word was trending: the hours in which it exceeds its usual share most."""
    tokens = _posts(spark, root).select(F.col("posted_time").alias("time"),
                                        F.explode(text.tokens(F.col("body"))).alias("token"))
    kept = words.in_vocabulary(tokens, tables.vocabulary(spark, root))
    return bursts.word_bursts(kept.withColumnRenamed("token", "word"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL stating what the queries above return.

COUNT_POSTS_SQL = "SELECT count(*) AS count FROM posts"

LANGUAGE_COUNTS_SQL = """
SELECT actor.language AS language, count(*) AS posts, count(DISTINCT id) AS distinct_posts,
       count(DISTINCT actor.id) AS actors
FROM posts GROUP BY 1"""

HOURLY_POST_VOLUME_SQL = f"""
SELECT date_trunc('hour', {sqlparts.utc('posted_time')}) AS hour, count(*) AS posts,
       count(DISTINCT id) AS distinct_posts, count(DISTINCT actor.id) AS actors
FROM posts GROUP BY 1"""

ACTOR_ACTIVITY_SUMMARY_SQL = f"""
SELECT actor.id AS actor_id, count(*) AS posts, count(DISTINCT id) AS distinct_posts,
       min({sqlparts.utc('posted_time')}) AS first_posted, max({sqlparts.utc('posted_time')}) AS last_posted,
       count(DISTINCT actor.location) AS locations
FROM posts GROUP BY 1"""

TOP_POSTING_ACTORS_SQL = """
WITH per_actor AS (
  SELECT actor.id AS actor_id, count(DISTINCT id) AS distinct_posts FROM posts GROUP BY 1),
latest AS (
  SELECT actor.id AS actor_id, actor.preferred_username AS username,
         row_number() OVER (PARTITION BY actor.id ORDER BY posted_time DESC,
                            actor.preferred_username IS NULL, actor.preferred_username) AS rn
  FROM posts)
SELECT p.actor_id, l.username, p.distinct_posts
FROM per_actor p JOIN latest l ON l.actor_id IS NOT DISTINCT FROM p.actor_id AND l.rn = 1
ORDER BY p.distinct_posts DESC, p.actor_id LIMIT 100"""

DUPLICATE_BODY_GROUPS_SQL = """
SELECT body, count(DISTINCT id) AS posts, count(DISTINCT actor.id) AS actors
FROM posts WHERE body IS NOT NULL AND body <> ''
GROUP BY body HAVING count(DISTINCT id) >= 2"""

TEXT_LENGTH_STATS_BY_LANGUAGE_SQL = """
SELECT actor.language AS language, count(*) AS posts, avg(length(body)) AS mean_len,
       min(length(body)) AS min_len, max(length(body)) AS max_len
FROM posts WHERE body IS NOT NULL GROUP BY 1"""

NEW_ACTOR_DAILY_COUNTS_SQL = f"""
WITH firsts AS (SELECT actor.id AS a, CAST(min({sqlparts.utc('posted_time')}) AS DATE) AS day FROM posts GROUP BY 1),
active AS (SELECT CAST({sqlparts.utc('posted_time')} AS DATE) AS day, count(DISTINCT actor.id) AS active_actors
           FROM posts GROUP BY 1)
SELECT f.day, count(*) AS new_actors, any_value(a.active_actors) AS active_actors
FROM firsts f JOIN active a ON a.day = f.day GROUP BY f.day"""

ACTOR_SESSIONS_SQL = f"""
WITH t AS (SELECT DISTINCT actor.id AS actor_id, id, {sqlparts.utc('posted_time')} AS ts FROM posts
           WHERE actor.id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM t WINDOW w AS (PARTITION BY actor_id ORDER BY ts)),
s AS (SELECT *, sum(new) OVER (PARTITION BY actor_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT actor_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT id) AS posts
FROM s GROUP BY actor_id, sid"""

ACTOR_LOCATION_CHANGES_SQL = f"""
SELECT actor_id, t AS changed_at, prev AS old_location, loc AS new_location FROM (
  SELECT actor.id AS actor_id, {sqlparts.utc('posted_time')} AS t, actor.location AS loc,
         lag(actor.location) OVER w AS prev, row_number() OVER w AS n
  FROM posts WHERE actor.id IS NOT NULL AND posted_time IS NOT NULL
  WINDOW w AS (PARTITION BY actor.id ORDER BY posted_time, id, actor.location NULLS FIRST))
WHERE n > 1 AND prev IS DISTINCT FROM loc"""

VALIDATE_POSTS_SQL = """
WITH c AS (SELECT id, count(*) AS n FROM posts GROUP BY id)
SELECT 'null_body' AS "check", count_if(body IS NULL) AS "rows" FROM posts
UNION ALL SELECT 'empty_body', count_if(body = '') FROM posts
UNION ALL SELECT 'repeated_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM c
UNION ALL SELECT 'null_language', count_if(actor.language IS NULL) FROM posts
UNION ALL SELECT 'no_profile_location', count_if(actor.location IS NULL OR actor.location = '') FROM posts
UNION ALL SELECT 'half_coordinates', count_if((geo.lat IS NULL) <> (geo.lon IS NULL)) FROM posts
UNION ALL SELECT 'coordinates_out_of_range',
  count_if(geo.lat IS NOT NULL AND geo.lon IS NOT NULL AND (abs(geo.lat) > 90 OR abs(geo.lon) > 180)) FROM posts
UNION ALL SELECT 'zero_coordinates', count_if(geo.lat = 0 AND geo.lon = 0) FROM posts"""

QUARANTINE_BAD_GEO_SQL = """
SELECT id, geo.lat AS lat, geo.lon AS lon,
  CASE WHEN (geo.lat IS NULL) <> (geo.lon IS NULL) THEN 'half'
       WHEN abs(geo.lat) > 90 OR abs(geo.lon) > 180 THEN 'range'
       ELSE 'zero' END AS reason
FROM posts
WHERE (geo.lat IS NULL) <> (geo.lon IS NULL)
   OR (geo.lat IS NOT NULL AND geo.lon IS NOT NULL AND (abs(geo.lat) > 90 OR abs(geo.lon) > 180 OR (geo.lat = 0 AND geo.lon = 0)))"""

PLACE_COUNTRY_COUNTS_SQL = """
SELECT upper(trim(location.platform_country_code)) AS country, count(*) AS posts,
       count(DISTINCT location.platform_place_type) AS place_types
FROM posts WHERE location.platform_country_code IS NOT NULL GROUP BY 1"""

GEO_GRID_COUNTS_SQL = """
SELECT CAST(floor(geo.lat) AS INTEGER) AS lat_cell, CAST(floor(geo.lon) AS INTEGER) AS lon_cell,
       count(*) AS posts, count(DISTINCT id) AS distinct_posts
FROM posts
WHERE geo.lat IS NOT NULL AND geo.lon IS NOT NULL AND abs(geo.lat) <= 90 AND abs(geo.lon) <= 180
  AND NOT (geo.lat = 0 AND geo.lon = 0)
GROUP BY 1, 2"""

LOCATION_STRING_COUNTS_SQL = f"""
SELECT norm, count(*) AS posts, count(DISTINCT actor_id) AS actors FROM (
  SELECT trim(regexp_replace({sqlparts.lower_full('actor.location')},
              '[\\s\\p{{Z}}\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}]+', ' ', 'g')) AS norm, actor.id AS actor_id
  FROM posts)
WHERE norm IS NOT NULL AND norm <> '' GROUP BY norm"""

SAMPLE_PROFILE_LOCATIONS_SQL = """
SELECT actor.location AS location FROM posts
WHERE actor.language = 'en' AND actor.location IS NOT NULL
  AND ('0x' || substr(md5(id), 1, 8))::UBIGINT / 4294967296.0 < 0.1"""

POST_TOKENS_SQL = f"""
SELECT id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT id, {sqlparts.tokens('body')} AS t FROM posts)"""

TOP_HASHTAGS_SQL = f"""
SELECT tag, count(*) AS count FROM (SELECT unnest({sqlparts.tokens('body')}) AS tag FROM posts)
WHERE tag LIKE '#_%' GROUP BY tag ORDER BY count DESC, tag LIMIT 100"""

TOP_MENTIONS_SQL = f"""
SELECT mention, count(*) AS count FROM (SELECT unnest({sqlparts.tokens('body')}) AS mention FROM posts)
WHERE mention LIKE '@_%' GROUP BY mention ORDER BY count DESC, mention LIMIT 100"""

VOCABULARY_TOKEN_TOTALS_SQL = f"""
SELECT v.word, v.rank, count(*) AS occurrences, count(DISTINCT t.id) AS posts
FROM (SELECT id, unnest({sqlparts.tokens('body')}) AS token FROM posts) t
JOIN vocabulary v ON v.word = t.token
GROUP BY v.word, v.rank"""

MENTION_GRAPH_EDGES_SQL = f"""
SELECT source, substr(m, 2) AS target, count(*) AS mentions, count(DISTINCT id) AS posts
FROM (SELECT {sqlparts.lower_full('actor.preferred_username')} AS source, id, unnest({sqlparts.tokens('body')}) AS m
      FROM posts WHERE actor.preferred_username IS NOT NULL)
WHERE m LIKE '@_%' GROUP BY 1, 2"""

URL_HOST_COUNTS_SQL = """
SELECT host, count(*) AS links, count(DISTINCT id) AS posts FROM (
  SELECT id, lower(regexp_extract(w, '^(?i:https?)://([^/?#:]*)', 1)) AS host
  FROM (SELECT id, unnest(regexp_split_to_array(body, '[\\s\\p{Z}\\x{0b}\\x{1c}-\\x{1f}\\x{85}]+')) AS w FROM posts)
  WHERE regexp_matches(w, '^(?i:https?)://'))
WHERE host <> '' GROUP BY host"""
