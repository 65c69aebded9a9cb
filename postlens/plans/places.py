"""Named queries that tag posts with places from profile locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postlens.operators import activity, geo, sketches, stats
from postlens.plans import sqlparts
from postlens.session import configure
from postlens.sources import tables


def _posts(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return tables.posts(spark, root)


def english_profile_posts(spark: SparkSession, root: str) -> DataFrame:
    """id, location, body of English-account posts with a profile location."""
    return geo.english_profile_posts(_posts(spark, root))


def tag_city_posts(spark: SparkSession, root: str) -> DataFrame:
    """key (city), location, text of posts whose profile location names a city."""
    return geo.tag_cities(_posts(spark, root))


def tag_state_posts(spark: SparkSession, root: str) -> DataFrame:
    """key (state code), location, text as the original state matcher assigns them."""
    return geo.tag_states(_posts(spark, root))


def tag_states_by_name(spark: SparkSession, root: str) -> DataFrame:
    """key (state code), location, text, matching codes and full state names."""
    return geo.tag_states(_posts(spark, root), by_name=True)


def tag_gazetteer_places(spark: SparkSession, root: str) -> DataFrame:
    """Best gazetteer place named in each eligible profile location."""
    return geo.tag_gazetteer(_posts(spark, root), tables.gazetteer(spark, root))


def gazetteer_state_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Tagged posts per state of the winning gazetteer place, split by place kind."""
    tagged = tag_gazetteer_places(spark, root)
    return (tagged.groupBy("state_code")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(F.col("kind") == "city").alias("by_city"),
                 F.count_if(F.col("kind") == "state").alias("by_state"),
                 F.count_if(F.col("kind") == "alias").alias("by_alias")))


def location_spelling_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of profile locations that tag to one gazetteer place, to find new aliases."""
    return geo.spelling_clusters(_posts(spark, root), tables.gazetteer(spark, root))


def city_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tagged posts per city, most first (ties by city)."""
    return stats.count_by_key(tag_city_posts(spark, root)).orderBy(F.desc("count"), F.asc("key"))


def _both_tags(spark: SparkSession, root: str, by_name: bool = False) -> DataFrame:
    posts = geo.english_profile_posts(_posts(spark, root))
    outs = {"state": False, "state_by_name": True} if by_name else {"state": False}
    return geo.with_states(geo.with_city(posts), "location", outs)


def city_state_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (city tag, state tag) pair where at least one tagger matched."""
    both = _both_tags(spark, root)
    return (both.filter(F.col("city").isNotNull() | F.col("state").isNotNull())
            .groupBy("city", "state").agg(F.count(F.lit(1)).alias("count")))


def location_tag_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many eligible posts each tagger (and any of them) can place."""
    both = _both_tags(spark, root, by_name=True)
    c, s, n = (F.col(x).isNotNull() for x in ("city", "state", "state_by_name"))
    return both.agg(
        F.count(F.lit(1)).alias("eligible"), F.count_if(c).alias("city"), F.count_if(s).alias("state"),
        F.count_if(n).alias("state_by_name"), F.count_if(c | s | n).alias("any"),
    ).withColumn("none", F.col("eligible") - F.col("any"))


def untagged_location_counts(spark: SparkSession, root: str) -> DataFrame:
    """Profile locations of eligible posts that neither default tagger places."""
    both = _both_tags(spark, root)
    return (both.filter(F.col("city").isNull() & F.col("state").isNull())
            .groupBy("location").agg(F.count(F.lit(1)).alias("count")))


def daily_city_volume(spark: SparkSession, root: str) -> DataFrame:
    """City-tagged posts per (UTC day, city)."""
    posts = _posts(spark, root)
    rows = geo.with_city(geo.eligible(posts).select(F.col("actor.location").alias("location"), "posted_time"))
    return (geo.only_tagged(rows, "city")
            .groupBy(activity.utc_day().alias("day"), F.col("city").alias("key"))
            .agg(F.count(F.lit(1)).alias("count")))


def daily_tag_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: eligible posts, city-tagged posts and their ratio."""
    posts = _posts(spark, root)
    rows = geo.with_city(geo.eligible(posts).select(F.col("actor.location").alias("location"), "posted_time"))
    return (rows.groupBy(activity.utc_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("eligible"), F.count_if(F.col("city").isNotNull()).alias("tagged"))
            .withColumn("rate", F.col("tagged") / F.col("eligible")))


def place_vs_profile_city(spark: SparkSession, root: str) -> DataFrame:
    """City tag of the profile against the name of the post's tagged place."""
    posts = _posts(spark, root)
    rows = geo.with_city(geo.eligible(posts).select(F.col("actor.location").alias("location"),
                                                    F.col("location.name").alias("place_name")))
    rows = geo.only_tagged(rows.filter(F.col("place_name").isNotNull()), "city")
    place = F.trim(F.regexp_replace(F.lower(F.col("place_name")), r"(?U)^\s+|\s+$", ""))
    return (rows.groupBy(F.col("city").alias("key"), place.alias("place"))
            .agg(F.count(F.lit(1)).alias("posts"))
            .withColumn("agree", F.col("place") == F.col("key")))


def approx_distinct_actors_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts per tagged city."""
    posts = _posts(spark, root)
    rows = geo.with_city(geo.eligible(posts).select(F.col("actor.location").alias("location"),
                                                    F.col("actor.id").alias("actor_id")))
    return sketches.approx_distinct_by(geo.only_tagged(rows, "city").withColumnRenamed("city", "key"),
                                       "key", "actor_id", "actors")


# ---------------------------------------------------------------------------
# DuckDB reference SQL stating what the queries above return.

_ELIGIBLE_TAGS = f"""
SELECT id, actor.location AS location, body, posted_time, location.name AS place_name, actor.id AS actor_id,
       {sqlparts.city_key('actor.location')} AS city,
       {sqlparts.state_key(sqlparts.state_tokens('actor.location'))} AS state,
       {sqlparts.state_key_by_name(sqlparts.state_tokens('actor.location'))} AS state_by_name
FROM posts WHERE {sqlparts.ELIGIBLE}"""

ENGLISH_PROFILE_POSTS_SQL = f"SELECT id, actor.location AS location, body FROM posts WHERE {sqlparts.ELIGIBLE}"

TAG_CITY_POSTS_SQL = f"SELECT city AS key, location, body AS text FROM ({_ELIGIBLE_TAGS}) WHERE city IS NOT NULL"

TAG_STATE_POSTS_SQL = f"SELECT state AS key, location, body AS text FROM ({_ELIGIBLE_TAGS}) WHERE state IS NOT NULL"

TAG_STATES_BY_NAME_SQL = f"""
SELECT state_by_name AS key, location, body AS text FROM ({_ELIGIBLE_TAGS}) WHERE state_by_name IS NOT NULL"""

CITY_POST_COUNTS_SQL = f"""
SELECT city AS key, count(*) AS count FROM ({_ELIGIBLE_TAGS}) WHERE city IS NOT NULL
GROUP BY 1 ORDER BY count DESC, key"""

CITY_STATE_CROSSTAB_SQL = f"""
SELECT city, state, count(*) AS count FROM ({_ELIGIBLE_TAGS})
WHERE city IS NOT NULL OR state IS NOT NULL GROUP BY 1, 2"""

LOCATION_TAG_COVERAGE_SQL = f"""
SELECT count(*) AS eligible, count(city) AS city, count(state) AS state, count(state_by_name) AS state_by_name,
       count_if(city IS NOT NULL OR state IS NOT NULL OR state_by_name IS NOT NULL) AS "any",
       count_if(city IS NULL AND state IS NULL AND state_by_name IS NULL) AS "none"
FROM ({_ELIGIBLE_TAGS})"""

UNTAGGED_LOCATION_COUNTS_SQL = f"""
SELECT location, count(*) AS count FROM ({_ELIGIBLE_TAGS}) WHERE city IS NULL AND state IS NULL GROUP BY 1"""

DAILY_CITY_VOLUME_SQL = f"""
SELECT CAST({sqlparts.utc('posted_time')} AS DATE) AS day, city AS key, count(*) AS count
FROM ({_ELIGIBLE_TAGS}) WHERE city IS NOT NULL GROUP BY 1, 2"""

DAILY_TAG_RATE_SQL = f"""
SELECT CAST({sqlparts.utc('posted_time')} AS DATE) AS day, count(*) AS eligible, count(city) AS tagged,
       count(city) / count(*) AS rate
FROM ({_ELIGIBLE_TAGS}) GROUP BY 1"""

PLACE_VS_PROFILE_CITY_SQL = f"""
SELECT city AS key, trim(regexp_replace({sqlparts.lower_full('place_name')},
                          '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g')) AS place,
       count(*) AS posts, any_value(place = city) AS agree
FROM ({_ELIGIBLE_TAGS}) WHERE city IS NOT NULL AND place_name IS NOT NULL GROUP BY 1, 2"""
