"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

ACTOR_TYPE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("preferred_username", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("language", T.StringType()),
])

PLACE_TYPE = T.StructType([
    T.StructField("display_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("platform_country_code", T.StringType()),
    T.StructField("platform_place_type", T.StringType()),
])

GEO_TYPE = T.StructType([
    T.StructField("lat", T.FloatType()),
    T.StructField("lon", T.FloatType()),
])

POSTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("posted_time", T.TimestampType()),
    T.StructField("actor", ACTOR_TYPE),
    T.StructField("location", PLACE_TYPE),
    T.StructField("geo", GEO_TYPE),
])

POST_COLUMNS = [f.name for f in POSTS.fields]

# A post tagged with a place key: city name or state code, the profile
# location the key came from, and the post body.
TAGGED = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("text", T.StringType()),
])

ARCHIVE_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])
