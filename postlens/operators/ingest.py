"""Ingest: raw activity lines to typed posts, skips and rejects.

Each line is parsed once into a VARIANT in the JVM, and the fields the jobs use
are taken out of it together. A line is classified as

* ``post``     - verb is exactly 'post' and every required field is present,
* ``skipped``  - a valid activity whose verb is something else (share, delete,
                 'POST', null, ...),
* ``rejected`` - not exactly one JSON object, no 'verb' key, or a 'post' that
                 fails a required field; ``reason`` names the first failure.

Required keys: id (JSON null also fails), body, postedTime (ISO 8601 with a
date), actor.id, actor.displayName, actor.summary, actor.preferredUsername and
a first element of actor.languages. A present key with JSON null passes
(except id). Optional fields become NULL on any failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from postlens.functions.timeparse import parse_iso8601
from postlens.schemas import POST_COLUMNS

POST = "post"
SKIPPED = "skipped"
REJECTED = "rejected"

# Fields of an activity that make up a post. Where a key must exist but may hold
# JSON null, the field stays a VARIANT, which tells the two apart.
_ACTIVITY = """struct<
    verb: variant, id: string, body: variant, postedTime: string,
    actor: struct<id: variant, displayName: variant, summary: variant, preferredUsername: variant,
                  languages: array<variant>, location: struct<displayName: string>>,
    location: struct<displayName: string, name: string, countryCode: string, platformCountryCode: string,
                     platformPlaceType: string>,
    geo: struct<coordinates: array<float>>>"""


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


# Required fields in record order: (flag column, reason when it fails).
_REQUIRED = [
    ("_ok_id", "missing or null id"),
    ("_ok_body", "missing body"),
    ("_ok_time", "bad postedTime"),
    ("_ok_actor_id", "missing actor.id"),
    ("_ok_display_name", "missing actor.displayName"),
    ("_ok_summary", "missing actor.summary"),
    ("_ok_username", "missing actor.preferredUsername"),
    ("_ok_language", "no actor language"),
]


def parse(lines: DataFrame, fields: str) -> DataFrame:
    """Add ``_v``: ``fields`` (a struct type) of the line if it is exactly one JSON object, else NULL.

    The parser ignores what follows a complete value, so the line is parsed as the only
    element of an array. A ']' of its own could close that array early; such a line is no
    value of a key, which a pass over the tokens tells without building anything.
    """
    array = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]")))
    closed = F.size(F.json_object_keys(F.concat(F.lit('{"line":'), F.col("line"), F.lit("}")))) == 1
    alone = F.try_variant_get("_w", "$[1]", "variant").isNull()
    return (lines.withColumn("_w", array)
            .withColumn("_v", F.when(closed & alone, F.try_variant_get("_w", "$[0]", fields))).drop("_w"))


def classify(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``reason`` and the typed post columns to each line.

    The status is derived from columns of a projection of its own, so that no field is
    taken out twice.
    """
    parsed = parse(lines, _ACTIVITY)
    v, actor, place = F.col("_v"), F.col("_v.actor"), F.col("_v.location")
    language, coordinates = F.get(actor["languages"], F.lit(0)), F.col("_v.geo.coordinates")
    fields = parsed.select(
        *lines.columns,
        v.isNotNull().alias("_ok_json"),
        v["verb"].isNotNull().alias("_has_verb"),
        F.coalesce(_text(v["verb"]) == POST, F.lit(False)).alias("_is_post"),
        v["id"].alias("id"),
        v["body"].isNotNull().alias("_ok_body"),
        _text(v["body"]).alias("body"),
        v["postedTime"].alias("_posted_raw"),
        actor["id"].isNotNull().alias("_ok_actor_id"),
        actor["displayName"].isNotNull().alias("_ok_display_name"),
        actor["summary"].isNotNull().alias("_ok_summary"),
        actor["preferredUsername"].isNotNull().alias("_ok_username"),
        language.isNotNull().alias("_ok_language"),
        F.struct(
            _text(actor["id"]).alias("id"),
            _text(actor["displayName"]).alias("display_name"),
            _text(actor["summary"]).alias("summary"),
            _text(actor["preferredUsername"]).alias("preferred_username"),
            actor["location"]["displayName"].alias("location"),
            _text(language).alias("language"),
        ).alias("actor"),
        F.struct(
            place["displayName"].alias("display_name"),
            place["name"].alias("name"),
            place["countryCode"].alias("country_code"),
            place["platformCountryCode"].alias("platform_country_code"),
            place["platformPlaceType"].alias("platform_place_type"),
        ).alias("location"),
        F.struct(
            F.get(coordinates, F.lit(0)).alias("lat"),
            F.get(coordinates, F.lit(1)).alias("lon"),
        ).alias("geo"),
    ).withColumn("posted_time", parse_iso8601(F.col("_posted_raw")))
    fields = fields.withColumn("_ok_id", F.col("id").isNotNull()).withColumn("_ok_time", F.col("posted_time").isNotNull())

    reason = (F.when(~F.col("_ok_json"), F.lit("not one JSON object"))
              .when(~F.col("_has_verb"), F.lit("missing verb"))
              .when(~F.col("_is_post"), F.lit(None).cast("string")))
    for flag, label in _REQUIRED:
        reason = reason.when(~F.col(flag), F.lit(label))
    status = (F.when(~F.col("_ok_json") | ~F.col("_has_verb"), F.lit(REJECTED))
              .when(~F.col("_is_post"), F.lit(SKIPPED))
              .when(~F.col("_all_ok"), F.lit(REJECTED))
              .otherwise(F.lit(POST)))
    all_ok = F.lit(True)
    for flag, _ in _REQUIRED:
        all_ok = all_ok & F.col(flag)
    return (fields.withColumn("_all_ok", all_ok)
            .select(*lines.columns, status.alias("status"), reason.alias("reason"), *POST_COLUMNS))


def with_status(classified: DataFrame, status: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``columns`` (default all) of the rows of one status.

    Each row explodes into its selected columns or nothing. A plain filter on
    ``status`` would be pushed below the projections that compute it and
    inline the JSON parse once per reference; the explode keeps a single
    evaluation.
    """
    row = F.struct(*[F.col(c) for c in (columns or classified.columns)])
    kept = F.explode(F.when(F.col("status") == status, F.array(row)))
    return classified.select(kept.alias("_row")).select("_row.*")


def rejected_text_only(classified: DataFrame) -> DataFrame:
    """The same rows with ``line`` only where it was rejected, which makes them far smaller to keep."""
    return classified.withColumn("line", F.when(F.col("status") == REJECTED, F.col("line")))


def ingest_posts(lines: DataFrame, keep: Sequence[str] = (), columns: Sequence[str] = POST_COLUMNS) -> DataFrame:
    """Typed posts from archive lines, one row per accepted line.

    ``keep`` carries extra line columns (e.g. ``path``, ``arrived_at``) along. ``columns``
    names the columns of a post that are wanted; the others are not made.
    """
    return with_status(classify(lines), POST, [*columns, *keep])


def salvaged_posts(lines: DataFrame) -> DataFrame:
    """Posts whose id no intact file has, one row per id, with ``path`` and ``line_no``.

    ``lines`` tells by ``intact`` which lines the ingest reads anyway. Of several lines
    with an id, the one that arrived first is taken, then the smallest path and number.
    Intact posts take part by id only, so their texts are not shuffled.
    """
    columns = [*POST_COLUMNS, "path", "line_no"]
    left_out = ~F.col("intact")
    return (ingest_posts(lines, ("path", "line_no", "arrived_at", "intact"))
            .select("id", "intact", F.when(left_out, F.struct(*columns)).alias("row"),
                    F.when(left_out, F.struct("arrived_at", "path", "line_no")).alias("place"))
            .groupBy("id").agg(F.bool_or("intact").alias("intact"), F.min_by("row", "place").alias("row"))
            .filter(left_out).select("row.*"))


def ingest_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines with the reason of their first failure."""
    return with_status(classify(lines), REJECTED, ["path", "line_no", "line", "reason"])


def deleted_ids(lines: DataFrame) -> DataFrame:
    """id of every post that a delete activity names, each once.

    The post is named by ``object.id``, which must be a string; the activity's own id
    names no post. Lines that are not exactly one JSON object delete nothing.
    """
    target = F.col("_v.object.id")
    named = parse(lines, "struct<verb: string, object: struct<id: variant>>").select(
        F.explode(F.when((F.col("_v.verb") == "delete") & (F.schema_of_variant(target) == "STRING"),
                         F.array(_text(target)))).alias("id"))
    return named.distinct()


def file_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines, accepted posts, skipped and rejected lines."""
    return summarize_files(classify(lines))


def summarize_files(classified: DataFrame) -> DataFrame:
    """Per-file outcome counts of already classified lines."""
    return (classified.groupBy("path")
            .agg(F.min("arrived_at").alias("arrived_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("status") == POST).alias("posts"),
                 F.count_if(F.col("status") == SKIPPED).alias("skipped"),
                 F.count_if(F.col("status") == REJECTED).alias("rejects"))
            .select("path", "arrived_at", "lines", "posts", "skipped", "rejects"))
