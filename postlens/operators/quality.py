"""Data-quality checks and the coordinate quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _lat() -> Column:
    return F.col("geo.lat")


def _lon() -> Column:
    return F.col("geo.lon")


def _half() -> Column:
    return _lat().isNull() != _lon().isNull()


def _in_range() -> Column:
    """Both present and inside [-90, 90] x [-180, 180], as plain comparisons
    the Parquet reader can use."""
    return (_lat() >= -90) & (_lat() <= 90) & (_lon() >= -180) & (_lon() <= 180)


def _out_of_range() -> Column:
    return _lat().isNotNull() & _lon().isNotNull() & ~_in_range()


def _zero() -> Column:
    return (_lat() == 0) & (_lon() == 0)


def usable_point() -> Column:
    """Both coordinates present, in range, and not (0, 0)."""
    return _in_range() & ((_lat() != 0) | (_lon() != 0))


CHECKS = ["null_body", "empty_body", "repeated_id", "null_language", "no_profile_location",
          "half_coordinates", "coordinates_out_of_range", "zero_coordinates"]


def validate_posts(posts: DataFrame) -> DataFrame:
    """One row per check (always all of them): check, rows failing it.

    Row-level checks are one aggregation. 'repeated_id' needs the number of
    rows per id, taken from a separate partial aggregation by id.
    """
    loc = F.col("actor.location")
    row_checks = posts.agg(
        F.count_if(F.col("body").isNull()).alias("null_body"),
        F.count_if(F.col("body") == "").alias("empty_body"),
        F.count_if(F.col("actor.language").isNull()).alias("null_language"),
        F.count_if(loc.isNull() | (loc == "")).alias("no_profile_location"),
        F.count_if(_half()).alias("half_coordinates"),
        F.count_if(_out_of_range()).alias("coordinates_out_of_range"),
        F.count_if(F.coalesce(_zero(), F.lit(False))).alias("zero_coordinates"),
    )
    repeated = (posts.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
                .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("repeated_id")))
    wide = row_checks.withColumn("repeated_id", repeated.scalar())
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows")) for c in CHECKS
    ])).alias("c")).select("c.check", "c.rows")


def quarantine_reason() -> Column:
    """'half', 'range' or 'zero' for unusable coordinates; NULL otherwise."""
    return (F.when(_half(), F.lit("half"))
            .when(_out_of_range(), F.lit("range"))
            .when(_lat().isNotNull() & _zero(), F.lit("zero")))


def quarantine_bad_geo(posts: DataFrame) -> DataFrame:
    """id, lat, lon, reason of rows whose coordinates cannot be used."""
    return (posts.withColumn("reason", quarantine_reason())
            .filter(F.col("reason").isNotNull())
            .select("id", _lat().alias("lat"), _lon().alias("lon"), "reason"))


def clean_geo(posts: DataFrame) -> DataFrame:
    """Posts not quarantined (usable points and rows without coordinates)."""
    return posts.filter(quarantine_reason().isNull())
