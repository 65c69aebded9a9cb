"""Minutes for which the archive lacks a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from postlens.sources.archive import INGEST_SUFFIX, is_ingest_file

# feed/YYYY/MM/DD/HH/MM.json.gz
_MINUTE_FILE = r"(?s)^(.*)/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})" + INGEST_SUFFIX.replace(".", r"\.") + "$"


def covered_minutes(files: DataFrame) -> DataFrame:
    """feed and minute (since 1970) of every minute that a file of ``files`` (path) covers, each once.

    Files whose path does not end in a real date and time cover none.
    """
    minute = F.try_to_timestamp(F.regexp_extract("path", _MINUTE_FILE, 2), F.lit("yyyy/MM/dd/HH/mm"))
    return (files.filter(is_ingest_file(F.col("path")))
            .select(F.regexp_extract("path", _MINUTE_FILE, 1).alias("feed"), (F.unix_seconds(minute) / 60).cast("long").alias("minute"))
            .filter(F.col("minute").isNotNull()).distinct())


def coverage_gaps(files: DataFrame) -> DataFrame:
    """feed, gap_start, gap_end and minutes of each unbroken run of minutes without a file.

    Looks between the first and the last covered minute of each feed. Minutes are put in
    order within each day first; what remains to be ordered for a whole feed is one row
    for each day, so a feed that holds most files is still shared out.
    """
    minutes = covered_minutes(files).withColumn("day", F.floor(F.col("minute") / 1440))
    within = minutes.withColumn("next", F.lead("minute").over(Window.partitionBy("feed", "day").orderBy("minute")))
    days = (minutes.groupBy("feed", "day").agg(F.min("minute").alias("first"), F.max("minute").alias("minute"))
            .withColumn("next", F.lead("first").over(Window.partitionBy("feed").orderBy("day"))))
    steps = within.select("feed", "minute", "next").union(days.select("feed", "minute", "next"))
    return (steps.filter(F.col("next") > F.col("minute") + 1)
            .select("feed", F.timestamp_seconds((F.col("minute") + 1) * 60).alias("gap_start"),
                    F.timestamp_seconds((F.col("next") - 1) * 60).alias("gap_end"),
                    (F.col("next") - F.col("minute") - 1).alias("minutes")))
