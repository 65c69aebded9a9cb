"""Readers for the Parquet tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:
``posts``, ``activity_lines``, ``city_posts``, ``state_posts``, ``vocabulary``,
``gazetteer``, ``ingest_log`` and ``activity_archive_files``. The folder may be any Hadoop file system URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a narrow input over the cluster before heavy per-row work.

    A table stored as a few large row groups scans as a few tasks; parsing,
    regex matching and tokenizing then run on a few cores while the rest idle.
    When the scan yields fewer partitions than the cluster's default
    parallelism the rows are redistributed (round robin); a large input
    already has enough partitions and is left alone, so no shuffle is added.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one table; Catalyst prunes its columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def activity_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity_lines")


def city_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_posts")


def state_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_posts")


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vocabulary")


def gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gazetteer")


def ingest_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_log")


def activity_archive_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity_archive_files")
