"""Writers for the job outputs. Every writer replaces earlier output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, dest: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(dest)


def write_json_lines(df: DataFrame, dest: str, max_files: int | None = None) -> None:
    """JSON lines; NULL fields are kept as JSON null so every row has all columns.

    ``max_files`` caps the number of output files. A wider input is
    repartitioned to that many partitions: a ``coalesce`` would also narrow
    the scan and filter upstream of it to ``max_files`` tasks, while the
    shuffle moves only the rows being written.
    """
    if max_files is not None and df.rdd.getNumPartitions() > max_files:
        df = df.repartition(max_files)
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(dest)


def write_text(df: DataFrame, dest: str) -> None:
    """One value per line; ``df`` must have a single string column."""
    df.write.mode("overwrite").text(dest)


def write_ordered_csv(df: DataFrame, dest: str, order_by: Sequence[str]) -> None:
    """One CSV file with a header, rows in ``order_by`` order.

    Meant for small results such as histograms: the rows pass through one task, which
    puts them in order.
    """
    (df.repartition(1).sortWithinPartitions(*order_by)
     .write.mode("overwrite").option("header", "true").csv(dest))
