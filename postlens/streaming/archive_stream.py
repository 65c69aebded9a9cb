"""Streaming reads of an archive folder where gzip JSON-lines files land.

Files are picked up in order of modification time (their arrival) and each
file is read whole inside one micro-batch, so per-file facts are complete in
the batch that sees the file. Progress lives in the query's checkpoint: a
restart resumes after the last committed batch, and no file is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.schemas import ARCHIVE_LINES
from postlens.sources.archive import INGEST_SUFFIX, numbered_lines, select_ingest_lines

# Files older than this, relative to the newest file seen, would be ignored
# by the file source; archives are replayed in full, so keep every file.
MAX_FILE_AGE = "36500d"


def read_archive_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                        glob: str = "*" + INGEST_SUFFIX) -> DataFrame:
    """Streaming line table (path, line_no, arrived_at, line) of files landing under ``root``.

    ``path`` is relative to ``root``; ``arrived_at`` is the file's modification
    time. ``glob`` keeps only ingest files; files and folders whose names start
    with '_' or '.' are skipped by Spark's listing of a stream.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return numbered_lines(reader.text(root, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=glob), root)


def read_line_table_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming line table from Parquet line files landing under ``root``.

    For collectors that land archive files as Parquet files of their lines
    (columns path, line_no, arrived_at, line), each archive file whole in one of
    them. All lines of a landed file are in the same micro-batch; only lines of
    ingest files are kept.
    """
    reader = (spark.readStream.schema(ARCHIVE_LINES).option("maxFileAge", MAX_FILE_AGE)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return select_ingest_lines(reader.parquet(root))
