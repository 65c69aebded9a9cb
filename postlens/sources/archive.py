"""The raw activity archive: files of JSON lines, one file per minute.

Two shapes of the same data are supported:

* a folder tree of gzip files as they land (``read_archive_lines``), and
* a line table with columns ``path, line_no, arrived_at, line``, one row per
  line of a file (``select_ingest_lines`` and friends work on this shape).

``read_archive_lines`` turns the first into the second, so every job runs on
the line table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from postlens.schemas import ARCHIVE_LINES

# Base names the ingest reads: gzip JSON-lines files. Names starting with '_'
# or '.' are hidden.
INGEST_SUFFIX = ".json.gz"
DEFAULT_LIST_PATTERN = r"\.json\.gz"


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def is_ingest_file(path: Column) -> Column:
    """Base name ends in '.json.gz' and starts with neither '_' nor '.'.

    The suffix holds no '/', so the path's own suffix decides it; that test
    is a plain string predicate the Parquet reader can evaluate.
    """
    name = base_name(path)
    return path.endswith(INGEST_SUFFIX) & ~name.startswith("_") & ~name.startswith(".")


def select_ingest_lines(lines: DataFrame) -> DataFrame:
    """Lines of the files the ingest reads (base name rule above)."""
    return lines.filter(is_ingest_file(F.col("path")))


def scan_archive_lines(lines: DataFrame) -> DataFrame:
    """Raw text rows of the selected files: path, line_no, line, unchanged."""
    return select_ingest_lines(lines).select("path", "line_no", "line")


def list_archive_files(lines: DataFrame, pattern: str = DEFAULT_LIST_PATTERN) -> DataFrame:
    """One row per file whose base name contains a match of ``pattern``.

    ``lines`` counts every line of the file (empty ones too); ``arrived_at`` is
    the file's arrival time. The filter runs before the aggregation, so only
    matching files are shuffled, one partial count per file and task.
    """
    return (lines
            .filter(base_name(F.col("path")).rlike(pattern))
            .groupBy("path")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("arrived_at").alias("arrived_at")))


def scan_files(spark: SparkSession, root: str, pattern: str | None = DEFAULT_LIST_PATTERN) -> DataFrame:
    """Distributed listing of the files under ``root`` (any Hadoop file system).

    Returns path, size and modification time; file contents are not read.
    ``pattern`` is searched, unanchored, in each base name.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .load(root)
             .select(F.col("path"), F.col("length").alias("size"),
                     F.col("modificationTime").alias("modified_at")))
    if pattern is not None:
        files = files.filter(base_name(F.col("path")).rlike(pattern))
    return files


def archive_folders(spark: SparkSession, root: str) -> list[str]:
    """``root`` and the folders below it whose names start with '_' or '.'.

    Spark's listing leaves such folders out unless they are named as sources of their
    own. Each level of the tree is one listing.
    """
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(root)
    files = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, level = [root], root.rstrip("/")
    while files.globStatus(jvm.org.apache.hadoop.fs.Path(level + "/*")):
        hidden = files.globStatus(jvm.org.apache.hadoop.fs.Path(level + "/{_,.}*"))
        found += [status.getPath().toString() for status in hidden if status.isDirectory()]
        level += "/*"
    return found


def read_archive_lines(spark: SparkSession, root: str, glob: str = "*" + INGEST_SUFFIX) -> DataFrame:
    """Read a folder tree of gzip JSON-lines files into the line table.

    Files are chosen by their base names alone, whatever their folders are called. Only
    '\\n' ends a line, and a final line break does not make an extra empty line. Lines are
    streamed, so a file may be of any size. A file that is not sound gzip makes the job
    fail. ``path`` is relative to ``root``; ``arrived_at`` is the file's modification
    time, i.e. when it landed.
    """
    # Passed as keywords: ``text()`` resets these options from its own defaults.
    lines = spark.read.text(archive_folders(spark, root), lineSep="\n", recursiveFileLookup=True, pathGlobFilter=glob)
    return numbered_lines(lines, root)


def relative_path(root: str) -> Column:
    """Path of the file being read, relative to ``root``.

    Spark reports file paths as URIs: percent-escapes are decoded (keeping
    '+', which form decoding would turn into a space) before the root is
    stripped.
    """
    prefix = root.rstrip("/").split("://")[-1].lstrip("/") + "/"
    quoted = "".join(c if c.isalnum() or c in "/_" else "\\" + c for c in prefix)
    raw = F.col("_metadata.file_path")
    decoded = F.coalesce(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)
    return F.regexp_replace(decoded, r"^.*?" + quoted, "")


def numbered_lines(lines: DataFrame, root: str) -> DataFrame:
    """Lines of a text source as the line table, numbered from 0 in each file.

    One task reads a gzip file from start to end, so counting the lines as they pass
    numbers them without a shuffle.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            if not len(batch):
                continue
            paths = batch["path"]
            starts = np.flatnonzero(pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)) + 1
            starts = np.append(0, starts)
            sizes = np.diff(np.append(starts, len(batch)))
            numbers = np.arange(len(batch)) - np.repeat(starts, sizes)
            if paths[0].as_py() == last:
                numbers[:sizes[0]] += seen
            last, seen = paths[-1].as_py(), int(numbers[-1]) + 1
            yield pa.RecordBatch.from_arrays([paths, pa.array(numbers), batch["arrived_at"], batch["line"]],
                                             ["path", "line_no", "arrived_at", "line"])

    found = lines.select(relative_path(root).alias("path"),
                         F.col("_metadata.file_modification_time").alias("arrived_at"), F.col("value").alias("line"))
    return found.mapInArrow(number, ARCHIVE_LINES).filter(is_ingest_file(F.col("path")))
