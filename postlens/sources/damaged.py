"""Lines of gzip files that may be broken off or damaged."""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from postlens.sources.archive import is_ingest_file

#: Compressed bytes that are decompressed at a time.
PIECE = 4096
#: Lines that a task holds at a time.
LINES = 5000


def decompressed(content: bytes) -> Iterator[bytes]:
    """The text of a gzip file, piece by piece; raises ``zlib.error`` at the first fault.

    All text before the fault comes first. A file may hold several members in a row.
    """
    member, at = zlib.decompressobj(31), 0
    while at < len(content):
        piece = content[at:at + PIECE]
        at += len(piece)
        while piece:
            before = member.copy()
            try:
                text = member.decompress(piece)
            except zlib.error:
                # The failed call has lost its text: repeat it byte by byte up to the fault.
                for i in range(len(piece)):
                    yield before.decompress(piece[i:i + 1])
                raise
            yield text
            piece = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)
                if not piece and at == len(content):
                    return
    raise zlib.error("broken off")


def is_sound(content: bytes) -> bool:
    try:
        for _ in decompressed(content):
            pass
    except zlib.error:
        return False
    return True


def whole_lines(content: bytes) -> Iterator[bytes]:
    """Lines ended by a line feed before the first fault; in a sound file also the rest."""
    rest = []
    try:
        for text in decompressed(content):
            *lines, last = text.split(b"\n")
            if lines:
                yield b"".join([*rest, lines[0]])
                yield from lines[1:]
                rest = []
            rest.append(last)
    except zlib.error:
        return
    if last := b"".join(rest):
        yield last


def readable_lines(files: DataFrame) -> DataFrame:
    """path, line_no, arrived_at, line and ``intact`` of all files with '.json.gz' in their base name.

    ``files`` has path, arrived_at and content. A file is intact if the ingest selects it
    and it is sound gzip. One task holds the compressed file; its text is streamed.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, arrived_at, content, selected in batch.itertuples(index=False):
                intact, lines, first = selected and is_sound(content), whole_lines(content), 0
                while some := list(itertools.islice(lines, LINES)):
                    yield pd.DataFrame({"path": path, "line_no": range(first, first + len(some)),
                                        "arrived_at": arrived_at, "line": some, "intact": intact})
                    first += len(some)

    named = files.filter(F.col("path").rlike(r"\.json\.gz[^/]*$") & F.col("content").isNotNull())
    return (named.select("path", "arrived_at", "content", is_ingest_file(F.col("path")).alias("selected"))
            .mapInPandas(read, "path string, line_no long, arrived_at timestamp, line binary, intact boolean")
            .withColumn("line", F.col("line").cast("string")))
