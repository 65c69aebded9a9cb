"""Fill-in-the-middle examples, cut from texts that stay compressed.

A text is stored as independent zstandard frames of whole lines. Each frame knows how
many lines and characters end with it, so a cut between two lines is found without
reading the text: only the frame that holds it is decompressed. All other frames go
into the example as they are, in their new order. Frames one after another are a valid
zstandard stream again, so any reader of that format reads the examples.

Where a text is cut, and how its parts are arranged, follows from a hash of its id.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from postlens.llm.common import stored

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes after which a frame ends with the current line.
FRAME = 16_384
SEED = 7
#: Share of texts that are cut, and share of these that start with the suffix, in percent.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 100, 50

_pack = zstandard.ZstdCompressor(level=1)
_unpack = zstandard.ZstdDecompressor()


class Frame(NamedTuple):
    """Some whole lines of a text, compressed; ``lines`` and ``chars`` count up to its end."""
    lines: int
    chars: int
    data: bytes


def frames_of(text: str, size: int = FRAME) -> list[Frame]:
    """A text as frames of at least ``size`` bytes, each ending with a line."""
    data, out = text.encode("utf-8", "replace"), []
    at = lines = chars = 0
    while at < len(data):
        end = data.find(b"\n", at + size - 1) + 1 or len(data)
        part = data[at:end]
        lines += part.count(b"\n") + (not part.endswith(b"\n"))
        chars += len(text) if len(part) == len(data) else len(part.decode("utf-8"))
        out.append(Frame(lines, chars, _pack.compress(part)))
        at = end
    return out


def split(frames: list[Frame], line: int) -> tuple[list[Frame], list[Frame]]:
    """The frames before and after the end of a line (0: the start of the text).

    Counts go on over both parts. A frame that holds the cut becomes two.
    """
    at = bisect_left(frames, line, key=lambda f: f.lines)
    if not line or frames[at].lines == line:
        return frames[:at + bool(line)], frames[at + bool(line):]
    cut, before = frames[at], frames[at - 1] if at else Frame(0, 0, b"")
    lines = _unpack.decompress(cut.data).split(b"\n")
    head = b"\n".join([*lines[:line - before.lines], b""])
    tail = b"\n".join(lines[line - before.lines:])
    left = Frame(line, before.chars + len(head.decode("utf-8")), _pack.compress(head))
    return [*frames[:at], left], [cut._replace(data=_pack.compress(tail)), *frames[at + 1:]]


class Example(NamedTuple):
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


def _joined(frames: list[Frame]) -> bytes:
    return b"".join(f.data for f in frames)


_marks = {mark: _pack.compress(mark) for mark in (PREFIX, SUFFIX, MIDDLE)}


def rearranged(doc_id: int | None, frames: list[Frame], whole: bool) -> Example:
    """The example made of a text; ``whole`` texts are left as they are."""
    n = frames[-1].lines if frames else 0
    key = f"{SEED}:{'' if doc_id is None else doc_id}".encode()
    one, other, cut, order = struct.unpack(">4I", hashlib.sha256(key).digest()[:16])
    if whole or not frames or cut % 100 >= CUT_PERCENT:
        return Example(n, "plain", None, None, _joined(frames))
    first, last = sorted((one % (n + 1), other % (n + 1)))
    rest, suffix = split(frames, last)
    prefix, middle = split(rest, first)
    prefix_chars = prefix[-1].chars if prefix else 0
    middle_chars = middle[-1].chars - prefix_chars if middle else 0
    parts = [(PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle)]
    form = "psm"
    if order % 100 < SUFFIX_FIRST_PERCENT:
        form, parts = "spm", [parts[1], parts[0], parts[2]]
    return Example(n, form, prefix_chars, middle_chars, b"".join(_marks[mark] + _joined(part) for mark, part in parts))


def _stream(output: bytes) -> Iterator[bytes]:
    """The text of an example, piece by piece."""
    with _unpack.stream_reader(output, read_across_frames=True) as pieces:
        while piece := pieces.read(1 << 20):
            yield piece


def restored(output: bytes, form: str) -> bytes:
    """The original text of an example, in UTF-8."""
    text = b"".join(_stream(output))
    if form == "plain":
        return text
    front, middle = text.split(MIDDLE)
    if form == "psm":
        prefix, suffix = front.removeprefix(PREFIX).split(SUFFIX)
    else:
        suffix, prefix = front.removeprefix(SUFFIX).split(PREFIX)
    return prefix + middle + suffix


FRAMES = "array<struct<lines:bigint,chars:bigint,data:binary>>"


def compress(docs: DataFrame) -> DataFrame:
    """doc_id, frames and whole: each text of ``docs`` as frames, and whether it holds a mark of its own.

    Null texts count as empty and have no frames.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    marks = [m.decode() for m in _marks]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "whole": [any(m in t for m in marks) for t in texts],
                                "frames": pd.Series([[f._asdict() for f in frames_of(t)] for t in texts], dtype=object)})

    return docs.select("doc_id", "text").mapInPandas(rows, f"doc_id {kind}, whole boolean, frames {FRAMES}")


def transform(docs: DataFrame) -> DataFrame:
    """doc_id, n (lines), form, prefix_chars, middle_chars and output of every row of ``docs``.

    ``output`` is the example as zstandard frames. A text that is null, empty or holds a
    mark is ``plain``: it stays as it is and has no parts. Equal rows give equal
    examples; a row without an id is cut like one with an empty id. Other columns are
    ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [rearranged(None if pd.isna(i) else int(i), [Frame(**f) for f in frames], whole)
                    for i, frames, whole in zip(batch["doc_id"], batch["frames"], batch["whole"])]
            out = pd.DataFrame(made, columns=Example._fields).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
            yield out.assign(doc_id=batch["doc_id"].to_numpy())

    return stored(compress(docs), "text-frames").mapInPandas(
        rows, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")


def output_digest(output: Column) -> Column:
    """SHA-256 of the text of an example, read frame after frame."""
    def digest(data: bytes) -> str:
        sha = hashlib.sha256()
        for piece in _stream(data):
            sha.update(piece)
        return sha.hexdigest()

    @F.pandas_udf("string")
    def digests(outputs: pd.Series) -> pd.Series:
        return outputs.map(digest)
    return digests(output)


def restored_digest(output: Column, form: Column) -> Column:
    """SHA-256 of the original text, rebuilt from an example."""
    @F.pandas_udf("string")
    def digests(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(restored(o, f)).hexdigest() for o, f in zip(outputs, forms)], dtype=object)
    return digests(output, form)
