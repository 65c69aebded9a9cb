"""Token files: flat unsigned integers plus 64-bit document offsets.

A folder holds shards and one manifest. Shard ``s`` is three flat little-endian
files: ``s.tokens`` with the ids of its documents one after another (16 bits each
if the vocabulary allows it, else 32), ``s.offsets`` with where each document
starts in it and where the last one ends (64 bits), and ``s.keys`` with the
document ids (64 bits). They can be memory-mapped and need no parsing.

Shards follow each other in ascending document order. Each is written by one
task under a name of its own, so a task that runs twice harms nothing: only the
shards that the manifest names count. The manifest's ``base`` column, the number
of ids in all earlier shards, is a prefix sum over one row per shard.
"""

from __future__ import annotations

import itertools
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from postlens.llm.tokenizers import SPACE, PlainWords, WordCache, load, special_pattern

# A word with the blank before it, or white space as byte-level tokenizers split it:
# no token of such a tokenizer reaches over the ends of a piece.
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Stands for a missing document id in ``.keys``.
NO_KEY = np.iinfo(np.int64).min
#: Ids that a reader turns into rows at a time.
READ_IDS = 4_000_000


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there. Tasks write here directly."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _splitter(plain: PlainWords):
    """Function from a text to its pieces. What follows the letters of a plain word is a piece of its own.

    The same few words then occur again and again, whatever marks stand behind them.
    """
    if not plain.letters:
        return PIECE.findall
    ends = re.escape("".join(plain.ends))
    return re.compile(f" ?[{plain.letters}]++(?![^{ends}{SPACE}])|{PIECE.pattern}").findall


def _text_encoder(definition: str, width: str):
    """Function from a text to the bytes of its ids."""
    tokenizer = load(definition)
    specials = special_pattern(tokenizer)
    kind = {"<u2": "H", "<u4": "I"}[width]
    plain, merged = PlainWords(tokenizer), tokenizer.model.tokenize
    pieces = _splitter(plain)

    def ids(text: str) -> bytes:
        return array(kind, tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def piece_ids(piece: str) -> bytes:
        if plain.match(piece):
            return array(kind, [t.id for t in merged(piece.translate(plain.spelled))]).tobytes()
        return ids(piece)

    ids_of = WordCache(piece_ids).__getitem__

    def encode(text: str) -> bytes:
        # A text that spells out a special token is left to the tokenizer as a whole.
        if specials and specials.search(text):
            return ids(text)
        return b"".join(map(ids_of, pieces(text)))

    return encode


_encoders: dict[tuple[int, str], object] = {}


def _encoder(definition: str, width: str):
    """One encoder and word cache per worker process."""
    key = hash(definition), width
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = _text_encoder(definition, width)
    return _encoders[key]


def write(docs: DataFrame, folder: str, definition: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files and return the manifest.

    ``definition`` is the content of a byte-level tokenizer file; ``end_id`` closes
    each document. Null texts count as empty; a document without an id comes first,
    and rows with equal ids keep one order, that of their texts.
    """
    spark = docs.sparkSession
    width = "<u2" if max(load(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    end = np.array([end_id], width).tobytes()

    def shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(definition, width)
        store, top = _store(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}"
        keys, offsets, at = [], [np.zeros(1, "<i8")], 0
        with store.open_output_stream(f"{top}/{name}.tokens") as out:
            for batch in batches:
                sizes = []
                for text in batch["text"]:
                    packed = encode(text or "")
                    out.write(packed + end)
                    sizes.append(len(packed) // len(end) + 1)
                offsets.append(at + np.cumsum(sizes, dtype="<i8"))
                at = int(offsets[-1][-1])
                keys.append(batch["doc_id"].fillna(NO_KEY).to_numpy("<i8"))
        n = sum(map(len, keys))
        for kind, parts in (("offsets", offsets), ("keys", keys)):
            with store.open_output_stream(f"{top}/{name}.{kind}") as out:
                for part in parts:
                    out.write(part.tobytes())
        yield pd.DataFrame({"shard": [int(name[:6])], "name": [name], "n_docs": [n], "n_tokens": [at]})

    store, top = _store(folder)
    store.create_dir(top, recursive=True)
    # The one collected result: a row per shard.
    parts = sorted(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                   .mapInPandas(shard, "shard int, name string, n_docs long, n_tokens long").collect())
    parts = [p for p in parts if p["n_docs"]]
    bases = itertools.accumulate((p["n_tokens"] for p in parts), initial=0)
    rows = [(p["name"], base, p["n_docs"], p["n_tokens"], width) for p, base in zip(parts, bases)]
    manifest = spark.createDataFrame(rows, "name string, base long, n_docs long, n_tokens long, width string")
    manifest.coalesce(1).write.parquet(f"{folder}/manifest.parquet")
    return manifest


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the file system is local."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def read(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 and, unless switched off, ids of every document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(f"{folder}/manifest.parquet")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(folder)
        for s in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            tokens = _mapped(store, f"{top}/{s['name']}.tokens", s["width"])
            offsets, keys = (_mapped(store, f"{top}/{s['name']}.{k}", "<i8") for k in ("offsets", "keys"))
            first = 0
            while first < len(keys):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_IDS, "right")) - 1)
                bounds = np.asarray(offsets[first:last + 1])
                ids = tokens[bounds[0]:bounds[-1]].astype("<u4")
                cuts = bounds - bounds[0]
                out = {"doc_id": pa.array(keys[first:last], mask=np.asarray(keys[first:last]) == NO_KEY),
                       "start": pa.array(s["base"] + bounds[:-1]), "n_tokens": pa.array(np.diff(bounds)),
                       "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in itertools.pairwise(cuts)], pa.int64())}
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.view("<i4")))
                yield pa.RecordBatch.from_pydict(out)
                first = last

    columns = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return shards.repartition(max(1, shards.count()), "name").mapInArrow(documents, columns)
