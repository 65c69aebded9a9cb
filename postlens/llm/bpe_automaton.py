"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that byte-pair merging makes
(Berglund, Martens and van der Merwe, 2024). It starts as one state in which
every symbol may follow every other. Each merge (u, v) -> w then adds a gadget:

* the state after u becomes a copy of itself without the arc v, because u and v
  next to each other are merged;
* wherever an arc u may start, an arc w may start too, and it leads to the state
  after v.

All arcs with one label lead to one state, so a state is named by its last token,
and a merge is stored as the arc it cuts and the step at which it did so. Whether
an arc exists is read off the cuts once and kept in a transition table.

Encoding walks a word along the arcs that spell it. Decoding emits the labels of
the arcs.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from postlens.llm.tokenizers import SPACE, PlainWords, WordCache, load, special_pattern

NEVER = 1 << 60
#: Words that a worker remembers; most texts hold many that occur once.
CACHED = 600_000
CHUNK = re.compile(f"[^{SPACE}]+")
# str.split() also splits at these four, which are no white space to a tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")


class Automaton:
    """Compiled merges of one tokenizer definition."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        vocab = model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        made = {a + b for a, b in merges}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: left part, right part, step that made it
        self.cut: dict[tuple[int, int], int] = {}  # (last token, next token): step that cut the arc
        self.inner: dict[str, int] = {}  # spelling: token inside a word
        self.final: dict[str, int] = {}  # spelling: token that ends a word
        for token, i in vocab.items():
            if token not in made:
                ends = self.suffix and token.endswith(self.suffix) and token != self.suffix
                (self.final if ends else self.inner)[token.removesuffix(self.suffix) if ends else token] = i
        finals = set(self.final.values())
        for step, (a, b) in enumerate(merges):
            u, v, w = vocab[a], vocab[b], vocab[a + b]
            self.cut[u, v] = step
            self.parts[w] = u, v, step
            if v in finals:
                finals.add(w)
                self.final[(a + b).removesuffix(self.suffix)] = w
            else:
                self.inner[a + b] = w
        if not self.suffix:
            self.final = self.inner
        # The longest token that starts with the same letters, three at most.
        self.reach: dict[str, int] = {}
        for token in itertools.chain(self.inner, self.final):
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        self.table: dict[tuple[int, int], bool] = {}

    def follows(self, last: int, token: int) -> bool:
        """Whether the state after ``last`` has the arc ``token``."""
        known = self.table.get((last, token))
        if known is None:
            known = self.table[last, token] = self._arc(last, token)
        return known

    def _arc(self, last: int, token: int) -> bool:
        # A state inherits the cuts made to the state after its token's right part
        # before the token existed; an arc needs its left part's arc at its making.
        before = NEVER
        while True:
            start, until = token, NEVER
            while True:
                step = self.cut.get((last, start))
                if step is not None and step < before and step <= until:
                    return False
                if start not in self.parts:
                    break
                start, _, until = self.parts[start]
            if last not in self.parts:
                return True
            _, last, before = self.parts[last]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-split word, spelled in the vocabulary's alphabet.

        Takes the longest arc that the state has and steps back where a state has
        none that leads on; one path alone spells the word, so any path found is it.
        A position found to lead nowhere is not tried again.
        """
        n, inner, final, reach, table = len(word), self.inner, self.final, self.reach, self.table
        if (whole := final.get(word)) is not None:
            return [whole]
        path, starts, dead = [], [], set()
        at, last, stop = 0, -1, min(n - 1, reach.get(word[:3], 2))
        while True:
            while stop > at:
                token = inner.get(word[at:stop]) if stop < n else final.get(word[at:])
                if token is not None:
                    arc = last < 0 or table.get((last, token))
                    if (self.follows(last, token) if arc is None else arc) and (not dead or (stop, token) not in dead):
                        break
                stop -= 1
            if stop > at:
                path.append(token)
                if stop == n:
                    return path
                starts.append(at)
                at, last = stop, token
                stop += reach.get(word[at:at + 3], 2)
                if stop > n:
                    stop = n
            elif path:
                dead.add((at, path.pop()))
                at, stop, last = starts.pop(), at - 1, path[-1] if path else -1
            else:
                raise ValueError(f"no token path spells {word!r}")


class Codec:
    """Encodes and decodes whole texts; words seen before come from a cache."""

    def __init__(self, definition: str):
        self.tokenizer = load(definition)
        self.automaton = Automaton(definition)
        self.specials = special_pattern(self.tokenizer)
        self.labels = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.words = WordCache(self._encode_chunk, CACHED)
        self.plain = PlainWords(self.tokenizer)

    def _encode_chunk(self, chunk: str) -> bytes:
        plain = self.plain
        if chunk[-1] in plain.marks and plain.match(chunk[:-1]):
            return self.words[chunk[:-1]] + self.words[chunk[-1]]
        if plain.match(chunk):
            lower = chunk.lower()
            if lower != chunk and lower.translate(plain.spelled) == chunk.translate(plain.spelled):
                return self.words[lower]
            return array("I", self.automaton.encode_word(chunk.translate(plain.spelled))).tobytes()
        ids = array("I")
        for word in plain.split(chunk):
            ids.extend(self.automaton.encode_word(word))
        return ids.tobytes()

    def _encode_plain(self, text: str) -> bytes:
        chunks = CHUNK.findall(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, chunks))

    def encode(self, text: str) -> bytes:
        """Ids as unsigned 32-bit integers in machine order (little-endian on common hardware)."""
        if not self.specials or not self.specials.search(text):
            return self._encode_plain(text)
        out, at = [], 0
        for m in self.specials.finditer(text):
            out += [self._encode_plain(text[at:m.start()]),
                    array("I", [self.tokenizer.token_to_id(m.group())]).tobytes()]
            at = m.end()
        return b"".join([*out, self._encode_plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs, separated by blanks."""
        return " ".join(map(self.labels.__getitem__, array("I", ids)))

    def forget(self) -> None:
        """Drop what texts have added: words and arcs."""
        self.words.clear()
        self.automaton.table.clear()


@functools.lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    return Codec(definition)


def encode(text: Column, definition: str, task_words: int = 0) -> Column:
    """Binary column of packed 32-bit token ids; null and empty texts give no ids.

    ``definition`` is the content of a tokenizer file whose pre-tokenizer drops
    white space. A special token written out in a text becomes that token. With
    ``task_words``, a task remembers that many words at most and drops them when it
    ends, which leaves the memory to later stages of a job.
    """
    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = codec(definition)
        known.words.limit = task_words or CACHED
        try:
            for texts in batches:
                yield pd.Series([known.encode(t or "") for t in texts], dtype=object)
        finally:
            if task_words:
                known.forget()

    return ids(text)


def decode(ids: Column, definition: str) -> Column:
    """Text column spelled by packed token ids; null ids give an empty text."""
    @F.pandas_udf("string")
    def texts(packed: pd.Series) -> pd.Series:
        decode_ids = codec(definition).decode
        return pd.Series([decode_ids(b or b"") for b in packed], dtype=object)

    return texts(ids)


def encode_documents(docs: DataFrame, definition: str, task_words: int = 0) -> DataFrame:
    """doc_id, ids (packed 32-bit integers) and n_tokens of every row of ``docs``.

    ``task_words`` is that of ``encode``.
    """
    return (docs.select("doc_id", encode(F.col("text"), definition, task_words).alias("ids"))
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")))
