"""Tokenizer files, read once by the caller and shipped to the workers as text."""

from __future__ import annotations

import functools
import os
import re
import string

# Characters that tokenizers treat as white space (Unicode White_Space).
SPACE = "\t-\r \x85\xa0  -     　"

#: Entries of a word cache; bounds a worker's memory.
CACHE_WORDS = 400_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=4)
def load(definition: str):
    """The tokenizer of a definition, with truncation and padding off."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_pattern(tokenizer) -> re.Pattern | None:
    """Matches the literal special tokens of a tokenizer, longest first."""
    words = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    return re.compile("|".join(map(re.escape, words))) if words else None


class PlainWords:
    """What a tokenizer's steps before encoding do to plain words, tried once for each letter.

    Most words are Latin letters, with a mark behind some. They then need a look into
    ``spelled`` only, which gives each letter in the vocabulary's alphabet.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        letters = {c: self.split(f"b{c}b") for c in map(chr, range(ord("A"), 0x180)) if c.isalpha()}
        letters = {c: s[0][1:-1] for c, s in letters.items() if len(s) == 1}
        self.marks = {m for m in ".,!?;:" if len(self.split(f"ab{m}")) == 2}
        self.letters = "".join(letters)
        #: Marks and digits that always end a word. An apostrophe may begin its last part.
        self.ends = {m for m in string.punctuation + string.digits if m != "'" and self.split(f"ab{m}b")[:1] == ["ab"]}
        blank = self.split(" b")
        self.spelled = str.maketrans({**letters, " ": blank[0][:-1] if len(blank) == 1 else ""})
        self.match = re.compile(f" ?[{self.letters}]+").fullmatch if letters else lambda word: None

    def split(self, text: str) -> list[str]:
        """Words of a text as they are encoded."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]


class WordCache(dict):
    """Maps a piece of text to its encoded bytes, computing each missing piece once.

    When it is full, the newer half goes: frequent pieces were met first.
    """

    def __init__(self, encode, limit: int = CACHE_WORDS):
        super().__init__()
        self.encode, self.limit = encode, limit

    def make_room(self) -> None:
        if len(self) >= self.limit:
            for _ in range(self.limit // 2):
                self.popitem()

    def __missing__(self, piece: str) -> bytes:
        self.make_room()
        self[piece] = found = self.encode(piece)
        return found
