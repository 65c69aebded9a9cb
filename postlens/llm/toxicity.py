"""Toxicity: a learned lexicon, matched with spelling errors and read in context.

Labelled texts yield a lexicon of words, and of stems for inflected ones. Its trie
is intersected with Levenshtein automata of one edit, determinised as texts need
it, so a misspelled term costs one table step for each letter. Around each match a
window decides whether the term is used or only quoted. The sums of a text go
through a logistic curve fitted to the same labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from postlens.llm.common import held_out

#: Labelled rows that the lexicon and the curve are fitted on, at most.
SAMPLE_ROWS = 12_000
#: Words whose weights a task remembers.
CACHED = 200_000
STEMS = range(4, 8)
#: Shortest term that is also found with one letter wrong, missing or added.
FUZZY_LENGTH = 5
#: Weight of a quoted or misspelled match.
QUOTED, MISSPELLED = 0.2, 0.5
WORD = re.compile(r"[^\W_]+")
QUOTES = "\"“”„«»"
REPORTS = re.compile(r"\b(?:said|says|called|calling|word|words|term|terms|quote|quoted|slur|insult)\b")


class Lexicon:
    """Weighted words and stems as a lazily determinised automaton."""

    def __init__(self, words: dict[str, float], stems: dict[str, float], harmless: frozenset[str] = frozenset()):
        self.harmless = harmless
        self.children: list[dict[str, int]] = [{}]
        self.word: dict[int, float] = {}
        self.stem: dict[int, float] = {}
        self.depth = [0]
        for terms, ends in ((words, self.word), (stems, self.stem)):
            for term, weight in terms.items():
                node = 0
                for c in term:
                    if c not in self.children[node]:
                        self.children[node][c] = len(self.children)
                        self.children.append({})
                        self.depth.append(self.depth[node] + 1)
                    node = self.children[node][c]
                ends[node] = weight
        self.forget()

    def forget(self) -> None:
        """Drop what texts have added: states, steps between them, and weights of words."""
        self.steps: dict[tuple[int, str], int] = {}
        self.ids: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.start = self._state({(0, 0)})
        self.cache: dict[str, float] = {}

    def _state(self, places: set[tuple[int, int]]) -> int:
        """Number of a set of places (trie node, edits so far); -1 for the empty set."""
        if not places:
            return -1
        key = frozenset(places)
        if key not in self.ids:
            self.ids[key] = len(self.sets)
            self.sets.append(key)
        return self.ids[key]

    def _step(self, state: int, c: str) -> int:
        found = set()
        for node, edits in self.sets[state]:
            below = self.children[node]
            if c in below:
                found.add((below[c], edits))
            if not edits:
                found.add((node, 1))  # a letter too many
                for child in below.values():
                    found.add((child, 1))  # a wrong letter
                    if c in self.children[child]:
                        found.add((self.children[child][c], 1))  # a letter too few
        return self._state(found)

    def _match(self, word: str) -> float:
        state, best = self.start, 0.0
        for c in word:
            after = self.steps.get((state, c))
            if after is None:
                after = self.steps[state, c] = self._step(state, c)
            if after < 0:
                return best
            state = after
            for node, edits in self.sets[state]:
                if not edits and node in self.stem:
                    best = max(best, self.stem[node])
        for node, edits in self.sets[state]:
            for end, missing in [(node, 0), *((child, 1) for child in self.children[node].values())]:
                if end in self.word and edits + missing <= 1:
                    if not edits + missing:
                        best = max(best, self.word[end])
                    elif self.depth[end] >= FUZZY_LENGTH and word not in self.harmless:
                        best = max(best, MISSPELLED * self.word[end])
        return best

    def weight(self, word: str) -> float:
        """Weight of the best entry that a lower-case word matches, 0 if none."""
        known = self.cache.get(word)
        if known is None:
            if len(self.cache) >= CACHED:
                self.cache.clear()
            known = self.cache[word] = self._match(word)
        return known

    def features(self, text: str | None) -> list[float]:
        """Constant, size of abuse, its density and whether there is any, for a whole text."""
        text = (text or "").lower()
        words = WORD.findall(text)
        if not any(map(self.weight, words)):
            return [1.0, 0.0, 0.0, 0.0]
        total = 0.0
        for m in WORD.finditer(text):
            if weight := self.weight(m.group()):
                before, after = text[max(0, m.start() - 40):m.start()], text[m.end():m.end() + 40]
                open_quote = sum(map(before.count, QUOTES)) % 2 and any(q in after for q in QUOTES)
                total += weight * (QUOTED if open_quote or REPORTS.search(before) else 1)
        return [1.0, math.log1p(total), math.log1p(100 * total / len(words)), 1.0]


class Model(NamedTuple):
    lexicon: Lexicon
    curve: np.ndarray

    def score(self, texts: pd.Series) -> np.ndarray:
        x = np.array([self.lexicon.features(t) for t in texts]).reshape(-1, 4)
        return 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))


def _term_counts(examples: DataFrame) -> DataFrame:
    """term, stem, toxic and clean: in how many texts of each label a word or stem occurs."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: tuple[Counter, Counter] = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                words = set(WORD.findall((text or "").lower()))
                stems = {w[:n] for w in words for n in STEMS if len(w) > n}
                counts[label].update([*((w, False) for w in words), *((s, True) for s in stems)])
            terms = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame({"term": pd.Series([t for t, _ in terms], dtype=object),
                                "stem": [s for _, s in terms], "toxic": [counts[1][t] for t in terms],
                                "clean": [counts[0][t] for t in terms]})

    return (examples.select("text", "label").mapInPandas(rows, "term string, stem boolean, toxic long, clean long")
            .groupBy("term", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a slight pull towards 0."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = 0.1 * np.eye(len(w))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, x.T @ (y - p) - pull @ w)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Lexicon and curve from at most ``sample_rows`` labelled texts; None unless both labels occur.

    The sample takes the rows whose id hashes lowest. An entry must occur in 2% of
    the toxic texts, in three at least, and there five times as often as elsewhere;
    a bounded sample has a bounded number of such entries, and all of them count.
    """
    chosen = (labels.select("doc_id", "label").filter(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").persist()
    try:
        n = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
        if len(n) < 2:
            return None
        lift = (F.col("toxic") / n[1]) / ((F.col("clean") + 0.5) / n[0])
        counts = _term_counts(examples).persist()
        best = (counts.filter((F.col("toxic") >= max(3, 0.02 * n[1])) & (lift >= 5))
                .select("term", "stem", F.log(lift).alias("weight")).orderBy("term", "stem").collect())
        words = {r["term"]: r["weight"] for r in best if not r["stem"]}
        stems = {r["term"]: r["weight"] for r in best if r["stem"]}
        draft = Lexicon(words, stems)

        @F.pandas_udf("boolean")
        def near(terms: pd.Series) -> pd.Series:
            return terms.map(lambda t: 0 < draft.weight(t) and t not in words)

        # Words of clean texts that lie one letter beside a term; few, as the lexicon is bounded.
        harmless = counts.filter(~F.col("stem") & (F.col("clean") > 0)).filter(near("term")).select("term").collect()
        counts.unpersist()
        lexicon = Lexicon(words, stems, frozenset(r["term"] for r in harmless))

        @F.pandas_udf("array<double>")
        def features(texts: pd.Series) -> pd.Series:
            return pd.Series([lexicon.features(t) for t in texts], dtype=object)

        sample = examples.select(features("text").alias("x"), "label").collect()  # sample_rows at most
    finally:
        examples.unpersist()
    return Model(lexicon, _fit_curve(np.array([r["x"] for r in sample]), np.array([r["label"] for r in sample])))


def with_score(docs: DataFrame, labels: DataFrame, name: str = "score") -> DataFrame:
    """``docs`` with one more column: how likely each whole text is toxic, from 0 to 1.

    A column that has the name already is replaced.

    Learns ``labels`` (doc_id, label 0 or 1) except those of held-out documents and
    nulls. Without examples of both labels every score is 0. Null and empty texts
    are scored like texts without a match.
    """
    model = fit(docs, labels)
    if model is None:
        return docs.withColumn(name, F.lit(0.0))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        try:
            for texts in batches:
                yield pd.Series(model.score(texts))
        finally:
            model.lexicon.forget()  # the worker process lives on for other stages

    return docs.withColumn(name, score("text"))
