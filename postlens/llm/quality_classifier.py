"""Quality classifier: a regularised quadratic discriminant.

A text becomes a short vector of transformed statistics. Each label has a normal
density over them; its covariance is shrunk towards the common one and towards a
plain diagonal, so that few or constant examples do no harm. The score compares
both densities through Mahalanobis distances, computed with Cholesky factors that
every worker keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from postlens.llm.common import held_out, stored
from postlens.llm.quality_rules import STOP_WORDS

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
MARKS = b"#*$%&|<>=_~^{}[]\\@"
FEATURES = ["words", "word_length", "longest_word", "marks", "capitals", "digits", "exclamations", "stop_words",
            "repeated_words", "repeated_triples", "repeated_lines"]
_STOP = frozenset(STOP_WORDS)


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text, in the order of FEATURES.

    Sizes are logarithms and shares are square roots, which brings both nearer to
    a normal distribution. Null and empty texts give zeros.
    """
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), sum(map(len, words))
    raw = text.encode("utf-8", "replace")

    def share(chars: bytes) -> float:
        return (len(raw) - len(raw.translate(None, chars))) / len(raw)

    triples = n - 2
    lines = [line for line in text.split("\n") if line.strip()]
    shares = [share(MARKS), share(CAPITALS), share(DIGITS), text.count("!") / n,
              sum(map(_STOP.__contains__, words)) / n, 1 - len(set(words)) / n,
              1 - len(set(zip(words, words[1:], words[2:]))) / triples if triples > 0 else 0.0,
              1 - len(set(lines)) / len(lines)]
    return [np.log1p(n), np.log(size / n), np.log(max(map(len, words))), *np.sqrt(shares)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``x``, the statistics vector of each row."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": [statistics(t) for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(rows, f"doc_id {kind}, x array<double>")


class Model(NamedTuple):
    """Means, inverse Cholesky factors, log-determinants and log-priors of labels 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        far = [np.square((x - m) @ f.T).sum(axis=1) for m, f in zip(self.means, self.factors)]
        odds = self.constants[1] - self.constants[0] - (far[1] - far[0]) / 2
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(examples: DataFrame, towards_common: float = 0.1, towards_diagonal: float = 0.05) -> Model | None:
    """Model of ``examples`` (x, label), from sums over all of them; None unless both labels occur."""
    d = len(FEATURES)
    x = [F.col("x")[i] for i in range(d)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i + 1)]
    rows = {r["label"]: r for r in examples.groupBy("label").agg(F.count(F.lit(1)), *sums).collect()}
    if not {0, 1} <= rows.keys():
        return None
    n = np.array([rows[k][1] for k in (0, 1)], float)
    means = np.array([rows[k][2:2 + d] for k in (0, 1)]) / n[:, None]
    scatter = np.zeros((2, d, d))
    for k in (0, 1):
        scatter[k][np.tril_indices(d)] = rows[k][2 + d:]
        scatter[k] += np.tril(scatter[k], -1).T
        scatter[k] -= n[k] * np.outer(means[k], means[k])
    common = scatter.sum(axis=0) / n.sum()
    factors, constants = [], []
    for k in (0, 1):
        own = (1 - towards_common) * scatter[k] / n[k] + towards_common * common
        shrunk = (1 - towards_diagonal) * own + towards_diagonal * np.diag(np.diag(common)) + 1e-6 * np.eye(d)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(n[k] / n.sum()) - np.log(np.diag(lower)).sum())
    return Model(means, np.array(factors), np.array(constants))


def score(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (score >= ``threshold``) of every document.

    Learns ``labels`` (doc_id, label 0 or 1) except those of held-out documents and
    nulls. If one label is missing there, every score is the share of label 1, or
    0.5 without any. Other columns are ignored; each input row gives one row.
    """
    vectors = stored(with_statistics(docs), "text-statistics")
    known = labels.select("doc_id", "label").filter(F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
    examples = vectors.join(known, "doc_id")
    model = fit(examples)
    if model is None:
        share = examples.agg(F.avg("label")).first()[0]
        scores = F.lit(0.5 if share is None else float(share))
    else:
        @F.pandas_udf("double")
        def scores_of(x: pd.Series) -> pd.Series:
            return pd.Series(model.score(np.stack(x)) if len(x) else [], dtype=float)

        scores = scores_of("x")
    return (vectors.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scores.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
