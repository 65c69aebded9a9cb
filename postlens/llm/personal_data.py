"""Personal data: plain patterns, and identifiers that their surroundings give away.

Email addresses, IP addresses, card numbers and phone numbers have a form of their
own. They are seeds, and so are long random words that are assigned to a name, as
secrets are. The words that stand before seeds become patterns, and the
other identifier-like words of all texts become instances. Scores travel between
both in rounds, until nothing changes. A pattern is as sure as the share of known
identifiers behind it, and an instance as sure as its best pattern. What sure patterns
introduce is then personal data too, of the kind that they usually introduce.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from postlens.llm.common import stored, unused

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Identifier-like words: letters, digits and joints, with a digit before the first joint.
INSTANCE = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])[A-Za-z0-9._@%/+-]+")
WORD = re.compile(r"[^\W_]+")
#: What stands before an assigned value, and the random words that may be secrets.
ASSIGNED = re.compile(r"[=:]\s?[\"'`]?$")
RANDOM = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9_+/=-]{20,}")
SECRET = "secret"

#: What a pattern needs: this share of known identifiers, from this many different ones.
SURE, SUPPORT = 0.8, 5


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_spans(text: str | None) -> list[Span]:
    """Spans with a form of their own, by start and then in the order of KINDS."""
    if not text:
        return []
    found = [Span(a, b, "email") for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m.group().split(".")):
            found.append(Span(*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m.group())
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(Span(*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append(Span(*m.span(), "phone"))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def _patterns(text: str, start: int) -> list[str]:
    """The last word before a place, and the last two, in lower case with digits blanked.

    Punctuation between words is left out. At the start of a text there is none.
    """
    reach = 64
    while True:
        first = max(0, start - reach)
        words = WORD.findall(text, first, start)
        if first and len(words) < 3:  # the first of them may be cut
            reach *= 4
            continue
        words = [re.sub("[0-9]+", "0", w.lower()) for w in words[-2:]]
        return [" ".join(words[-n:]) for n in range(1, len(words) + 1)]


def _print(word: str) -> str:
    """A word that stands for an instance of any length: itself if it is short, else its hash."""
    return word if len(word) < 32 else hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=16).hexdigest()


def _found_in(text: str | None) -> tuple[list[Span], list[tuple]]:
    """Plain spans, and (start, end, kind or None, instance, patterns) of seeds and other instances."""
    spans = plain_spans(text)
    if not text:
        return [], []
    rows = [(s.start, s.end, s.kind, _print(text[s.start:s.end]), _patterns(text, s.start)) for s in spans]
    for m in INSTANCE.finditer(text):
        if m.end() - m.start() >= 6 and not any(s.start < m.end() and m.start() < s.end for s in spans):
            is_secret = RANDOM.fullmatch(m.group()) and ASSIGNED.search(text[max(0, m.start() - 3):m.start()])
            rows.append((*m.span(), SECRET if is_secret else None, _print(m.group()), _patterns(text, m.start())))
    return spans, rows


SPANS = "array<struct<start:bigint,end:bigint,kind:string>>"


def _scanned(docs: DataFrame) -> DataFrame:
    """doc_id, print of the text, plain spans and instances of every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_found_in(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "print": batch["print"],
                "plain": pd.Series([[s._asdict() for s in spans] for spans, _ in found], dtype=object),
                "instances": pd.Series([[dict(zip(("start", "end", "kind", "instance", "patterns"), r)) for r in rows]
                                        for _, rows in found], dtype=object)})

    return docs.select("doc_id", F.xxhash64("text").alias("print"), "text").mapInPandas(
        rows, f"doc_id {kind}, print bigint, plain {SPANS}, "
              "instances array<struct<start:bigint,end:bigint,kind:string,instance:string,patterns:array<string>>>")


def _sure_patterns(seen: DataFrame) -> DataFrame:
    """pattern and kind of the patterns that introduce known identifiers.

    Rounds go on until no pattern becomes sure or surer. A sure pattern stays sure and
    keeps its kind, so scores only rise and the rounds come to an end.
    """
    links = stored(seen.filter("pattern != ''").groupBy("pattern", "instance").agg(F.min("kind").alias("seed")),
                   "pattern-instances")
    # Scores of instances that are no seeds; none at first.
    scores = links.select("instance", F.col("seed").alias("kind"), F.lit(0.0).alias("score")).limit(0)
    sure = links.select("pattern", F.col("seed").alias("old_kind"), F.lit(0.0).alias("old_score")).limit(0)
    while True:
        known = (links.join(scores, "instance", "left")
                 .select("pattern", F.coalesce("seed", "kind").alias("kind"),
                         F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score")))
        by_kind = known.groupBy("pattern", "kind").agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("n"))
        patterns = (by_kind.groupBy("pattern")
                    .agg(F.max(F.struct("score", "kind")).alias("best"), F.sum("n").alias("n"))
                    .select("pattern", "best.kind", (F.col("best.score") / F.col("n")).alias("score"),
                            F.col("best.score").alias("support")))
        patterns = patterns.filter((F.col("score") >= SURE) & (F.col("support") >= SUPPORT))
        score = F.greatest("old_score", F.when(F.col("kind") == F.coalesce("old_kind", "kind"), F.round("score", 6)))
        patterns = stored(patterns.join(sure, "pattern", "full").select(
            "pattern", F.coalesce("old_kind", "kind").alias("kind"), score.alias("score"),
            (score > F.coalesce("old_score", F.lit(0.0))).alias("rose")), "patterns")
        if patterns.filter("rose").isEmpty():
            return patterns.select("pattern", F.col("kind").alias("found"))
        sure = patterns.select("pattern", F.col("kind").alias("old_kind"), F.col("score").alias("old_score"))
        scores = (links.filter("seed IS NULL").join(patterns, "pattern").groupBy("instance")
                  .agg(F.max(F.struct("score", "kind")).alias("best")).select("instance", "best.kind", "best.score"))


def find(docs: DataFrame) -> DataFrame:
    """doc_id, print, plain and spans of every row: plain spans, and those with the discovered ones.

    Spans are (start, end, kind) in code points, end exclusive, by start and kind.
    Discovered spans are of one of KINDS or ``secret``. ``print`` is the hash of the text. Null and empty texts have no spans. Other
    columns are ignored, and each input row gives one row.
    """
    scanned = stored(_scanned(docs), "personal-data")
    seen = (scanned.select("doc_id", "print", F.explode("instances").alias("i"))
            .select("doc_id", "print", "i.*", F.explode("i.patterns").alias("pattern")))
    more = (seen.filter(F.col("kind").isNull() | (F.col("kind") == SECRET)).join(_sure_patterns(seen), "pattern")
            .groupBy("doc_id", "print", "start", "end").agg(F.min("found").alias("kind"))
            .groupBy("doc_id", "print").agg(F.collect_list(F.struct("start", "end", "kind")).alias("more")))
    more = stored(more.filter("doc_id IS NOT NULL"), "discovered")
    return (scanned.select("doc_id", "print", "plain").join(more, ["doc_id", "print"], "left")
            .select("doc_id", "print", "plain",
                    in_order(F.concat("plain", F.coalesce("more", F.array().cast(SPANS)))).alias("spans")))


def in_order(spans: Column) -> Column:
    """Spans by start, then in the order of KINDS; secrets come last."""
    rank = F.array(*map(F.lit, [*KINDS, SECRET]))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("k"),
                                                  s.alias("span")))
    return F.transform(F.sort_array(keyed), lambda s: s["span"])


def count(spans: Column, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; columns unchanged.

    Every row stays, repeated ones too. Null texts stay null.
    """
    key, digest, spans = (unused(name, docs) for name in ("found_id", "found_print", "found_spans"))
    found = find(docs).filter(F.size("spans") > 0).select(
        F.col("doc_id").alias(key), F.col("print").alias(digest), F.col("spans").alias(spans))
    found = stored(found.dropDuplicates([key, digest]), "redactions")

    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if text is not None and found is not None and len(found):
                parts, at = [], 0
                for s in found:
                    if s["end"] > at:
                        parts += [text[at:max(at, s["start"])], f"[{s['kind'].upper()}]" if s["start"] >= at else ""]
                        at = s["end"]
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    joined = docs.join(found, docs["doc_id"].eqNullSafe(found[key])
                       & (F.xxhash64(docs["text"]) == found[digest]), "left")
    return joined.withColumn("text", clean(docs["text"], spans)).select(docs.columns)
