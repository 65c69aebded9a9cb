"""Quality rules: a threshold table compiled into one projection.

A rule is a ratio of two measures of a text and the range it must lie in.
``measures`` adds the measures and ``verdicts`` turns the whole table into one
array expression. Only built-in functions run and no row is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from postlens.llm.common import covered, joined_pairs

WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "und", "von", "zu",
    "au", "avec", "ce", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui",
    "un", "une",
    "al", "como", "con", "del", "el", "es", "las", "los", "no", "para", "por", "se", "su", "y",
]


class Rule(NamedTuple):
    """A text passes if ``low`` <= measure / per <= ``high``, or if ``per`` is 0."""

    name: str
    measure: str
    per: str
    low: float
    high: float


#: A text of fewer words, or with a larger share of repeated words, always fails.
BASE_RULES = [
    Rule("length", "n_words", "one", 20, float("inf")),
    Rule("repeated_words", "n_repeat_words", "n_words", 0, 0.3),
]
RULES = BASE_RULES + [
    Rule("word_length", "word_chars", "n_words", 2, 15),
    Rule("symbols", "n_symbols", "n_words", 0, 0.2),
    Rule("exclamations", "n_exclamations", "n_words", 0, 0.2),
    Rule("capitals", "n_capitals", "word_chars", 0, 0.4),
    Rule("stop_words", "n_stop_words", "n_words", 0.01, 1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0, 0.5),
]


def measures(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of every text.

    Words are runs of characters other than ASCII white space. A word counts as
    repeated if it lies in a window of eight words that occurs at least twice in
    its text. A null text is an empty one: every measure is 0. Other columns of
    ``docs`` are ignored, and each input row gives one row.

    Repeated windows are found by hashes: prints of two, four and eight words
    are built by joining neighbours. Only a text with a repeated four-word print
    can repeat eight words, so only such texts sort their prints.
    """
    none = F.array().cast("array<bigint>")
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    df = df.select("doc_id", "text", F.array_remove(F.split("text", r"\s+"), "").alias("words"),
                   F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")).alias("lines"))
    df = df.withColumn("prints", F.transform("words", lambda w: F.xxhash64(w)))
    df = df.withColumn("prints", joined_pairs(F.col("prints"), 1))
    df = df.withColumn("prints", joined_pairs(F.col("prints"), 2))
    df = df.withColumn("prints", F.when(F.size(F.array_distinct("prints")) < F.size("prints"), F.col("prints"))
                       .otherwise(none))
    df = df.withColumn("prints", F.when(F.size("prints") > 0, joined_pairs(F.col("prints"), 4)).otherwise(none))
    df = df.withColumn("prints", F.sort_array(F.transform(
        "prints", lambda p, i: F.struct(p.alias("print"), i.cast("long").alias("start"),
                                        F.lit(WINDOW).cast("long").alias("length")))))

    def twice(x: Column, i: Column) -> Column:
        return (x["print"].eqNullSafe(F.get("prints", i + 1)["print"])
                | x["print"].eqNullSafe(F.get("prints", i - 1)["print"]))

    again = F.sort_array(F.transform(F.filter("prints", twice),
                                     lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"))))
    return df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered(again).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"))


def verdicts(measured: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Add ``failed_rules``: the names of the rules that a text breaks, in table order."""
    one = F.lit(1).cast("long")

    def failed(rule: Rule) -> Column:
        measure, per = F.col(rule.measure), one if rule.per == "one" else F.col(rule.per)
        # Products instead of quotients: exact for whole numbers, and no division by 0.
        low = measure < per * rule.low
        high = F.lit(False) if rule.high == float("inf") else measure * 100 > per * round(100 * rule.high)
        return F.when((per > 0) & (low | high), F.lit(rule.name))

    return measured.withColumn("failed_rules", F.array_compact(F.array(*[failed(r) for r in rules])))


def judge(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Measures and failed rules of every text, with ``base_failed`` and ``kept``.

    A text is kept if it breaks no rule. Empty and null texts break ``length``.
    """
    base = F.array(*[F.lit(r.name) for r in BASE_RULES])
    return (verdicts(measures(docs), rules)
            .withColumn("base_failed", F.arrays_overlap("failed_rules", base))
            .withColumn("kept", F.size("failed_rules") == 0))
