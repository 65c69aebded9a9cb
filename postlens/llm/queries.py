"""Each training-data operator applied to a whole table of a folder.

A table folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings``
(vec_id, embedding, label). Where an operator returns texts, spans or files, the query reduces them to counts and
digests, which are easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postlens.llm import (
    bpe_automaton, decontaminate, fill_middle, hard_negatives, license_scan, near_duplicates, neighbour_tree,
    personal_data, quality_classifier, quality_rules, token_files, toxicity, url_filter,
)
from postlens.llm.common import held_out
from postlens.llm.tokenizers import tokenizer_json
from postlens.session import configure, scratch_path
from postlens.sources.tables import read_table


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(configure(spark), root, name)


def judge_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind the verdict."""
    judged = quality_rules.judge(_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")


def round_trip_bpe(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Encode every document with the token automaton and decode it again: counts and digests of both."""
    definition = tokenizer_json(tokenizer)
    encoded = bpe_automaton.encode_documents(_table(spark, root, "documents"), definition)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(bpe_automaton.decode(F.col("ids"), definition).cast("binary"), 256)
                          .alias("decoded_sha256"))


def write_token_files(spark: SparkSession, root: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Write every document to flat token files in the shared folder and read them back."""
    folder = scratch_path(configure(spark), "tokens")
    token_files.write(_table(spark, root, "documents"), folder, tokenizer_json(tokenizer))
    return token_files.read(spark, folder, with_ids=False)


def find_benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document also stands in the benchmark, and in which items."""
    found = decontaminate.find_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to crawl, by rules and by how their URLs read."""
    return url_filter.judge(_table(spark, root, "pages"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents are or state."""
    return license_scan.scan(_table(spark, root, "documents"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality."""
    labels = _table(spark, root, "labels").withColumnRenamed("quality", "label")
    return quality_classifier.score(_table(spark, root, "documents"), labels)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    labels = _table(spark, root, "labels").withColumnRenamed("toxic", "label")
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return (toxicity.with_score(docs, labels)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: how much has a form of its own, and all spans."""
    found = personal_data.find(_table(spark, root, "documents"))
    counts = [personal_data.count(F.col("plain"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.written(F.col("plain")), 256).alias("base_sha256"),
                        personal_data.written(F.col("spans")).alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.classes(_table(spark, root, "documents"))


#: Some labels are moved on by one, so that near rows of a wrong label occur.
MOVED_LABEL = "CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END"


def mine_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Near rows of other labels for every hundredth vector and each of its positives."""
    rows = _table(spark, root, "embeddings").selectExpr("vec_id AS id", f"{MOVED_LABEL} AS label",
                                                        "embedding AS vector")
    return hard_negatives.mine(rows, "id % 100 = 0")


def find_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    rows = _table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbour_tree.search(rows, "id % 20 = 0", 20).withColumnRenamed("id", "vec_id")


def make_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """A fill-in-the-middle example of every document, with digests of it and of the text rebuilt from it."""
    made = fill_middle.transform(_table(spark, root, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       fill_middle.output_digest("output").alias("output_sha256"),
                       fill_middle.restored_digest(F.col("output"), F.col("form")).alias("restored_sha256"))
