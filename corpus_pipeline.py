"""Turns raw documents into clean, encoded training text.

Toxic documents go, one document of each group of near duplicates stays, documents
that share text with a benchmark go, personal data is masked, and the rest is encoded.
Each stage reads what the one before it wrote. Null texts pass every stage and encode to
no ids; they and texts without words count as copies of each other. Repeated texts keep the
smallest id. All columns stay until the last stage:

    python -c "from postlens.session import build_session as s; import corpus_pipeline as p;
               p.run(s('corpus'), 'tables/').write.parquet('tables/tokens.parquet')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postlens.llm import bpe_automaton, decontaminate, near_duplicates, personal_data, toxicity
from postlens.llm.common import stored, unused
from postlens.llm.tokenizers import tokenizer_json
from postlens.session import configure
from postlens.sources.tables import read_table

TOXIC = 0.5
TOKENIZER = "word_bpe_49k.json"
#: Words that an encoding task remembers; the other stages share its workers' memory.
TASK_WORDS = 100_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not likely to be toxic. The labels in ``sf_dir`` say what is."""
    labels = read_table(configure(spark), sf_dir, "labels").withColumnRenamed("toxic", "label")
    score = unused("toxicity_score", docs)
    return toxicity.with_score(docs, labels, score).filter(F.col(score) < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    configure(spark)
    return near_duplicates.without_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item in ``sf_dir``."""
    return decontaminate.without_overlaps(docs, read_table(configure(spark), sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    configure(spark)
    return personal_data.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, ids (packed 32-bit token ids) and n_tokens of all documents."""
    configure(spark)
    return bpe_automaton.encode_documents(docs, tokenizer_json(TOKENIZER), TASK_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = read_table(configure(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
