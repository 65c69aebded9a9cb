import os

import pytest



@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty and long texts, equal rows and extra columns."""
    rows = [
        (1, "Plain words that say little but go on for a while, as plain words do.", 7),
        (2, None, None), (3, "", 1), (4, "   \n\t ", 2),
        (5, "one two three four five six seven eight\n" * 400, 3),
        (6, "x" * 30_000, 4), (7, "Ünïcödé 日本語 😀 ſtraße İstanbul ΑΣ", 5),
        (8, "one two three four five six seven eight\n" * 400, 6),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int") \
        .selectExpr("doc_id", "text", "n_words", "doc_id AS score", "'en' AS prints", "1 AS words")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
