"""Token tables and word-count features.

Tokens come from ``postlens.functions.text.tokens``. Vocabulary filtering is
a semi join with the (size-checked, broadcast) vocabulary, so the token table
is never shuffled for it; counting is a hash aggregate with map-side partial
counts, which also absorbs hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from postlens.functions import text
from postlens.operators.broadcast import broadcast_if_small

VOCABULARY_MAX_ROWS = 5_000_000


def post_tokens(posts: DataFrame, body: str = "body", id_col: str = "id", first: str | None = None) -> DataFrame:
    """One row per token occurrence: id, pos (0-based), token.

    With ``first``, a column of that name stands in for pos; it is true for one
    occurrence of each token in a body.
    """
    found = text.tokens(F.col(body))
    if first is None:
        return posts.select(id_col, F.posexplode(found).alias("pos", "token"))
    # Sorted, equal tokens are neighbours, and the first of them follows another token.
    ordered = posts.select(id_col, F.sort_array(found).alias("tokens"))
    before = F.slice(F.concat(F.array(F.lit("")), F.col("tokens")), 1, F.size("tokens"))
    return (ordered.select(id_col, F.inline(F.arrays_zip(F.col("tokens").alias("token"), before.alias("before"))))
            .select(id_col, "token", (F.col("token") != F.col("before")).alias(first)))


def key_tokens(tagged: DataFrame, key: str = "key", body: str = "text") -> DataFrame:
    """(key, token) for every token occurrence of a tagged-post table."""
    return tagged.select(key, F.explode(text.tokens(F.col(body))).alias("token"))


def in_vocabulary(token_rows: DataFrame, vocabulary: DataFrame, token: str = "token") -> DataFrame:
    """Keep token occurrences equal to a vocabulary word (broadcast semi join).

    A semi join ignores repeated words on the vocabulary side, so the list is
    used as it is, without a deduplicating shuffle.
    """
    words = vocabulary.select(F.col("word").alias(token))
    return token_rows.join(broadcast_if_small(words, VOCABULARY_MAX_ROWS), token, "left_semi")


def word_counts_by_key(tagged: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """key, token, count of vocabulary words per key; every occurrence counts."""
    return (in_vocabulary(key_tokens(tagged), vocabulary)
            .groupBy("key", "token").agg(F.count(F.lit(1)).alias("count")))


def top_n_per_key(counts: DataFrame, n: int, key: str, item: str, value: str,
                  rank: str = "rank") -> DataFrame:
    """The ``n`` rows with the highest ``value`` per ``key``, ties by ``item``.

    A rank filter over a window lets Spark apply a partial per-key limit
    before the shuffle, so each task sends at most ``n`` rows per key.
    """
    w = Window.partitionBy(key).orderBy(F.desc(value), F.asc(item))
    return (counts.withColumn(rank, F.row_number().over(w))
            .filter(F.col(rank) <= n)
            .select(key, rank, item, value))


def tfidf_top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """Per key, the ``n`` tokens with the highest tf-idf over (key, token, count).

    score = count / total(key) * ln(K / df(token)), K = keys with any count,
    df = keys where the token occurs. Ties by token.
    """
    # One row per key; K comes from a window over these rows, which are
    # bounded by the key set (place keys), so the counts are computed once and
    # no second pass over the texts is needed for K.
    totals = (counts.groupBy("key").agg(F.sum("count").alias("total"))
              .withColumn("keys", F.count(F.lit(1)).over(Window.partitionBy())))
    dfs = counts.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    scored = (counts.join(totals, "key").join(dfs, "token")
              .withColumn("score", F.col("count") / F.col("total") * F.ln(F.col("keys") / F.col("df"))))
    return top_n_per_key(scored, n, "key", "token", "score")


def cosine_similarity(counts: DataFrame, max_keys: int = 10_000) -> DataFrame:
    """Cosine similarity of every pair of keys over (key, token, count) vectors.

    Dot products come from a self-join on token; the pairs that share no token
    come from the key list, which is bounded (``max_keys``) and broadcast.
    """
    norms = counts.groupBy("key").agg(F.sqrt(F.sum(F.col("count") * F.col("count"))).alias("norm"))
    a = counts.select(F.col("key").alias("key_a"), "token", F.col("count").alias("ca"))
    b = counts.select(F.col("key").alias("key_b"), "token", F.col("count").alias("cb"))
    dots = (a.join(b, "token").filter(F.col("key_a") < F.col("key_b"))
            .groupBy("key_a", "key_b").agg(F.sum(F.col("ca") * F.col("cb")).alias("dot")))
    na = norms.select(F.col("key").alias("key_a"), F.col("norm").alias("na"))
    nb = broadcast_if_small(norms.select(F.col("key").alias("key_b"), F.col("norm").alias("nb")), max_keys)
    pairs = na.join(nb, F.col("key_a") < F.col("key_b"))
    return (pairs.join(dots, ["key_a", "key_b"], "left")
            .select("key_a", "key_b",
                    # Rounding can lift the value of equal vectors just over 1.
                    F.least(F.lit(1.0), F.coalesce(F.col("dot"), F.lit(0)) / (F.col("na") * F.col("nb"))).alias("similarity")))


def bigrams(tagged: DataFrame, key: str = "key", body: str = "text") -> DataFrame:
    """key, first, second, count of adjacent token pairs within each text."""
    toks = tagged.select(key, text.tokens(F.col(body)).alias("t"))
    pairs = F.arrays_zip(F.slice(F.col("t"), 1, F.greatest(F.size("t") - 1, F.lit(0))).alias("first"),
                         F.slice(F.col("t"), 2, F.greatest(F.size("t") - 1, F.lit(0))).alias("second"))
    return (toks.filter(F.size("t") > 1)
            .select(key, F.explode(pairs).alias("p"))
            .groupBy(key, F.col("p.first").alias("first"), F.col("p.second").alias("second"))
            .agg(F.count(F.lit(1)).alias("count")))


def hashtag_counts_by_key(tagged: DataFrame, key: str = "key", body: str = "text") -> DataFrame:
    """key, tag, count of hashtags per key."""
    return (tagged.select(key, F.explode(text.hashtags_in(F.col(body))).alias("tag"))
            .groupBy(key, "tag").agg(F.count(F.lit(1)).alias("count")))
