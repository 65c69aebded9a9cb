"""Named queries over stored place-tagged tables and post text features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postlens.operators import model, sketches, stats, words, years
from postlens.operators.geo import is_english
from postlens.plans import sqlparts
from postlens.session import configure
from postlens.sources import tables

EXPORT_CITIES = ["chicago", "austin", "seattle", "Boston"]
EXPORT_STATES = ["TX", "CA", "NY", "tx"]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return tables.read_table(spark, root, name)


def top_city_keys(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent keys of the stored city-tagged posts."""
    return stats.top_keys(_table(spark, root, "city_posts"), n)


def top_state_keys(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """State codes of the stored state-tagged posts ranked by posts."""
    return stats.top_keys(_table(spark, root, "state_posts"), n)


def city_examples(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Per city, the ``n`` profile-location spellings used most often."""
    counts = (_table(spark, root, "city_posts").groupBy("key", "location")
              .agg(F.count(F.lit(1)).alias("count")))
    return words.top_n_per_key(counts, n, "key", "location", "count").select("key", "rank", "location", "count")


def select_keys(tagged: DataFrame, keys) -> DataFrame:
    """Rows whose key equals one of ``keys`` exactly (no keys, no rows)."""
    keys = list(keys)
    if not keys:
        return tagged.limit(0)
    return tagged.filter(F.col("key").isin(keys))


def export_city_subset(spark: SparkSession, root: str, keys=EXPORT_CITIES) -> DataFrame:
    """Stored city-tagged posts of the chosen cities."""
    return select_keys(_table(spark, root, "city_posts"), keys).select("key", "location", "text")


def export_state_subset(spark: SparkSession, root: str, keys=EXPORT_STATES) -> DataFrame:
    """Stored state-tagged posts of the chosen states."""
    return select_keys(_table(spark, root, "state_posts"), keys).select("key", "location", "text")


def state_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary word counts per state of the stored state-tagged posts."""
    return words.word_counts_by_key(_table(spark, root, "state_posts"), tables.vocabulary(spark, root))


def city_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary word counts per city of the stored city-tagged posts."""
    return words.word_counts_by_key(_table(spark, root, "city_posts"), tables.vocabulary(spark, root))


def top_words_per_city(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per city, the ``n`` vocabulary words used most (ties by word)."""
    return words.top_n_per_key(city_word_counts(spark, root), n, "key", "token", "count")


def distinctive_state_words(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per state, the ``n`` words with the highest tf-idf against other states."""
    return words.tfidf_top_words(state_word_counts(spark, root), n)


def state_vocabulary_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity of the word-count vectors of every pair of states."""
    return words.cosine_similarity(state_word_counts(spark, root))


def hashtags_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag counts per state of the stored state-tagged posts."""
    return words.hashtag_counts_by_key(_table(spark, root, "state_posts"))


def bigram_counts_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent token pair counts per state."""
    return words.bigrams(_table(spark, root, "state_posts"))


def approx_distinct_tokens_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct tokens per state."""
    toks = words.key_tokens(_table(spark, root, "state_posts"))
    return sketches.approx_distinct_by(toks, "key", "token", "tokens")


def state_word_counts_from_posts(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary word counts per state straight from the posts table.

    Tags eligible posts with the default state matcher, tokenizes their bodies
    and counts vocabulary words, in one plan with no stored tagged table: the
    tagger is a projection and the vocabulary a broadcast semi join, so the
    only shuffle is the final count.
    """
    from postlens.operators import geo
    tagged = geo.tag_states(_table(spark, root, "posts"))
    return words.word_counts_by_key(tagged, tables.vocabulary(spark, root))


def year_mentions_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Year mentions per (city, year) in the stored city-tagged posts."""
    ys = years.year_mentions(_table(spark, root, "city_posts"), "text", keep=("key",))
    return ys.groupBy("key", "year").agg(F.count(F.lit(1)).alias("mentions"))


def year_mentions_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Year mentions per (state, year) in the stored state-tagged posts."""
    ys = years.year_mentions(_table(spark, root, "state_posts"), "text", keep=("key",))
    return ys.groupBy("key", "year").agg(F.count(F.lit(1)).alias("mentions"))


def geo_text_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Text-length histogram of the stored city-tagged posts."""
    return stats.length_histogram(_table(spark, root, "city_posts"), "text")


def text_length_histogram(spark: SparkSession, root: str, column: str = "body") -> DataFrame:
    """Body-length histogram of the posts table, ordered by length."""
    return stats.length_histogram(_table(spark, root, "posts"), column)


def _english_bodies(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "posts").filter(is_english() & F.col("body").isNotNull())


def year_candidates(spark: SparkSession, root: str, padding: int = 30) -> DataFrame:
    """Year mentions 1500-1999 in English-account posts, with context."""
    return years.year_mentions(_english_bodies(spark, root), "body", padding)


def year_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mentions and distinct posts per year in English-account posts."""
    ys = years.year_mentions(_english_bodies(spark, root), "body", keep=("id",))
    return ys.groupBy("year").agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("id").alias("posts"))


def predict_state_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes state predictions for held-out state-tagged posts."""
    return model.predict_states(_table(spark, root, "state_posts"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL stating what the queries above return.

TOP_CITY_KEYS_SQL = "SELECT key, count(*) AS count FROM city_posts GROUP BY key ORDER BY count DESC, key LIMIT 100"

TOP_STATE_KEYS_SQL = "SELECT key, count(*) AS count FROM state_posts GROUP BY key ORDER BY count DESC, key LIMIT 100"

CITY_EXAMPLES_SQL = """
SELECT key, CAST(rank AS INTEGER) AS rank, location, count FROM (
  SELECT key, location, count(*) AS count,
         row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, location) AS rank
  FROM city_posts GROUP BY key, location)
WHERE rank <= 3"""

EXPORT_CITY_SUBSET_SQL = """
SELECT key, location, text FROM city_posts WHERE key IN ('chicago', 'austin', 'seattle', 'Boston')"""

EXPORT_STATE_SUBSET_SQL = "SELECT key, location, text FROM state_posts WHERE key IN ('TX', 'CA', 'NY', 'tx')"


def _word_counts(table: str) -> str:
    return f"""
SELECT t.key, t.token, count(*) AS count
FROM (SELECT key, unnest({sqlparts.tokens('text')}) AS token FROM {table}) t
WHERE t.token IN (SELECT word FROM vocabulary)
GROUP BY t.key, t.token"""


STATE_WORD_COUNTS_SQL = _word_counts("state_posts")

CITY_WORD_COUNTS_SQL = _word_counts("city_posts")

TOP_WORDS_PER_CITY_SQL = f"""
SELECT key, CAST(rank AS INTEGER) AS rank, token, count FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY count DESC, token) AS rank FROM ({CITY_WORD_COUNTS_SQL}))
WHERE rank <= 10"""

DISTINCTIVE_STATE_WORDS_SQL = f"""
WITH c AS ({STATE_WORD_COUNTS_SQL}),
k AS (SELECT count(DISTINCT key) AS n FROM c),
tot AS (SELECT key, sum(count) AS total FROM c GROUP BY key),
d AS (SELECT token, count(*) AS df FROM c GROUP BY token),
s AS (SELECT c.key, c.token, c.count / tot.total * ln(k.n / d.df) AS score
      FROM c JOIN tot USING (key) JOIN d USING (token), k)
SELECT key, CAST(rank AS INTEGER) AS rank, token, score FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY score DESC, token) AS rank FROM s)
WHERE rank <= 10"""

STATE_VOCABULARY_SIMILARITY_SQL = f"""
WITH c AS ({STATE_WORD_COUNTS_SQL}),
n AS (SELECT key, sqrt(sum(count * count)) AS norm FROM c GROUP BY key),
d AS (SELECT a.key AS key_a, b.key AS key_b, sum(a.count * b.count) AS dot
      FROM c a JOIN c b ON a.token = b.token AND a.key < b.key GROUP BY 1, 2)
SELECT na.key AS key_a, nb.key AS key_b, coalesce(d.dot, 0) / (na.norm * nb.norm) AS similarity
FROM n na JOIN n nb ON na.key < nb.key
LEFT JOIN d ON d.key_a = na.key AND d.key_b = nb.key"""

HASHTAGS_BY_STATE_SQL = f"""
SELECT key, tag, count(*) AS count FROM (SELECT key, unnest({sqlparts.tokens('text')}) AS tag FROM state_posts)
WHERE tag LIKE '#_%' GROUP BY key, tag"""

BIGRAM_COUNTS_BY_STATE_SQL = f"""
SELECT key, t[i] AS first, t[i + 1] AS second, count(*) AS count FROM (
  SELECT key, t, unnest(range(1, len(t))) AS i FROM (SELECT key, {sqlparts.tokens('text')} AS t FROM state_posts))
GROUP BY 1, 2, 3"""

YEAR_MENTIONS_BY_STATE_SQL = f"""
SELECT key, "year", count(*) AS mentions FROM ({sqlparts.year_matches('state_posts WHERE text IS NOT NULL', 'text', 'key,')})
GROUP BY key, "year\""""

YEAR_MENTIONS_BY_CITY_SQL = f"""
SELECT key, "year", count(*) AS mentions FROM ({sqlparts.year_matches('city_posts WHERE text IS NOT NULL', 'text', 'key,')})
GROUP BY key, "year\""""

STATE_WORD_COUNTS_FROM_POSTS_SQL = f"""
WITH tagged AS (
  SELECT {sqlparts.state_key(sqlparts.state_tokens('actor.location'))} AS key, body AS text
  FROM posts WHERE {sqlparts.ELIGIBLE})
SELECT t.key, t.token, count(*) AS count
FROM (SELECT key, unnest({sqlparts.tokens('text')}) AS token FROM tagged WHERE key IS NOT NULL) t
WHERE t.token IN (SELECT word FROM vocabulary)
GROUP BY t.key, t.token"""

GEO_TEXT_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(text) AS BIGINT) AS text_len, count(*) AS count FROM city_posts
WHERE text IS NOT NULL GROUP BY 1 ORDER BY 1"""

TEXT_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(body) AS BIGINT) AS text_len, count(*) AS count FROM posts
WHERE body IS NOT NULL GROUP BY 1 ORDER BY 1"""

YEAR_CANDIDATES_SQL = f"""
SELECT prefix, "year", suffix FROM ({sqlparts.year_matches(
    "posts WHERE actor.language = 'en' AND body IS NOT NULL", 'body', '')})"""

YEAR_MENTION_COUNTS_SQL = f"""
SELECT "year", count(*) AS mentions, count(DISTINCT id) AS posts FROM ({sqlparts.year_matches(
    "posts WHERE actor.language = 'en' AND body IS NOT NULL", 'body', 'id,')})
GROUP BY "year\""""
