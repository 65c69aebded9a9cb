"""Predicting a post's state from its words (multinomial naive Bayes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postlens.functions import text


def holdout_split(tagged: DataFrame, column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Deterministic split: test rows are those whose text's MD5 starts with 'e' or 'f'."""
    rows = tagged.filter(F.col(column).isNotNull()).withColumn(
        "_test", F.substring(F.md5(F.col(column)), 1, 1).isin("e", "f"))
    return rows.filter(~F.col("_test")).drop("_test"), rows.filter(F.col("_test")).drop("_test")


def train_state_model(train: DataFrame, smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Word table and one-row state table of (key, text) rows; every word counts.

    The word table has, for each token, the states that use it and what one occurrence
    adds to their scores, compared with a state that never uses it. The state table
    lists each state with its rows, its prior and the score of a word it never uses.
    """
    rows = train.filter(F.col("key").isNotNull()).select("key", text.tokens(F.col("text")).alias("tokens"))
    counts = rows.select("key", F.explode("tokens").alias("token")).groupBy("key", "token").agg(
        F.count(F.lit(1)).alias("n"))
    words = counts.groupBy("token").agg(F.collect_list(F.struct(
        "key", F.log((F.col("n") + smoothing) / smoothing).alias("gain"))).alias("gains"))
    vocabulary = words.agg(F.count(F.lit(1)).alias("vocabulary"))
    per_state = rows.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("tokens")).alias("total"))
    states = per_state.crossJoin(F.broadcast(vocabulary)).select(  # one row
        "key", "rows", F.log(F.col("rows") + smoothing).alias("prior"),
        (F.log(F.lit(smoothing)) - F.log(F.col("total") + smoothing * F.col("vocabulary"))).alias("unused"))
    return words, states.agg(F.collect_list(F.struct("key", "rows", "prior", "unused")).alias("states"))


def predict_states(tagged: DataFrame) -> DataFrame:
    """text, key (true label), predicted for every held-out row (repeats kept).

    Only training rows are learned from. Words that no training row has say nothing.
    Equal scores go to the state with more training rows, then to the first in the alphabet.
    """
    train, test = holdout_split(tagged)
    words, states = train_state_model(train)
    texts = test.select("text").distinct()
    used = (texts.select(F.sha2("text", 256).alias("id"), F.explode(text.tokens(F.col("text"))).alias("token"))
            .groupBy("id", "token").agg(F.count(F.lit(1)).alias("n")))
    # The entry without a key counts the known words of a text.
    known = F.struct(F.lit(None).cast(tagged.schema["key"].dataType).alias("key"), F.lit(1.0).alias("gain"))
    sums = (used.join(words, "token").select("id", "n", F.explode(F.concat("gains", F.array(known))).alias("g"))
            .groupBy("id", "g.key").agg(F.sum(F.col("n") * F.col("g.gain")).alias("sum")))
    of_text = sums.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "sum")))).alias("sums"),
        F.max(F.when(F.col("key").isNull(), F.col("sum"))).alias("known"))

    def score(state):
        own = F.coalesce(F.try_element_at("sums", state["key"]), F.lit(0.0))
        return F.round(state["prior"] + own + F.coalesce("known", F.lit(0.0)) * state["unused"], 9)

    ranked = F.array_sort(F.transform("states", lambda s: F.struct(
        (-score(s)).alias("score"), (-s["rows"]).alias("rows"), s["key"].alias("key"))))
    predicted = of_text.crossJoin(F.broadcast(states)).select("id", F.get(ranked, 0)["key"].alias("predicted"))
    # A text without known words gets the most frequent state.
    usual = states.select(F.array_sort(F.transform("states", lambda s: F.struct(
        (-s["rows"]).alias("rows"), s["key"].alias("key")))).alias("usual"))
    return (test.withColumn("id", F.sha2("text", 256)).join(predicted, "id", "left").crossJoin(F.broadcast(usual))
            .select("text", "key", F.coalesce("predicted", F.get("usual", 0)["key"]).alias("predicted")))
