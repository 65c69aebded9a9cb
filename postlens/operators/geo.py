"""Tagging posts with US places taken from the free-text profile location.

All taggers work on *eligible* rows: the account's first language is exactly
'en' and the profile location is neither NULL nor ''. A tagger emits at most
one row per eligible post and drops posts with no match. The list-based
taggers are pure column expressions (no shuffle, no join); the gazetteer
tagger joins candidate phrases with a size-checked broadcast of the gazetteer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from postlens.functions import places
from postlens.functions.text import normalize_place
from postlens.operators.broadcast import broadcast_if_small
from postlens.sources.tables import spread


def _profile_location() -> Column:
    return F.col("actor.location")


def is_english(language: Column | None = None) -> Column:
    """Filter condition: the account's first language is exactly 'en'.

    A NULL language gives NULL, which a filter treats as false. The plain
    equality is pushed into the Parquet reader (row groups without 'en' are
    skipped), which a wrapped form such as coalesce(...) would prevent.
    """
    language = F.col("actor.language") if language is None else language
    return language == "en"


def eligible(posts: DataFrame) -> DataFrame:
    """English-account posts that state a profile location ('' excluded, ' ' kept)."""
    return posts.filter(is_english() & _profile_location().isNotNull() & (_profile_location() != ""))


def english_profile_posts(posts: DataFrame) -> DataFrame:
    """id, location, body of the eligible rows, repeats kept."""
    return eligible(posts).select("id", _profile_location().alias("location"), "body")


def with_city(df: DataFrame, location: str = "location", cities: Sequence[str] = places.CITIES,
              out: str = "city") -> DataFrame:
    """Add the city key of a location column (NULL when no city matches)."""
    lowered = f"_{out}_lower"
    return (df.withColumn(lowered, F.lower(F.col(location)))
            .withColumn(out, places.city_key(F.col(lowered), cities))
            .drop(lowered))


def with_state(df: DataFrame, location: str = "location", by_name: bool = False,
               states: Sequence[tuple[str, str]] = places.STATES, out: str = "state") -> DataFrame:
    """Add the state key of a location column (NULL when no state matches)."""
    return with_states(df, location, {out: by_name}, states)


def with_states(df: DataFrame, location: str, outs: dict[str, bool],
                states: Sequence[tuple[str, str]] = places.STATES) -> DataFrame:
    """Add state keys, one column per ``outs`` entry (name -> match full names).

    The letter tokens (and, for names, the joined lower-case words) are
    computed once in their own projections and shared by every key, so the
    per-state tests reuse them instead of re-running the regex or the join.
    """
    toks, padded = "_state_tokens", "_state_words"
    df = df.withColumn(toks, places.state_tokens(F.col(location)))
    if any(outs.values()):
        df = df.withColumn(padded, places.padded_words(F.col(toks)))
    for out, by_name in outs.items():
        key = (places.state_key_by_name(F.col(toks), F.col(padded), states) if by_name
               else places.state_key(F.col(toks), states))
        df = df.withColumn(out, key)
    return df.drop(toks, padded)


def only_tagged(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` column is not NULL, evaluating the key once.

    A plain filter on the key would be pushed below the projection that
    computes it and re-run every place test inside the filter; exploding the
    (at most one) key of each row keeps a single evaluation.
    """
    return df.withColumn(key, F.explode(F.when(F.col(key).isNotNull(), F.array(F.col(key)))))


def _tagged(df: DataFrame, key: str) -> DataFrame:
    return only_tagged(df, key).select(F.col(key).alias("key"), "location", F.col("body").alias("text"))


def tag_cities(posts: DataFrame, cities: Sequence[str] = places.CITIES) -> DataFrame:
    """key (city), location, text for eligible posts whose location names a city.

    The first listed city found anywhere in the lower-cased location wins; there
    are no word boundaries ('Charlottesville' gives 'charlotte').
    """
    return _tagged(with_city(english_profile_posts(posts), cities=cities), "city")


def tag_states(posts: DataFrame, by_name: bool = False,
               states: Sequence[tuple[str, str]] = places.STATES) -> DataFrame:
    """key (state code), location, text for eligible posts whose location names a state.

    By default this is the original matcher: codes only, plus the first
    state's full name. ``by_name=True`` also matches every full state name.
    """
    return _tagged(with_state(english_profile_posts(posts), by_name=by_name, states=states), "state")


# ---------------------------------------------------------------------------
# Gazetteer tagging

# Runs of letters and digits. A whole-phrase occurrence of a name's core (its
# text from the first to the last letter or digit) starts at the start of a
# run and ends at the end of a run, so cores are matched by an equi-join on
# run spans; leading or trailing punctuation of a name ('D.C.') is checked
# around the matched span afterwards.
_ALNUM_RUN = r"[\p{L}\p{N}]+"
_ALNUM = r"[\p{L}\p{N}]"


def prepare_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows keyed by the letter/digit core of their trimmed, lower-cased name.

    ``lead`` and ``trail`` hold punctuation before and after the core;
    ``words`` is the number of letter/digit runs in the core.
    """
    name = F.lower(F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", ""))
    parts = F.regexp_extract(name, r"(?s)^([^\p{L}\p{N}]*)(.*?)([^\p{L}\p{N}]*)$", 2)
    return (gazetteer
            .select(name.alias("name"), "place_id", "kind", "state_code", "precedence")
            .select(parts.alias("phrase"),
                    F.regexp_extract("name", r"^([^\p{L}\p{N}]*)", 1).alias("lead"),
                    F.regexp_extract("name", r"([^\p{L}\p{N}]*)$", 1).alias("trail"),
                    "place_id", "kind", "state_code", "precedence")
            .filter(F.col("phrase") != "")
            .withColumn("words", F.size(F.regexp_extract_all(F.col("phrase"), F.lit(_ALNUM_RUN), 0))))


def run_spans(lowered: Column) -> Column:
    """Array of (first, last) 1-based positions of the letter/digit runs.

    The runs tile the text as \\G(.*?)(run) matches, so one pass over
    (tile, run) pairs accumulates each run's end offset.
    """
    runs = F.regexp_extract_all(lowered, F.lit(_ALNUM_RUN), 0)
    tiles = F.regexp_extract_all(lowered, F.lit(r"(?s)\G.*?[\p{L}\p{N}]+"), 0)
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<first:int,last:int>>").alias("spans"))
    return F.aggregate(
        F.arrays_zip(tiles.alias("tile"), runs.alias("run")),
        start,
        lambda acc, r: F.struct(
            (acc["end"] + F.length(r["tile"])).alias("end"),
            F.concat(acc["spans"], F.array(F.struct(
                (acc["end"] + F.length(r["tile"]) - F.length(r["run"]) + 1).alias("first"),
                (acc["end"] + F.length(r["tile"])).alias("last")))).alias("spans")),
        lambda acc: acc["spans"],
    )


def candidate_phrases(lowered: Column, spans: Column, max_words: int) -> Column:
    """Structs (phrase, first, last) for every substring of ``lowered`` that
    starts at the start of a letter/digit run and ends at the end of a run,
    spanning at most ``max_words`` runs.

    ``lowered`` and ``spans`` (from ``run_spans``) should be column
    references computed in an earlier projection: the nested lambdas read
    them per candidate.
    """
    n = F.size(spans)
    every = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.transform(
            F.sequence(i, F.least(i + max_words - 1, n - 1)),
            lambda j: F.struct(
                F.substring(lowered, F.get(spans, i)["first"],
                            F.get(spans, j)["last"] - F.get(spans, i)["first"] + 1).alias("phrase"),
                F.get(spans, i)["first"].alias("first"),
                F.get(spans, j)["last"].alias("last")))))
    return F.when(n > 0, every).otherwise(F.array().cast("array<struct<phrase:string,first:int,last:int>>"))


def _edges_match(lowered: Column) -> Column:
    """The name's leading/trailing punctuation surrounds the matched core, and
    the whole name is not preceded or followed by a letter or digit."""
    lead_len, trail_len = F.length("lead"), F.length("trail")
    lead_at = F.col("first") - lead_len
    trail_end = F.col("last") + trail_len
    lead_ok = (lead_len == 0) | (
        (lead_at >= 1) & (F.substring(lowered, lead_at, lead_len) == F.col("lead"))
        & ((lead_at == 1) | ~F.substring(lowered, lead_at - 1, 1).rlike(_ALNUM)))
    trail_ok = (trail_len == 0) | (
        (F.substring(lowered, F.col("last") + 1, trail_len) == F.col("trail"))
        & ~F.substring(lowered, trail_end + 1, 1).rlike(_ALNUM))
    return lead_ok & trail_ok


def tag_gazetteer(posts: DataFrame, gazetteer: DataFrame, max_rows: int = 1_000_000,
                  keep: dict[str, Column] | None = None) -> DataFrame:
    """Best gazetteer place found in each eligible post's profile location.

    A gazetteer name (trimmed, lower-cased) matches when it occurs in the
    lower-cased location not preceded or followed by a letter or digit. The
    lowest precedence wins, ties by lowest place_id. Output: id, location,
    place_id, kind, state_code; rows without a match are dropped. ``keep`` carries
    more columns of the posts along, by name.

    Plan: the narrow (id, location) rows are spread over the cluster if the
    scan is narrow; each row then expands to its candidate phrases, which are
    hash-joined against the broadcast gazetteer (checked against ``max_rows``;
    larger gazetteers use a shuffle join). Only matching candidates are then
    shuffled, by a per-row id, to pick the winner, so a location shared by many
    rows never concentrates in one task.
    """
    gaz, keep = prepare_gazetteer(gazetteer), keep or {}
    kept = [value.alias(name) for name, value in keep.items()]
    tagged = eligible(posts).select("id", _profile_location().alias("location"), *kept)
    max_words = gaz.agg(F.max("words")).first()[0] or 0
    if max_words == 0:
        return tagged.limit(0).selectExpr("id", "location", "CAST(NULL AS bigint) AS place_id", "'' AS kind",
                                          "'' AS state_code", *keep)
    rows = (spread(tagged)
            .select("id", "location", *keep, F.lower(F.col("location")).alias("lowered"),
                    F.monotonically_increasing_id().alias("_row"))
            .withColumn("_spans", run_spans(F.col("lowered")))
            .select("id", "location", *keep, "lowered", "_row",
                    F.explode(candidate_phrases(F.col("lowered"), F.col("_spans"), max_words)).alias("c"))
            .select("id", "location", *keep, "lowered", "_row", "c.phrase", "c.first", "c.last"))
    matches = (rows.join(broadcast_if_small(gaz.drop("words"), max_rows), "phrase")
               .filter(_edges_match(F.col("lowered"))))
    best = F.min(F.struct("precedence", "place_id", "kind", "state_code"))
    return (matches.groupBy("_row", "id", "location", *keep).agg(best.alias("w"))
            .select("id", "location", "w.place_id", "w.kind", "w.state_code", *keep))


def spelling_clusters(posts: DataFrame, gazetteer: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """place_id, spelling, kind, state_code, posts, actors and known.

    Groups the profile locations that tag to one gazetteer place by their normalised
    spelling. ``known`` tells whether some name of the gazetteer is spelled so; the
    others are candidates for aliases.
    """
    tagged = tag_gazetteer(posts, gazetteer, max_rows, {"actor_id": F.col("actor.id")})
    names = gazetteer.select(normalize_place(F.col("name")).alias("spelling"), F.lit(True).alias("known")).distinct()
    return (tagged.groupBy("place_id", normalize_place(F.col("location")).alias("spelling"), "kind", "state_code")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("actor_id").alias("actors"))
            .join(broadcast_if_small(names, max_rows), "spelling", "left")
            .select("place_id", "spelling", "kind", "state_code", "posts", "actors",
                    F.coalesce("known", F.lit(False)).alias("known")))
