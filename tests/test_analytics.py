import hashlib
import random
from collections import Counter
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F

from postlens.operators import activity, dedupe, geo, graph, ingest, model, words
from postlens.plans import features, ingest as ingest_plans, places, reports
from postlens.sources import archive, tables
from tests.test_places import _brute_force_gazetteer


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def _numpy_pagerank(pairs, d=0.85):
    pairs = sorted({(a, b) for a, b in pairs if a != b})
    nodes = sorted({x for p in pairs for x in p})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in pairs:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        for a, b in pairs:
            nxt[idx[b]] += d * r[idx[a]] / out[idx[a]]
        r = nxt
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "c"), ("e", "e"), ("c", "f"), ("b", "b"),
             ("g", "h"), ("h", "g"), ("a", "b")]
    got = {r.node: r.rank for r in graph.pagerank(_edges(spark, pairs)).collect()}
    expected = _numpy_pagerank(pairs)
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in expected:
        assert abs(got[k] - expected[k]) < 1e-9, k


def test_components_match_union_find(spark):
    pairs = [("b", "a"), ("c", "b"), ("x", "y"), ("z", "z"), ("q", "p"), ("p", "c"), ("m", "n"), ("n", "o")]
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    pairs += chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in pairs:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for n in parent}
    got = {r.node: r.component for r in graph.connected_components(_edges(spark, pairs)).collect()}
    assert got == expected


def test_mention_queries_on_tables(spark, sf001):
    edges = reports.mention_graph_edges(spark, sf001).collect()
    pairs = [(r.source, r.target) for r in edges]
    ranks = {r.node: r.rank for r in reports.mention_pagerank(spark, sf001).collect()}
    expected = _numpy_pagerank(pairs)
    assert set(ranks) == set(expected)
    assert max(abs(ranks[k] - expected[k]) for k in expected) < 1e-9
    comps = reports.mention_components(spark, sf001).collect()
    assert {r.node for r in comps} == {x for a, b in pairs if a != b for x in (a, b)}


def test_sketch_bounds(spark, sf001):
    posts = tables.posts(spark, sf001)
    exact = {r.day: r.n for r in posts.groupBy(F.to_date("posted_time").alias("day"))
             .agg(F.count_distinct("actor.id").alias("n")).collect()}
    for r in reports.approx_daily_distinct_actors(spark, sf001).collect():
        assert abs(r.actors - exact[r.day]) <= 0.05 * exact[r.day]
    lengths = sorted(r.n for r in posts.filter(F.col("body").isNotNull()).select(F.length("body").alias("n")).collect())
    n = len(lengths)
    for r in reports.approx_body_length_quantiles(spark, sf001).collect():
        below = sum(1 for x in lengths if x < r.value)
        at_or_below = sum(1 for x in lengths if x <= r.value)
        assert r.value in lengths and below <= r.q * n + 0.01 * n and at_or_below >= r.q * n - 0.01 * n
    toks = reports.post_tokens(spark, sf001).groupBy("token").count().collect()
    total = sum(r["count"] for r in toks)
    hh = {r.token: r.estimate for r in reports.approx_heavy_hitter_tokens(spark, sf001).collect()}
    counts = {r.token: r["count"] for r in toks}
    for t, c in counts.items():
        if c >= 0.001 * total:
            assert t in hh
    for t, e in hh.items():
        assert counts[t] >= 0.0005 * total and abs(e - counts[t]) <= 0.0005 * total


def test_heavy_hitters_of_more_items_than_counters(spark):
    from postlens.operators import sketches

    rng = random.Random(6)
    items = [f"i{rng.choice((int(rng.paretovariate(0.6)) % 999, rng.randrange(50_000)))}" for _ in range(120_000)]
    exact, n = Counter(items), len(items)
    df = spark.createDataFrame([(i,) for i in items] + [(None,)] * 30_000, "item string").repartition(16)
    found = {r["item"]: r["estimate"] for r in sketches.heavy_hitters(df, "item", 0.01).collect()}
    assert len(exact) > 40 / 0.01 and {i for i, c in exact.items() if c >= 0.01 * n} <= set(found)
    assert all(exact[i] >= 0.005 * n and abs(e - exact[i]) <= 0.005 * n for i, e in found.items())


def test_spelling_clusters_add_up_to_tagged_rows(spark, sf001):
    from postlens.functions.text import normalize_place

    got = places.location_spelling_clusters(spark, sf001).collect()
    tagged = Counter((r["place_id"], r["s"]) for r in places.tag_gazetteer_places(spark, sf001)
                     .select("place_id", normalize_place(F.col("location")).alias("s")).collect())
    assert {(r["place_id"], r["spelling"]): r["posts"] for r in got} == tagged and len(got) == len(tagged)
    assert {r["known"] for r in got} == {True, False} and all(1 <= r["actors"] <= r["posts"] for r in got)


def test_equal_vectors_are_no_more_than_alike(spark):
    from postlens.operators import words

    rows = [(k, t, c) for k in "ab" for t, c in (("x", 1), ("y", 1), ("z", 3), ("w", 7))]
    rows += [("c", "x", 1), ("c", "y", 1), ("c", "q", 1), ("d", "x", 1), ("d", "y", 1), ("d", "q", 1)]
    got = words.cosine_similarity(spark.createDataFrame(rows, "key string, token string, count bigint")).collect()
    assert len(got) == 6 and all(0 <= r["similarity"] <= 1 for r in got)


def test_approx_distinct_by_key_bounds(spark, sf001):
    from postlens.operators import words
    toks = words.key_tokens(tables.state_posts(spark, sf001))
    exact = {r.key: r.n for r in toks.groupBy("key").agg(F.count_distinct("token").alias("n")).collect()}
    for r in features.approx_distinct_tokens_by_state(spark, sf001).collect():
        assert abs(r.tokens - exact[r.key]) <= 0.05 * exact[r.key]
    city = geo.with_city(geo.eligible(tables.posts(spark, sf001)).select(
        F.col("actor.location").alias("location"), F.col("actor.id").alias("a")))
    exact = {r.city: r.n for r in city.filter(F.col("city").isNotNull()).groupBy("city")
             .agg(F.count_distinct("a").alias("n")).collect()}
    got = {r.key: r.actors for r in places.approx_distinct_actors_by_city(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.05 * exact[k]


def test_state_prediction_uses_rare_words(spark):
    # Made-up posts: the words that tell the states apart are rarer than 70,000 others.
    common = " ".join(f"filler{i} filler{i}" for i in range(70_000))

    def post(text, held_out):
        while (hashlib.md5(text.encode()).hexdigest()[0] in "ef") != held_out:
            text += "!"
        return text

    posts = [(key, post(text, held_out)) for key, word in (("AA", "bayou"), ("BB", "mesa"))
             for text, held_out in ((f"{word} {common}", False), (word, True))]
    rows = model.predict_states(spark.createDataFrame(posts, "key string, text string")).collect()
    assert len({r.key for r in rows}) == 2 and all(r.predicted == r.key for r in rows)


def test_state_prediction_beats_majority(spark, sf001):
    rows = features.predict_state_from_text(spark, sf001).collect()
    train_keys = {r.key for r in features._table(spark, sf001, "state_posts").filter(
        F.col("text").isNotNull() & ~F.substring(F.md5("text"), 1, 1).isin("e", "f")).collect()}
    assert rows and all(r.predicted in train_keys for r in rows)
    accuracy = sum(r.predicted == r.key for r in rows) / len(rows)
    keys = [r.key for r in rows]
    majority = max(keys.count(k) for k in set(keys)) / len(rows)
    assert accuracy > majority


def _post(i, t, body="b", pid=None):
    """A made-up post row for the tests."""
    return (pid or f"p{i}", body, t, (f"u{i % 2}", None, None, "user", None, "en"), (None,) * 5, (None, None))


SCHEMA = ("id string, body string, posted_time timestamp, "
          "actor struct<id:string,display_name:string,summary:string,preferred_username:string,location:string,language:string>, "
          "location struct<display_name:string,name:string,country_code:string,platform_country_code:string,platform_place_type:string>, "
          "geo struct<lat:float,lon:float>")


def test_dedupe_keeps_earliest_whole_row(spark):
    t1, t2 = datetime(2017, 3, 1, 12, tzinfo=timezone.utc), datetime(2017, 3, 1, 13, tzinfo=timezone.utc)
    rows = [_post(1, t2, "late", "x"), _post(1, t1, "early", "x"), _post(2, t1, "same", "y"), _post(2, t1, "same", "y"),
            _post(3, t1, None, "z")]
    got = {r.id: r for r in dedupe.dedupe_posts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["x"].body == "early" and got["y"].body == "same" and got["z"].body is None and len(got) == 3


def test_dedupe_of_posts_without_id_or_time(spark):
    t = datetime(2017, 3, 1, 12, tzinfo=timezone.utc)
    rows = [(None, *_post(1, t, "no id")[1:]), _post(1, None, "late", "x"), _post(1, t, "timed", "x"),
            _post(1, None, "never", "y")]
    got = dedupe.dedupe_posts(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["id", "body", "posted_time", "actor", "location", "geo"]
    assert {(r.id, r.body) for r in got.collect()} == {(None, "no id"), ("x", "timed"), (None, None)}
    assert got.filter("body is null").select("actor", "location", "geo").collect() == [(None, None, None)]


def test_duplicate_bodies_need_two_ids(spark):
    t = datetime(2017, 3, 1, 12, tzinfo=timezone.utc)
    rows = [_post(1, t, "shared", "a"), _post(1, t, "shared", "b"), _post(2, t, "shared", "b"), _post(1, t, "Shared", "c"),
            _post(1, t, "delivered twice", "d"), _post(1, t, "delivered twice", "d"),
            _post(1, t, "one id missing", "e"), (None, *_post(2, t, "one id missing")[1:]),
            _post(1, t, None, "f"), _post(1, t, None, "g"), _post(1, t, "", "h"), _post(1, t, "", "i")]
    posts = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in activity.duplicate_bodies(posts).collect()] == [("shared", 2, 2)]
    assert activity.duplicate_bodies(posts.limit(0)).collect() == []


def test_vocabulary_totals_count_a_redelivered_post_once(spark, scratch):
    t = datetime(2017, 3, 1, 12, tzinfo=timezone.utc)
    bodies = [("a", "tea tea milk"), ("b", "Tea, bread"), ("b", "Tea, bread"), ("b", "tea jam"), ("c", "jam jam"),
              (None, "tea milk milk"), (None, "bread"), ("d", None), ("e", ""), ("f", "http://tea.example teapot")]
    rows = [(pid, *_post(1, t, body)[1:]) for pid, body in bodies]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/posts.parquet")
    (spark.createDataFrame([("tea", 1), ("milk", 2), ("bread", 3), ("jam", 4), ("unused", 5)], "word string, rank int")
     .write.parquet(f"{scratch}/vocabulary.parquet"))
    got = {tuple(r) for r in reports.vocabulary_token_totals(spark, scratch).collect()}
    # Words of posts without an id occur, but belong to no post.
    assert got == {("tea", 1, 6, 2), ("milk", 2, 3, 1), ("bread", 3, 3, 1), ("jam", 4, 3, 2)}


def test_first_occurrences_of_tokens(spark):
    posts = spark.createDataFrame([("a", "b a b #b B a"), ("a", "a"), (None, "c c"), ("n", None), ("e", " ")],
                                  "id string, body string")
    got = Counter(map(tuple, words.post_tokens(posts, first="first").collect()))
    assert got == {("a", "a", True): 2, ("a", "a", False): 1, ("a", "b", True): 1, ("a", "b", False): 2,
                   ("a", "#b", True): 1, (None, "c", True): 1, (None, "c", False): 1}


def test_merge_prefers_latest_fresh_row(spark):
    t = datetime(2017, 3, 1, 12, tzinfo=timezone.utc)
    existing = spark.createDataFrame([_post(1, t, "old", "a"), _post(2, t, "keep", "b")], SCHEMA)
    fresh_rows = [r + (datetime(2017, 3, 2, h, tzinfo=timezone.utc), f"f{h}", 0) for h, r in
                  [(1, _post(1, t, "new1", "a")), (3, _post(1, t, "new3", "a")), (2, _post(3, t, "only", "c"))]]
    fresh = spark.createDataFrame(fresh_rows, SCHEMA + ", arrived_at timestamp, path string, line_no bigint")
    got = {r.id: r.body for r in dedupe.merge_by_id(existing, fresh).collect()}
    assert got == {"a": "new3", "b": "keep", "c": "only"}


def test_resume_skips_committed_files(spark, sf001):
    lines = tables.activity_lines(spark, sf001)
    log = tables.ingest_log(spark, sf001)
    committed = {r.path for r in log.filter(F.col("status") == "committed").collect()}
    pending = ingest_plans.pending_lines(lines, log)
    assert pending.filter(F.col("path").isin(list(committed))).count() == 0
    all_posts = ingest.ingest_posts(archive.select_ingest_lines(lines)).count()
    done = ingest.ingest_posts(archive.select_ingest_lines(lines).filter(F.col("path").isin(list(committed)))).count()
    assert ingest_plans.resume_ingest(spark, sf001).count() == all_posts - done


def test_delivery_lateness(spark, sf001):
    posts = ingest.ingest_posts(archive.select_ingest_lines(tables.activity_lines(spark, sf001)),
                                keep=("arrived_at",)).collect()
    by_hour = {}
    for p in posts:
        lag = (p.arrived_at - p.posted_time).total_seconds()
        h = p.arrived_at.replace(minute=0, second=0, microsecond=0)
        n, late, worst = by_hour.get(h, (0, 0, None))
        by_hour[h] = (n + 1, late + (lag > 600), lag if worst is None else max(worst, lag))
    got = {r.hour: (r.posts, r.late, r.max_lag_seconds) for r in ingest_plans.delivery_lateness_report(spark, sf001).collect()}
    import math
    assert got == {h: (n, late, math.floor(w)) for h, (n, late, w) in by_hour.items()}


def test_gazetteer_on_tables_matches_brute_force(spark, odd):
    gaz = [tuple(r) for r in tables.gazetteer(spark, odd).select("place_id", "kind", "name", "state_code", "precedence").collect()]
    elig = geo.english_profile_posts(tables.posts(spark, odd)).withColumn("i", F.monotonically_increasing_id()).collect()
    expected = _brute_force_gazetteer([(r.i, r.location) for r in elig], gaz)
    got = places.tag_gazetteer_places(spark, odd).collect()
    exp_counter = Counter((r.id, r.location) + expected[r.i] for r in elig if r.i in expected)
    got_counter = Counter((r.id, r.location, r.place_id, r.kind, r.state_code) for r in got)
    assert got_counter == exp_counter and got


def test_location_changes_match_brute_force(spark):
    """Made-up posts with changes inside and across time buckets, ties and NULL locations."""
    import random
    from datetime import timedelta

    rng = random.Random(7)
    base = datetime(2017, 3, 1, 12, tzinfo=timezone.utc)
    rows = []
    for k in range(400):
        actor = f"u{rng.randrange(5)}"
        t = base + timedelta(milliseconds=rng.randrange(0, 8000))
        loc = rng.choice(["Austin, TX", "austin, tx", None, "", "Boston"])
        rows.append((f"p{rng.randrange(300)}", "b", t, (actor, None, None, "n", loc, "en"), (None,) * 5, (None, None)))
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, activity.location_changes(df).collect()), key=repr)
    expected = []
    by_actor = {}
    for r in rows:
        by_actor.setdefault(r[3][0], []).append((r[2], r[0], r[3][4]))
    for actor, items in by_actor.items():
        items.sort(key=lambda x: (x[0], x[1], (x[2] is not None, x[2] or "")))
        for prev, cur in zip(items, items[1:]):
            if prev[2] != cur[2]:
                expected.append((actor, cur[0].replace(tzinfo=None), prev[2], cur[2]))
    assert got == sorted(expected, key=repr) and got
