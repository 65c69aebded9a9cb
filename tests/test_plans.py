"""Physical-plan properties the queries are designed for."""

import re

from pyspark.sql import functions as F

from postlens.operators import stats
from postlens.plans.catalog import QUERIES


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _final(plan):
    return plan.split("== Initial Plan ==")[0]


def test_no_python_evaluation_in_any_batch_query(spark, sf001):
    skip = {"mention_pagerank", "mention_components", "predict_state_from_text", "write_posts_by_day"}
    for name, fn in QUERIES.items():
        if name in skip:
            continue
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_tagging_scans_once_without_shuffle(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    for name in ["tag_city_posts", "tag_state_posts", "tag_states_by_name", "english_profile_posts"]:
        plan = _final(_plan(QUERIES[name](spark, sf001)))
        assert "Exchange" not in plan, name
        assert plan.count("FileScan") == 1, name
        assert "ReadSchema: struct<body:string,actor:struct<location:string,language:string>>" in plan \
            or "ReadSchema: struct<id:string,body:string,actor:struct<location:string,language:string>>" in plan, name
        pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
        assert "EqualTo(actor.language,en)" in pushed and "IsNotNull(actor.location)" in pushed, name


def test_word_counts_broadcast_the_vocabulary(spark, sf001):
    plan = _final(_plan(QUERIES["state_word_counts"](spark, sf001)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "partial_count" in plan


def test_top_k_is_not_a_full_sort(spark, sf001):
    for name in ["top_city_keys", "top_hashtags", "top_posting_actors"]:
        plan = _final(_plan(QUERIES[name](spark, sf001)))
        assert "TakeOrderedAndProject" in plan, name


def test_per_key_top_n_limits_before_shuffle(spark, sf001):
    plan = _plan(QUERIES["city_examples"](spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_ingest_parses_each_line_once(spark, sf001):
    plan = _final(_plan(QUERIES["ingest_activity"](spark, sf001)))
    # A second parse runs only for lines that might close the wrapping bracket early.
    guarded = re.findall(r"\]\) OR isnotnull\(static_invoke\(\w+\.parseJson", plan)
    assert plan.count("parseJson") - len(guarded) == 1


def test_fields_of_a_line_are_taken_out_together(spark, sf001):
    plan = _final(_plan(QUERIES["ingest_activity"](spark, sf001)))
    assert plan.count("parseJson") == 1
    assert len(re.findall(r"try_variant_get\(_w#\d+, \$\[0\]", plan)) == 1


def _window_specs(plan):
    return re.findall(r"windowspecdefinition\(([^)]*)\)", plan)


def test_sessions_order_bucket_summaries_not_raw_rows(spark, sf001):
    specs = _window_specs(_final(_plan(QUERIES["actor_sessions"](spark, sf001))))
    assert specs
    # Every per-account window is ordered by bucket, never by raw post time.
    for spec in specs:
        assert re.match(r"actor_id#\d+, bucket#\d+L ASC", spec), spec


def test_location_changes_order_raw_rows_within_buckets(spark, sf001):
    specs = _window_specs(_final(_plan(QUERIES["actor_location_changes"](spark, sf001))))
    raw = [spec for spec in specs if re.search(r"\bt#\d+ ASC", spec)]
    assert raw and all(re.match(r"actor_id#\d+, bucket#\d+L?, t#", spec) for spec in raw), specs


def test_distinct_counts_of_bodies_skip_texts_of_one_row(spark, sf001):
    plan = _final(_plan(QUERIES["duplicate_body_groups"](spark, sf001)))
    # The plan prints what runs later first: the rows are doubled for the two counts after the join.
    assert 0 < plan.find("Expand") < plan.find("ShuffledHashJoin")
    assert "Broadcast" not in plan


def test_vocabulary_totals_shuffle_bodies_not_words(spark, sf001):
    plan = _final(_plan(QUERIES["vocabulary_token_totals"](spark, sf001)))
    # The plan prints what runs later first: bodies meet by id before they are split into words.
    assert 0 < plan.find("Generate") < plan.find("ShuffledHashJoin")


def test_dedupe_shuffles_an_id_once(spark, sf001):
    plan = _final(_plan(QUERIES["dedupe_posts"](spark, sf001)))
    grouped = re.search(r"partial_min_by\(struct\(([^)]*)\)", plan)
    assert grouped and "body" in grouped[1] and not re.search(r"\bid#", grouped[1])


def test_parts_of_a_hot_key_are_split(spark):
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    rows = spark.range(40_000).withColumn("key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")))
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        marked = stats.with_repeated(rows, "key", "repeated")
        assert "skew=true" in _final(_plan(marked))
        assert marked.filter("repeated").count() == 20_000 and marked.count() == 40_000
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
