import csv
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from postlens.plans import features, ingest as ingest_plans, jobs, reports


def _posts_path(root):
    return os.path.join(root, "posts.parquet")


def test_length_histogram_csv_is_one_ordered_file(spark, sf001, scratch):
    dest = os.path.join(scratch, "hist")
    jobs.length_histogram(spark, _posts_path(sf001), dest)
    parts = glob.glob(os.path.join(dest, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["text_len", "count"]
    lengths = [int(r[0]) for r in rows[1:]]
    assert lengths == sorted(lengths) and len(set(lengths)) == len(lengths)
    expected = {r.text_len: r["count"] for r in features.text_length_histogram(spark, sf001).collect()}
    assert {int(a): int(b) for a, b in rows[1:]} == expected
    jobs.length_histogram(spark, _posts_path(sf001), dest)
    assert len(glob.glob(os.path.join(dest, "part-*.csv"))) == 1


def test_word_counts_json_round_trip(spark, sf001, scratch):
    dest = os.path.join(scratch, "wc")
    jobs.word_counts(spark, os.path.join(sf001, "state_posts.parquet"), os.path.join(sf001, "vocabulary.parquet"), dest)
    back = spark.read.schema("key string, token string, count bigint").json(dest)
    expected = features.state_word_counts(spark, sf001)
    assert sorted(back.collect()) == sorted(expected.collect())


def test_export_subset_caps_files_and_keeps_nulls(spark, sf001, scratch):
    dest = os.path.join(scratch, "export")
    jobs.export_subset(spark, os.path.join(sf001, "city_posts.parquet"), ["chicago", "austin", "Boston"], dest,
                       max_files=2)
    files = glob.glob(os.path.join(dest, "part-*"))
    assert 1 <= len(files) <= 2
    rows = [json.loads(line) for f in files for line in open(f, encoding="utf-8")]
    assert rows and all(set(r) == {"key", "location", "text"} for r in rows)
    assert {r["key"] for r in rows} <= {"chicago", "austin"}
    assert len(rows) == features.export_city_subset(spark, sf001, ["chicago", "austin", "Boston"]).count()
    assert features.select_keys(spark.read.parquet(os.path.join(sf001, "city_posts.parquet")), []).count() == 0


def test_sample_locations_text(spark, sf001, scratch):
    dest = os.path.join(scratch, "sample")
    jobs.sample_locations(spark, _posts_path(sf001), dest)
    back = spark.read.text(dest).count()
    expected = reports.sample_profile_locations(spark, sf001)
    # Text lines split values that hold line breaks; locations here have none.
    assert expected.filter(F.col("location").contains("\n")).count() == 0
    assert back == expected.count()


def test_posts_by_day_round_trip(spark, sf001):
    back = jobs.write_posts_by_day(spark, sf001)
    posts = spark.read.parquet(_posts_path(sf001))
    assert back.count() == posts.count()
    assert back.filter(F.col("day") != F.to_date("posted_time")).count() == 0
    assert sorted(back.drop("day").collect(), key=repr) == sorted(posts.collect(), key=repr)


def test_quarantine_split_is_a_partition(spark, sf001, scratch):
    q, c = os.path.join(scratch, "q"), os.path.join(scratch, "c")
    jobs.split_bad_geo(spark, _posts_path(sf001), q, c)
    assert spark.read.parquet(q).count() + spark.read.parquet(c).count() == spark.read.parquet(_posts_path(sf001)).count()


def test_resume_ingest_gives_each_line_once_whatever_stops_it(spark, sf001, scratch, monkeypatch):
    posts, log = os.path.join(scratch, "posts"), os.path.join(scratch, "log")
    lines_src = os.path.join(sf001, "activity_lines.parquet")
    spark.read.parquet(os.path.join(sf001, "ingest_log.parquet")).write.parquet(log)
    expected = sorted(map(repr, ingest_plans.resume_ingest(spark, sf001).collect()))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # posts are written, the log is not
        m.setattr(jobs, "_log_batch", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.resume_ingest(spark, lines_src, log, posts, log)
    assert jobs.read_ingested(spark, posts, log).count() == 0
    for _ in range(2):  # the second run has nothing left to do
        jobs.resume_ingest(spark, lines_src, log, posts, log)
        assert sorted(map(repr, jobs.read_ingested(spark, posts, log).collect())) == expected


def test_posts_by_day_files_are_bounded(spark, sf001, scratch):
    dest = os.path.join(scratch, "days")
    jobs.posts_by_day(spark, _posts_path(sf001), dest)
    days = glob.glob(os.path.join(dest, "day=*"))
    assert len(days) > 5 and all(len(glob.glob(os.path.join(d, "part-*"))) == 1 for d in days)


def test_tag_partitioned_by_key_prunes_exports(spark, sf001, scratch):
    dest = os.path.join(scratch, "cities")
    jobs.tag_places(spark, _posts_path(sf001), dest, "city", partition_by_key=True)
    stored = spark.read.parquet(dest)
    from postlens.plans import places
    expected = places.tag_city_posts(spark, sf001)
    assert sorted(map(tuple, stored.select("key", "location", "text").collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)
    subset = features.select_keys(stored, ["chicago"])
    plan = subset._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(key" in plan and "chicago" in plan
