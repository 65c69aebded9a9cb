import gzip
import os
from collections import Counter

import pytest

from postlens.operators import geo, ingest
from postlens.sources import archive, tables
from postlens.streaming import jobs
from postlens.streaming.archive_stream import read_archive_stream


def _land(rows, landing):
    """Write the given archive lines as gzip files with their arrival times."""
    files = {}
    for r in rows:
        files.setdefault(r.path, []).append(r)
    for path, lines in files.items():
        lines.sort(key=lambda r: r.line_no)
        target = os.path.join(landing, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with gzip.open(target, "wt", encoding="utf-8", newline="") as fh:
            fh.write("".join(r.line + "\n" for r in lines))
        stamp = lines[0].arrived_at.timestamp()
        os.utime(target, (stamp, stamp))


def test_gzip_stream_city_counts_with_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    rows = tables.activity_lines(spark, root).collect()
    cut = sorted(r.arrived_at for r in rows)[len(rows) // 2]
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    for wave in ([r for r in rows if r.arrived_at <= cut], [r for r in rows if r.arrived_at > cut]):
        _land(wave, landing)
        jobs.start_city_counts(read_archive_stream(spark, landing, 3), out, ckpt).awaitTermination()
    got = {r.key: r["count"] for r in jobs.read_latest(spark, out, ["key"]).collect()}
    posts = ingest.ingest_posts(archive.select_ingest_lines(tables.activity_lines(spark, root)))
    expected = {r.key: r["count"] for r in geo.tag_cities(posts).groupBy("key").count().collect()}
    assert got == expected and got


def test_gzip_stream_ingest_lines_and_files(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    rows = tables.activity_lines(spark, root).collect()
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing zone+1", "out", "ckpt"))
    _land(rows, landing)
    jobs.start_ingest(read_archive_stream(spark, landing), out, ckpt).awaitTermination()
    posts = jobs.read_batches(spark, f"{out}/posts")
    expected = ingest.ingest_posts(archive.select_ingest_lines(tables.activity_lines(spark, root)))
    assert Counter(map(tuple, posts.collect())) == Counter(map(tuple, expected.collect()))
    files = {r.path: (r.lines, r.posts, r.skipped, r.rejects) for r in jobs.read_batches(spark, f"{out}/files").collect()}
    batch = {r.path: (r.lines, r.posts, r.skipped, r.rejects)
             for r in ingest.file_quality(archive.select_ingest_lines(tables.activity_lines(spark, root))).collect()}
    assert files == batch



def test_compacted_results_equal_full_replay(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    rows = tables.activity_lines(spark, root).collect()
    cut = sorted(r.arrived_at for r in rows)[len(rows) // 2]
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    _land([r for r in rows if r.arrived_at <= cut], landing)
    jobs.start_minute_volume(read_archive_stream(spark, landing, 2), out, ckpt).awaitTermination()
    before = {r.minute: r.posts for r in jobs.read_latest(spark, out, ["minute"]).collect()}
    upto = jobs.compact(spark, out, ["minute"])
    assert upto is not None
    assert {r.minute: r.posts for r in jobs.read_latest(spark, out, ["minute"]).collect()} == before
    _land([r for r in rows if r.arrived_at > cut], landing)
    jobs.start_minute_volume(read_archive_stream(spark, landing, 2), out, ckpt).awaitTermination()
    got = {r.minute: r.posts for r in jobs.read_latest(spark, out, ["minute"]).collect()}
    posts = ingest.ingest_posts(archive.select_ingest_lines(tables.activity_lines(spark, root)))
    from pyspark.sql import functions as F
    expected = {r.m: r["count"] for r in posts.groupBy(F.date_trunc("minute", "posted_time").alias("m")).count().collect()}
    assert got == expected and got


def test_minute_volume_keeps_late_posts(spark, data_dir, scratch):
    """Posts that arrive days late count in their own minute."""
    root = os.path.join(data_dir, "sf0.001")
    rows = tables.activity_lines(spark, root).collect()
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    _land(rows, landing)
    jobs.start_minute_volume(read_archive_stream(spark, landing, 5), out, ckpt).awaitTermination()
    got = {r.minute: r.posts for r in jobs.read_latest(spark, out, ["minute"]).collect()}
    posts = ingest.ingest_posts(archive.select_ingest_lines(tables.activity_lines(spark, root)))
    from pyspark.sql import functions as F
    expected = {r.m: r["count"] for r in posts.groupBy(F.date_trunc("minute", "posted_time").alias("m")).count().collect()}
    assert got == expected and got


@pytest.mark.parametrize("job", ["start_hashtag_windows", "start_minute_volume", "start_state_word_counts"])
def test_running_counts_parse_each_line_once(spark, data_dir, scratch, monkeypatch, job):
    lines = read_archive_stream(spark, scratch)
    started = []
    monkeypatch.setattr(jobs, "_updates", lambda df, *args: started.append(df))
    vocabulary = [tables.vocabulary(spark, os.path.join(data_dir, "sf0.001"))] if "word" in job else []
    getattr(jobs, job)(lines, *vocabulary, "out", "checkpoint")
    plan = started[0]._jdf.queryExecution().analyzed().toString()
    assert plan.count("parse_json(") == 1


def test_empty_result_starts_no_python_workers(spark, scratch, monkeypatch):
    schema = "key string, at timestamp, place struct<name: string, lat: float>, count bigint"

    def refuse(*args, **kwargs):
        raise AssertionError("rows came from Python")

    monkeypatch.setattr(type(spark.sparkContext), "parallelize", refuse)
    jobs.prepare_output(spark, f"{scratch}/empty", schema)
    found = jobs.read_batches(spark, f"{scratch}/empty")
    assert found.dtypes == [("key", "string"), ("at", "timestamp"), ("place", "struct<name:string,lat:float>"),
                            ("count", "bigint")]
    assert found.collect() == []
