"""The gzip archive as files in folders: which are read, how lines are cut, and the jobs over them."""

import gzip
import json
import os

import pytest

from postlens.operators import coverage
from postlens.plans import jobs
from postlens.schemas import POSTS
from postlens.sources import archive, sinks


def _post(i, verb="post", **more):
    """A made-up activity."""
    return json.dumps({"id": f"tag:{i}", "verb": verb, "body": f"in 1984, {i}", "postedTime": "2017-03-01T12:00:00Z",
                       "actor": {"id": "a", "displayName": "A", "summary": None, "preferredUsername": "a",
                                 "languages": ["en"], "location": {"displayName": "Boston, MA"}}, **more})


CONTENTS = {
    "f/2017/03/01/12/00.json.gz": f"{_post(1)}\n{_post(2)}\n",
    "_x/.y/2017/03/01/12/01.json.gz": f"{_post(3)}\r\n\n{_post(4)}]}}",
    "f/a+b %41/é.json.gz": _post(5).replace('", "', '",\r"'),
    "f/empty.json.gz": "",
    ".z/one.json.gz": "\n",
}


@pytest.fixture()
def folder(scratch):
    root = os.path.join(scratch, "archive")
    for path, text in CONTENTS.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        data = text.encode()
        with open(target, "wb") as f:  # two gzip members in a row
            f.write(gzip.compress(data[:41]) + gzip.compress(data[41:]))
    for path in ("f/_part.json.gz", "f/.part.json.gz", "f/a.json.gz.bak", "f/notes.txt"):
        with open(os.path.join(root, path), "wb") as f:
            f.write(b"not gzip")
    return root


def _lines(text):
    return text.split("\n")[:-1] if text.endswith("\n") or not text else text.split("\n")


def test_files_are_chosen_by_base_name_and_cut_at_line_feeds(spark, folder):
    got = {(r["path"], r["line_no"]): r["line"] for r in archive.read_archive_lines(spark, folder).collect()}
    assert got == {(p, i): line for p, text in CONTENTS.items() for i, line in enumerate(_lines(text))}


def test_ingest_writes_posts_and_rejects_of_one_reading(spark, folder, scratch):
    posts, rejects = os.path.join(scratch, "posts"), os.path.join(scratch, "rejects")
    for _ in range(2):
        jobs.ingest_archive(spark, folder, posts, rejects)
        assert sorted(r["id"] for r in spark.read.parquet(posts).collect()) == ["tag:1", "tag:2", "tag:3", "tag:5"]
        found = [(r["path"], r["line_no"]) for r in spark.read.json(rejects).collect()]
        assert sorted(found) == [(".z/one.json.gz", 0), ("_x/.y/2017/03/01/12/01.json.gz", 1),
                                 ("_x/.y/2017/03/01/12/01.json.gz", 2)]


def test_unsound_gzip_fails_the_job(spark, folder, scratch):
    with open(os.path.join(folder, "f/cut.json.gz"), "wb") as f:
        f.write(gzip.compress(_post(9).encode() * 50)[:-20])
    with pytest.raises(Exception):
        jobs.ingest_archive(spark, folder, os.path.join(scratch, "posts"))


def test_deletions_remove_every_row_of_an_id_once_and_for_all(spark, folder, scratch):
    deletes = [_post("x", "delete", object={"id": "tag:1"}), _post("tag:2", "delete"), _post(2, "DELETE", object={"id": "tag:2"}),
               _post("x", "delete", object={"id": 5}), _post("x", "delete", object=None),
               _post("x", "delete", object={"id": "tag:2"}) + "]}"]
    with gzip.open(os.path.join(folder, "f/deletes.json.gz"), "wt") as f:
        f.write("\n".join(deletes))
    row = ("b", None, ("a", None, None, None, None, None), (None,) * 5, (None, None))
    src = os.path.join(scratch, "src")
    sinks.write_parquet(spark.createDataFrame([(i, *row) for i in ("tag:1", "tag:1", "tag:2", "tag:2", "5", None)], POSTS), src)
    for n in range(2):
        dest = os.path.join(scratch, f"kept{n}")
        jobs.apply_deletions(spark, src, folder, dest)
        assert sorted(str(r["id"]) for r in spark.read.parquet(dest).collect()) == ["5", "None", "tag:2", "tag:2"]
        src = dest


def test_feature_run_replaces_and_counts_all_outputs(spark, folder, scratch):
    vocabulary, dest = os.path.join(scratch, "vocabulary"), os.path.join(scratch, "out")
    sinks.write_parquet(spark.createDataFrame([("in", 1), ("1984", 2)], "word string, rank int"), vocabulary)
    got = {r["output"]: r["rows"] for r in jobs.run_features(spark, folder, vocabulary, dest).collect()}
    assert got == {"posts": 4, "rejects": 3, "city_posts": 4, "state_posts": 4, "year_candidates": 4,
                   "text_length_histogram": 1, "state_word_counts": 2}
    empty = os.path.join(scratch, "nothing")
    os.makedirs(empty)
    got = {r["output"]: r["rows"] for r in jobs.run_features(spark, empty, vocabulary, dest).collect()}
    assert got == dict.fromkeys(jobs.FEATURE_OUTPUTS, 0)


def test_gaps_over_midnight_and_odd_paths(spark):
    paths = ["a/b/2017/02/28/23/58.json.gz", "a/b/2017/03/01/00/01.json.gz", "a/b/2017/03/01/00/02.json.gz",
             "a/b/2017/03/03/00/00.json.gz", "a/b/2017/02/30/00/00.json.gz", "a/b/2017/03/02/24/00.json.gz",
             "a/b/2017/03/02/00/00.json.gz.bak", "c/2017/03/01/00/02.json.gz", "2017/03/01/00/02.json.gz", "x.json.gz"]
    got = coverage.coverage_gaps(spark.createDataFrame([(p,) for p in paths * 2], "path string"))
    assert sorted((r["feed"], str(r["gap_start"]), str(r["gap_end"]), r["minutes"]) for r in got.collect()) == [
        ("a/b", "2017-02-28 23:59:00", "2017-03-01 00:00:00", 2), ("a/b", "2017-03-01 00:03:00", "2017-03-02 23:59:00", 2877)]
