import copy
import gzip
import json
import os
import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from postlens.functions.timeparse import parse_iso8601
from postlens.operators import ingest
from postlens.sources import archive

# A made-up activity record for the tests.
BASE = {"verb": "post", "id": "t1", "body": "Born in 1984, #NYC http://t.co/x",
        "postedTime": "2017-03-01T12:00:00.000Z",
        "actor": {"id": "u1", "displayName": "User One", "summary": None, "preferredUsername": "user1",
                  "languages": ["en"], "location": {"displayName": "Austin, TX"}},
        "location": {"displayName": "Austin, TX", "name": "Austin", "countryCode": "United States",
                     "platformCountryCode": "US", "platformPlaceType": "city"},
        "geo": {"coordinates": [30.25, -97.75]}}


def variant(change):
    rec = copy.deepcopy(BASE)
    change(rec)
    return json.dumps(rec)


def _set(path, value):
    def change(rec):
        node = rec
        for key in path[:-1]:
            node = node[key]
        node[path[-1]] = value
    return change


def _drop(path):
    def change(rec):
        node = rec
        for key in path[:-1]:
            node = node[key]
        del node[path[-1]]
    return change


# Made-up variants of the record above; several are deliberately broken lines.
CASES = [
    ("unchanged", json.dumps(BASE), "post"),
    ("no summary key", variant(_drop(["actor", "summary"])), "rejected"),
    ("share", variant(_set(["verb"], "share")), "skipped"),
    ("delete without body", json.dumps({"verb": "delete", "id": "x"}), "skipped"),
    ("POST", variant(_set(["verb"], "POST")), "skipped"),
    ("null verb", variant(_set(["verb"], None)), "skipped"),
    ("no verb", variant(_drop(["verb"])), "rejected"),
    ("truncated", json.dumps(BASE)[:50], "rejected"),
    ("blank", "", "rejected"),
    ("junk after", json.dumps(BASE) + " trailing", "rejected"),
    ("two objects", json.dumps(BASE) + json.dumps(BASE), "rejected"),
    ("spaces around", "  " + json.dumps(BASE) + "\t", "post"),
    ("empty languages", variant(_set(["actor", "languages"], [])), "rejected"),
    ("null languages", variant(_set(["actor", "languages"], None)), "rejected"),
    ("two languages", variant(_set(["actor", "languages"], ["es", "en"])), "post"),
    ("null language", variant(_set(["actor", "languages"], [None])), "post"),
    ("bad time", variant(_set(["postedTime"], "nope")), "rejected"),
    ("time only", variant(_set(["postedTime"], "12:00:00")), "rejected"),
    ("null time", variant(_set(["postedTime"], None)), "rejected"),
    ("offset time", variant(_set(["postedTime"], "2017-03-01T12:00:00+02:00")), "post"),
    ("compact time", variant(_set(["postedTime"], "20170301T120000Z")), "post"),
    ("minutes and zone", variant(_set(["postedTime"], "2017-03-01T12:00Z")), "post"),
    ("hour only", variant(_set(["postedTime"], "2017-03-01T12")), "post"),
    ("date only", variant(_set(["postedTime"], "2017-03-01")), "post"),
    ("impossible date", variant(_set(["postedTime"], "2017-02-30T12:00:00Z")), "rejected"),
    ("no actor location", variant(_drop(["actor", "location"])), "post"),
    ("string actor location", variant(_set(["actor", "location"], "Austin")), "post"),
    ("no place or geo", variant(lambda r: (r.pop("location"), r.pop("geo"))), "post"),
    ("string coordinates", variant(_set(["geo", "coordinates"], ["40.7", "x"])), "post"),
    ("one coordinate", variant(_set(["geo", "coordinates"], [40.7])), "post"),
    ("null id", variant(_set(["id"], None)), "rejected"),
    ("no id", variant(_drop(["id"])), "rejected"),
    ("null body", variant(_set(["body"], None)), "post"),
    ("no body", variant(_drop(["body"])), "rejected"),
    ("no username", variant(_drop(["actor", "preferredUsername"])), "rejected"),
]


def _lines(spark, lines):
    rows = [("a/00.json.gz", i, datetime(2017, 3, 1, 12, 1, tzinfo=timezone.utc), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no bigint, arrived_at timestamp, line string")


def test_classification_cases(spark):
    got = {r.line_no: r for r in ingest.classify(_lines(spark, [c[1] for c in CASES])).collect()}
    for i, (name, _, status) in enumerate(CASES):
        assert got[i].status == status, name
        assert (got[i].reason is not None) == (status == "rejected"), name


def test_typed_fields(spark):
    posts = {r.id: r for r in ingest.ingest_posts(_lines(spark, [c[1] for c in CASES])).collect()}
    base = posts["t1"]
    assert base.actor.summary is None and base.actor.language == "en" and base.actor.location == "Austin, TX"
    assert base.geo.lat == 30.25 and base.geo.lon == -97.75 and base.location.platform_country_code == "US"
    rows = ingest.ingest_posts(_lines(spark, [c[1] for c in CASES])).collect()
    assert len(rows) == sum(1 for c in CASES if c[2] == "post")
    by_case = {c[0]: i for i, c in enumerate(CASES)}
    classified = {r.line_no: r for r in ingest.classify(_lines(spark, [c[1] for c in CASES])).collect()}

    def row(name):
        return classified[by_case[name]]
    assert row("two languages").actor.language == "es"
    assert row("null language").actor.language is None
    assert row("offset time").posted_time.hour == 10
    assert row("compact time").posted_time == base.posted_time
    assert row("no actor location").actor.location is None
    assert row("string actor location").actor.location is None
    assert tuple(row("no place or geo").location) == (None,) * 5 and tuple(row("no place or geo").geo) == (None, None)
    assert abs(row("string coordinates").geo.lat - 40.7) < 1e-5 and row("string coordinates").geo.lon is None
    assert abs(row("one coordinate").geo.lat - 40.7) < 1e-5 and row("one coordinate").geo.lon is None
    assert row("null body").body is None


def test_every_line_has_exactly_one_outcome(spark):
    lines = _lines(spark, [c[1] for c in CASES])
    posts = ingest.ingest_posts(lines).count()
    rejects = ingest.ingest_rejects(lines).count()
    quality = ingest.file_quality(lines).first()
    assert quality.lines == len(CASES) and quality.posts == posts and quality.rejects == rejects
    assert quality.posts + quality.skipped + quality.rejects == quality.lines


def test_archive_files_round_trip(spark, scratch):
    """gzip files written here are read back line by line; hidden and other files are skipped."""
    files = {
        "a/00.json.gz": ["{\"x\": 1}", "", "{\"x\": 2}"],
        "a/b/01.json.gz": ["{\"x\": 3}"],
        "a/_02.json.gz": ["{\"x\": 4}"],
        "a/03.json.gz.bak": ["{\"x\": 5}"],
    }
    for rel, lines in files.items():
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    with open(os.path.join(scratch, "a", "notes.txt"), "w") as fh:
        fh.write("not an archive file\n")
    got = archive.read_archive_lines(spark, scratch).collect()
    found = sorted((r.path, r.line_no, r.line) for r in got)
    assert found == [("a/00.json.gz", 0, "{\"x\": 1}"), ("a/00.json.gz", 1, ""), ("a/00.json.gz", 2, "{\"x\": 2}"),
                     ("a/b/01.json.gz", 0, "{\"x\": 3}")]
    listed = sorted(r.path.split("/")[-1] for r in archive.scan_files(spark, scratch).collect())
    assert listed == ["00.json.gz", "01.json.gz", "03.json.gz.bak"]


def test_file_selection_rules(spark):
    rows = [(p, 0, datetime(2017, 3, 1, tzinfo=timezone.utc), "{}") for p in
            ["f/a.json.gz", "f/_a.json.gz", "f/.a.json.gz", "f/a.json.gz.bak", "f/a.json", "f/notes-0.txt", "_x/b.json.gz"]]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, arrived_at timestamp, line string")
    assert sorted(r.path for r in archive.select_ingest_lines(lines).collect()) == ["_x/b.json.gz", "f/a.json.gz"]
    listed = sorted(r.path for r in archive.list_archive_files(lines).collect())
    assert listed == sorted(["_x/b.json.gz", "f/_a.json.gz", "f/.a.json.gz", "f/a.json.gz", "f/a.json.gz.bak"])



def test_lines_with_stray_brackets_are_rejected(spark):
    post = ('{"verb": "share", "tags": [{"a": 1}], "b": "}]"}')
    lines = [post, post + "]}", post + "] x}", post + "][{}", post + " ] , {}", "[" + post + "]"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r["status"] for r in ingest.classify(df).select("line", "status").collect()] == ["skipped"] + ["rejected"] * 5


def test_only_rejected_lines_keep_their_text(spark):
    # Made-up lines: a post, a share and a broken one.
    texts = [json.dumps(BASE), variant(_set(["verb"], "share")), "{"]
    lines = spark.createDataFrame([("a.json.gz", i, text) for i, text in enumerate(texts)],
                                  "path string, line_no long, line string")
    kept = ingest.rejected_text_only(ingest.classify(lines))
    assert {r.status: r.line for r in kept.collect()} == {"post": None, "skipped": None, "rejected": "{"}


def test_complete_times_are_read_as_they_are(spark):
    same = ["2017-03-01T12:00:00.500Z", "2017-03-01T14:00:00.5+02:00", "2017-03-01 12:00:00,5Z", "20170301T120000.5Z",
            "2017-03-01T12:00:00.5Z\n"]
    parsed = spark.createDataFrame([(t,) for t in same], "t string").select(parse_iso8601(F.col("t")).alias("at"))
    assert parsed.distinct().count() == 1 and parsed.first()["at"] is not None
    plan = parsed._jdf.queryExecution().analyzed().toString()
    assert re.search(r"CASE WHEN RLIKE\(t#\d+, \S+\) THEN t#\d+ WHEN", plan)


def test_only_wanted_columns_are_made(spark):
    lines = spark.createDataFrame([("f", 0, json.dumps(BASE)), ("f", 1, variant(_drop(["actor", "id"])))],
                                  "path string, line_no long, line string")
    times = ingest.ingest_posts(lines, ["line_no"], ["posted_time"])
    assert times.columns == ["posted_time", "line_no"]
    assert times.collect() == ingest.ingest_posts(lines, ["line_no"]).select("posted_time", "line_no").collect()
    assert times.count() == 1
