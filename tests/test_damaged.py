"""Posts recovered from broken-off, damaged and set-aside gzip files."""

import datetime
import gzip
import json
import os
import random
import zlib

import pytest

from postlens.operators import ingest
from postlens.plans import jobs
from postlens.sources import damaged, tables
from tests.test_ingest_model import model


def _before_fault(data):
    """Text before the first fault and whether there is none, fed byte by byte."""
    out, member = b"", zlib.decompressobj(31)
    for i in range(len(data)):
        if member.eof:
            member = zlib.decompressobj(31)
        try:
            out += member.decompress(data[i:i + 1])
        except zlib.error:
            return out, False
    return out, member.eof


def test_text_up_to_the_fault():
    rng = random.Random(3)
    text = b"".join(b"%d made-up line\n" % rng.randrange(10**9) for _ in range(3000))
    sound = gzip.compress(text[:5001]) + gzip.compress(text[5001:])
    cases = [sound, sound[:-1], sound[:9000], sound + b"junk", b"not gzip", b"", sound[:4096], gzip.compress(b"")]
    for at in (3, 2500, 8192, 12000, len(sound) - 6):
        cases.append(sound[:at] + bytes([sound[at] ^ 255]) + sound[at + 1:])
    for data in cases:
        expected, whole = _before_fault(data)
        *lines, last = expected.split(b"\n")
        assert damaged.is_sound(data) == whole
        assert list(damaged.whole_lines(data)) == lines + ([last] if whole and last else [])
    assert list(damaged.whole_lines(sound)) == text.split(b"\n")[:-1]


def _post(i, body="b"):
    """A made-up activity."""
    return json.dumps({"id": i, "verb": "post", "body": body, "postedTime": "2017-03-01T12:00:00Z",
                       "actor": {"id": "a", "displayName": "A", "summary": None, "preferredUsername": "a",
                                 "languages": ["en"]}})


def test_first_arrival_wins_and_intact_posts_are_left_out(spark):
    day = datetime.datetime(2017, 3, 1)
    later = day + datetime.timedelta(days=1)

    def packed(*lines):
        return gzip.compress("\n".join(lines).encode())

    files = spark.createDataFrame([
        ("f/1.json.gz", day, packed(_post("kept"), "{}")),
        ("f/1.json.gz.bak", day, packed(_post("kept"), _post("x", "late"))),
        ("f/_2.json.gz", later, packed("junk", _post("x", "later"), _post("last"))),
        ("f/3.json.gz", later, packed(_post("y"), _post("z") + "\n")[:-4]),
        ("f.json.gz/notes.txt", day, packed(_post("no archive file"))),
        ("f/none.json.gz", day, None)], "path string, arrived_at timestamp, content binary")
    got = ingest.salvaged_posts(damaged.readable_lines(files)).collect()
    assert {(r["id"], r["body"], r["path"], r["line_no"]) for r in got} == {
        ("x", "late", "f/1.json.gz.bak", 1), ("last", "b", "f/_2.json.gz", 2),
        ("y", "b", "f/3.json.gz", 0), ("z", "b", "f/3.json.gz", 1)}
    assert ingest.salvaged_posts(damaged.readable_lines(files.limit(0))).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_salvage_against_plain_python(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    intact, left_out = set(), {}
    for r in sorted(tables.activity_archive_files(spark, folder).collect(), key=lambda r: (r["arrived_at"], r["path"])):
        base = r["path"].rsplit("/", 1)[-1]
        if ".json.gz" not in base:
            continue
        text, sound = _before_fault(r["content"])
        lines = text.decode(errors="replace").split("\n")
        last = lines.pop()
        lines += [last] if sound and last else []
        for n, line in enumerate(lines):
            if model(line)[0] == "post":
                if sound and base.endswith(".json.gz") and base[0] not in "_.":
                    intact.add(json.loads(line)["id"])
                else:
                    left_out.setdefault(json.loads(line)["id"], (r["path"], n))
    got = {r["id"]: (r["path"], r["line_no"]) for r in jobs.salvage_archive_posts(spark, folder).collect()}
    assert got == {i: at for i, at in left_out.items() if i not in intact}
