"""Ingest over the archive tables agrees with a plain-Python reading of the rules."""

import json
import math
import os
from collections import Counter
from datetime import datetime, timezone

import pytest

from postlens.operators import ingest
from postlens.sources import archive, tables

MISSING = object()


def _get(obj, *path):
    for key in path:
        if isinstance(key, int):
            if not isinstance(obj, list) or len(obj) <= key:
                return MISSING
        elif not isinstance(obj, dict) or key not in obj:
            return MISSING
        obj = obj[key]
    return obj


def _opt_str(obj, *path):
    v = _get(obj, *path)
    if v is MISSING or v is None or isinstance(v, (dict, list)):
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _opt_float(obj, *path):
    v = _get(obj, *path)
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(f) else f


def _time(v):
    if not isinstance(v, str) or len(v) < 8 or not v[:4].isdigit():
        return None
    try:
        t = datetime.fromisoformat(v.replace("z", "Z"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def model(line):
    """'post' with the typed row, 'skipped', or 'rejected'."""
    try:
        obj = json.loads(line)
    except ValueError:
        return "rejected", None
    if not isinstance(obj, dict) or "verb" not in obj:
        return "rejected", None
    if obj["verb"] != "post":
        return "skipped", None
    posted = _time(obj.get("postedTime"))
    langs = _get(obj, "actor", "languages")
    ok = (isinstance(obj.get("id"), str) and "body" in obj and posted is not None
          and all(_get(obj, "actor", k) is not MISSING for k in ("id", "displayName", "summary", "preferredUsername"))
          and isinstance(langs, list) and len(langs) > 0)
    if not ok:
        return "rejected", None
    actor = tuple(_opt_str(obj, "actor", k) for k in ("id", "displayName", "summary", "preferredUsername")) + (
        _opt_str(obj, "actor", "location", "displayName"), _opt_str(obj, "actor", "languages", 0))
    place = tuple(_opt_str(obj, "location", k) for k in
                  ("displayName", "name", "countryCode", "platformCountryCode", "platformPlaceType"))
    geo = tuple(None if x is None else round(x, 3) for x in
                (_opt_float(obj, "geo", "coordinates", 0), _opt_float(obj, "geo", "coordinates", 1)))
    return "post", (obj["id"], obj["body"], posted, actor, place, geo)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_python_model(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    lines = archive.select_ingest_lines(tables.activity_lines(spark, root))
    got = {(r.path, r.line_no): r for r in ingest.classify(lines).collect()}
    expected_posts, got_posts = Counter(), Counter()
    for key, r in got.items():
        status, row = model(r.line)
        assert r.status == status, (key, r.line[:200], r.reason)
        if row:
            expected_posts[row] += 1
            geo = tuple(None if x is None else round(x, 3) for x in r.geo)
            got_posts[(r.id, r.body, r.posted_time, tuple(r.actor), tuple(r.location), geo)] += 1
    assert got_posts == expected_posts and got_posts
