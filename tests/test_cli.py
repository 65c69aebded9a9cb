import csv
import glob
import json
import os

from postlens.__main__ import main


def test_cli_runs_a_named_query_to_json(spark, sf001, scratch):
    dest = os.path.join(scratch, "top")
    main(["query", "top_state_keys", "--tables", sf001, "--dest", dest, "--format", "json"])
    rows = [json.loads(line) for f in glob.glob(os.path.join(dest, "part-*")) for line in open(f)]
    assert rows and all(set(r) == {"key", "count"} for r in rows)


def test_cli_tag_then_histogram(spark, sf001, scratch):
    tagged, hist = os.path.join(scratch, "cities"), os.path.join(scratch, "hist")
    main(["tag", "--kind", "city", "--src", os.path.join(sf001, "posts.parquet"), "--dest", tagged])
    main(["length-histogram", "--src", tagged, "--dest", hist, "--column", "text"])
    (part,) = glob.glob(os.path.join(hist, "part-*.csv"))
    with open(part, newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["text_len", "count"] and len(rows) > 1


def test_cli_export_and_count(spark, sf001, scratch, capsys):
    dest = os.path.join(scratch, "export")
    main(["export", "TX", "CA", "tx", "--src", os.path.join(sf001, "state_posts.parquet"), "--dest", dest])
    rows = [json.loads(line) for f in glob.glob(os.path.join(dest, "part-*")) for line in open(f)]
    assert rows and {r["key"] for r in rows} <= {"TX", "CA"}
    main(["count", "--src", os.path.join(sf001, "posts.parquet")])
    assert capsys.readouterr().out.strip().splitlines()[-1].isdigit()
