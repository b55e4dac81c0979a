import json

import duckdb
import pytest

from tidings.plans import requests
from tidings.sources import jsonl


def py_classify(line):
    s = line.strip()
    if not s:
        return "blank", None, None
    try:
        o = json.loads(s)
    except ValueError:
        return "malformed", None, None
    if not isinstance(o, dict):
        return "malformed", None, None
    if o.get("id") is None:
        return "missing_id", None, None
    if not isinstance(o.get("maintext"), str):
        return "missing_maintext", None, None
    return "valid", str(o["id"]), o["maintext"]


def test_odd_lines(spark):
    # Invented request lines, one per rejection rule.
    lines = ['{"id": 7, "maintext": "a"}', '{"id": "7", "maintext": "\\u53f0"}', '   ', '{"id": 1, "maintext": "cut',
             '[1, 2]', '{"maintext": "x"}', '{"id": null, "maintext": "x"}', '{"id": 1, "maintext": 5}',
             '{"id": 1}', '{"id": 2, "maintext": "b"} extra']
    df = spark.createDataFrame([(i, "f", i + 1, s) for i, s in enumerate(lines)],
                               "line_id long, file_name string, line_no long, line string")
    got = {r.line_id: (r.status, r.id, r.maintext) for r in jsonl.classify_lines(df).collect()}
    assert [got[i][0] for i in range(len(lines))] == [
        "valid", "valid", "blank", "malformed", "malformed", "missing_id", "missing_id", "missing_maintext",
        "missing_maintext", "malformed"]
    assert got[0][1] == got[1][1] == "7" and got[1][2] == "台"


def test_requests_and_quarantine_partition_the_lines(spark, small_dir):
    lines = duckdb.sql(f"select line_id, line from '{small_dir}/inference_lines.parquet'").fetchall()
    want = {lid: py_classify(line) for lid, line in lines}
    ok = {r.line_id: r for r in requests.read_inference_lines(spark, small_dir).collect()}
    bad = {r.line_id: r.reason for r in requests.quarantine_inference_lines(spark, small_dir).collect()}
    assert set(ok) | set(bad) == set(want) and not set(ok) & set(bad)
    for lid, (status, i, text) in want.items():
        if status == "valid":
            assert (ok[lid].id, ok[lid].maintext) == (i, text)
        else:
            assert bad[lid] == status


def test_non_ascii_escaping(spark, scratch):
    df = spark.createDataFrame([(1, "台灣 é", "1"), (2, None, "2")], "pos long, title string, id string")
    jsonl.write_jsonl(df, scratch + "/esc", order="pos", ascii_only=True)
    jsonl.write_jsonl(df, scratch + "/lit", order="pos", ascii_only=False)
    import glob

    esc = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(scratch + "/esc/part-*")))
    lit = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(scratch + "/lit/part-*")))
    assert "\\u53f0" in esc.lower() and "台" not in esc and "台" in lit
    assert [json.loads(x) for x in esc.splitlines()] == [{"title": "台灣 é", "id": "1"}, {"title": None, "id": "2"}]
    assert list(json.loads(esc.splitlines()[0])) == ["title", "id"]


def test_text_lines_keep_file_order(spark, scratch):
    for name, rows in (("a.jsonl", ["x1", "x2", "x3"]), ("b.jsonl", ["y1", "y2"])):
        with open(f"{scratch}/{name}", "w") as fh:
            fh.write("\n".join(rows) + "\n")
    got = jsonl.read_text_lines(spark, scratch).orderBy("line_id").collect()
    assert [(r.file_name, r.line_no, r.line) for r in got] == [
        ("a.jsonl", 1, "x1"), ("a.jsonl", 2, "x2"), ("a.jsonl", 3, "x3"), ("b.jsonl", 1, "y1"), ("b.jsonl", 2, "y2")]


def test_text_after_the_first_object_is_malformed(spark):
    # Invented lines: two objects, a list of them, stray ends, and further keys behind the object.
    lines = ['{"id":1,"maintext":"a"}{"id":2,"maintext":"b"}', '{"id":1,"maintext":"a"},{"id":2,"maintext":"b"}',
             '{"id":1,"maintext":"a"} x}', '{"id":1,"maintext":"a"}} {"id":2}', '{"id":1,"maintext":"{}}"}',
             '{"id":1,"maintext":"a"},"z":{"q":1}', '{"id":1,"maintext":"a"},"line":{"q":1}', '{"id":1,"maintext":"a"},"sum":{"q":1}',
             '{"id":1,"maintext":"a"},"sum":1} {"x":{"id":1}', '{"id":1,"maintext":"a"},"sum":1}}']
    df = spark.createDataFrame([(i, "f", i, s) for i, s in enumerate(lines)], "line_id long, file_name string, line_no long, line string")
    status = {r.line_id: r.status for r in jsonl.classify_lines(df).collect()}
    assert status == {0: "malformed", 1: "malformed", 2: "malformed", 3: "malformed", 4: "valid", 5: "malformed",
                      6: "malformed", 7: "malformed", 8: "malformed", 9: "malformed"}


def test_part_files_sort_by_number(spark):
    names = ["f/part-100000-a.json", "f/part-10001-a.json", "f/part-00002-a.json", "f/other.json"]
    numbers = spark.createDataFrame([(n,) for n in names], "p string").select(jsonl.part_number("p").alias("n"))
    assert [r.n for r in numbers.collect()] == [100000, 10001, 2, None]
