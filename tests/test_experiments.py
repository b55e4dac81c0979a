"""Whole experiments on small data.  Changed titles and extra lines are made up for the tests."""

import json
import math
from tidings.operators import dedupe
from tidings.sources import jsonl
from tidings.sources import tables as tb


def copy_tables(spark, source, target, **changed):
    for name in ("news_articles", "vocab_tokens", "inference_lines", "decode_runs"):
        changed.get(name, tb.read_table(spark, source, name)).write.parquet(f"{target}/{name}.parquet")


def test_plain_files_are_inputs_too(spark, scratch):
    with open(f"{scratch}/a.jsonl", "w") as f:
        f.write('{"id": 1}\nx\r\n')
    got = jsonl.read_text_files(spark, scratch).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.line) for r in got] == [("a.jsonl", 1, '{"id": 1}'), ("a.jsonl", 2, "x\r")]
