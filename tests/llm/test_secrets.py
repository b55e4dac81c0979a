"""Secret scans.  All credentials and texts are made up for the tests."""

import random
import string

from tidings.llm import secrets

WORDS = "there is no reason to settle in the eastern streets as the rent there has risen since the station opened in autumn".split()


def found_in(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return [(r.doc_id, [(s.kind, s.start, s.end) for s in r.secrets]) for r in secrets.find_secrets(df).collect()]


def test_known_shapes(spark):
    key, digest = "AKIA" + "Q7" * 6, "0123456789abcdef" * 2
    texts = [
        f'é Token = "{digest}"', f"{key} {digest[:-1]}", "password: short, api-key=12345678 APIKEY='12345678'", "token=secret:abcdefgh", "", None,
        f"{key[:-1]} x{digest}{digest}f",
    ]
    want = [
        [("assign", 2, 43), ("hex", 11, 43)], [("access", 0, 16)], [("assign", 34, 50)], [], [], [], [("hex", 17, 82)],
    ]
    got = dict(found_in(spark, list(enumerate(texts))))
    want[2] = [("assign", texts[2].index("APIKEY"), len(texts[2]) - 1)]
    assert [got[i] for i in range(len(texts))] == want


def test_random_tokens_are_told_from_writing(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=200)) + " " + "".join(rng.choices(WORDS, k=12)) + " 4929301288817734 " for _ in range(60)]
    hidden = ["".join(rng.choices(string.ascii_letters + string.digits, k=80)) for _ in range(20)]
    rows = [(i, t + hidden[i] if i < 20 else t) for i, t in enumerate(texts)]
    got = found_in(spark, [*rows, (None, texts[30]), (3, rows[3][1])])
    caught = [(i, s) for i, found in got for s in found]
    right = {(i, ("random", len(texts[i]), len(texts[i]) + 80)) for i in range(20)}
    assert len(got) == 62 and set(caught) <= right and len(set(caught)) >= 17
    assert got[-1][1] == dict(got[:60])[3]


def test_tables_without_tokens(spark):
    assert found_in(spark, []) == [] and found_in(spark, [(1, ""), (2, None), (3, "a b")]) == [(1, []), (2, []), (3, [])]
