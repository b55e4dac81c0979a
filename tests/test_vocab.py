import duckdb

from tidings.operators import vocab as vb
from tidings.plans import features
from tidings.sources import tables as tb


ODD_TEXTS = [(1, "a", None, None), (2, "a", "", ""), (3, "b", " \n\t", "?"), (4, "b", "abcab abc", "ab"), (5, "b", "abcab abc", "cab"),
             (6, "c", "台，ab cab " * 3000, "x"), (7, "c", "TL;DR: c", "台")]
PIECES = [(0, "<pad>", True), (1, "</s>", True), (2, "<unk>", True), (3, "<s>", True), (4, "ab", False), (5, "abc", False), (6, "c", False),
          (7, "台", False), (8, "b c", False), (9, "ab", False), (10, "TL;DR:", False), (11, "", False), (12, None, False)]


def brute_encode(text, pieces):
    out, i = [], 0
    while i < len(text):
        for size in range(min(10, len(text) - i), 0, -1):
            if text[i : i + size] in pieces:
                out.append(pieces[text[i : i + size]])
                i += size
                break
        else:
            if not text[i].isspace():
                out.append(2)
            i += 1
    return out


def test_encoder_matches_brute_force(spark, tiny_dir):
    pieces = {p: i for i, p, s in duckdb.sql(f"select token_id, piece, is_special from '{tiny_dir}/vocab_tokens.parquet'").fetchall() if not s}
    got = {r.line_id: r for r in features.seq2seq_features(spark, tiny_dir).collect()}
    rows = duckdb.sql(f"select line_id, title, maintext from '{tiny_dir}/news_articles.parquet' "
                      "where title is not null and maintext is not null").fetchall()
    assert len(got) == len(rows)
    cut = lambda x, n: x if len(x) <= n else x[: n - 1] + [1]
    for lid, title, body in rows:
        assert got[lid].input_ids == cut(brute_encode(body, pieces) + [1], 256)
        assert got[lid].labels == cut(brute_encode(title, pieces) + [1], 64)
        assert got[lid].attention_mask == [1] * len(got[lid].input_ids)


def test_causal_features_laws(spark, tiny_dir):
    marker_id = duckdb.sql(f"select token_id from '{tiny_dir}/vocab_tokens.parquet' where piece = 'TL;DR:'").fetchall()[0][0]
    for r in features.causal_features(spark, tiny_dir).collect():
        assert r.input_ids[0] == 3 and len(r.input_ids) <= 512
        if not r.truncated:
            assert r.input_ids[-1] == 1 and marker_id in r.input_ids


def test_decode_rule(spark):
    rows = [{"token_id": 0, "piece": "<pad>", "is_special": True}, {"token_id": 1, "piece": "</s>", "is_special": True},
            {"token_id": 5, "piece": "ab", "is_special": False}, {"token_id": 6, "piece": "cd", "is_special": False},
            {"token_id": 7, "piece": "台", "is_special": False}, {"token_id": 8, "piece": "，", "is_special": False}]
    voc = vb.Vocabulary(spark, rows)
    df = spark.createDataFrame([([5, 6, 7, 5, -100, 0, 8, 6, 1, 99],), ([],), (None,)], "ids array<int>")
    assert [r.text for r in vb.detokenize(df, "ids", voc).collect()] == ["ab cd台ab，cd", "", None]


def test_titles_encode_and_unknown_rate(spark, tiny_dir):
    for r in features.encode_titles(spark, tiny_dir).collect():
        assert len(r.input_ids) <= 64 and r.input_ids[-1] == 1 and r.truncated == (r.n_tokens > 64)
    rates = features.unknown_token_rate(spark, tiny_dir).collect()
    assert all(r.unk_rate is None or 0 <= r.unk_rate <= 1 for r in rates)
    assert sum(r.n_ids for r in rates) > 0
    assert tb.vocab(spark, tiny_dir).count() > 4


def test_encoding_stops_at_the_limit():
    pieces = {"a": 4, "ab": 5, "c": 6}
    lengths = {"a": [2, 1], "c": [1]}
    text = "abc ac?ab"
    whole = vb._encode_text(text, pieces, lengths, 2)
    assert whole == [5, 6, 4, 6, 2, 5]
    assert all(vb._encode_text(text, pieces, lengths, 2, k) == whole[:k] for k in range(8))


def test_joined_vocabulary_gives_the_same_ids_and_texts(spark):
    texts = spark.createDataFrame(ODD_TEXTS, "line_id int, source_domain string, maintext string, title string")
    table = spark.createDataFrame(PIECES, "token_id int, piece string, is_special boolean")
    small, large = vb.Vocabulary.from_table(table), vb.Vocabulary.from_table(table, max_pieces=10)
    assert isinstance(large, vb.StoredVocabulary) and not isinstance(small, vb.StoredVocabulary)
    pieces = {p: i for i, p, special in PIECES if p and not special}
    for limit in (None, 1, 4, 50):
        got = {r.line_id: r.ids for r in large.with_ids(texts, texts.maintext, "ids", limit).collect()}
        assert got == {i: None if t is None else brute_encode(t, pieces)[:limit] for i, _, t, _ in ODD_TEXTS}
    ids = small.with_ids(texts, texts.maintext, "ids").select("line_id", "ids")
    ids = ids.union(spark.createDataFrame([(8, [9, 4, 0, -100, 6, 6, 99]), (9, [])], ids.schema))
    assert sorted(large.with_text(ids, ids.ids, "text").collect()) == sorted(small.with_text(ids, ids.ids, "text").collect())
    assert large.with_ids(texts.limit(0), texts.maintext, "ids").count() == 0


def test_without_pieces_everything_is_unknown(spark):
    none = vb.StoredVocabulary(spark.createDataFrame([], "token_id int, piece string, is_special boolean"))
    texts = spark.createDataFrame([("a b",), (None,)], "text string")
    assert {r.ids and tuple(r.ids) for r in none.with_ids(texts, texts.text, "ids", 5).collect()} == {(2, 2), None}
