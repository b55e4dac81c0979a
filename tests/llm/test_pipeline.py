import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny_dir).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        assert 0.7 * before <= docs.count() <= before, name
    tokens = corpus_pipeline.tokenize(spark, docs, tiny_dir)
    assert tokens.count() == docs.count() and tokens.where("n_tokens > 0").count() > 0


def test_passages_of_fifty_words_go_and_odd_rows_pass(spark, tiny_dir):
    # Made-up texts: a passage of short words that several otherwise different texts share.
    rng = random.Random(8)
    written = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 5))) for _ in range(n))
    passage, shared_line = written(51), written(12)
    rows = [(i, f"{written(150)} {passage} {written(150)}\n{shared_line}", "en", "s", 0) for i in range(5)]
    rows += [(10 + i, f"{written(200)}\n{shared_line}", None, None, None) for i in range(5)]
    rows += [(20, None, "en", "s", None), (21, "", "en", "s", 0), (None, passage, None, None, None), (22, "word " * 20000, "en", "s", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeated_strings(spark, docs, tiny_dir).collect()}
    assert len(got) == len(rows) and all(passage[5:-5] not in got[i].text and shared_line in got[i].text for i in range(5))
    assert all(got[i].text == text for i, text, *_ in rows[5:13]) and got[3].n_chars == len(got[3].text)
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            kept = stage(spark, table, tiny_dir)
            assert kept.count() <= table.count(), name
