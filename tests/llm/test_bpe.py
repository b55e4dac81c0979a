import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidings.llm.bpe import Codec, decode_documents, encode_documents, token_digests, tokenizer_file


@pytest.fixture(scope="module")
def codec():
    return Codec(tokenizer_file())


# Texts made up for the test: spaces of all kinds, marks, emoji, a special token, long runs.
ODD = [
    "", " ", "\n\n  x", "it's  don't\tWE'LL", "aaaaaaaaaaaaaaaaaaaaaaa", "a" * 3000 + "b" * 2999, "<|endoftext|>",
    "x<|endoftext|> y<|endoftext|><|endoftext|>", "日本語のテキスト、１２３", "é é ñ ß 🙂👍🏽 ‍", "\x00\x1c\x1d\x85\xa0　 end",
    "MiXeD123abc!!! ---=== ::", "ciónboga ñññ ththndst " * 50, "tab\t\t\tx   \r\n y  ",
]


def test_matches_the_tokenizers_library(codec):
    library = Tokenizer.from_file(tokenizer_file())
    rng = np.random.default_rng(5)
    every = [chr(c) for c in range(1, 0x3100) if not 0xD800 <= c < 0xE000]
    mixed = ["".join(rng.choice(every, 40)) for _ in range(300)] + ["".join(rng.choice(list("abth e'1."), 60)) for _ in range(300)]
    for text, ids in zip(ODD + mixed, codec.encode(ODD + mixed), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, repr(text)
        assert codec.decode(ids) == library.decode(want, skip_special_tokens=False) == text


def test_split_agrees_on_every_character(codec):
    library = Tokenizer.from_file(tokenizer_file())
    texts = [f"a{chr(c)}b {chr(c)} " for c in range(1, sys.maxunicode, 7) if not 0xD800 <= c < 0xE000]
    differ = [t for t, i in zip(texts, codec.encode(texts), strict=True) if np.frombuffer(i, "<u4").tolist() != library.encode(t).ids]
    # The two libraries know different Unicode versions: only letters added lately may differ.
    assert len(differ) < 0.01 * len(texts)


def test_documents_round_trip(spark):
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate([*ODD, None])], "doc_id long, text string, ids int")
    back = decode_documents(encode_documents(df)).collect()
    assert {r.doc_id: r.decoded for r in back} == dict(enumerate([*ODD, ""]))
    assert {r.doc_id: r.n_tokens for r in token_digests(df.select("doc_id", "text")).collect()} == {r.doc_id: len(r.ids) for r in back}
    assert encode_documents(df.limit(0)).count() == 0
