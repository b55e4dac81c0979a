from pyspark.sql import functions as F

from tidings.functions.text import extract_title, normalize_title, strip, training_text, word_tokens


def test_strip_matches_python(spark):
    # Invented strings covering every white-space kind Python strips.
    samples = ["　a \n", "", "\t\r\n x y  ", "   b ", "no-space", "\x1c\x1fz\x85"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip("s")).collect()]
    assert got == [s.strip() for s in samples]


def test_normalize_title(spark):
    df = spark.createDataFrame([("　a \n",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(normalize_title("s")).collect()] == ["a\n", "\n", None]


def test_word_tokens(spark):
    df = spark.createDataFrame([("Hello 台灣新聞, World2x! ABC-def",)], "s string")
    assert df.select(word_tokens("s")).first()[0] == ["hello", "台", "灣", "新", "聞", "world2x", "abc", "def"]


def test_extract_title_cases(spark):
    rows = [
        ("body", "body\nTL;DR: title ", "title"),
        ("a TL;DR: b", "a TL;DR: b\nTL;DR:c", "b\nTL;DR:c"),
        ("body", "body tl ; dr : title", "tl ; dr : title"),
        ("a very long body", "a very", ""),
        ("台😀", "台😀標題", "標題"),
    ]
    df = spark.createDataFrame(rows, "m string, g string, want string")
    got = df.select(extract_title(F.col("g"), F.col("m")).alias("t"), "want").collect()
    assert [r.t for r in got] == [r.want for r in got]


def test_training_text_template(spark):
    df = spark.createDataFrame([("body", "head")], "maintext string, title string")
    assert df.select(training_text("maintext", "title", "<e>", "<e>")).first()[0] == "<e>body\nTL;DR:head<e>"
