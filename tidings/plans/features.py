"""Training-data jobs: split, epoch schedule, batches, templates and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import prompt_text, training_text
from tidings.operators import batching, ranking, vocab as vb
from tidings.plans.corpus import training_pairs
from tidings.plans.requests import READ_INFERENCE_LINES_SQL
from tidings.plans.sql_fragments import tokens_sql
from tidings.sources import jsonl
from tidings.sources import tables as tb


def special_tokens(vocab_table: DataFrame) -> dict[str, str]:
    """Begin and end pieces for templates, with the usual fallbacks.

    The begin token is ``<s>`` (id 3), else a separator, else the end token;
    the end token is ``</s>`` (id 1), else a separator, else padding.  Only
    special rows are read, a handful at most.
    """
    rows = vocab_table.where(F.col("is_special")).select("token_id", "piece").collect()
    by_id = {r["token_id"]: r["piece"] for r in rows}
    by_piece = {r["piece"] for r in rows}
    sep = next((p for p in ("<sep>", "[SEP]") if p in by_piece), None)
    cls = next((p for p in ("<cls>", "[CLS]") if p in by_piece), None)
    pad = by_id.get(vb.PAD_ID)
    eos = by_id.get(vb.EOS_ID) or sep or pad
    bos = by_id.get(vb.BOS_ID) or cls or sep or eos
    if bos is None or eos is None:
        raise ValueError("the vocabulary has neither a begin nor an end token")
    return {"bos": bos, "eos": eos, "pad": pad or eos}


def train_test_split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 90/10 split of the training pairs, stable under any partitioning."""
    pairs = training_pairs(tb.articles(spark, data_dir)).select("line_id")
    return ranking.train_test_split(pairs, "line_id", 0.1, 42).select("line_id", "split")


def epoch_batches_seq2seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten epochs of seeded shuffles of the train split, in batches of eight."""
    split = train_test_split_corpus(spark, data_dir)
    return ranking.epoch_schedule(split, epochs=10, batch_size=8, seed=42)


def collate_seq2seq_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded sequence-to-sequence batches of eight from tokenized pairs."""
    return batching.collate_seq2seq(tb.encoded_pairs(spark, data_dir))


def collate_causal_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded causal-model batches of two from tokenized pairs."""
    return batching.collate_causal(tb.encoded_pairs(spark, data_dir))


def training_text_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """The causal model's training string per training pair."""
    sp = special_tokens(tb.vocab(spark, data_dir))
    pairs = training_pairs(tb.articles(spark, data_dir))
    return pairs.select("line_id", training_text("maintext", "title", sp["bos"], sp["eos"]).alias("text"))


def inference_prompt_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The causal model's prompt per valid inference request."""
    sp = special_tokens(tb.vocab(spark, data_dir))
    reqs = jsonl.read_requests(tb.inference_lines(spark, data_dir))
    return reqs.select("line_id", "id", prompt_text("maintext", sp["bos"]).alias("prompt"))


def encode_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title ids and masks with the word vocabulary, cut to 64."""
    voc = vb.Vocabulary.from_table(tb.vocab(spark, data_dir))
    return vb.encode_titles(tb.articles(spark, data_dir), voc)


def seq2seq_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article ids cut to 256 and title labels cut to 64."""
    voc = vb.Vocabulary.from_table(tb.vocab(spark, data_dir))
    return vb.seq2seq_features(training_pairs(tb.articles(spark, data_dir)), voc)


def causal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Templated text ids cut to 512 after templating."""
    voc = vb.Vocabulary.from_table(tb.vocab(spark, data_dir))
    return vb.causal_features(training_pairs(tb.articles(spark, data_dir)), voc)


def detokenize_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title ids of tokenized pairs decoded back to text."""
    voc = vb.Vocabulary.from_table(tb.vocab(spark, data_dir))
    return vb.detokenize(tb.encoded_pairs(spark, data_dir), "target_ids", voc).select("pair_id", "text")


def build_word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and ranks over the training pairs."""
    return vb.build_word_vocabulary(training_pairs(tb.articles(spark, data_dir)))


def unknown_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: share of body ids the vocabulary cannot encode."""
    voc = vb.Vocabulary.from_table(tb.vocab(spark, data_dir))
    return vb.unknown_token_rate(training_pairs(tb.articles(spark, data_dir)), voc)


# Reference SQL (DuckDB, tables as views): what each job above returns.
TRAINING_TEXT_TEMPLATE_SQL = """
SELECT line_id, (SELECT piece FROM vocab_tokens WHERE token_id = 3) || maintext || chr(10) || 'TL;DR:'
       || title || (SELECT piece FROM vocab_tokens WHERE token_id = 1) AS text
FROM news_articles WHERE title IS NOT NULL AND maintext IS NOT NULL
"""

BUILD_WORD_VOCABULARY_SQL = f"""
WITH t AS (SELECT line_id, unnest(list_concat({tokens_sql('title')}, {tokens_sql('maintext')})) AS token
           FROM news_articles WHERE title IS NOT NULL AND maintext IS NOT NULL)
SELECT token, count(*) AS n, count(DISTINCT line_id) AS n_lines,
       row_number() OVER (ORDER BY count(*) DESC, token) AS rank
FROM t GROUP BY token
"""

INFERENCE_PROMPT_TEXT_SQL = f"""
SELECT line_id, id, (SELECT piece FROM vocab_tokens WHERE token_id = 3) || maintext || chr(10) || 'TL;DR:' AS prompt
FROM ({READ_INFERENCE_LINES_SQL})
"""
