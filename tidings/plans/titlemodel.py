"""Count-model jobs: fit, decoding tables, perplexity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import bigram
from tidings.plans.corpus import training_pairs
from tidings.session import job_dir
from tidings.sources import tables as tb
from tidings.sources.checkpoints import load_checkpoint, save_checkpoint
from tidings.plans.sql_fragments import tokens_sql


def fit_bigram_title_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigram counts of title tokens over every training pair, saved as a checkpoint and read back."""
    path = f"{job_dir(spark, 'title_model', data_dir)}/checkpoints"
    save_checkpoint(fitted_counts(spark, data_dir), tb.vocab(spark, data_dir), path, 1)
    return load_checkpoint(spark, path, 1)[0].select("prev", "token", "n")


def fitted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigram counts of title tokens over every training pair."""
    return bigram.fit_bigram_model(training_pairs(tb.articles(spark, data_dir)))


def next_token_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-token probabilities and ranks per previous token."""
    return bigram.next_token_distribution(fitted_counts(spark, data_dir))


def top_k_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most probable successors per context, renormalised."""
    return bigram.top_k_successors(next_token_distribution(spark, data_dir), 5)


def nucleus_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nucleus (mass first exceeding 0.9) per context, renormalised."""
    dist = bigram.next_token_distribution(fitted_counts(spark, data_dir), keep_counts=True)
    return bigram.nucleus_successors(dist, 0.9)


def temperature_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-token distributions sharpened by temperature 0.7."""
    return bigram.temperature_successors(next_token_distribution(spark, data_dir), 0.7)


def title_perplexity_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-one bigram perplexity of gold titles per site."""
    pairs = training_pairs(tb.articles(spark, data_dir))
    return bigram.title_perplexity(pairs, bigram.fit_bigram_model(pairs))


# Reference SQL (DuckDB, tables as views): what each job above returns.

FIT_BIGRAM_TITLE_MODEL_SQL = f"""
WITH s AS (SELECT ['<s>'] || {tokens_sql('title')} || ['</s>'] AS seq FROM news_articles
           WHERE title IS NOT NULL AND maintext IS NOT NULL),
p AS (SELECT seq[i] AS prev, seq[i + 1] AS token FROM s, range(1, len(seq)) r(i))
SELECT prev, token, count(*) AS n FROM p GROUP BY prev, token
"""

NEXT_TOKEN_DISTRIBUTION_SQL = f"""
SELECT prev, token, n / sum(n) OVER (PARTITION BY prev) AS prob,
       row_number() OVER (PARTITION BY prev ORDER BY n DESC, token COLLATE "binary") AS rank
FROM ({FIT_BIGRAM_TITLE_MODEL_SQL})
"""

TOP_K_SUCCESSORS_SQL = f"""
SELECT prev, token, rank, prob / sum(prob) OVER (PARTITION BY prev) AS prob_k
FROM ({NEXT_TOKEN_DISTRIBUTION_SQL}) WHERE rank <= 5
"""

NUCLEUS_SUCCESSORS_SQL = f"""
WITH d AS (SELECT prev, token, n, sum(n) OVER (PARTITION BY prev) AS n_prev, n / sum(n) OVER (PARTITION BY prev) AS prob,
                  row_number() OVER (PARTITION BY prev ORDER BY n DESC, token COLLATE "binary") AS rank
           FROM ({FIT_BIGRAM_TITLE_MODEL_SQL})),
c AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY prev ORDER BY rank
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / n_prev AS cum_before FROM d)
SELECT prev, token, rank, cum_before, prob / sum(prob) OVER (PARTITION BY prev) AS prob_p
FROM c WHERE cum_before <= 0.9
"""

TEMPERATURE_SUCCESSORS_SQL = f"""
SELECT prev, token, pow(prob, 1 / 0.7) / sum(pow(prob, 1 / 0.7)) OVER (PARTITION BY prev) AS prob_t
FROM ({NEXT_TOKEN_DISTRIBUTION_SQL})
"""

TITLE_PERPLEXITY_BY_DOMAIN_SQL = f"""
WITH m AS ({FIT_BIGRAM_TITLE_MODEL_SQL}),
t AS (SELECT prev, sum(n) AS n_prev FROM m GROUP BY prev),
v AS (SELECT count(DISTINCT token) AS v FROM m),
s AS (SELECT source_domain, ['<s>'] || {tokens_sql('title')} || ['</s>'] AS seq FROM news_articles
      WHERE title IS NOT NULL AND maintext IS NOT NULL),
p AS (SELECT source_domain, seq[i] AS prev, seq[i + 1] AS token FROM s, range(1, len(seq)) r(i)),
l AS (SELECT p.source_domain, -ln((coalesce(m.n, 0) + 1) / (coalesce(t.n_prev, 0) + v.v)) AS nll
      FROM p LEFT JOIN m USING (prev, token) LEFT JOIN t USING (prev), v)
SELECT source_domain, count(*) AS n_tokens, avg(nll) AS mean_nll, exp(avg(nll)) AS perplexity
FROM l GROUP BY source_domain
"""
