"""Corpus jobs: loading training pairs, current articles and corpus profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import dedupe, profiling
from tidings.session import job_dir
from tidings.sources import tables as tb
from tidings.sources.versions import last_version, publish, read_version
from tidings.plans.sql_fragments import strip_sql, tokens_sql


def training_pairs(corpus: DataFrame) -> DataFrame:
    """Lines with both title and maintext, exactly as stored (repeats kept)."""
    return corpus.where(F.col("title").isNotNull() & F.col("maintext").isNotNull())


def rejected_pair_count(corpus: DataFrame) -> DataFrame:
    """One row: how many lines lack a title or a maintext."""
    return corpus.where(F.col("title").isNull() | F.col("maintext").isNull()).agg(
        F.count(F.lit(1)).alias("n_rejected")
    )


def load_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus as (maintext, title) pairs, without any other cleaning.

    How many lines were rejected is written as JSON below the job's folder."""
    lines = tb.articles(spark, data_dir)
    rejected_pair_count(lines).write.mode("overwrite").json(f"{job_dir(spark, 'training_pairs', data_dir)}/rejected")
    return training_pairs(lines).select("line_id", "id", "title", "maintext")


def update_article_table(spark: SparkSession, path: str, lines: DataFrame) -> DataFrame:
    """Merge corpus lines into the table of current articles kept at ``path``, and return the table.

    Lines that the table knows already change nothing, so a stopped or repeated
    run does no harm."""
    version = last_version(spark, path)
    stored = read_version(spark, path, version) if version else dedupe.current_articles(lines.limit(0))
    return publish(dedupe.merge_current_articles(stored, lines), path)


def upsert_current_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per article id; a later line replaces an earlier one.

    Builds the table that :func:`update_article_table` keeps up to date from
    then on.  It follows from the given lines alone: articles of earlier runs
    whose lines are gone are gone too."""
    lines = dedupe.current_articles(tb.articles(spark, data_dir))
    return publish(lines, f"{job_dir(spark, 'current_articles', data_dir)}/table")


def corpus_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: missing fields, repeated ids, empty texts, markers and late lines."""
    return profiling.corpus_quality_report(tb.articles(spark, data_dir))


def marker_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose body already contains the prompt marker."""
    return profiling.marker_collisions(tb.articles(spark, data_dir))


def length_profile_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: bodies and titles over the model's token limits."""
    return profiling.length_profile(training_pairs(tb.articles(spark, data_dir)))


def exact_duplicate_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of lines with identical stripped bodies."""
    return profiling.exact_duplicate_bodies(tb.articles(spark, data_dir))


def near_duplicate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current articles whose bodies nearly match."""
    return profiling.near_duplicate_articles(dedupe.current_articles(tb.articles(spark, data_dir)))


def approx_distinct_tokens_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: estimated distinct body tokens."""
    return profiling.approx_distinct_tokens(tb.articles(spark, data_dir))


def approx_body_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: approximate median, 90th and 99th percentile body length."""
    return profiling.approx_length_quantiles(tb.articles(spark, data_dir))


def approx_frequent_title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter title words with their counts."""
    return profiling.frequent_title_tokens(training_pairs(tb.articles(spark, data_dir)))


def extract_generated_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title extraction applied to stand-in decoded output ``maintext + marker + title``."""
    from tidings.functions.text import MARKER, extract_title

    cur = dedupe.current_articles(tb.articles(spark, data_dir)).where(
        F.col("title").isNotNull() & F.col("maintext").isNotNull()
    )
    generated = F.concat(F.col("maintext"), F.lit("\n" + MARKER), F.col("title"))
    return cur.select("id", extract_title(generated, F.col("maintext")).alias("title_out"))


# Reference SQL (DuckDB, tables as views): what each job above returns.

LOAD_TRAINING_PAIRS_SQL = """
SELECT line_id, id, title, maintext FROM news_articles WHERE title IS NOT NULL AND maintext IS NOT NULL
"""

UPSERT_CURRENT_ARTICLES_SQL = """
SELECT id, title, maintext, date_publish, source_domain,
       min(line_id) OVER w AS first_line_id, line_id AS last_line_id, count(*) OVER w AS n_lines
FROM news_articles WHERE id IS NOT NULL
WINDOW w AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
"""

MARKER_COLLISIONS_SQL = """
SELECT line_id, id, CAST(instr(maintext, 'TL;DR:') AS INTEGER) AS first_pos,
       CAST((length(maintext) - length(replace(maintext, 'TL;DR:', ''))) / 6 AS INTEGER) AS n_markers
FROM news_articles WHERE contains(maintext, 'TL;DR:')
"""

CORPUS_QUALITY_REPORT_SQL = f"""
WITH f AS (SELECT *, min(line_id) OVER (PARTITION BY id) AS first_line FROM news_articles)
SELECT source_domain, count(*) AS n_lines, count(*) FILTER (WHERE id IS NULL) AS n_null_id,
       count(*) FILTER (WHERE title IS NULL OR length({strip_sql('title')}) = 0) AS n_bad_title,
       count(*) FILTER (WHERE maintext IS NULL OR length({strip_sql('maintext')}) = 0) AS n_bad_maintext,
       count(*) FILTER (WHERE id IS NOT NULL AND line_id > first_line) AS n_repeat_lines,
       count(*) FILTER (WHERE contains(maintext, 'TL;DR:')) AS n_marker,
       count(*) FILTER (WHERE date_publish IS NOT NULL AND ingested_at > date_publish + INTERVAL 2 DAY) AS n_late
FROM f GROUP BY source_domain
"""

LENGTH_PROFILE_BY_DOMAIN_SQL = f"""
WITH l AS (SELECT source_domain, len({tokens_sql('maintext')}) AS b, len({tokens_sql('title')}) AS t
           FROM news_articles WHERE title IS NOT NULL AND maintext IS NOT NULL)
SELECT source_domain, count(*) AS n_pairs, count(*) FILTER (WHERE b > 256) AS bodies_over_256,
       count(*) FILTER (WHERE b > 512) AS bodies_over_512, count(*) FILTER (WHERE t > 64) AS titles_over_64,
       avg(t) AS mean_title_tokens, max(b) AS max_body_tokens
FROM l GROUP BY source_domain
"""

EXACT_DUPLICATE_BODIES_SQL = f"""
WITH r AS (SELECT line_id, id, {strip_sql('maintext')} AS body FROM news_articles
           WHERE maintext IS NOT NULL AND length({strip_sql('maintext')}) > 0),
g AS (SELECT body, min(line_id) AS group_id, count(*) AS n_lines, count(DISTINCT id) AS n_ids
      FROM r GROUP BY body HAVING count(*) >= 2)
SELECT r.line_id, r.id, g.group_id, g.n_lines, g.n_ids FROM r JOIN g USING (body)
"""

EXTRACT_GENERATED_TITLE_SQL = f"""
WITH cur AS (SELECT id, title, maintext FROM news_articles WHERE id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1),
g AS (SELECT id, maintext || chr(10) || 'TL;DR:' || title AS g FROM cur
      WHERE title IS NOT NULL AND maintext IS NOT NULL)
SELECT id, {strip_sql("substring(g, strpos(g, 'TL;DR:') + 6)")} AS title_out FROM g
"""
