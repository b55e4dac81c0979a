"""What the corpus's sites are worth for training, and files that keep copies out of the test set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import word_tokens
from tidings.operators import bigram, dedupe, passages, ranking
from tidings.operators.graph import connected_components
from tidings.plans.corpus import training_pairs
from tidings.plans.sql_fragments import tokens_sql
from tidings.session import job_dir
from tidings.sources import jsonl
from tidings.sources import tables as tb


def unsupported_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decoding run: title words and numbers that the article's text does not contain."""
    titles = dedupe.dedupe_predictions(tb.predictions(spark, data_dir)).where("title is not null").select("run_id", "id", word_tokens("title").alias("tokens"))
    articles = dedupe.current_articles(tb.articles(spark, data_dir)).where("maintext is not null")
    # An article's words stay together in one array; the join moves a row per article, not per word.
    both = titles.join(articles.select("id", F.array_distinct(word_tokens("maintext")).alias("known")), "id")
    missing = both.select("run_id", "tokens", F.array_except("tokens", "known").alias("missing"))
    counts = missing.select(
        "run_id", F.size("tokens").alias("n"), F.size(F.filter("tokens", lambda t: F.array_contains("missing", t))).alias("bad"),
        F.exists("missing", lambda t: t.rlike(r"^\p{Nd}+$")).alias("number"),
    )
    sums = counts.groupBy("run_id").agg(
        F.count("*").alias("n_titles"), F.sum("n").alias("n_tokens"), F.sum("bad").alias("n_unsupported"), F.count_if("number").alias("n_wrong_number"))
    share = F.when(F.col("n_tokens") > 0, F.col("n_unsupported") / F.col("n_tokens"))
    return sums.select("run_id", "n_titles", "n_tokens", "n_unsupported", share.alias("unsupported_share"), "n_wrong_number")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: how much of its text also stands, in runs of 50 tokens or more, in articles of other sites."""
    lines = training_pairs(tb.articles(spark, data_dir))
    repeated = passages.covered_tokens(passages.shared_windows(lines.select("line_id", "maintext", "source_domain"), F.col("source_domain")))
    counts = lines.select("line_id", "source_domain", F.size(word_tokens("maintext")).alias("n")).join(repeated, "line_id", "left")
    sums = counts.groupBy("source_domain").agg(
        F.count("*").alias("n_lines"), F.sum("n").alias("n_tokens"), F.coalesce(F.sum("n_covered"), F.lit(0)).alias("n_repeated"), F.count("n_covered").alias("n_repeating_lines"))
    share = F.when(F.col("n_tokens") > 0, F.col("n_repeated") / F.col("n_tokens"))
    return sums.select("source_domain", "n_lines", "n_tokens", "n_repeated", share.alias("repeated_share"), "n_repeating_lines")


def article_groups(lines: DataFrame) -> DataFrame:
    """``(line_id, group_id)`` for every line of ``lines(line_id, id, maintext)``.

    Lines belong together if they have an id, all tokens, or a passage of 50
    tokens in common, directly or through others; a group is named by its
    smallest line.  Every line is linked to the first with the same feature, so
    links are as many as lines and features, never pairs of lines."""
    tokens = word_tokens("maintext")
    whole = lines.where(F.size(tokens) > 0).select("line_id", F.sha2(F.array_join(tokens, " ").cast("binary"), 256).alias("key"))
    links = [lines.where("id is not null").select("line_id", F.col("id").alias("key")), whole]
    firsts = [rows.join(rows.groupBy("key").agg(F.min("line_id").alias("b")), "key").select(F.col("line_id").alias("a"), "b") for rows in links]
    shared = passages.shared_windows(lines.select("line_id", "maintext"), F.col("line_id")).select(F.col("line_id").alias("a"), F.col("first_line").alias("b")).distinct()
    groups = connected_components(firsts[0].union(firsts[1]).union(shared)).select(F.col("id").alias("line_id"), F.col("component").alias("group_id"))
    return lines.select("line_id").join(groups, "line_id", "left").select("line_id", F.coalesce("group_id", "line_id").alias("group_id"))


def split_groups(groups: DataFrame, test_size: float = 0.1, seed: int = 42) -> DataFrame:
    """``(group_id, split)``: whole groups in a seeded order go to ``test`` until it holds its share of the lines."""
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("size")).withColumn("place", ranking.seeded_hash(seed, "group_id"))
    sizes = sizes.withColumn("bucket", ranking.hash_bucket(F.col("place")))
    # Sums before each bucket come from a table with one row for each of a fixed number of buckets.
    before = lambda of, window: F.coalesce(F.sum(of).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = sizes.groupBy("bucket").agg(F.sum("size").alias("in_bucket"))
    buckets = buckets.select("bucket", before("in_bucket", Window.orderBy("bucket")).alias("ahead"), F.sum("in_bucket").over(Window.partitionBy(F.lit(0))).alias("all"))
    ordered = sizes.join(F.broadcast(buckets), "bucket").withColumn("ahead", F.col("ahead") + before("size", Window.partitionBy("bucket").orderBy("place", "group_id")))
    return ordered.select("group_id", F.when(F.col("ahead") < ranking.share_of(F.col("all"), test_size), "test").otherwise("train").alias("split"))


def leak_free_training_files(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Training and test files in which no article, copy or reprint stands on both sides.

    Each split is written as JSON Lines, with a report of its rows and groups."""
    out = job_dir(spark, "leak_free_files", data_dir)
    lines = training_pairs(tb.articles(spark, data_dir)).select("line_id", "id", "title", "maintext")
    groups = article_groups(lines).checkpoint()
    placed = lines.drop("id").join(groups.join(split_groups(groups, seed=seed), "group_id"), "line_id")
    columns = ("line_id", "group_id", "title", "maintext")
    jsonl.write_jsonl(placed, f"{out}/files", order="line_id", partition_col="split", columns=columns, replace_all=True)
    back = spark.read.schema("line_id long, group_id long, title string, maintext string, split string").option("mode", "FAILFAST").json(f"{out}/files")
    back.groupBy("split").agg(F.count("*").alias("rows"), F.countDistinct("group_id").alias("groups")).write.mode("overwrite").json(f"{out}/report")
    return back.select("line_id", "group_id", "split", "title", "maintext")


def source_ablation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: the title model's loss on the newest titles, with all training articles and without the site's.

    The model is fitted once.  Leaving a site out changes only the counts that the
    site has a part in, so each site's loss is the whole loss plus the changes at
    those counts."""
    older, newest = ranking.split_newest(training_pairs(tb.articles(spark, data_dir)).select("line_id", "source_domain", "title"), "line_id")
    pairs = lambda rows, *by: rows.select(*by, F.inline(bigram.bigram_pairs(bigram.title_sequence(F.col("title"))))).groupBy(*by, "prev", "token").agg(F.count("*").alias("n"))
    by_site = pairs(older, "source_domain").checkpoint()
    held_out = pairs(newest).withColumnRenamed("n", "uses").checkpoint()
    known = by_site.groupBy("prev", "token").agg(F.sum("n").alias("n"))
    size = by_site.select("token").union(held_out.select("token")).select(F.countDistinct("token")).first()[0]
    after = known.groupBy("prev").agg(F.sum("n").alias("n"))
    # -ln P = ln(n(prev) + V) - ln(n(prev, w) + 1): one part for each context, one for each pair.
    contexts = held_out.groupBy("prev").agg(F.sum("uses").alias("uses")).join(after, "prev", "left").select("prev", "uses", (F.coalesce("n", F.lit(0)) + size).alias("n"))
    tokens = held_out.join(known, ["prev", "token"], "left").select("prev", "token", "uses", (F.coalesce("n", F.lit(0)) + 1).alias("n"))
    loss = lambda part: part.agg(F.sum(F.col("uses") * F.log("n")), F.sum("uses")).first()
    (most, count), (least, _) = loss(contexts), loss(tokens)
    change = F.col("uses") * (F.log(F.col("n") - F.col("own")) - F.log("n"))
    own_contexts = by_site.groupBy("source_domain", "prev").agg(F.sum("n").alias("own")).join(contexts, "prev").select("source_domain", change.alias("change"))
    own_tokens = by_site.withColumnRenamed("n", "own").join(tokens, ["prev", "token"]).select("source_domain", (-change).alias("change"))
    sites = older.select("source_domain", F.lit(1).alias("pairs"), F.lit(0.0).alias("change"))
    changes = own_contexts.union(own_tokens).select("source_domain", F.lit(0).alias("pairs"), "change")
    sums = sites.union(changes).groupBy("source_domain").agg(F.sum("pairs").alias("n_pairs"), F.sum("change").alias("change"))
    whole = F.lit(most).cast("double") - F.lit(least).cast("double")
    return sums.select("source_domain", "n_pairs", (whole / count).alias("loss_all"), ((whole + F.col("change")) / count).alias("loss_without"))


# Reference SQL (DuckDB, tables as views): what each job above returns.

UNSUPPORTED_TITLE_WORDS_SQL = f"""
WITH p AS (SELECT run_id, id, {tokens_sql('title')} AS t FROM title_predictions WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY pred_id DESC) = 1),
a AS (SELECT id, {tokens_sql('maintext')} AS b FROM news_articles WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1),
u AS (SELECT run_id, t, list_filter(t, lambda x: NOT list_contains(b, x)) AS m FROM p JOIN a USING (id) WHERE t IS NOT NULL AND b IS NOT NULL)
SELECT run_id, count(*) AS n_titles, CAST(sum(len(t)) AS BIGINT) AS n_tokens, CAST(sum(len(m)) AS BIGINT) AS n_unsupported,
       CASE WHEN sum(len(t)) > 0 THEN sum(len(m)) / sum(len(t)) END AS unsupported_share,
       count(*) FILTER (WHERE len(list_filter(m, lambda x: regexp_full_match(x, '\\p{{Nd}}+'))) > 0) AS n_wrong_number
FROM u GROUP BY run_id
"""

SOURCE_ABLATION_LOSSES_SQL = f"""
WITH l AS (SELECT source_domain, ['<s>'] || {tokens_sql('title')} || ['</s>'] AS seq,
                  row_number() OVER (ORDER BY line_id DESC) <= ceil(count(*) OVER () / 10) AS held_out
           FROM news_articles WHERE title IS NOT NULL AND maintext IS NOT NULL),
p AS (SELECT source_domain, held_out, seq[i] AS prev, seq[i + 1] AS token FROM l, range(1, len(seq)) r(i)),
v AS (SELECT count(DISTINCT token) AS v FROM p),
sites AS (SELECT source_domain AS site, count(*) AS n_pairs FROM l WHERE NOT held_out GROUP BY ALL),
h AS (SELECT prev, token, count(*) AS uses FROM p WHERE held_out GROUP BY ALL),
n AS (SELECT source_domain, prev, token, count(*) AS n FROM p WHERE NOT held_out GROUP BY ALL),
loss AS (SELECT site, uses,
                -ln((coalesce((SELECT sum(n) FROM n WHERE n.prev = h.prev AND n.token = h.token), 0) + 1)
                    / (coalesce((SELECT sum(n) FROM n WHERE n.prev = h.prev), 0) + v)) AS whole,
                -ln((coalesce((SELECT sum(n) FROM n WHERE n.prev = h.prev AND n.token = h.token AND source_domain IS DISTINCT FROM site), 0) + 1)
                    / (coalesce((SELECT sum(n) FROM n WHERE n.prev = h.prev AND source_domain IS DISTINCT FROM site), 0) + v)) AS rest
         FROM sites, h, v)
SELECT site AS source_domain, any_value(n_pairs) AS n_pairs, sum(uses * whole) / sum(uses) AS loss_all, sum(uses * rest) / sum(uses) AS loss_without
FROM loss JOIN sites USING (site) GROUP BY site
UNION ALL SELECT NULL, n_pairs, (SELECT sum(uses * whole) / sum(uses) FROM loss WHERE site IS NULL), (SELECT sum(uses * rest) / sum(uses) FROM loss WHERE site IS NULL)
FROM sites WHERE site IS NULL
"""
