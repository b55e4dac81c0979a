"""Last-line-wins reductions of logs and corpora.

Corpora, trainer logs and prediction files all repeat keys: a re-sent
article, a batch logged again after a restart, a prediction written twice.
Each reduction here keeps, per key, the row with the greatest ordering
column.  They are single ``groupBy`` aggregations of ``max(struct(order,
...))``, so Spark combines map-side before the shuffle: a key holding a third
of all rows still ships one partial row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import normalize_title


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``: ``values`` from the row with the greatest ``order``.

    ``order`` must be unique within a key (a log position); ``values`` may
    hold nulls, which win like any other value.  ``extra`` aggregates are
    computed over all rows of the key.
    """
    latest = F.max(F.struct(F.col(order).alias("_o"), *[F.col(v) for v in values])).alias("_latest")
    out = df.groupBy(*keys).agg(latest, *extra)
    extra_names = [c for c in out.columns if c not in (*keys, "_latest")]
    return out.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values], *extra_names)


LOG_KEY = ["run_id", "split", "epoch", "batch_id"]


def dedupe_batch_log(log: DataFrame) -> DataFrame:
    """One row per logged batch ``(run_id, split, epoch, batch_id)``.

    A resumed trainer logs some batches again; the line with the greatest
    ``loss_id`` counts.  NaN and null losses are kept as they are.
    ``n_logged`` is the number of lines for the key.  The result is a fixed
    point: feeding it back in (it carries ``n_logged`` and unique keys)
    returns the same rows.
    """
    if "loss_id" in log.columns:
        order, n_logged = "loss_id", F.count(F.lit(1)).alias("n_logged")
    else:
        order, n_logged = "logged_at", F.sum("n_logged").alias("n_logged")
    return latest_by_key(log, LOG_KEY, order, ["step", "n_rows", "loss", "logged_at"], [n_logged])


def usable_loss(c: str = "loss") -> Column:
    """True when a loss is neither null nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def current_articles(corpus: DataFrame) -> DataFrame:
    """One current row per article id; the greatest ``line_id`` wins.

    Id-less lines are ignored.  The winning line's fields are taken as they
    are, nulls included.  ``first_line_id``/``last_line_id`` bound the id's
    lines and ``n_lines`` counts them.  The winners are found on ids and line
    numbers alone; only their texts are then fetched, by line.
    """
    lines = corpus.where(F.col("id").isNotNull())
    last = lines.groupBy(F.col("id").alias("_id")).agg(
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    found = lines.join(last, (F.col("line_id") == F.col("last_line_id")) & (F.col("id") == F.col("_id")))
    return found.select("id", "title", "maintext", "date_publish", "source_domain", "first_line_id", "last_line_id", "n_lines")


CURRENT_COLUMNS = [
    "id", "title", "maintext", "date_publish", "source_domain",
    "first_line_id", "last_line_id", "n_lines",
]


def merge_current_articles(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge a slice of corpus lines into an existing current-article table.

    Lines whose ``line_id`` is not greater than the id's ``last_line_id``
    are already reflected and are skipped, so merging the same slice twice
    changes nothing.  Slices applied in ``line_id`` order give the same
    table as :func:`current_articles` over their union.
    """
    known = current.select("id", F.col("last_line_id").alias("_known"))
    fresh = (
        lines.where(F.col("id").isNotNull())
        .join(known, "id", "left")
        .where(F.col("_known").isNull() | (F.col("line_id") > F.col("_known")))
        .drop("_known")
    )
    delta = current_articles(fresh)
    # Only articles with new lines are put together anew; the texts of all others pass as they are.
    counted = current.select("id", F.col("first_line_id").alias("_first"), F.col("n_lines").alias("_n"))
    changed = delta.join(counted, "id", "left").select(
        *CURRENT_COLUMNS[:5],
        F.least("first_line_id", "_first").alias("first_line_id"),
        "last_line_id",
        (F.col("n_lines") + F.coalesce("_n", F.lit(0))).alias("n_lines"),
    )
    return current.select(*CURRENT_COLUMNS).join(delta.select("id"), "id", "left_anti").unionByName(changed)


def reference_titles(corpus: DataFrame) -> DataFrame:
    """The scorer's reference table: one normalised title per id.

    Among lines with an id and a title, the greatest ``line_id`` supplies
    ``strip(title) + "\\n"``; ``first_line_id`` is the id's position in
    reference order.
    """
    rows = corpus.where(F.col("id").isNotNull() & F.col("title").isNotNull())
    out = latest_by_key(rows, ["id"], "line_id", ["title"], [F.min("line_id").alias("first_line_id")])
    return out.select("id", normalize_title("title").alias("title"), "first_line_id")


def dedupe_predictions(preds: DataFrame) -> DataFrame:
    """One prediction per ``(run_id, id)``: the last written line wins.

    The title is normalised like a reference (null stays null);
    ``first_pred_id`` is the pair's first line and ``n_lines`` its count.
    """
    rows = preds.where(F.col("id").isNotNull())
    out = latest_by_key(
        rows,
        ["run_id", "id"],
        "pred_id",
        ["title"],
        [F.min("pred_id").alias("first_pred_id"), F.count(F.lit(1)).alias("n_lines")],
    )
    return out.select("run_id", "id", normalize_title("title").alias("title"), "first_pred_id", "n_lines")
