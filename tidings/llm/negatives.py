"""Hard negatives for embedding training: exact search with bounds from a spanning tree of the anchors.

For every anchor the search finds its best rows of the same label (positives)
and, for each positive, the best rows of other labels whose scores lie in a
window below the positive's.

All anchors of a block are joined to a minimum spanning tree.  Once the score of
a candidate at a parent anchor is known, its score at the child lies within the
edge's length times the candidate's norm of it.  Only candidates whose bounds
overlap what the child still looks for are scored again; for the others the
bounds are handed on to the next anchor, wider by that edge.  No result is lost.

The anchors are a query set: they are dealt into blocks of about `BLOCK`, and
each block is sent to all tasks and compared with the whole table in one scan,
without a shuffle of the vectors.  What leaves a task is a few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.inputs import narrow, read
from tidings.llm.vectors import comparable, matrix
from tidings.session import ensure_checkpoint_dir, spread_for_cpu

BLOCK = 4096
# Rows that are taken down the tree at a time; their bounds are kept for every open branch.
ROWS = 2048


class AnchorTree:
    """A minimum spanning tree of anchor vectors.

    ``order`` lists the anchors depth first, ``parent`` (-1 at the root) and
    ``edge`` give each one's parent and distance to it, ``children`` how many it has."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        count = len(ids)
        squares = (vectors**2).sum(1)
        self.parent, self.edge = np.full(count, -1), np.zeros(count)
        gap, outside = np.full(count, np.inf), np.ones(count, bool)
        branches: list[list[int]] = [[] for _ in range(count)]
        new = 0
        for _ in range(count):
            outside[new] = False
            if self.parent[new] >= 0:
                branches[self.parent[new]].append(new)
                self.edge[new] = np.sqrt(gap[new])
            to_new = np.maximum(squares + squares[new] - 2 * (vectors @ vectors[new]), 0)
            closer = outside & (to_new < gap)
            gap[closer], self.parent[closer] = to_new[closer], new
            new = int(np.argmin(np.where(outside, gap, np.inf)))
        self.children = np.array([len(b) for b in branches])
        self.order, open_ends = [], [0]
        while open_ends:
            self.order.append(open_ends.pop())
            open_ends += branches[self.order[-1]]

    def visit(self, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray], use: Callable[[int, np.ndarray, np.ndarray], None]) -> int:
        """Take ``rows`` down the tree; returns how many scores were computed.

        ``wanted(anchor, low, high)`` tells which rows matter if their scores lie
        within those bounds; ``use(anchor, which, scores)`` gets their exact scores."""
        norms = np.sqrt((rows**2).sum(1)) * (1 + 1e-9)
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        left, scored = self.children.copy(), 0
        for i in self.order:
            up = self.parent[i]
            if up < 0:
                low, high = np.full(len(rows), -np.inf), np.full(len(rows), np.inf)
            else:
                reach = self.edge[i] * norms
                low, high = bounds[up][0] - reach, bounds[up][1] + reach
                left[up] -= 1
                if not left[up]:
                    del bounds[up]
            which = np.flatnonzero(wanted(i, low, high))
            if up < 0 or 4 * len(which) > len(rows):
                # One product with all rows is faster than picking many of them.
                low = high = rows @ self.vectors[i]
                scored += len(rows)
                which = which[wanted(i, low, high)[which]]
            elif len(which):
                low[which] = high[which] = rows[which] @ self.vectors[i]
                scored += len(which)
            if len(which):
                use(i, which, low[which])
            if left[i]:
                bounds[i] = low, high
        return scored


def best(rows: DataFrame, tree: AnchorTree, lowest: np.ndarray, highest: np.ndarray, same_label: bool, keep: int) -> DataFrame:
    """``(anchor_id, window, id, score, place)``: per anchor and window the ``keep`` best rows with scores inside it.

    ``lowest`` and ``highest`` have a row for each anchor and a column for each
    window.  Rows have the anchor's label, or any other; an anchor never finds
    its own id.  Higher scores come first, then smaller ids."""
    shipped = rows.sparkSession.sparkContext.broadcast((tree, lowest, highest))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, lowest, highest = shipped.value
        least, most = lowest.copy(), highest.max(1)
        scores, ids = np.full((*lowest.shape, keep), -np.inf), np.full((*lowest.shape, keep), np.iinfo(np.int64).max)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                row_ids, labels = part["id"].to_numpy(), part["label"].to_numpy()

                def wanted(i: int, low: np.ndarray, high: np.ndarray, labels=labels, row_ids=row_ids) -> np.ndarray:
                    fits = (labels == tree.labels[i]) == same_label
                    return fits & (row_ids != tree.ids[i]) & (high >= least[i].min()) & (low <= most[i])

                def use(i: int, which: np.ndarray, found: np.ndarray, row_ids=row_ids) -> None:
                    for w in range(lowest.shape[1]):
                        inside = (found >= least[i, w]) & (found <= highest[i, w])
                        if inside.any():
                            s, r = np.append(scores[i, w], found[inside]), np.append(ids[i, w], row_ids[which[inside]])
                            first = np.lexsort((r, -s))[:keep]
                            scores[i, w], ids[i, w] = s[first], r[first]
                            # From now on only rows at least as good as the last one kept matter.
                            least[i, w] = max(lowest[i, w], s[first[-1]])

                tree.visit(matrix(part["vector"]), wanted, use)
        anchor, window, place = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_pydict({
            "anchor_id": tree.ids[anchor], "window": window, "id": ids[anchor, window, place], "score": scores[anchor, window, place].astype(np.int64),
        })

    found = rows.mapInArrow(search, "anchor_id long, window long, id long, score long")
    in_order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= keep)


def mine(df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives from ``df(vec_id, label, vector)`` for the rows where ``is_anchor`` holds.

    A score is the inner product with the anchor.  Vectors hold whole numbers,
    so scores are exact and ties are real, as long as they stay below 2**53.
    An anchor's positives are its ``positives`` best other rows of the same
    label.  The negatives of a positive are the ``negatives`` best rows of
    other labels that score between ``window[0]`` and ``window[1]`` percent of
    the positive; ties go to the smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; fewer rows, or none, where fewer exist.

    Rows with a null id or label, and vectors that are null, empty, hold nulls or
    non-finite entries or differ in length from most others take no part.  Ids
    name rows: one that repeats is one anchor (its smallest row) and may be
    found once for each row.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    named = df.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("anchor")
    )
    rows = spread_for_cpu(comparable(named, "vector")).checkpoint()
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    blocks = -(-anchors.count() // BLOCK)
    found = []
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        if own.num_rows:
            tree = AnchorTree(own["id"].to_numpy(), own["label"].to_numpy(), matrix(own["vector"].combine_chunks()))
            found.append(_mine_block(rows, tree, positives, negatives, window).checkpoint())
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.union, found, spark.createDataFrame([], schema))


def _mine_block(rows: DataFrame, tree: AnchorTree, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """Hard negatives of the anchors of one tree."""
    everything = np.full((len(tree.ids), 1), np.inf)
    closest = best(rows, tree, -everything, everything, True, positives).toArrow()
    at = np.searchsorted(tree.ids, closest["anchor_id"].to_numpy()), closest["place"].to_numpy() - 1
    score = closest["score"].to_numpy()
    lowest, highest = np.full((len(tree.ids), positives), np.inf), np.full((len(tree.ids), positives), -np.inf)
    lowest[at], highest[at] = -(-score * window[0] // 100), score * window[1] // 100
    hard = best(rows, tree, lowest, highest, False, negatives)
    wanted = rows.sparkSession.createDataFrame(closest).select(
        "anchor_id", (F.col("place") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return hard.join(wanted, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector of the embedding table, its entries in steps of 1/256.

    Every seventh vector moves on to the next label first, so that labels are
    not a function of the vectors alone."""
    rows = narrow(read(spark, data_dir, "embeddings"), vec_id="vec_id", embedding="embedding", label="label")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return mine(rows.select("vec_id", label.alias("label"), F.when(finite, steps).alias("vector")), F.col("vec_id") % 50 == 0)
