"""Passages that several texts share: the same run of word tokens, however it is written.

A passage is a window of ``length`` consecutive tokens.  Comparing every window
of a corpus would shuffle a row per token, so windows are found by their anchor
first, the short gram inside with the smallest hash.  Equal windows have equal
anchors, and neighbouring windows mostly share theirs; only windows whose anchor
occurs in more than one place are hashed and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import word_tokens
from tidings.session import ensure_checkpoint_dir, spread_for_cpu

PASSAGE_TOKENS = 50
ANCHOR_TOKENS = 10


def windowed_hashes(tokens: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of every ``length`` consecutive entries of a row of token hashes."""
    factor = 2 * int(np.random.default_rng(seed).integers(1 << 40, 1 << 61)) + 1
    # Each difference of sums holds the power of its start; the inverse takes it out, so equal windows are equal anywhere.
    power, inverse = (np.uint64(f) ** np.arange(len(tokens) + 1, dtype=np.uint64) for f in (factor, pow(factor, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * power[:-1], dtype=np.uint64)])
    found = (sums[length:] - sums[:-length]) * inverse[: len(tokens) - length + 1]
    found ^= found >> np.uint64(29)
    return found * np.uint64(0xBF58476D1CE4E5B9)


def runs_of_windows(tokens: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and number of windows of each run of neighbouring windows with one anchor."""
    grams = windowed_hashes(tokens, gram, 1)
    place = np.lib.stride_tricks.sliding_window_view(grams, length - gram + 1).argmin(1) + np.arange(len(tokens) - length + 1)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return grams.view(np.int64)[place[first]], np.diff(first, append=len(place))


def shared_windows(texts: DataFrame, owner: Column, length: int = PASSAGE_TOKENS, gram: int = ANCHOR_TOKENS) -> DataFrame:
    """Windows of ``texts(line_id, maintext)`` that texts of more than one ``owner`` hold.

    Returns ``line_id``, ``at`` (the window's first token, from 0) and
    ``first_line``, the smallest line with the same window.  ``owner`` may be
    null, which counts as an owner of its own."""
    ensure_checkpoint_dir(texts.sparkSession)
    kind = texts.select(owner).schema[0].dataType.simpleString()
    texts = texts.select("line_id", F.struct(owner.alias("owner")).alias("owner"), "maintext")
    tokens = F.transform(word_tokens("maintext"), lambda t: F.xxhash64(t)).alias("tokens")

    def long_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for row, found in enumerate(batch["tokens"]):
            if found.is_valid and len(found) >= length:
                yield row, found.values.to_numpy().view(np.uint64)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes in long_texts(batch):
                anchors = np.unique(runs_of_windows(hashes, length, gram)[0])
                same = pa.array(np.full(len(anchors), row))
                yield pa.RecordBatch.from_arrays([batch["line_id"].take(same), batch["owner"].take(same), pa.array(anchors)], ["line_id", "owner", "anchor"])

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes in long_texts(batch):
                anchors, windows = runs_of_windows(hashes, length, gram)
                at = np.flatnonzero(np.repeat(np.isin(anchors, batch["anchors"][row].values.to_numpy()), windows))
                same = pa.array(np.full(len(at), row))
                keys = [pa.array(windowed_hashes(hashes, length, seed).view(np.int64)[at]) for seed in (2, 3)]
                yield pa.RecordBatch.from_arrays([batch["line_id"].take(same), batch["owner"].take(same), *keys, pa.array(at)], ["line_id", "owner", "key", "other", "at"])

    places = spread_for_cpu(texts).select("line_id", "owner", tokens).mapInArrow(find_anchors, f"line_id long, owner struct<owner:{kind}>, anchor long").checkpoint()
    several = F.min("owner") != F.max("owner")
    anchors = places.groupBy("anchor").agg(several.alias("several")).where("several").select("anchor").checkpoint()
    # Anchors are far fewer than windows, so they go to the texts and windows are hashed there.  A text has fewer anchors than tokens.
    found = places.join(anchors, "anchor", "left_semi").groupBy(F.col("line_id").alias("line")).agg(F.collect_set("anchor").alias("anchors"))
    near = texts.join(found, F.col("line_id").eqNullSafe(F.col("line"))).select("line_id", "owner", "anchors", tokens).mapInArrow(
        find_windows, f"line_id long, owner struct<owner:{kind}>, key long, other long, at long").checkpoint()
    # Stored before the join, so that a very common passage can be split over many tasks.
    common = near.groupBy("key", "other").agg(several.alias("several"), F.min("line_id").alias("first_line")).where("several").drop("several").checkpoint()
    return near.join(common, ["key", "other"]).select("line_id", "at", "first_line")


def covered_tokens(windows: DataFrame, length: int = PASSAGE_TOKENS) -> DataFrame:
    """``(line_id, n_covered)``: how many tokens of each line its windows cover, each counted once."""
    # A line has fewer windows than tokens.
    following = F.lead("at").over(Window.partitionBy("line_id").orderBy("at"))
    return windows.select("line_id", F.least(F.lit(length), F.coalesce(following - F.col("at"), F.lit(length))).alias("own")).groupBy("line_id").agg(
        F.sum("own").alias("n_covered"))
