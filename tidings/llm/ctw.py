"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary choices.  Each choice is predicted from the `DEPTH`
bytes before it, across words: every depth of context has a
Krichevsky-Trofimov estimate, and the tree mixes all depths, each weighted by
how well it and the contexts below it have coded the training texts.

The model is a table with one row for each gram, a byte with its context, that
occurs in the texts, however rare.  A node of the tree is a choice in a
context.  Contexts with the same last `SHARED` bytes are weighed together, in
one task; above them, nodes are summed up to shorter contexts level by level.

A text's score is the sum over its grams.  The most frequent grams are looked
up in a broadcast table, which no corpus can make larger than `HEAD` rows; all
others are joined by a shuffle.  Words are looked up in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.inputs import fold, narrow, read
from tidings.llm.words import Hasher, Texts, in_chunks
from tidings.session import ensure_checkpoint_dir

DEPTH, SHARED = 6, 3
FREQUENT, HEAD = 1 << 20, 1 << 22
FOLDS, HELD_OUT = 7, 2
# Ends a text and stands before its first byte; UTF-8 never has this byte.
END = b"\xff"
# Grams that a task holds before it passes them on, and grams weighed together.
HELD_GRAMS, BLOCK_GRAMS = 3 << 19, 1 << 17
# Put before a gram, a space tells its eight bytes from any word.
GRAM_KEY = 32 << 56


def count_words(df: DataFrame) -> DataFrame:
    """``(word, n)`` for the words and text ends of ``df(text, learn)``; ``n`` counts rows with ``learn`` only.

    Words are lower-cased (A to Z) bytes; a text's end is the word of one line break."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            learn = batch["learn"].to_numpy(zero_copy_only=False)
            for start, texts in in_chunks((t.as_py() for t in batch["text"]), 4 << 20):
                t = Texts([x.lower() for x in texts], hasher)
                used = np.repeat(learn[start : start + len(texts)], np.diff(t.first))
                _, first, word = np.unique(t.hashes, return_index=True, return_inverse=True)
                counts = np.bincount(word, used, len(first)).astype(np.int64)
                words = [t.buffer[a:b] for a, b in zip(t.starts[first].tolist(), t.ends[first].tolist(), strict=True)]
                ends = int(learn[start : start + len(texts)].sum())
                yield pa.RecordBatch.from_arrays([pa.array([*words, b"\n"], pa.binary()), pa.array([*counts.tolist(), ends])], ["word", "n"])

    return df.select("text", "learn").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def grams_of(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts, and the end of each, in the lowest bits; above it the `DEPTH` bytes before it."""
    data = np.frombuffer(b"".join([END * DEPTH, *[t + END * DEPTH for t in texts]]), np.uint8)
    grams = np.zeros(len(data) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        grams <<= 8
        grams |= data[i : i + len(grams)]
    ends = np.cumsum([len(t) + DEPTH for t in texts]) - DEPTH
    scored = np.ones(len(grams), bool)
    scored[(ends[:, None] + np.arange(1, DEPTH)).ravel()] = False
    return grams[scored]


def summed(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different grams in order, each with the sum of its counts."""
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], np.add.reduceat(n[order], first) if len(first) else n


def count_grams(df: DataFrame) -> DataFrame:
    """``(gram, n)`` for the grams of ``df(text, learn)``; ``n`` counts rows with ``learn`` only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            learn = batch["learn"].to_numpy(zero_copy_only=False)
            for start, texts in in_chunks((t.as_py() for t in batch["text"]), 2 << 20):
                found = [held]
                for used in (True, False):
                    part = [t for t, x in zip(texts, learn[start:], strict=False) if x == used]
                    if part:
                        grams = np.sort(grams_of(part))
                        first = np.flatnonzero(np.diff(grams, prepend=-1))
                        found.append((grams[first], np.diff(first, append=len(grams)) * int(used)))
                held = summed(*map(np.concatenate, zip(*found, strict=True)))
                if len(held[0]) > HELD_GRAMS:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held)], ["gram", "n"])
                    held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([*map(pa.array, held)], ["gram", "n"])

    return df.select("text", "learn").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive numbers, by Stirling's series."""
    shift = np.prod([x + i for i in range(7)], axis=0)
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


def block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - 2 * log_gamma(np.array(0.5))


def weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight of a node's own estimate against the nodes ``below`` it, and the log probability of both mixed."""
    own = block_probability(zeros, ones)
    return 1 / (1 + np.exp(np.clip(below - own, -700, 700))), np.logaddexp(own, below) - np.log(2)


@dataclass
class Level:
    """Nodes of one depth: the context above a byte that holds the choice, 1 to 255.

    ``up`` has the node of each entry one level deeper."""

    node: np.ndarray
    up: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    keep: np.ndarray
    mixed: np.ndarray


def mask(depth: int) -> int:
    """Bits of a node that are left at this depth."""
    return (1 << (8 * (depth + 1))) - 1


def levels(grams: np.ndarray, n: np.ndarray, i: int) -> list[Level]:
    """Nodes of choice ``i`` of a byte, from the full depth up to `SHARED`."""
    symbol, bit = grams & 255, (grams >> (7 - i)) & 1
    node, up = np.unique((grams - symbol) | ((256 | symbol) >> (8 - i)), return_inverse=True)
    zeros, ones = np.bincount(up, n * (1 - bit), len(node)), np.bincount(up, n * bit, len(node))
    out = [Level(node, up, zeros, ones, np.ones(len(node)), block_probability(zeros, ones))]
    for depth in range(DEPTH - 1, SHARED - 1, -1):
        last = out[-1]
        node, up = np.unique(last.node & mask(depth), return_inverse=True)
        zeros, ones, below = (np.bincount(up, x, len(node)) for x in (last.zeros, last.ones, last.mixed))
        out.append(Level(node, up, zeros, ones, *weigh(zeros, ones, below)))
    return out


def hand_down(said, left, keep, zeros, ones, seen):
    """What a node and those above it say of a choice, and the weight left for the node below.

    A node below that training texts never reached (not ``seen``) has nothing
    to say, so all weight stays with this one."""
    estimate = (ones + 0.5) / (zeros + ones + 1)
    return said + left * estimate * (keep * seen + 1 - seen), left * (1 - keep) * seen


def score_grams(grams: DataFrame) -> DataFrame:
    """``(gram, n, score)`` of ``grams(gram, n)``: log10 probability of the byte after its context.

    Grams with ``n`` = 0 are scored but teach nothing."""
    blocks = max(1, grams.count() // BLOCK_GRAMS)
    block_of = lambda name: F.pmod(F.xxhash64(F.shiftright(name, 8).bitwiseAND(mask(SHARED - 1))), F.lit(blocks)).alias("block")
    dealt = grams.select("gram", "n", block_of("gram"))
    node = "node long, zeros double, ones double, keep double, mixed double"

    def weigh_block(block: pa.Table) -> pa.Table:
        tops = [levels(block["gram"].to_numpy(), block["n"].to_numpy(), i)[-1] for i in range(8)]
        names = ["node", "zeros", "ones", "keep", "mixed"]
        return pa.table({name: np.concatenate([getattr(top, name) for top in tops]) for name in names})

    def weigh_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            zeros, ones, below = (batch[x].to_numpy() for x in ("zeros", "ones", "below"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, weigh(zeros, ones, below))], ["node", "zeros", "ones", "keep", "mixed"])

    above = [dealt.groupBy("block").applyInArrow(weigh_block, node).checkpoint()]
    for depth in range(SHARED - 1, -1, -1):
        sums = above[-1].groupBy(F.col("node").bitwiseAND(mask(depth)).alias("node"))
        sums = sums.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("mixed").alias("below"))
        above.append(sums.mapInArrow(weigh_rows, node).checkpoint())
    # From the root down: what shorter contexts have said, and the weight left for this one.
    down = above.pop().select("node", "zeros", "ones", "keep", F.lit(0.0).alias("said"), F.lit(1.0).alias("left"))
    for depth in range(SHARED):
        up = down.select(F.col("node").alias("up"), *[F.col(c).alias(f"up_{c}") for c in down.columns[1:]])
        lower = above.pop().withColumn("up", F.col("node").bitwiseAND(mask(depth)))
        seen = (F.col("zeros") + F.col("ones") > 0).cast("double")
        said, left = hand_down(*[F.col(f"up_{c}") for c in ("said", "left", "keep", "zeros", "ones")], seen)
        down = lower.join(up, "up").select("node", "zeros", "ones", "keep", said.alias("said"), left.alias("left"))

    def score_block(block: pa.Table, top: pa.Table) -> pa.Table:
        grams, n = block["gram"].to_numpy(), block["n"].to_numpy()
        order = np.argsort(top["node"].to_numpy())
        names, all_said, all_left = (top[c].to_numpy()[order] for c in ("node", "said", "left"))
        score = np.zeros(len(grams))
        for i in range(8):
            tree = levels(grams, n, i)
            at = np.searchsorted(names, tree[-1].node)
            said, left = all_said[at], all_left[at]
            for upper, lower in zip(tree[:0:-1], tree[-2::-1], strict=True):
                seen = (lower.zeros + lower.ones > 0).astype(float)
                said, left = hand_down(*[x[upper.up] for x in (said, left, upper.keep, upper.zeros, upper.ones)], seen)
            last = tree[0]
            one = (said + left * (last.ones + 0.5) / (last.zeros + last.ones + 1))[last.up]
            score += np.log10(np.where((grams >> (7 - i)) & 1, one, 1 - one))
        return pa.table({"gram": grams, "n": n, "score": score})

    tops = down.select("node", "said", "left", block_of("node"))
    return dealt.groupBy("block").cogroup(tops.groupBy("block")).applyInArrow(score_block, "gram long, n long, score double")


def find(names: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values in sorted ``names``, and which of them are there."""
    if not len(names):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
    return at, names[at] == wanted


def most_frequent(grams: DataFrame, most: int) -> Column:
    """Condition for the grams with the highest ``n``, no more than ``most`` of them."""
    size = F.floor(F.log2("n") * 16)
    limit = None
    for row in sorted(grams.where("n > 0").groupBy(size.alias("size")).count().collect(), reverse=True):
        most -= row["count"]
        if most < 0:
            break
        limit = row["size"]
    return F.lit(False) if limit is None else (F.col("n") > 0) & (size >= limit)


def look_up(batches: Iterator[pa.RecordBatch], head: tuple[np.ndarray, ...], end_n: int) -> Iterator[pa.RecordBatch]:
    """What frequent words and grams add to each text of ``batches(doc_id, learn, text)``, and its other words and grams.

    ``head`` has the hashes of frequent words, in order, with their counts, then
    the frequent grams, in order, with their scores."""
    hasher, (names, n, known_grams, score) = Hasher(), head
    for batch in batches:
        for start, texts in in_chunks((t.as_py() for t in batch["text"]), 1 << 19):
            t = Texts([x.lower() for x in texts], hasher)
            at, hit = find(names, t.hashes)
            owner = np.repeat(np.arange(len(texts)), np.diff(t.first))
            miss = np.flatnonzero(~hit)
            rare = [t.buffer[a:b] for a, b in zip(t.starts[miss].tolist(), t.ends[miss].tolist(), strict=True)]
            sizes = np.array([len(x) + 1 for x in texts])
            found, place = np.unique(grams_of(texts), return_inverse=True)
            gram_at, gram_hit = find(known_grams, found)
            scores = np.zeros(len(found))
            scores[gram_hit] = score[gram_at[gram_hit]]
            gram_miss = np.flatnonzero(~gram_hit[place])
            rare_grams = (found[place[gram_miss]] | GRAM_KEY).astype(">i8").tobytes()
            keys = pa.concat_arrays(
                [pa.array(rare, pa.binary()), pa.FixedSizeBinaryArray.from_buffers(pa.binary(8), len(gram_miss), [None, pa.py_buffer(rare_grams)]).cast(pa.binary())]
            )
            owners = np.concatenate([owner[miss], np.repeat(np.arange(len(texts)), sizes)[gram_miss]])
            by_owner = np.argsort(owners, kind="stable")
            offsets = np.searchsorted(owners[by_owner], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(start, len(texts)),
                    batch["learn"].slice(start, len(texts)),
                    pa.array(np.diff(t.first) + 1),
                    pa.array(np.bincount(owner[hit], minlength=len(texts)) + int(end_n > 0)),
                    pa.array(np.bincount(owner[hit], np.log10(n[at[hit]] + 1.0), len(texts)) + np.log10(end_n + 1)),
                    pa.array(np.add.reduceat(scores[place], np.cumsum(sizes) - sizes)),
                    pa.array(sizes.astype(float)),
                    pa.ListArray.from_arrays(pa.array(offsets), keys.take(pa.array(by_owner))),
                ],
                ["doc_id", "learn", "n_tokens", "n_known", "base", "score", "bytes", "rare"],
            )


def score_texts(df: DataFrame) -> DataFrame:
    """Scores of ``df(doc_id, text, learn)`` under models of the texts with ``learn``.

    Returns ``doc_id``, ``learn``, ``n_tokens`` (words and the text's end),
    ``n_known`` (those that occur in training texts), ``train_tokens``,
    ``base_score`` (add-one word frequencies), ``score`` (log10 probability by
    context-tree weighting) and ``bits_per_byte``, the code length for each
    byte of the text and its end.  Null texts count as empty: only their end is
    scored.
    """
    ensure_checkpoint_dir(df.sparkSession)
    context = df.sparkSession.sparkContext
    counts = count_words(df).checkpoint()
    total = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    base = float(np.log10(total.tokens + total.words + 1))
    often = max(2, total.tokens // FREQUENT + 1)
    frequent = counts.where((F.col("n") >= often) | (F.col("word") == b"\n")).toArrow().to_pandas()
    hashes = Texts(frequent["word"].tolist(), Hasher())
    order = np.argsort(hashes.hashes)
    known = frequent[frequent["word"] != b"\n"].iloc[order]
    end_n = int(frequent.loc[frequent["word"] == b"\n", "n"].sum())
    grams = score_grams(count_grams(df).checkpoint()).checkpoint()
    in_head = most_frequent(grams, HEAD)
    table = grams.where(in_head).select("gram", "score").toArrow()
    by_gram = np.argsort(table["gram"].to_numpy())
    head = context.broadcast(
        (hashes.hashes[order], known["n"].to_numpy(np.int64), table["gram"].to_numpy()[by_gram], table["score"].to_numpy()[by_gram])
    )

    looked_up = df.select("doc_id", "learn", "text").mapInArrow(
        lambda batches: look_up(batches, head.value, end_n),
        "doc_id long, learn boolean, n_tokens long, n_known long, base double, score double, bytes double, rare array<binary>",
    )
    # The first row of a text carries its sums, the others only a rare word or gram each.
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    sums = ["n_tokens", "n_known", "base", "score", "bytes"]
    rows = looked_up.select("doc_id", "learn", *sums, F.posexplode_outer("rare").alias("at", "word")).select(
        "doc_id", "learn", "word", *[F.when(first, F.col(c)).alias(c) for c in sums]
    )
    rare = counts.where((F.col("n") < often) & (F.col("word") != b"\n")).select("word", F.col("n").alias("its_n"), F.lit(None).cast("double").alias("its_score"))
    rare_grams = grams.where(~F.coalesce(in_head, F.lit(False))).select(F.unhex(F.hex(F.col("gram").bitwiseOR(GRAM_KEY))), F.lit(None).cast("long"), "score")
    rare = rare.union(rare_grams)
    totals = rows.join(rare, "word", "left").groupBy("doc_id", "learn").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.coalesce(F.sum(F.when(F.col("its_n") > 0, 1)), F.lit(0))).alias("n_known"),
        (F.sum("base") + F.coalesce(F.sum(F.log10(F.col("its_n") + 1)), F.lit(0.0))).alias("base"),
        (F.sum("score") + F.coalesce(F.sum("its_score"), F.lit(0.0))).alias("score"),
        F.sum("bytes").alias("bytes"),
    )
    return totals.select(
        "doc_id", "learn", "n_tokens", "n_known", F.lit(total.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * base).alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from the documents outside the held-out fold."""
    documents = narrow(read(spark, data_dir, "documents"), doc_id="doc_id", text="text")
    scored = score_texts(documents.withColumn("learn", fold(F.col("doc_id"), FOLDS) != HELD_OUT))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), *scored.columns[2:])
