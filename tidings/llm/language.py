"""Language identification: sparse logistic regression on TF-IDF character n-grams.

Every run of one to three characters is a feature, hashed to a fixed number
of slots.  Document frequencies are counted over all labelled documents.  The
multinomial model is trained with follow-the-regularised-leader updates and
elastic-net penalties, which leave most weights at zero, and its confidence is
then calibrated by a temperature fitted on texts that training did not see.

The model has ``SLOTS`` weights for each language, whatever the corpus, and is
broadcast to score every text in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.inputs import fold, narrow, read

SLOTS = 1 << 16
FOLDS = 5
# Texts to train on, about, shared out evenly over the languages.
SAMPLE = 6000
EPOCHS = 3
CALIBRATION_SHARE = 0.2
UNKNOWN = "und"
CHUNK_CHARS = 500_000


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of the texts, three for each position, and where each text starts.

    Texts are joined by two line breaks, so that n-grams mark a text's start
    and end; the position between two texts gets slot 0, which has no weight."""
    joined = "\n" + "".join(t.lower() + "\n\n" for t in texts)
    chars = np.frombuffer((joined + "\n").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    one, two, three = chars[:-2], chars[1:-1], chars[2:]
    pair = one * np.uint64(0x9E3779B97F4A7C15) + two * np.uint64(0xC2B2AE3D27D4EB4F)
    grams = np.stack([one * np.uint64(0xD6E8FEB86659FD93), pair, pair + (three + np.uint64(1)) * np.uint64(0xA0761D6478BD642F)], 1)
    grams ^= grams >> np.uint64(29)
    slots = ((grams * np.uint64(0x8EBC6AF09C88C6E3)) >> np.uint64(48)).astype(np.int64)
    starts = np.cumsum([0, *[len(t.lower()) + 2 for t in texts]])
    slots[starts[1:] - 1] = 0
    return slots, starts


def chunks(texts: list[str]) -> Iterator[list[str]]:
    """Runs of whole texts with about ``CHUNK_CHARS`` characters together."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def document_frequencies(df: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each slot occurs, and how many texts there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for texts in chunks(batch["text"].to_pylist()):
                slots, starts = features(texts)
                for a, b in zip(starts[:-1], starts[1:], strict=True):
                    seen = np.zeros(SLOTS, bool)
                    seen[slots[a:b].ravel()] = True
                    total += seen
                n += len(texts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used.tolist()]), pa.array([n, *total[used].tolist()])], ["slot", "n"])

    counts = df.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    found = counts[counts["slot"] >= 0]
    total = np.zeros(SLOTS)
    total[found["slot"]] = found["n"]
    return total, int(counts.loc[counts["slot"] < 0, "n"].sum())


def train(texts: list[str], langs: np.ndarray, classes: int, idf: np.ndarray) -> np.ndarray:
    """Weights ``[slot, class]``, IDF included, of a calibrated model.

    FTRL-proximal: each weight follows from the sum of its gradients and of
    their squares; the first penalty sets small ones to exactly zero."""
    rate, smooth, lasso, ridge = 0.5, 1.0, 0.02, 0.02
    sums, squares = np.zeros((SLOTS, classes)), np.zeros((SLOTS, classes))
    rows = []
    for text in texts:
        slots, _ = features([text])
        used, counts = np.unique(slots, return_counts=True)
        counts = counts[used > 0] / slots.size
        rows.append((used[used > 0], counts * idf[used[used > 0]]))

    def weights(at) -> np.ndarray:
        z, n = sums[at], squares[at]
        return -np.sign(z) * np.maximum(np.abs(z) - lasso, 0) / ((smooth + np.sqrt(n)) / rate + ridge)

    def probabilities(logits: np.ndarray) -> np.ndarray:
        e = np.exp(logits - logits.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    kept = np.arange(len(rows)) % round(1 / CALIBRATION_SHARE) != 0 if len(rows) > 20 else np.ones(len(rows), bool)
    rng = np.random.default_rng(3)
    for _ in range(EPOCHS):
        for i in rng.permutation(np.flatnonzero(kept)):
            at, x = rows[i]
            w = weights(at)
            error = probabilities(x @ w * 10)
            error[langs[i]] -= 1
            gradient = 10 * x[:, None] * error
            sums[at] += gradient - (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / rate * w
            squares[at] += gradient**2
    w = weights(slice(None)) * 10
    unseen = np.flatnonzero(~kept) if (~kept).any() else np.arange(len(rows))
    logits = np.stack([rows[i][1] @ w[rows[i][0]] for i in unseen])
    loss = lambda t: -np.log(probabilities(logits * t)[np.arange(len(unseen)), langs[unseen]] + 1e-12).mean()
    warmth = min(np.geomspace(0.05, 20, 61), key=loss)
    return (w * idf[:, None] * warmth).astype(np.float32)


def learn(df: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and weights learned from ``df(doc_id, text, lang)``.

    Texts without a language or a letter are left out.  About ``sample`` texts
    train the weights, the same number for each language; one task holds them.
    """
    good = df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    totals = {r.lang: r["count"] for r in df.where("lang is not null and text is not null").groupBy("lang").count().collect()}
    found, n = document_frequencies(good)
    if not n:
        return [], np.zeros((SLOTS, 0), np.float32)
    langs = sorted(totals)
    idf = np.log((1 + n) / (1 + found)) + 1
    idf[0] = 0
    each = sample / len(langs)
    share = F.element_at(F.create_map(*[F.lit(x) for lang in langs for x in (lang, min(1.0, each / totals[lang]))]), F.col("lang"))
    picked = good.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < share * 1_000_000).select("doc_id", "text", "lang")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        index = {lang: i for i, lang in enumerate(langs)}
        w = train(group["text"].tolist(), group["lang"].map(index).to_numpy(), len(langs), idf)
        return pd.DataFrame({"weights": [w.tobytes()]})

    fitted = picked.withColumn("model", F.lit("all")).groupBy("model").applyInPandas(fit, "weights binary").collect()
    if not fitted:
        return [], np.zeros((SLOTS, 0), np.float32)
    return langs, np.frombuffer(fitted[0].weights, np.float32).reshape(SLOTS, len(langs))


def predict(df: DataFrame, langs: list[str], weights: np.ndarray) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every text of ``df(doc_id, text)``.

    Texts that are null or have no letter, and all texts if no language was
    learned, get ``und`` with score 0."""
    shared = df.sparkSession.sparkContext.broadcast(np.ascontiguousarray(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            best, score = [], []
            for texts in chunks(batch["text"].to_pylist()):
                slots, starts = features(texts)
                sums = np.add.reduceat(w[slots].sum(1), starts[:-1], axis=0) / (3 * np.diff(starts))[:, None]
                e = np.exp(sums - sums.max(1, keepdims=True))
                best += [langs[i] for i in e.argmax(1)]
                score += (e.max(1) / e.sum(1)).tolist()
            readable = batch["readable"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([x if r else UNKNOWN for x, r in zip(best, readable, strict=True)], pa.string()),
                    pa.array([x if r else 0.0 for x, r in zip(score, readable, strict=True)], pa.float64()),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    if not langs:
        return df.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    text = F.coalesce("text", F.lit(""))
    rows = df.select("doc_id", text.alias("text"), text.rlike(r"\p{L}").alias("readable"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones outside the held-out fold."""
    documents = narrow(read(spark, data_dir, "documents"), doc_id="doc_id", text="text", lang="lang")
    held_out = fold(F.col("doc_id"), FOLDS) == 0
    langs, weights = learn(documents.where(~held_out))
    return predict(documents, langs, weights).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
