"""Removal of repeated passages by the edges of a de Bruijn graph of words.

Runs of 20 words are the edges of the graph.  The graph itself is not built:
neighbouring edges of a text that share an anchor form one path (see
`tidings.llm.paths`), whether or not the graph branches there.  Joins on the
hashes of paths find those that repeat, and the coordinates of their first
occurrence decide which copy stays.  Where one anchor has several paths, as
where a passage starts or ends, edges are compared one by one in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.inputs import narrow, read
from tidings.llm.paths import Windows, anchor_table, branches, covered, edges, named_texts, paths, repeated_anchors, text_names

PASSAGE = Windows(length=20, gram=6)


def repeats(rows: DataFrame, names: list[str]) -> DataFrame:
    """Rows of ``rows(doc_id, at, ...)`` whose ``names`` are equal to those of a row further ahead."""
    place = F.struct("doc_id", "at")
    firsts = rows.groupBy(*names).agg(F.min(place).alias("first"), F.count("*").alias("uses")).where("uses > 1").drop("uses")
    return rows.join(firsts, names).where(place > F.col("first"))


def repeated_spans(df: DataFrame, kind: Windows = PASSAGE) -> DataFrame:
    """``(doc_id, spans)`` of ``df(doc_id, text)``: the word ranges whose windows also start earlier.

    Earlier means in a smaller id, or further ahead in the same text."""
    found = paths(df, kind, repeated_anchors(df, kind))
    later = repeats(found, ["key_a", "key_b"]).select("doc_id", F.struct("at", (F.col("at") + F.col("n") + kind.length - 1).alias("end")).alias("span"))
    single = edges(df, kind, anchor_table(branches(found)))
    alone = repeats(single, ["key_a", "key_b"]).select("doc_id", F.struct("at", (F.col("at") + kind.length).alias("end")).alias("span"))
    # A text has fewer spans than words.
    return later.union(alone).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def remove_repeats(df: DataFrame, kind: Windows = PASSAGE) -> DataFrame:
    """Drop every word of ``df(doc_id, text)`` that lies in a passage found earlier.

    A passage is ``kind.length`` consecutive words; all passages are judged on
    the given texts.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the words that stay, joined by spaces.  The first copy of a
    passage always stays.  A null text has no words; a text with a null id
    stays whole and is compared with nothing.  Where different texts share an
    id, either may count as the earlier one; equal ones count as one text.
    """
    name = text_names(df)
    spans = repeated_spans(named_texts(df, name), kind).withColumnRenamed("doc_id", "name")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, ranges in zip(batch["text"], batch["spans"], strict=True):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if ranges.is_valid:
                    pairs = np.stack([ranges.values.field(0).to_numpy(), ranges.values.field(1).to_numpy()], 1)
                    cut = [0, *covered(pairs, len(words)).tolist(), len(words)]
                    words = [w for a, b in zip(cut[::2], cut[1::2], strict=True) for w in words[a:b]]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    rows = df.select("doc_id", "text").join(spans, name("") == F.col("name"), "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document without its repeated passages."""
    documents = narrow(read(spark, data_dir, "documents"), doc_id="doc_id", text="text")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
