"""Word-vocabulary encoding and decoding, and the features built on it.

Encoding is greedy longest match: scanning left to right, each position
emits the id of the longest non-special vocabulary piece that matches
exactly; with no match, a white-space code point is skipped and any other
code point becomes the unknown id.  That scan is sequential per text, so it
runs in an Arrow-batched pandas UDF; everything around it (cutting, end
ids, masks, templates) is built-in array and string functions.

A vocabulary is a model dimension and normally small: after a check of its
size it is shipped to executors as a broadcast variable.  A larger one stays a
table, and every text fetches the pieces it needs by a join.  Both give the
same ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions.text import MARKER, word_tokens
from tidings.operators.ranking import global_rank
from tidings.session import ensure_checkpoint_dir, spread_for_cpu

PAD_ID, EOS_ID, UNK_ID, BOS_ID = 0, 1, 2, 3
IGNORE_INDEX = -100
DEFAULT_MAX_PIECES = 5_000_000
# Bits of the filter that tells which strings may be pieces: for each piece, and at most.
FILTER_BITS_PER_PIECE = 16
MAX_FILTER_BITS = 1 << 28


def _encode_text(text: str, pieces: dict, lengths: dict, unk: int, limit: int | None = None) -> list[int]:
    out: list[int] = []
    i, n = 0, len(text)
    while i < n and (limit is None or len(out) < limit):
        for size in lengths.get(text[i], ()):
            if i + size <= n:
                tid = pieces.get(text[i : i + size])
                if tid is not None:
                    out.append(tid)
                    i += size
                    break
        else:
            if not text[i].isspace():
                out.append(unk)
            i += 1
    return out


def _known_strings(text: str, bits: bytes, n_bits: int, lengths: dict, limit: int | None) -> list[str]:
    found: set[str] = set()
    # An id covers no more letters than the longest piece has, white space apart.
    left = len(text) if limit is None else limit * max((s[0] for s in lengths.values()), default=1)
    for i, c in enumerate(text):
        if not c.isspace():
            left -= 1
            if left < 0:
                break
        for size in lengths.get(c, ()):
            piece = text[i : i + size]
            if len(piece) == size and piece not in found:
                spot = zlib.crc32(piece.encode()) % n_bits
                if bits[spot >> 3] >> (spot & 7) & 1:
                    found.add(piece)
    return list(found)


def _glue(prev: str, nxt: str) -> bool:
    a, b = prev[-1:], nxt[:1]
    return a.isascii() and a.isalnum() and b.isascii() and b.isalnum()


def _decode_ids(ids, pieces: dict) -> str:
    out: list[str] = []
    for tid in ids:
        piece = pieces.get(int(tid))
        if piece is None:
            continue
        if out and _glue(out[-1], piece):
            out.append(" ")
        out.append(piece)
    return "".join(out)


def _lengths(pieces) -> dict[str, list[int]]:
    """By first character: the lengths of ``pieces``, longest first."""
    lengths: dict[str, set] = {}
    for piece in pieces:
        lengths.setdefault(piece[0], set()).add(len(piece))
    return {c: sorted(s, reverse=True) for c, s in lengths.items()}


class Vocabulary:
    """A word vocabulary (token_id, piece, is_special) broadcast to executors."""

    def __init__(self, spark, rows: list):
        names = {int(r["token_id"]): r["piece"] for r in rows if r["piece"] and not r["is_special"]}
        # Of equal pieces the highest id is used, whatever the order of the rows.
        ids = {names[i]: i for i in sorted(names)}
        self._encode_bc = spark.sparkContext.broadcast((ids, _lengths(ids)))
        self._decode_bc = spark.sparkContext.broadcast(names)

    @staticmethod
    def from_table(table: DataFrame, max_pieces: int = DEFAULT_MAX_PIECES) -> "Vocabulary":
        """Load a vocabulary table; one of more than ``max_pieces`` rows is not loaded but joined."""
        if table.count() > max_pieces:
            return StoredVocabulary(table)
        rows = [r.asDict() for r in table.select("token_id", "piece", "is_special").collect()]
        return Vocabulary(table.sparkSession, rows)

    def with_ids(self, rows: DataFrame, text: Column, out: str, limit: int | None = None) -> DataFrame:
        """``rows`` with the ids of ``text`` by greedy longest match (no end id) as column ``out``; null stays null.

        With ``limit``, encoding stops after so many ids: a text that is cut
        later is not read beyond the cut."""
        bc = self._encode_bc

        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def encode_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            pieces, lengths = bc.value
            for s in batches:
                yield pd.Series([None if t is None else _encode_text(t, pieces, lengths, UNK_ID, limit) for t in s])

        return rows.withColumn(out, encode_udf(text))

    def with_text(self, rows: DataFrame, ids: Column, out: str) -> DataFrame:
        """``rows`` with the text of ``ids``, without specials, -100 or unknown ids, as column ``out``; null stays null.

        Consecutive pieces are joined directly, with one space where both
        touching characters are ASCII letters or digits.
        """
        bc = self._decode_bc

        @F.pandas_udf(T.StringType())
        def decode_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            pieces = bc.value
            for s in batches:
                yield pd.Series([None if x is None else _decode_ids(x, pieces) for x in s])

        return rows.withColumn(out, decode_udf(ids))


class StoredVocabulary(Vocabulary):
    """A vocabulary too large for the memory of executors, kept as a table.

    A text names the strings in it that may be pieces, a join on the piece finds
    those that are, and the text is encoded with these alone.  A filter of
    bounded size, built from all pieces, keeps most other strings out of the
    shuffle; what passes by chance finds no partner in the join.
    """

    def __init__(self, table: DataFrame):
        ensure_checkpoint_dir(table.sparkSession)
        plain = table.where("NOT is_special AND piece != ''").select("piece", F.col("token_id").cast("int").alias("token_id"))
        self.names = plain.dropDuplicates(["token_id"]).checkpoint()
        # Stored, so that joins see plain shuffles and can split the commonest pieces.
        self.ids = plain.groupBy("piece").agg(F.max("token_id").alias("token_id")).checkpoint()
        wanted = max(64, FILTER_BITS_PER_PIECE * self.ids.count())
        self.n_bits = min(MAX_FILTER_BITS, 1 << (wanted - 1).bit_length())
        self._filter_bc = table.sparkSession.sparkContext.broadcast((self._filter(), self._piece_lengths()))

    def _filter(self) -> bytes:
        """One bit for each CRC-32, modulo the filter's size, that a piece has."""
        spot = self.ids.select((F.crc32(F.col("piece").cast("binary")) % self.n_bits).alias("spot"))
        bit = F.expr("shiftleft(1L, CAST(spot % 64 AS INT))")
        words = spot.groupBy(F.expr("spot DIV 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        table = np.zeros(self.n_bits // 64, "<i8")
        table[words["at"].to_numpy()] = words["bits"].to_numpy()
        return table.tobytes()

    def _piece_lengths(self) -> dict[str, list[int]]:
        """Lengths of pieces by first character: a row for each character in use."""
        rows = self.ids.groupBy(F.substring("piece", 1, 1).alias("c")).agg(F.collect_set(F.length("piece")).alias("sizes"))
        return {r.c: sorted(r.sizes, reverse=True) for r in rows.collect()}

    def _candidates(self, text: Column, limit: int | None) -> Column:
        """The different strings of a text that pass the filter, as far as ``limit`` ids can reach."""
        bc, n_bits = self._filter_bc, self.n_bits

        @F.pandas_udf(T.ArrayType(T.StringType()))
        def candidates_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            bits, lengths = bc.value
            for s in batches:
                yield pd.Series([[] if t is None else _known_strings(t, bits, n_bits, lengths, limit) for t in s])

        return candidates_udf(text)

    @staticmethod
    def _look_up(rows: DataFrame, wanted: Column, table: DataFrame, key: str) -> DataFrame:
        """``rows`` with the rows of ``table`` whose ``key`` is in the array ``wanted``, as arrays ``_pieces`` and ``_ids``."""
        # The numbers must be the same on both sides of the join, also after a lost executor.
        rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
        found = rows.select("_row", F.explode(wanted).alias(key)).join(table.hint("merge"), key)
        found = found.groupBy("_row").agg(F.collect_list(F.struct("piece", "token_id")).alias("_found"))
        return rows.join(found, "_row", "left").withColumns(
            {"_pieces": F.coalesce("_found.piece", F.array().cast("array<string>")), "_ids": F.coalesce("_found.token_id", F.array().cast("array<int>"))}
        )

    def with_ids(self, rows: DataFrame, text: Column, out: str, limit: int | None = None) -> DataFrame:
        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def encode_udf(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            for texts, pieces, ids in batches:
                yield pd.Series([None if t is None else _encode_text(t, dict(zip(p, map(int, i))), _lengths(p), UNK_ID, limit)
                                 for t, p, i in zip(texts, pieces, ids)])

        known = self._look_up(rows, self._candidates(text, limit), self.ids, "piece")
        return known.withColumn(out, encode_udf(text, "_pieces", "_ids")).drop("_row", "_found", "_pieces", "_ids")

    def with_text(self, rows: DataFrame, ids: Column, out: str) -> DataFrame:
        @F.pandas_udf(T.StringType())
        def decode_udf(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            for lists, pieces, known in batches:
                yield pd.Series([None if x is None else _decode_ids(x, dict(zip(map(int, i), p))) for x, p, i in zip(lists, pieces, known)])

        known = self._look_up(rows, F.array_distinct(ids), self.names, "token_id")
        return known.withColumn(out, decode_udf(ids, "_pieces", "_ids")).drop("_row", "_found", "_pieces", "_ids")


def cut_with_end(ids: Column, limit: int, end_id: int = EOS_ID) -> Column:
    """``ids`` if it fits in ``limit``, else its first ``limit - 1`` ids and the end id."""
    return F.when(F.size(ids) <= limit, ids).otherwise(
        F.concat(F.slice(ids, 1, limit - 1), F.array(F.lit(end_id)))
    )


def ones_like(ids: Column) -> Column:
    return F.array_repeat(F.lit(1), F.size(ids))


def encode_titles(corpus: DataFrame, vocab: Vocabulary, max_length: int = 64) -> DataFrame:
    """Title ids with the end id, cut to ``max_length``; mask, full size, truncation flag."""
    titles = spread_for_cpu(corpus.where(F.col("title").isNotNull())).select("line_id", "title")
    rows = vocab.with_ids(titles, F.col("title"), "_title").select("line_id", F.concat("_title", F.array(F.lit(EOS_ID))).alias("_full"))
    return rows.select(
        "line_id",
        cut_with_end(F.col("_full"), max_length).alias("input_ids"),
        ones_like(cut_with_end(F.col("_full"), max_length)).alias("attention_mask"),
        F.size("_full").alias("n_tokens"),
        (F.size("_full") > max_length).alias("truncated"),
    )


def seq2seq_features(pairs: DataFrame, vocab: Vocabulary, max_source: int = 256, max_target: int = 64) -> DataFrame:
    """Article ids cut to ``max_source`` and title ids (labels) cut to ``max_target``."""
    enc = vocab.with_ids(spread_for_cpu(pairs).select("line_id", "maintext", "title"), F.col("maintext"), "_body", max_source)
    enc = vocab.with_ids(enc.drop("maintext"), F.col("title"), "_title", max_target)
    enc = enc.select("line_id", F.concat("_body", F.array(F.lit(EOS_ID))).alias("_src"), F.concat("_title", F.array(F.lit(EOS_ID))).alias("_tgt"))
    src = cut_with_end(F.col("_src"), max_source)
    return enc.select(
        "line_id", src.alias("input_ids"), ones_like(src).alias("attention_mask"),
        cut_with_end(F.col("_tgt"), max_target).alias("labels"),
    )


def causal_features(pairs: DataFrame, vocab: Vocabulary, max_length: int = 512, marker: str = MARKER) -> DataFrame:
    """The templated text as one id list, cut to ``max_length`` after templating.

    ``[bos] + enc(maintext + "\\n" + marker + title) + [eos]``; a long
    article therefore loses marker, title and end id.
    """
    text = F.concat(F.col("maintext"), F.lit("\n" + marker), F.col("title"))
    enc = vocab.with_ids(spread_for_cpu(pairs).select("line_id", "maintext", "title"), text, "_text", max_length)
    enc = enc.select("line_id", F.concat(F.array(F.lit(BOS_ID)), "_text", F.array(F.lit(EOS_ID))).alias("_full"))
    ids = F.slice(F.col("_full"), 1, max_length)
    return enc.select("line_id", ids.alias("input_ids"), ones_like(ids).alias("attention_mask"),
                      (F.size("_full") > max_length).alias("truncated"))


def detokenize(df: DataFrame, ids: str, vocab: Vocabulary, out: str = "text") -> DataFrame:
    """Decode an id column back to text, skipping specials, -100 and unknown ids."""
    return vocab.with_text(df, F.col(ids), out)


def unknown_token_rate(pairs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Per site: ids of the encoded bodies, unknown ids among them, and their share."""
    enc = vocab.with_ids(spread_for_cpu(pairs).select("source_domain", "maintext"), F.col("maintext"), "_body")
    per_row = enc.select(
        "source_domain",
        F.size("_body").alias("_n"),
        F.size(F.filter("_body", lambda x: x == UNK_ID)).alias("_unk"),
    )
    agg = per_row.groupBy("source_domain").agg(F.sum("_n").alias("n_ids"), F.sum("_unk").alias("n_unk"))
    return agg.select(
        "source_domain",
        F.col("n_ids").cast("long"),
        F.col("n_unk").cast("long"),
        F.when(F.col("n_ids") > 0, F.col("n_unk") / F.col("n_ids")).alias("unk_rate"),
    )


def build_word_vocabulary(pairs: DataFrame) -> DataFrame:
    """Count and rank the corpus's word tokens over titles and bodies.

    ``n`` counts occurrences, ``n_lines`` rows containing the token; rank is
    by n descending, then token.  Each line gives its tokens and, for
    ``n_lines``, its distinct tokens; one aggregate per token counts both; the rank is the distributed exact rank over the token table.
    """
    both = pairs.select(
        "line_id",
        F.concat(F.coalesce(word_tokens("title"), F.array().cast("array<string>")),
                 F.coalesce(word_tokens("maintext"), F.array().cast("array<string>"))).alias("_t"),
    )
    uses = F.transform("_t", lambda t: F.struct(t.alias("token"), F.lit(1).alias("n"), F.lit(0).alias("n_lines")))
    lines = F.transform(F.array_distinct("_t"), lambda t: F.struct(t.alias("token"), F.lit(0).alias("n"), F.lit(1).alias("n_lines")))
    counts = both.select(F.inline(F.concat(uses, lines))).groupBy("token").agg(F.sum("n").alias("n"), F.sum("n_lines").alias("n_lines"))
    # A bucket is (-n, the token's first two characters), which is ordered
    # like (-n, token).  Words seen once are often half the vocabulary; by
    # count alone they would share one bucket and one row_number task, the
    # prefix spreads them over thousands.  The bucket count is not fixed, so
    # the offsets are not forced into a broadcast.
    neg = F.col("n") * -1
    bucket = F.struct(neg.alias("n"), F.substring("token", 1, 2).alias("p"))
    ranked = global_rank(counts.withColumn("_neg", neg), ["_neg", "token"], bucket,
                         rank_col="_r", broadcast_offsets=False)
    return ranked.select("token", F.col("n").cast("long"), F.col("n_lines").cast("long"),
                         (F.col("_r") + 1).cast("long").alias("rank"))
