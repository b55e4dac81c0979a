"""Corpus profiles that size and clean a training run before it starts.

Per-site counts, token-length profiles, marker collisions, exact duplicate
bodies, near-duplicate pairs (MinHash with banded LSH) and the sketches
(distinct tokens, length quantiles, heavy-hitter title words).  All are
aggregates over the corpus; the sketches use Spark's HyperLogLog++ and
Greenwald-Khanna implementations, whose memory per group is fixed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import MARKER, count_occurrences, is_blank, strip, word_tokens
from tidings.session import ensure_checkpoint_dir, work_partitions


def corpus_quality_report(corpus: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per source site: lines, missing ids, bad titles/bodies, repeated ids, markers, late lines.

    A repeated line is one whose id already occurred on an earlier line.
    Per site that is (lines with an id) - (ids whose first line is on the
    site), so no row ever needs its id's other lines: both counts are
    aggregates with map-side combining, and a hot id costs nothing extra.
    """
    late = F.col("date_publish").isNotNull() & (
        F.col("ingested_at") > F.col("date_publish") + F.expr(f"INTERVAL {late_after_days} DAYS")
    )
    per_site = corpus.groupBy("source_domain").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("n_null_id"),
        F.count(F.when(is_blank("title"), 1)).alias("n_bad_title"),
        F.count(F.when(is_blank("maintext"), 1)).alias("n_bad_maintext"),
        F.count(F.when(F.col("id").isNotNull(), 1)).alias("_with_id"),
        F.count(F.when(F.col("maintext").contains(MARKER), 1)).alias("n_marker"),
        F.count(F.when(late, 1)).alias("n_late"),
    )
    first_site = (
        corpus.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct("line_id", "source_domain")).alias("_f"))
        .groupBy(F.col("_f.source_domain").alias("source_domain"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    joined = per_site.join(first_site, per_site["source_domain"].eqNullSafe(first_site["source_domain"]), "left")
    return joined.select(
        per_site["source_domain"], "n_lines", "n_null_id", "n_bad_title", "n_bad_maintext",
        (F.col("_with_id") - F.coalesce("_firsts", F.lit(0))).alias("n_repeat_lines"),
        "n_marker", "n_late",
    )


def marker_collisions(corpus: DataFrame, marker: str = MARKER) -> DataFrame:
    """Lines whose body contains the prompt marker: first position and count."""
    rows = corpus.where(F.col("maintext").contains(marker))
    return rows.select(
        "line_id", "id",
        F.instr("maintext", marker).cast("int").alias("first_pos"),
        count_occurrences("maintext", marker).alias("n_markers"),
    )


def length_profile(pairs: DataFrame, by: str = "source_domain") -> DataFrame:
    """Per site: pairs, bodies over 256/512 tokens, titles over 64, mean title and max body length."""
    lens = pairs.select(
        by, F.size(word_tokens("maintext")).alias("_b"), F.size(word_tokens("title")).alias("_t")
    )
    return lens.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(F.col("_b") > 256, 1)).alias("bodies_over_256"),
        F.count(F.when(F.col("_b") > 512, 1)).alias("bodies_over_512"),
        F.count(F.when(F.col("_t") > 64, 1)).alias("titles_over_64"),
        F.avg("_t").alias("mean_title_tokens"),
        F.max("_b").cast("long").alias("max_body_tokens"),
    )


def exact_duplicate_bodies(corpus: DataFrame) -> DataFrame:
    """Lines whose stripped bodies are identical, grouped.

    Bodies are grouped by their SHA-256 digest (32 bytes), not by their
    text: the bodies are most of the corpus's bytes, and keyed on the text
    they would cross the shuffle twice (the grouping and the join back to
    the lines).  Two different bodies share a digest with a probability
    below 1e-50 at 10^12 lines, far below any hardware error rate.  A body
    copied a third of the corpus over is one key: its counts are combined
    map-side, and the groups are stored before the join, so that adaptive
    execution can split the key's lines over many tasks.
    """
    ensure_checkpoint_dir(corpus.sparkSession)
    rows = corpus.where(~is_blank("maintext")).select(
        "line_id", "id", F.unhex(F.sha2(strip("maintext"), 256)).alias("_digest"))
    groups = rows.groupBy("_digest").agg(
        F.min("line_id").alias("group_id"),
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("id").alias("n_ids"),
    ).where(F.col("n_lines") >= 2)
    return rows.join(groups.checkpoint(), "_digest").select("line_id", "id", "group_id", "n_lines", "n_ids")


def approx_distinct_tokens(corpus: DataFrame, by: str = "source_domain", rsd: float = 0.01) -> DataFrame:
    """Per site: exact line count and a HyperLogLog++ estimate of distinct body tokens."""
    rows = corpus.where(F.col("maintext").isNotNull())
    # A line's first token stands for the line; a body without tokens keeps one row.
    toks = rows.select(by, F.posexplode_outer(word_tokens("maintext")).alias("_at", "_t"))
    return toks.groupBy(by).agg(
        F.count(F.when(F.coalesce("_at", F.lit(0)) == 0, 1)).alias("n_lines"),
        F.approx_count_distinct("_t", rsd).cast("double").alias("approx_distinct"),
    )


def approx_length_quantiles(corpus: DataFrame, by: str = "source_domain", accuracy: int = 10000) -> DataFrame:
    """Per site: exact line count and approximate 50/90/99th percentile body length in tokens."""
    rows = corpus.where(F.col("maintext").isNotNull()).select(by, F.size(word_tokens("maintext")).alias("_len"))
    q = F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
    return out.select(
        by, "n_lines",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def frequent_title_tokens(pairs: DataFrame, support: float = 0.001) -> DataFrame:
    """Title words whose count is at least ``support`` of all title tokens.

    Counting is one partial+final aggregate per word (map-side combined);
    the threshold is a scalar aggregate of the same counts.  The counts are
    exact, so they are within any error bound a sketch would allow.
    """
    toks = pairs.select(F.explode(word_tokens("title")).alias("token"))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("approx_n"))
    total = counts.select(F.sum("approx_n")).scalar()
    return counts.where(F.col("approx_n") >= total * F.lit(support))


# Hash parameters per (seed, size), built once per Python worker.  Plain
# dictionaries, so the functions below still pickle by value to executors.
_MULTIPLIERS: dict = {}
_PERMUTATIONS: dict = {}


def _odd_multipliers(seed: int, size: int) -> np.ndarray:
    key = (seed, size)
    if key not in _MULTIPLIERS:
        _MULTIPLIERS[key] = np.random.default_rng(seed).integers(1, 2**63, size=size, dtype=np.uint64) | np.uint64(1)
    return _MULTIPLIERS[key]


def _permutations(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Salts and odd multipliers of ``size`` min-wise hash functions."""
    key = (seed, size)
    if key not in _PERMUTATIONS:
        rng = np.random.default_rng(seed)
        salt = rng.integers(0, 2**63, size=size, dtype=np.uint64)
        mult = rng.integers(0, 2**63, size=size, dtype=np.uint64) | np.uint64(1)
        _PERMUTATIONS[key] = (salt, mult)
    return _PERMUTATIONS[key]


def _shingle_hashes(body: str, shingle: int, seed: int) -> np.ndarray:
    """Distinct 64-bit hashes of a body's ``shingle``-code-point substrings.

    Vectorised: each window's code points are combined with random odd
    multipliers (wrapping 64-bit arithmetic) and mixed by the splitmix64
    finaliser.  Distinct windows collide with probability about 2^-64, so
    Jaccard over these sets is Jaccard over the shingle sets.
    """
    cp = np.frombuffer(body.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    n = len(cp) - shingle + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    mult = _odd_multipliers(seed, shingle)
    with np.errstate(over="ignore"):
        z = np.zeros(n, dtype=np.uint64)
        for j in range(shingle):
            z += cp[j : j + n] * mult[j]
        z += np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z ^= z >> np.uint64(31)
    return np.unique(z)


def _minhash(body: str, shingle: int, bands: int, rows: int, seed: int) -> tuple[list[int], list[int]]:
    """Band keys of a body's MinHash signature, and the signature in short."""
    x = _shingle_hashes(body, shingle, seed)
    salt, mult = _permutations(seed, bands * rows)
    with np.errstate(over="ignore"):
        sig = ((x[None, :] ^ salt[:, None]) * mult[:, None]).min(axis=1)
    keys = [xxhash.xxh64_intdigest(sig[b * rows : (b + 1) * rows].tobytes(), b) - (1 << 63) for b in range(bands)]
    return keys, (sig >> np.uint64(33)).astype(np.int32).tolist()


def _jaccard(a: str, b: str, shingle: int, seed: int) -> float:
    """Jaccard similarity of two bodies' shingle sets."""
    x, y = _shingle_hashes(a, shingle, seed), _shingle_hashes(b, shingle, seed)
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / (len(x) + len(y) - shared)


def near_duplicate_articles(
    current: DataFrame,
    shingle: int = 5,
    bands: int = 10,
    rows_per_band: int = 4,
    threshold: float = 0.7,
    seed: int = 7,
) -> DataFrame:
    """Pairs of current articles whose bodies nearly match (Jaccard of 5-character shingles).

    One Arrow UDF per body computes a MinHash signature (``bands x
    rows_per_band`` hashes, numpy), cut into band keys.  Bodies and signatures
    are stored once; shingles are several times larger than their text and are
    never stored or shuffled.  Identical bodies are then collapsed: a 192-bit
    fingerprint (xxhash64 and MD5) keys a map-side-combined aggregate that keeps
    one representative (the smallest id), so a body copied a million times ships
    one short row per partition.  Members stay rows ``(id, rep)``; no group is
    ever gathered into an array.

    Representatives sharing a band key become candidates.  Most pages that
    only share a template are told apart by their short signatures, whose equal
    entries estimate J; the others fetch their two bodies and are verified by the
    exact Jaccard of their shingle-hash sets, so every returned pair has
    ``J >= threshold``.  With 10 bands of 4 a pair at J = 0.9 is missed with
    probability about 2e-5.

    Pairs are then expanded to member ids by joins: across representatives
    through the verified pairs, and within one representative (identical
    bodies, J = 1) by a self-join on ``rep``.  Those joins are where a hot
    body's many copies meet; they are plain sort-merge joins, so adaptive
    execution splits a skewed key over many tasks instead of one.
    """

    @F.pandas_udf("struct<bands: array<bigint>, sig: array<int>>")
    def signature(bodies: pd.Series) -> pd.DataFrame:
        out = [_minhash(b, shingle, bands, rows_per_band, seed) for b in bodies]
        return pd.DataFrame({"bands": [o[0] for o in out], "sig": [o[1] for o in out]})

    @F.pandas_udf("double")
    def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_jaccard(a, b, shingle, seed) for a, b in zip(left, right)], dtype="float64")

    body = strip("maintext")
    docs = current.where(F.length(body) >= shingle).select("id", body.alias("_b"))
    signed = docs.repartition(work_partitions(current.sparkSession), "id").select(
        "id", "_b", F.struct(F.xxhash64("_b").alias("h"), F.unhex(F.md5("_b")).alias("m")).alias("_fp"), signature("_b").alias("_sig"))
    # Several branches below read the signatures; a reliable checkpoint in the
    # shared folder runs the UDF once and survives lost executors.
    ensure_checkpoint_dir(current.sparkSession)
    signed = signed.checkpoint()
    # Identical bodies have identical signatures.
    reps = signed.groupBy("_fp").agg(F.min("id").alias("rep"), F.any_value("_sig").alias("_sig"))
    members = signed.select("id", "_fp").join(reps.select("_fp", "rep"), "_fp").select("id", "rep")
    banded = reps.select("rep", F.col("_sig.sig").alias("_short"), F.explode(F.array_distinct("_sig.bands")).alias("_band"))
    a = banded.select("_band", F.col("rep").alias("rep_a"), F.col("_short").alias("_x"))
    b = banded.select("_band", F.col("rep").alias("rep_b"), F.col("_short").alias("_y"))
    # Three standard deviations of the estimate below the threshold.
    hashes = bands * rows_per_band
    least = hashes * threshold - 3 * (hashes * threshold * (1 - threshold)) ** 0.5
    equal = F.aggregate(F.zip_with("_x", "_y", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, e: n + e)
    cands = a.join(b, "_band").where((F.col("rep_a") < F.col("rep_b")) & (equal >= least)).select("rep_a", "rep_b").distinct()
    verified = (
        cands.join(signed.select(F.col("id").alias("rep_a"), F.col("_b").alias("_ba")), "rep_a")
        .join(signed.select(F.col("id").alias("rep_b"), F.col("_b").alias("_bb")), "rep_b")
        .select("rep_a", "rep_b", jaccard("_ba", "_bb").alias("approx_j"))
        .where(F.col("approx_j") >= threshold)
        # An id that is listed twice has two bodies above.
        .distinct()
    )
    # Each id has one representative and each representative pair is listed
    # once, so every id pair below occurs once: no final de-duplication.
    ma = members.select(F.col("id").alias("x"), F.col("rep").alias("rep_a"))
    mb = members.select(F.col("id").alias("y"), F.col("rep").alias("rep_b"))
    near = verified.join(ma, "rep_a").join(mb, "rep_b").select("x", "y", "approx_j")
    exact = (
        members.select(F.col("id").alias("x"), "rep")
        .join(members.select(F.col("id").alias("y"), "rep"), "rep")
        .where(F.col("x") < F.col("y"))
        .select("x", "y", F.lit(1.0).alias("approx_j"))
    )
    both = near.unionByName(exact)
    return both.select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "approx_j"
    )
