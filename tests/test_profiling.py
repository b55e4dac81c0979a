import collections
import pathlib
import random
import string

import duckdb
import regex

from tidings.operators import profiling
from tidings.plans import corpus
from tidings.session import ensure_checkpoint_dir

PATTERN = regex.compile(r"\p{Han}|[[\p{L}\p{N}]--\p{Han}]+", regex.V1)


def toks(s):
    return PATTERN.findall(s.lower())


def test_sketches_within_bounds(spark, small_dir):
    rows = duckdb.sql(f"select source_domain, title, maintext from '{small_dir}/news_articles.parquet'").fetchall()
    distinct = collections.defaultdict(set)
    lens = collections.defaultdict(list)
    for dom, _, body in rows:
        if body is not None:
            distinct[dom] |= set(toks(body))
            lens[dom].append(len(toks(body)))
    for r in corpus.approx_distinct_tokens_by_domain(spark, small_dir).collect():
        exact = len(distinct[r.source_domain])
        assert abs(r.approx_distinct - exact) <= 0.05 * exact + 1e-9
        assert r.n_lines == len(lens[r.source_domain])
    for r in corpus.approx_body_length_quantiles(spark, small_dir).collect():
        xs = sorted(lens[r.source_domain])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
        assert r.p50 <= r.p90 <= r.p99
    titles = [t for _, t, b in rows if t is not None and b is not None]
    counts = collections.Counter(w for t in titles for w in toks(t))
    total = sum(counts.values())
    got = {r.token: r.approx_n for r in corpus.approx_frequent_title_tokens(spark, small_dir).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0005 * total and abs(c - counts[w]) <= 0.0005 * total for w, c in got.items())


def test_exact_duplicates_and_markers(spark, small_dir):
    rows = duckdb.sql(f"select line_id, id, maintext from '{small_dir}/news_articles.parquet'").fetchall()
    groups = collections.defaultdict(list)
    for lid, i, body in rows:
        if body is not None and body.strip():
            groups[body.strip()].append((lid, i))
    want = {}
    for members in groups.values():
        if len(members) > 1:
            gid = min(m[0] for m in members)
            ids = {m[1] for m in members if m[1] is not None}
            for lid, _ in members:
                want[lid] = (gid, len(members), len(ids))
    got = {r.line_id: (r.group_id, r.n_lines, r.n_ids) for r in corpus.exact_duplicate_bodies(spark, small_dir).collect()}
    assert got == want
    marks = {r.line_id: (r.first_pos, r.n_markers) for r in corpus.marker_collisions(spark, f"{small_dir}/../sf0.1").collect()}
    for lid, i, body in duckdb.sql(f"select line_id, id, maintext from '{small_dir}/../sf0.1/news_articles.parquet' "
                                   "where maintext like '%TL;DR:%'").fetchall():
        assert marks[lid] == (body.index("TL;DR:") + 1, body.count("TL;DR:"))


def test_near_duplicates_are_real(spark, small_dir):
    cur = {r.id: r.maintext.strip() for r in corpus.upsert_current_articles(spark, small_dir).collect()
           if r.maintext is not None and len(r.maintext.strip()) >= 5}

    def sh(s):
        return {s[i : i + 5] for i in range(len(s) - 4)}

    got = corpus.near_duplicate_articles(spark, small_dir).collect()
    for r in got:
        a, b = sh(cur[r.id_a]), sh(cur[r.id_b])
        j = len(a & b) / len(a | b)
        assert r.id_a < r.id_b and j >= 0.7 and abs(r.approx_j - j) <= 0.1
    found = {(r.id_a, r.id_b) for r in got}
    assert len(found) == len(got)
    # Recall against brute force over all pairs: J >= 0.9 needs the smaller
    # shingle set to be at least 0.9 of the larger, which prunes most pairs.
    sets = sorted(((i, sh(b)) for i, b in cur.items()), key=lambda t: len(t[1]))
    high = set()
    for k, (x, a) in enumerate(sets):
        for y, b in sets[k + 1:]:
            if len(a) < 0.9 * len(b):
                break
            if len(a & b) >= 0.9 * len(a | b):
                high.add((min(x, y), max(x, y)))
    assert len(high & found) >= 0.95 * len(high)
    by_body = collections.defaultdict(list)
    for i, body in cur.items():
        by_body[body].append(i)
    for ids in by_body.values():
        for x in ids:
            for y in ids:
                if x < y:
                    assert (x, y) in found


def test_near_duplicates_store_texts_not_shingles(spark):
    # Made-up articles of random letters, each with a copy that lacks its last 200.
    draw = random.Random(3)
    bodies = ["".join(draw.choices(string.ascii_letters, k=10_000)) for _ in range(40)]
    rows = [(f"{i}{kind}", body[:end]) for i, body in enumerate(bodies) for kind, end in (("a", None), ("b", -200))]
    ensure_checkpoint_dir(spark)
    root = pathlib.Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(root.rglob("part-*"))
    got = profiling.near_duplicate_articles(spark.createDataFrame(rows, "id string, maintext string"))
    stored = sum(f.stat().st_size for f in set(root.rglob("part-*")) - before)
    assert {(r.id_a, r.id_b) for r in got.collect()} == {(f"{i}a", f"{i}b") for i in range(40)}
    assert 0 < stored < 2 * sum(len(body) for _, body in rows)


def test_quality_report_matches_python(spark, small_dir):
    rows = duckdb.sql(f"select line_id, id, source_domain from '{small_dir}/news_articles.parquet' order by line_id").fetchall()
    seen, repeats = set(), collections.Counter()
    for _, i, dom in rows:
        if i is not None:
            if i in seen:
                repeats[dom] += 1
            seen.add(i)
    got = {r.source_domain: r for r in corpus.corpus_quality_report(spark, small_dir).collect()}
    assert {d: got[d].n_repeat_lines for d in got if got[d].n_repeat_lines} == dict(repeats)
    assert sum(r.n_lines for r in got.values()) == len(rows)


def test_lines_without_a_site_are_counted_like_the_rest(spark):
    # Invented lines; the last body has no token.
    rows = [(1, None, "a b c a"), (2, None, "d"), (3, "x", "a"), (4, None, "!"), (5, "y", None)]
    got = profiling.approx_distinct_tokens(spark.createDataFrame(rows, "line_id long, source_domain string, maintext string"))
    assert {r.source_domain: (r.n_lines, r.approx_distinct) for r in got.collect()} == {None: (3, 4.0), "x": (1, 1.0)}
