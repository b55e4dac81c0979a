import duckdb
from pyspark.sql import functions as F

from tidings.operators import dedupe
from tidings.sources import tables as tb


def test_last_line_wins(spark):
    df = spark.createDataFrame([(1, "a", "old"), (2, "b", "x"), (3, "a", "new")], "line_id long, id string, title string")
    got = sorted((r.id, r.title) for r in dedupe.reference_titles(df).collect())
    assert got == [("a", "new\n"), ("b", "x\n")]


def test_null_value_on_the_latest_line_wins(spark):
    df = spark.createDataFrame([(1, "r", "a", "t1"), (2, "r", "a", None)], "pred_id long, run_id string, id string, title string")
    row = dedupe.dedupe_predictions(df).first()
    assert row.title is None and row.first_pred_id == 1 and row.n_lines == 2


def test_batch_log_matches_sql_and_is_a_fixed_point(spark, small_dir):
    got = dedupe.dedupe_batch_log(tb.batch_losses(spark, small_dir))
    want = duckdb.sql(f"""
        select run_id, split, epoch, batch_id, step, n_rows, loss,
               count(*) over (partition by run_id, split, epoch, batch_id) as n_logged
        from '{small_dir}/batch_losses.parquet'
        qualify row_number() over (partition by run_id, split, epoch, batch_id order by loss_id desc) = 1""").fetchall()
    key = lambda r: tuple(str(x) for x in r)
    rows = got.select("run_id", "split", "epoch", "batch_id", "step", "n_rows", "loss", "n_logged").collect()
    assert sorted(map(key, rows)) == sorted(map(key, want))
    again = dedupe.dedupe_batch_log(got)
    assert sorted(map(key, again.select(*got.columns).collect())) == sorted(map(key, got.collect()))


def test_merging_slices_equals_one_pass(spark, small_dir):
    corpus = tb.articles(spark, small_dir)
    whole = {r.id: r for r in dedupe.current_articles(corpus).collect()}
    empty = dedupe.current_articles(corpus.limit(0))
    bounds = [0, 100, 250, 10**9]
    cur = empty
    for lo, hi in zip(bounds, bounds[1:]):
        part = corpus.where((F.col("line_id") >= lo) & (F.col("line_id") < hi))
        cur = dedupe.merge_current_articles(cur, part)
        cur = spark.createDataFrame(cur.collect(), cur.schema)
    again = dedupe.merge_current_articles(cur, corpus.where(F.col("line_id") < 250))
    for table in (cur, again):
        rows = {r.id: r for r in table.collect()}
        assert rows.keys() == whole.keys()
        for k, r in rows.items():
            w = whole[k]
            assert (r.title, r.last_line_id, r.first_line_id, r.n_lines) == (w.title, w.last_line_id, w.first_line_id, w.n_lines)
