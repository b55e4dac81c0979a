import math

from pyspark.sql import functions as F

from tidings.operators import ranking
from tidings.plans import features


def test_split_sizes_and_stability(spark, small_dir):
    split = features.train_test_split_corpus(spark, small_dir)
    rows = split.collect()
    n = len(rows)
    test = {r.line_id for r in rows if r.split == "test"}
    assert len(test) == math.ceil(0.1 * n)
    assert len({r.line_id for r in rows}) == n
    shuffled = ranking.train_test_split(split.select("line_id").repartition(7), "line_id", 0.1, 42)
    assert {r.line_id for r in shuffled.where(F.col("split") == "test").collect()} == test
    other = ranking.train_test_split(split.select("line_id"), "line_id", 0.1, 43)
    assert {r.line_id for r in other.where(F.col("split") == "test").collect()} != test


def test_global_rank_equals_row_number(spark):
    df = spark.range(0, 5000).withColumn("h", ranking.seeded_hash(1, "id"))
    ranked = ranking.global_rank(df.repartition(5), ["h", "id"], ranking.hash_bucket(F.col("h")), rank_col="r")
    got = [r.id for r in ranked.orderBy("r").collect()]
    want = [r.id for r in df.orderBy("h", "id").collect()]
    assert got == want
    assert [r.r for r in ranked.orderBy("r").collect()] == list(range(5000))


def test_epoch_schedule_laws(spark, small_dir):
    sched = features.epoch_batches_seq2seq(spark, small_dir).collect()
    split = features.train_test_split_corpus(spark, small_dir).collect()
    n_train = sum(r.split == "train" for r in split)
    n_test = len(split) - n_train
    orders = {}
    for epoch in range(1, 11):
        tr = sorted((r.pos, r.line_id, r.batch_id) for r in sched if r.epoch == epoch and r.split == "train")
        assert [p for p, _, _ in tr] == list(range(n_train))
        assert all(b == p // 8 for p, _, b in tr)
        orders[epoch] = [i for _, i, _ in tr]
        va = sorted((r.pos, r.line_id) for r in sched if r.epoch == epoch and r.split == "validation")
        assert len(va) == n_test
    assert orders[1] != orders[2]
    sizes = {}
    for r in sched:
        if r.epoch == 1 and r.split == "train":
            sizes[r.batch_id] = sizes.get(r.batch_id, 0) + 1
    assert len(sizes) == math.ceil(n_train / 8)
    assert all(v == 8 for k, v in sizes.items() if k < len(sizes) - 1)
