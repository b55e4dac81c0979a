from pyspark.sql import functions as F

from tidings.llm.sharding import grid, longest_walk, permute, shard_rows


def test_permutation_is_a_bijection_of_the_grid(spark):
    for n in (1, 2, 7, 50, 999):
        left, right = grid(n)
        cells = left * right
        assert n <= cells < n + left
        seen = spark.range(cells).select(permute(F.col("id"), n, 3).alias("to")).toPandas()["to"]
        assert sorted(seen) == list(range(cells))
        assert longest_walk(spark, n, 3) >= 1


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = [(i * i, f"t{i % 5}", 1) for i in range(100)] + [(None, None, 2), (None, None, 2), (4, "t2", 3)]
    df = spark.createDataFrame(rows, "k long, text string, shard int")
    first = shard_rows(df, "k", shards=7).collect()
    again = shard_rows(df.repartition(5), "k", shards=7).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    slots = {}
    for r in first:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(first) == 103 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {14, 15}


def test_empty_table(spark):
    assert shard_rows(spark.createDataFrame([], "k long"), "k").count() == 0
