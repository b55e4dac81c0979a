import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidings.operators import dedupe
from tidings.sources import tables as tb
from tidings.streaming import slices


def slice_into(spark, df, folder, order, parts=3):
    """Write ``df`` as ``parts`` Parquet files in ``order`` (one per future micro-batch)."""
    ranked = df.withColumn("_r", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_r") == i).drop("_r").coalesce(1).write.parquet(f"{folder}/part{i}")
        for f in os.listdir(f"{folder}/part{i}"):
            if f.endswith(".parquet"):
                os.rename(f"{folder}/part{i}/{f}", f"{folder}/slice{i}.parquet")


def test_slices_feed_a_stream_in_order_across_restarts(spark, small_dir, scratch):
    log = tb.batch_losses(spark, small_dir)
    for _ in range(2):
        folder = slices.write_slices(log.repartition(4), scratch, "logged_at", "loss_id", 4)
    parts = [spark.read.schema(tb.SCHEMAS["batch_losses"]).parquet(f"{folder}/slice-{k:06d}") for k in range(1, 5)]
    rows = [sorted((r.logged_at, r.loss_id) for r in p.collect()) for p in parts]
    assert sum(rows, []) == sorted((r.logged_at, r.loss_id) for r in log.collect())
    assert max(map(len, rows)) - min(map(len, rows)) <= 1
    seen = []

    def take(batch, _):
        seen.append(sorted((r.logged_at, r.loss_id) for r in batch.collect()))
        if len(seen) == 2:
            raise RuntimeError("stopped")

    for _ in range(2):
        query = slices.read_slices(spark, folder, tb.SCHEMAS["batch_losses"]).writeStream.foreachBatch(take).option(
            "checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        except Exception as stopped:
            assert "stopped" in str(stopped)
    # The batch that failed comes again; all others come once, oldest first.
    assert seen[1] == seen[2]
    assert sum(seen[:1] + seen[2:], []) == sum(rows, [])


def test_restart_slices_list_every_row(spark, tiny_dir):
    got = slices.streaming_restart_slices(spark, tiny_dir, 3).groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in got} == {n: tb.read_table(spark, tiny_dir, n).count() for n in slices.ARRIVAL}
