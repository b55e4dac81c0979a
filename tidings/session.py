"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC timestamps, adaptive execution
# (partition coalescing and skew-join splitting at runtime), Arrow for the
# few Python stages, and removal of a reliable checkpoint's files once the
# DataFrame that wrote them is gone.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def work_partitions(spark: SparkSession) -> int:
    """Partitions for a CPU-bound per-row stage: the larger of the cluster's
    cores and the configured shuffle partitions (sized for the data)."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores before CPU-bound Python work,
    but only when it has fewer partitions than cores.

    A scan of one large row group yields a single task however many cores
    there are; a scan of a large table is already wide, keeps its
    partitioning and costs no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def build_session(master: str | None = None, app_name: str = "tidings", **conf) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and job outputs that must survive
    lost executors live below it.  The setting belongs to the cluster, so a
    missing value is an error rather than a silent local default.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for checkpoints")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable output folder for ``job`` over ``data_dir`` below the shared checkpoint folder."""
    tag = xxhash.xxh64_hexdigest(data_dir.rstrip("/").encode("utf-8"))
    return f"{checkpoint_root(spark)}/tidings/{job}/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root
