"""SparkSession construction and shared-storage settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC everywhere (timestamps in the data are
# UTC instants) and adaptive execution so that skewed keys and small
# shuffles are re-planned at run time.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # keep small shuffles spread over the cores: the stages after a shuffle
    # do the parsing and matching work, which is CPU-bound
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoint files of intermediate results are removed once unused
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "mercatus",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs of this package.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128-256 MB of the largest table.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stream state.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without
    the setting gets a private temporary folder; a cluster must name a
    shared folder, because executors can be lost and state has to survive.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="mercatus-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def checkpointed(df):
    """Materialise an intermediate result that several branches of a job reuse.

    The rows are written to the shared checkpoint folder and read back, so
    each consumer reads them instead of recomputing the whole lineage, and
    the plan of the job stays small. Lost executors are recovered from the
    written files rather than by recomputation.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    # computed once: the checkpoint writer reads the cached rows instead of
    # recomputing them, and the cache is dropped once the files exist
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under ``spark.checkpoint.dir`` and read it back.

    Several branches of a job then share the rows without computing them
    again, numbered rows keep their numbers, and a lost executor costs only a
    reread. The folder is new in every run.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
