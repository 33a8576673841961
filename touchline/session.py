"""Session construction and the shared work folder.

Jobs that write intermediate tables or checkpoints put them under the folder
the cluster names in ``spark.checkpoint.dir``: a shared file system that every
executor can reach, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "touchline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution is on so that shuffles coalesce and skewed joins split
    at run time; time is UTC so dates and days never depend on the host.
    ``checkpoint_dir`` is only applied when the cluster has not set one.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        use_checkpoint_dir(spark, checkpoint_dir)
    return spark


def use_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Name ``path`` as the checkpoint folder of a session started without one
    (``spark.checkpoint.dir`` is fixed once the context runs)."""
    spark.sparkContext.setCheckpointDir(path)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (session or cluster setting).  Raises
    when ``required`` and no folder is configured.
    """
    path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if path and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if required:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir on the cluster "
            "or session before running jobs that write intermediate state")
    return None


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
