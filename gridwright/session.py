"""Session helpers: a local session for tests and tools, and the shared folder for written tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "gridwright",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with AQE on and the web UI off."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC"))
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for written tables: the session's checkpoint directory.

    On a cluster `spark.checkpoint.dir` must name a shared filesystem folder.  When it is
    unset and the session runs in local mode, a fresh folder is made and set, so tests
    and local runs work; on a cluster an unset directory is an error.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridwright-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")
