"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time and splits skewed join
# partitions, which matters for the placeholder customer's huge history.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming de-duplication keeps one state entry per distinct row (no
    # watermark may drop late rows); RocksDB keeps that state on local disk
    # instead of the executor heap. A checkpoint stays tied to the provider it
    # was started with.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # No web server unless the caller asks for one.
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lendsight", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in
    ``spark.checkpoint.dir``; intermediate tables and stream progress go there."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        # A single-machine session (tests, a laptop): its own disk is shared by
        # all of its executor threads, so a fresh local folder is safe here.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendsight-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all "
            "executors (for example an object-store prefix) before running the jobs"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for one run's intermediate tables inside the shared folder."""
    return f"{shared_work_dir(spark)}/lendsight-{label}-{uuid.uuid4().hex[:12]}"
