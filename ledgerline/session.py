"""Where jobs keep checkpoints and intermediate tables.

Streaming checkpoints and written intermediate tables must live in a folder every
executor and a restarted driver can reach. The cluster names it in
``spark.checkpoint.dir``; it is read from the session. Only a local session without the
setting gets a fresh temporary folder, so a single machine can run every job too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = spark_context(spark)
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="ledgerline-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir().rstrip("/")


def spark_context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


class RunFolders:
    """Fresh, uniquely named output and checkpoint folders for one run of a job."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        base = (root or shared_dir(spark)).rstrip("/")
        self.root = f"{base}/ledgerline/{job}-{uuid.uuid4().hex[:12]}"
        self.spark = spark

    def output(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def input(self, name: str) -> str:
        return f"{self.root}/in/{name}"

    def remove(self) -> None:
        """Delete this run's folders, whose name no other run has."""
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
