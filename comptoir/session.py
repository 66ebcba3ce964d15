"""Where jobs put the files they write when the caller gives no explicit location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares between driver and executors.

    It is the session's checkpoint directory (``spark.checkpoint.dir``); every executor can
    reach it, so exports and lineage-cutting tables written under it survive the loss of any
    single machine. A session running in local mode without one (one machine, nothing to
    share) gets a new temporary folder as its checkpoint directory; a cluster session must
    name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            # Sessions without a local SparkContext (Spark Connect) only expose the setting.
            folder = None
    if not folder and spark.conf.get("spark.master", "").startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="comptoir-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a location all executors can reach, "
            "or pass explicit output paths"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
