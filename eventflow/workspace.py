"""Where jobs keep checkpoints and the tables they write.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Each run takes a fresh subfolder, so reruns
never collide and nothing a run did not make is ever removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _configured(spark: SparkSession) -> str | None:
    folder = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    return folder or None


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings.

    A session with a ``local`` master and no folder set (a laptop or a test
    run, where the one machine is the whole cluster) is given a fresh
    scratch folder. Any other session must name one.
    """
    folder = _configured(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/eventflow-runs/{job}-{uuid.uuid4().hex[:12]}"
