"""Where jobs put the tables they write when the caller gives no output root.

Written tables live under the shared folder that the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder, so runs never
overwrite each other and returned DataFrames keep their files. Only a local
session without that setting (tests, a laptop) gets a private folder, which
is then registered as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session lacks one."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder that every executor shares"
        )
    root = tempfile.mkdtemp(prefix="cinelake-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/cinelake/{purpose}-{uuid.uuid4().hex[:12]}"
