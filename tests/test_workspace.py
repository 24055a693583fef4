"""Where jobs write when the caller gives no output root."""

from __future__ import annotations

from cinelake import workspace


def test_runs_write_under_the_session_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert workspace.shared_root(spark) == root.rstrip("/")
    a = workspace.fresh_dir(spark, "job")
    b = workspace.fresh_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/cinelake/job-")
    assert workspace.ensure_checkpoint_dir(spark) == root.rstrip("/")
    assert spark.sparkContext.getCheckpointDir()
