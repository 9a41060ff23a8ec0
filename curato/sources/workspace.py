"""Shared working folders for jobs that write tables.

Jobs that need somewhere to put output roots or lineage-cutting tables use
the folder the session names in ``spark.checkpoint.dir``: on a cluster that
is shared storage every executor can reach.  Only a local session with no
checkpoint folder gets a fresh temporary one, so tests and laptop runs work
without setup.  Every run takes a new, uniquely named subfolder, so one
run never touches another run's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="curato-checkpoints-")
        sc.setCheckpointDir(local)
        return (sc.getCheckpointDir() or local).rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder on shared storage; curation jobs keep their "
        "working tables there"
    )


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root (created by the first write)."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
