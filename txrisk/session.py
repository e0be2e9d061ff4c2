"""Shared folders for materialised intermediate tables, models and streams.

Jobs cut lineage and keep their outputs under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster.  Only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="txrisk-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/txrisk-work/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where a plan reads one intermediate result twice and both readings
    must see identical rows (for example partition-derived range ids), and so
    that a lost executor only recomputes from the checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
