"""Where jobs keep what they write: sinks, reject tables, progress logs and checkpoints.

Everything lives under the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor and the driver can reach it, and it outlives lost executors). Each run
takes a fresh sub-folder, so a job never removes or overwrites what another run wrote.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails when the session names none."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # A single-machine session: its local disk is shared by the driver and every task.
        path = tempfile.mkdtemp(prefix="logferry-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: jobs that write sinks, reject tables or "
            "progress need a shared folder that survives lost executors"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder and return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/logferry/{job}/{uuid.uuid4().hex}"


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table that earlier runs appended to at ``path``; empty if none has written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder (reliable, survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
