"""Where jobs keep the tables, checkpoints and logs they write.

The folder is the one named by ``spark.checkpoint.dir``, which on a cluster
must be shared by the driver and every executor. A session on a single machine
that names none gets a temporary folder of its own; a cluster session that
names none is refused, since each executor would write to its own disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write under, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        context = spark.sparkContext._jsc.sc()
        if context.getCheckpointDir().isEmpty():
            if not context.isLocal():
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridgeline-"))
        root = context.getCheckpointDir().get()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one job run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(frame, name: str):
    """The frame as a Parquet table under the work root, read back: its lineage ends there."""
    folder = fresh_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
