"""Session helpers: where jobs may write."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store tables, checkpoints or streaming progress write below it,
    so every executor and a restarted driver see the same files.  The setting
    belongs to the deployment: on a cluster it must be set, and only a
    single-machine session without it gets a scratch folder of its own.
    Also makes it the context's checkpoint folder when none is set.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session has no shared storage to name; its own
        # scratch folder is shared by all of its tasks.
        path = tempfile.mkdtemp(prefix="offerscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/offerscope/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used where a derived table feeds several later steps: the table is
    computed exactly once, later scans prune columns and push filters into
    it, and its lineage ends at the written files, so a lost executor never
    sends Spark back to the raw inputs.
    """
    path = f"{run_dir(df.sparkSession, name)}/data"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def python_batches(spark: SparkSession, most: str) -> Iterator[None]:
    """Within this block, Python workers get their rows in batches of about ``most`` bytes.

    A worker holds a batch or two as they come, so with wide rows its memory
    follows the size of a batch.  A size that the session has set itself stays
    in force.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.unset(name)
