"""Incremental versions of the ingestion and search jobs on Structured Streaming.

Every stream uses ``foreachBatch`` with outputs keyed by the micro-batch id:
a batch that is replayed after a failure overwrites exactly the folders it
wrote before, and the checkpoint's offset log makes a restart resume after the
last committed batch.  Together that gives each input row's output once,
however often the query is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet tables in ``folder`` matching ``file_glob``.

    A table may be one file or a folder of part files, new ones included.  The
    source expands a pattern at every trigger but lists a plain path as a
    folder, so a plain name becomes a pattern that matches only itself.
    """
    if not any(c in file_glob for c in "*?[{"):
        file_glob = f"{file_glob[:-1]}[{file_glob[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_glob}")


def batch_folder(root: str, epoch_id: int) -> str:
    """The output folder of one micro-batch."""
    return f"{root.rstrip('/')}/batch_id={epoch_id}"


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every committed micro-batch output below ``root`` (empty when none yet)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise
