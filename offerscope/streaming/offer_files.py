"""AWS catalog rows built incrementally as offer documents land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from offerscope.plans.aws import AwsIngest
from offerscope.streaming import batch_folder, file_stream, read_batches

OFFER_FILES_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def start(
    spark: SparkSession,
    source_folder: str,
    out_dir: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream landed offer files into ``out_dir/catalog`` and ``out_dir/quarantine``.

    A document is one input row, so its catalog rows are written together
    by the micro-batch that reads it and are never revised.  Documents that
    do not parse go to the quarantine folder of the same batch.
    """
    source = file_stream(spark, source_folder, OFFER_FILES_SCHEMA, file_glob, max_files_per_trigger)

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        ingest = AwsIngest(batch)
        ingest.catalog_with_keys.write.mode("overwrite").parquet(
            batch_folder(f"{out_dir}/catalog", epoch_id)
        )
        ingest.quarantine.write.mode("overwrite").parquet(
            batch_folder(f"{out_dir}/quarantine", epoch_id)
        )
        batch.unpersist()

    writer = source.writeStream.foreachBatch(process).option(
        "checkpointLocation", f"{out_dir}/_progress"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_catalog(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All AWS rows the stream has committed so far."""
    return read_batches(spark, f"{out_dir}/catalog", schema).drop("batch_id")
