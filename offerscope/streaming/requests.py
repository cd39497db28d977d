"""Search requests answered continuously against the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from offerscope.operators.batch import BatchSearch, invalid_requests, ranked_offers
from offerscope.session import materialize
from offerscope.streaming import batch_folder, file_stream, read_batches

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("cpus", T.IntegerType()),
        T.StructField("ram_gb", T.IntegerType()),
        T.StructField("gpus", T.IntegerType()),
        T.StructField("gpu_ram_gb", T.IntegerType()),
        T.StructField("spot", T.BooleanType()),
        T.StructField("include_unknown_price", T.BooleanType()),
        T.StructField("providers", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("provider", T.StringType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("price", T.DecimalType(18, 10)),
    ]
)

REJECT_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("providers", T.StringType())]
)


def start(
    spark: SparkSession,
    catalog: DataFrame,
    source_folder: str,
    out_dir: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Answer each micro-batch of requests; results and rejects keyed by batch id.

    Requests are answered whenever they arrive: there is no watermark, since
    a late request needs no state, only an answer.  The catalog is ranked
    within its spec groups once, as a written table, and every micro-batch
    keeps only the ranks its requests can reach.
    """
    source = file_stream(spark, source_folder, REQUEST_SCHEMA, file_glob, max_files_per_trigger)
    ranked = materialize(ranked_offers(catalog), "ranked_offers")

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        BatchSearch(catalog, batch, ranked=ranked).results().write.mode("overwrite").parquet(
            batch_folder(f"{out_dir}/results", epoch_id)
        )
        invalid_requests(batch).write.mode("overwrite").parquet(
            batch_folder(f"{out_dir}/rejects", epoch_id)
        )
        batch.unpersist()

    writer = source.writeStream.foreachBatch(process).option(
        "checkpointLocation", f"{out_dir}/_progress"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/results", RESULT_SCHEMA).drop("batch_id")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rejects", REJECT_SCHEMA).drop("batch_id")
