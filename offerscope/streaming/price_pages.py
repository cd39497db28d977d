"""Azure and GCP catalog rows kept current as page captures land.

State lives in append-only folders keyed by micro-batch id, and the current
view is resolved when reading (merge on read):

* ``captures``: accepted captures, i.e. a URL's first capture or one newer
  than every earlier accepted capture of that URL.  Exact repeats are never
  accepted.
* ``frame_refs``: for every accepted GCP index page, the frame URLs it embeds.
* ``groups`` and ``rows``: rows are grouped by the page that holds their
  machines, an Azure page or a GCP frame.  When a batch touches a group, its
  rows are recomputed from the latest captures and written with the batch id;
  readers keep, per group, only the rows of its newest batch.

A frame's rows also depend on the index pages that embed it and on the GPU
frames beside it there, so a capture of any of these touches the group.  Frames
that land before their index page are kept and picked up when it arrives; a
frame under several index pages is still one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from offerscope.plans import azure, gcp
from offerscope.plans.pages import GCP_BASE_URL, CapturedPages
from offerscope.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA
from offerscope.sources import html_pages
from offerscope.streaming import batch_folder, file_stream, read_batches

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
REF_SCHEMA = T.StructType(
    [T.StructField("index_url", T.StringType()), T.StructField("frame_url", T.StringType())]
)
GROUP_SCHEMA = T.StructType([T.StructField("group_key", T.StringType())])
ROW_SCHEMA = T.StructType([T.StructField("group_key", T.StringType())] + list(CATALOG_SCHEMA.fields))


def _latest_before(log: DataFrame, epoch_id: int, inclusive: bool) -> DataFrame:
    upto = (F.col("batch_id") <= epoch_id) if inclusive else (F.col("batch_id") < epoch_id)
    return log.where(upto)


def _latest_per_url(captures: DataFrame) -> DataFrame:
    return captures.groupBy("url").agg(
        F.max_by(F.struct("provider", "html", "fetched_at"), "fetched_at").alias("c")
    ).select("url", "c.provider", "c.html", "c.fetched_at")


def _current_refs(refs: DataFrame) -> DataFrame:
    newest = refs.groupBy("index_url").agg(F.max("batch_id").alias("batch_id"))
    return refs.join(newest, ["index_url", "batch_id"]).select("index_url", "frame_url")


def process_batch(
    spark: SparkSession, batch: DataFrame, epoch_id: int, out_dir: str, base_url: str
) -> None:
    """Fold one micro-batch of page captures into the state folders."""
    captures_root = f"{out_dir}/captures"
    refs_root = f"{out_dir}/frame_refs"
    incoming = html_pages.latest_captures(batch.select(*PAGE_SCHEMA.names)).select(
        *PAGE_SCHEMA.names
    ).persist()
    touched = incoming.select("url")

    # 1. Accept captures newer than anything accepted before for the URL.
    earlier = _latest_before(read_batches(spark, captures_root, PAGE_SCHEMA), epoch_id, False)
    known = earlier.join(touched, "url", "left_semi").groupBy("url").agg(
        F.max("fetched_at").alias("known_at")
    )
    accepted = incoming.join(known, "url", "left").where(
        F.col("known_at").isNull() | (F.col("fetched_at") > F.col("known_at"))
    ).drop("known_at")
    accepted.write.mode("overwrite").parquet(batch_folder(captures_root, epoch_id))
    accepted = spark.read.parquet(batch_folder(captures_root, epoch_id))

    # 2. Frame references of accepted index pages (one NULL row marks a page without frames).
    index_pages = accepted.where(
        (F.col("provider") == "gcp") & F.col("html").contains(html_pages.ARTICLE_BODY_CLASS)
    )
    frames = CapturedPages(index_pages, base_url).frame_sections.select(
        F.col("url").alias("index_url"), "frame_url"
    )
    marker = accepted.where(F.col("provider") == "gcp").select(
        F.col("url").alias("index_url"), F.lit(None).cast("string").alias("frame_url")
    )
    frames.unionByName(marker).write.mode("overwrite").parquet(batch_folder(refs_root, epoch_id))

    ever = _latest_before(read_batches(spark, refs_root, REF_SCHEMA), epoch_id, True)
    refs = _current_refs(ever).where(F.col("frame_url").isNotNull())

    # 3. Groups touched by the batch: its own pages, and all frames that an accepted index page
    # embeds or embedded, or that share an index page with an accepted frame.
    landed = accepted.select("url")
    indexes = landed.unionByName(
        ever.join(landed.withColumnRenamed("url", "frame_url"), "frame_url").select(F.col("index_url").alias("url"))
    ).distinct()
    beside = ever.where(F.col("frame_url").isNotNull()).join(indexes.withColumnRenamed("url", "index_url"), "index_url")
    groups = landed.unionByName(beside.select(F.col("frame_url").alias("url"))).distinct()
    groups.withColumnRenamed("url", "group_key").write.mode("overwrite").parquet(
        batch_folder(f"{out_dir}/groups", epoch_id)
    )
    groups = spark.read.parquet(batch_folder(f"{out_dir}/groups", epoch_id))

    # 4. Latest captures of every page those groups need, then their rows.
    embedding = refs.join(groups.withColumnRenamed("group_key", "frame_url"), "frame_url").select("index_url").distinct()
    needed = (
        groups.select(F.col("group_key").alias("url"))
        .unionByName(embedding.select(F.col("index_url").alias("url")))
        .unionByName(refs.join(embedding, "index_url").select(F.col("frame_url").alias("url")))
        .distinct()
    )
    all_captures = _latest_before(read_batches(spark, captures_root, PAGE_SCHEMA), epoch_id, True)
    pages = _latest_per_url(all_captures.join(needed, "url", "left_semi"))
    captured = CapturedPages(pages, base_url)
    azure_rows = azure.azure_catalog(captured, keep_url=True).withColumnRenamed("url", "group_key")
    gcp_rows = gcp.GcpPrices(captured).catalog_by_page.withColumnRenamed("url", "group_key")
    rows = azure_rows.select("group_key", *CATALOG_COLUMNS).unionByName(
        gcp_rows.select("group_key", *CATALOG_COLUMNS)
    ).join(groups, "group_key", "left_semi")
    rows.write.mode("overwrite").parquet(batch_folder(f"{out_dir}/rows", epoch_id))
    incoming.unpersist()


def start(
    spark: SparkSession,
    source_folder: str,
    out_dir: str,
    file_glob: str = "*.parquet",
    base_url: str = GCP_BASE_URL,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream page captures from ``source_folder`` into the state below ``out_dir``."""
    source = file_stream(spark, source_folder, PAGE_SCHEMA, file_glob, max_files_per_trigger)

    def process(batch: DataFrame, epoch_id: int) -> None:
        process_batch(spark, batch, epoch_id, out_dir, base_url)

    writer = source.writeStream.foreachBatch(process).option(
        "checkpointLocation", f"{out_dir}/_progress"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_catalog(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current Azure and GCP rows: per page group, the rows of its newest batch."""
    groups = read_batches(spark, f"{out_dir}/groups", GROUP_SCHEMA)
    newest = groups.groupBy("group_key").agg(F.max("batch_id").alias("batch_id"))
    rows = read_batches(spark, f"{out_dir}/rows", ROW_SCHEMA)
    return rows.join(newest, ["group_key", "batch_id"]).select(*CATALOG_COLUMNS)
