"""Named jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the input tables
(``offers.parquet``, ``search_requests.parquet``, ``offer_files.parquet``,
``price_pages.parquet``, ``accelerators.parquet``, ``cpu_rate_cards.parquet``,
``gpu_rate_cards.parquet``) and returns a DataFrame.  Jobs that store tables
write below the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.operators import batch as batch_ops
from offerscope.operators import configure, fleet, freshness, frontier, review, search, watch
from offerscope.functions.lookups import GCP_REGION_CODES
from offerscope.operators.price_changes import price_changes
from offerscope.plans import aws, azure, catalog, gcp
from offerscope.plans.commitments import commitment_prices as prices_under_commitment
from offerscope.plans.pages import CapturedPages
from offerscope.plans.storage import storage_prices as current_storage_prices
from offerscope.schemas import PROVIDERS
from offerscope.session import run_dir
from offerscope.sources import offer_documents, store
from offerscope.streaming import offer_files as offer_files_stream
from offerscope.streaming import price_pages as pages_stream
from offerscope.streaming import requests as requests_stream

AS_OF = "2026-04-01 00:00:00"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- single search


def search_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cheapest offers with at least 4 CPUs and 8 GB (the default request)."""
    return search.search(table(spark, data_dir, "offers"))


def search_gpu_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cheapest offers with 8 CPUs, 32 GB, one GPU and 16 GB of GPU memory."""
    return search.search(table(spark, data_dir, "offers"), cpus=8, ram_gb=32, gpus=1, gpu_ram_gb=16)


def search_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cheapest spot offers with at least 8 CPUs."""
    return search.search(table(spark, data_dir, "offers"), cpus=8, spot=True)


def search_selected_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default search with 8 CPUs over a loosely typed provider list."""
    return search.search(table(spark, data_dir, "offers"), cpus=8, providers=" Azure , gcp ")


def search_include_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """AWS offers keeping unknown and zero prices (zero first, unknown last)."""
    return search.search(table(spark, data_dir, "offers"), providers="aws", include_unknown_price=True)


def search_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default search with the historic quirks, for comparison with old results."""
    return search.search(table(spark, data_dir, "offers"), legacy=True)


def search_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer meeting the default request, ranked, without a result limit."""
    return search.search(table(spark, data_dir, "offers"), n=None)


def search_verbose(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default search returning every catalog column."""
    return search.search(table(spark, data_dir, "offers"), verbose=True)


def cheapest_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cheapest offers of each provider meeting the default request."""
    return search.cheapest_per_provider(table(spark, data_dir, "offers"))


def price_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offers worth buying in each region: no other there is better on price and sizes."""
    return frontier.price_frontier(table(spark, data_dir, "offers"))


def cheapest_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every machine would cost elsewhere: each other provider's cheapest offer at least as large."""
    return frontier.cheapest_alternatives(table(spark, data_dir, "offers"))


# ---------------------------------------------------------------- batch search


def invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that name providers the catalog does not know."""
    return batch_ops.invalid_requests(table(spark, data_dir, "search_requests"))


def _batch(spark: SparkSession, data_dir: str, legacy: bool = False) -> batch_ops.BatchSearch:
    return batch_ops.BatchSearch(
        table(spark, data_dir, "offers"), table(spark, data_dir, "search_requests"), legacy
    )


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest offers for every valid request of the request table."""
    return _batch(spark, data_dir).results()


def batch_search_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table answered with the historic quirks."""
    return _batch(spark, data_dir, legacy=True).results()


def batch_search_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request answered within each region of the catalog."""
    offers = table(spark, data_dir, "offers").where("region is not null")
    return batch_ops.BatchSearch(offers, table(spark, data_dir, "search_requests"), by=("region",)).results()


def batch_cheapest_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every valid request, the cheapest offers of each provider."""
    return _batch(spark, data_dir).per_provider()


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests that no offer satisfies."""
    return _batch(spark, data_dir).unmatched()


def fleet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every valid request, groups of identical machines that reach its size together."""
    return fleet.fleet_options(table(spark, data_dir, "offers"), table(spark, data_dir, "search_requests"))


def price_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request's cheapest price when it was submitted, and each change since."""
    return watch.price_watch(*(table(spark, data_dir, name) for name in ("search_requests", "offers", "offer_price_log")))


# ---------------------------------------------------------------- configurations


def gpu_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """One priced GPU option per region, model and allowed card count."""
    return configure.gpu_options(table(spark, data_dir, "accelerators"))


def gpu_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored GPU-capable GCP machines with every GPU option of their region."""
    return configure.gpu_bundles(
        table(spark, data_dir, "offers"), table(spark, data_dir, "accelerators")
    )


def quote_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build-to-order quotes for every request from the stored rate cards."""
    return configure.quote_custom(
        table(spark, data_dir, "search_requests"),
        table(spark, data_dir, "cpu_rate_cards"),
        table(spark, data_dir, "gpu_rate_cards"),
    )


def custom_vs_fixed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request: the cheapest catalog price and the cheapest adequate quote."""
    fixed = _batch(spark, data_dir).cheapest()
    custom = configure.cheapest_quotes(
        fixed, table(spark, data_dir, "cpu_rate_cards"), table(spark, data_dir, "gpu_rate_cards"), keep=("cheapest_fixed",)
    )
    return custom.select(
        "request_id",
        F.col("cheapest_fixed").cast("decimal(18,10)").alias("cheapest_fixed"),
        F.col("price_hr").alias("cheapest_custom"),
    )


# ---------------------------------------------------------------- catalog review


def catalog_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored offer and value that ingestion could not read."""
    return table(spark, data_dir, "offers").select(
        "provider", "offer_id", "name", F.explode("parse_errors").alias("error")
    )


def stale_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers whose stored rows are seven days old or older on the refresh date."""
    return freshness.stale_providers(table(spark, data_dir, "offers"), AS_OF)


# ---------------------------------------------------------------- AWS documents


def read_offer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed offer documents parse, with their product and priced-SKU counts."""
    docs = offer_documents.parse_documents(table(spark, data_dir, "offer_files"))
    return offer_documents.document_summary(docs)


def offer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parsed document and product, with the attributes the catalog uses."""
    docs = offer_documents.parse_documents(table(spark, data_dir, "offer_files"))
    return offer_documents.products(docs)


def offer_price_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parsed document, on-demand SKU, term and price dimension."""
    docs = offer_documents.parse_documents(table(spark, data_dir, "offer_files"))
    return offer_documents.price_dimensions(docs)


def duplicate_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs with more than one on-demand price dimension in a document."""
    docs = offer_documents.parse_documents(table(spark, data_dir, "offer_files"))
    return offer_documents.duplicate_skus(docs)


def aws_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """AWS catalog rows from every landed offer document."""
    return aws.aws_catalog(table(spark, data_dir, "offer_files"))


def storage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current storage prices per location, usage type and unit."""
    return current_storage_prices(table(spark, data_dir, "offer_files"))


def commitment_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines' hourly prices under one- and three-year commitments, beside their on-demand price."""
    return prices_under_commitment(table(spark, data_dir, "offer_files"), _pages(spark, data_dir))


# ---------------------------------------------------------------- captured pages


def _pages(spark: SparkSession, data_dir: str) -> CapturedPages:
    return CapturedPages(table(spark, data_dir, "price_pages"))


def latest_page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest capture of every page URL, with its number of landed rows."""
    return _pages(spark, data_dir).capture_report


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table cell of the latest page captures."""
    return _pages(spark, data_dir).table_cells


def page_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered article-body children of the GCP index pages."""
    return _pages(spark, data_dir).of("gcp").sections


def frame_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedded price frames with their heading and kind."""
    return _pages(spark, data_dir).of("gcp").frame_sections


def resolve_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame references paired with their captured frame page."""
    return _pages(spark, data_dir).of("gcp").resolved_frames


def pricing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that hold machine prices, with their kind."""
    return _pages(spark, data_dir).pricing_tables


def azure_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled Azure table cells resolved to their us-east value."""
    return azure.azure_table_rows(_pages(spark, data_dir))


def azure_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Azure catalog rows for us-east."""
    return azure.azure_catalog(_pages(spark, data_dir))


def azure_catalog_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Azure catalog rows for every region priced on each page."""
    return azure.azure_catalog(_pages(spark, data_dir), regions=None)


def gcp_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled GCP frame rows for us-east1, row spans folded into value lists."""
    return _pages(spark, data_dir).of("gcp").gcp_rows(["us-east1"]).select(
        "url", "row_idx", "title", "region", "values"
    )


def gcp_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """GCP predefined machines available in us-east1."""
    return gcp.GcpPrices(_pages(spark, data_dir)).machines


def gcp_machines_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """GCP predefined machines for all 24 regions in one pass."""
    return gcp.GcpPrices(_pages(spark, data_dir), regions=list(GCP_REGION_CODES)).machines


def gcp_page_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """n1 machines of each GCP price list with every GPU option of the same list."""
    return gcp.GcpPrices(_pages(spark, data_dir)).bundles


def gcp_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """GCP catalog rows: predefined machines plus their GPU bundles."""
    return gcp.GcpPrices(_pages(spark, data_dir)).catalog


def gcp_cpu_rate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build-to-order CPU and memory rates scraped from custom-machine frames."""
    return gcp.GcpPrices(_pages(spark, data_dir)).cpu_rate_cards


def gcp_gpu_rate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card GPU rates scraped from GPU frames."""
    return gcp.GcpPrices(_pages(spark, data_dir)).gpu_rate_cards


def quote_custom_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build-to-order quotes for every request from rates scraped out of GCP frames."""
    return configure.quote_custom(table(spark, data_dir, "search_requests"), *_page_cards(spark, data_dir), PAGE_CARD_KEYS)


def cheapest_quote_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's cheapest adequate build-to-order quote, from rates scraped out of GCP frames."""
    return configure.cheapest_quotes(
        table(spark, data_dir, "search_requests"), *_page_cards(spark, data_dir), PAGE_CARD_KEYS
    )


PAGE_CARD_KEYS = ("url", "region")


def _page_cards(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """CPU cards by frame page, and for each such page the GPU cards listed beside it."""
    prices = gcp.GcpPrices(_pages(spark, data_dir))
    gpu_cards = prices.gpu_rate_cards.withColumnRenamed("url", "gpu_url")
    return prices.cpu_rate_cards, gpu_cards.join(prices.gpu_pages_beside("custom"), "gpu_url").drop("gpu_url")


# ---------------------------------------------------------------- whole catalog


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalog from every landed document and page."""
    return catalog.build_catalog(
        table(spark, data_dir, "offer_files"), table(spark, data_dir, "price_pages")
    )


def _seeded_store(spark: SparkSession, data_dir: str, job: str) -> str:
    """A new store below the shared folder holding the stored offers table."""
    path = f"{run_dir(spark, job)}/catalog"
    store.write_catalog(table(spark, data_dir, "offers"), path)
    return path


def _refresh(spark: SparkSession, data_dir: str, job: str, force=()) -> DataFrame:
    path = _seeded_store(spark, data_dir, job)
    return catalog.refresh(
        spark,
        path,
        table(spark, data_dir, "offer_files"),
        table(spark, data_dir, "price_pages"),
        AS_OF,
        force=force,
    )


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored catalog with its stale providers rebuilt from landed inputs."""
    return _refresh(spark, data_dir, "refresh_catalog")


def force_refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored catalog with every provider rebuilt from landed inputs."""
    return _refresh(spark, data_dir, "force_refresh_catalog", force=PROVIDERS)


def refresh_then_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stale providers, then answer the default search from the new store."""
    return search.search(_refresh(spark, data_dir, "refresh_then_search"))


def refresh_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a full rebuild would add, remove or reprice in the stored catalog, which stays as it is."""
    landed = catalog.landed_until(table(spark, data_dir, "offer_files"), table(spark, data_dir, "price_pages"), AS_OF)
    return review.catalog_changes(table(spark, data_dir, "offers"), catalog.build_catalog(*landed))


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the offers by provider, then replace the AZURE rows with fresh Azure rows."""
    path = _seeded_store(spark, data_dir, "publish_catalog")
    store.replace_providers(azure.azure_catalog(_pages(spark, data_dir)), path, ["AZURE"])
    return store.read_catalog(spark, path)


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch search results written as a CSV folder with a header, read back."""
    result = batch_search(spark, data_dir)
    path = f"{run_dir(spark, 'export_results_csv')}/results"
    store.export_csv(result, path)
    return store.read_csv(spark, path, result.schema)


def export_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch search results written as JSON Lines with nulls kept, read back."""
    result = batch_search(spark, data_dir)
    path = f"{run_dir(spark, 'export_results_json')}/results"
    store.export_json(result, path)
    return store.read_json(spark, path, result.schema)


def catalog_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored offers whose price moved from one catalog refresh to the next."""
    return price_changes(table(spark, data_dir, "offer_price_log"))


# ---------------------------------------------------------------- streams


def stream_offer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """AWS catalog rows built by a restartable stream over the landed offer files."""
    out = run_dir(spark, "stream_offer_files")
    query = offer_files_stream.start(spark, data_dir, out, file_glob="offer_files.parquet")
    query.awaitTermination()
    empty = spark.createDataFrame([], offer_files_stream.OFFER_FILES_SCHEMA)
    return offer_files_stream.read_catalog(spark, out, aws.aws_catalog(empty).schema)


def stream_batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-search answers produced by a restartable stream over the request table."""
    out = run_dir(spark, "stream_batch_search")
    query = requests_stream.start(
        spark, table(spark, data_dir, "offers"), data_dir, out, file_glob="search_requests.parquet"
    )
    query.awaitTermination()
    return requests_stream.read_results(spark, out)


def stream_price_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Azure and GCP catalog rows kept current by a restartable stream over page captures."""
    out = run_dir(spark, "stream_price_pages")
    query = pages_stream.start(spark, data_dir, out, file_glob="price_pages.parquet")
    query.awaitTermination()
    return pages_stream.read_catalog(spark, out)


def offer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed offer documents whose body does not parse, kept whole for review."""
    return aws.AwsIngest(table(spark, data_dir, "offer_files")).quarantine
