"""The whole catalog: building it from landed inputs and refreshing stale providers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.operators.freshness import MAX_AGE, stale_providers, utc_timestamp
from offerscope.plans import azure, gcp
from offerscope.plans.aws import AwsIngest
from offerscope.plans.pages import CapturedPages
from offerscope.schemas import CATALOG_COLUMNS, PROVIDERS
from offerscope.sources import store


def provider_parts(offer_files: DataFrame, price_pages: DataFrame) -> dict[str, DataFrame]:
    """Each provider's catalog rows from the landed inputs, default parameters."""
    pages = CapturedPages(price_pages)
    return {
        "AWS": AwsIngest(offer_files).catalog,
        "AZURE": azure.azure_catalog(pages).select(*CATALOG_COLUMNS),
        "GCP": gcp.GcpPrices(pages).catalog.select(*CATALOG_COLUMNS),
    }


def build_catalog(
    offer_files: DataFrame, price_pages: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """All catalog rows of the chosen providers, stacked by column name, repeats kept."""
    parts = provider_parts(offer_files, price_pages)
    out = None
    for p in providers:
        out = parts[p] if out is None else out.unionByName(parts[p])
    return out


def landed_until(offer_files: DataFrame, price_pages: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Only inputs that had landed by ``as_of``."""
    cutoff = utc_timestamp(as_of)
    return (
        offer_files.where(F.col("landed_at") <= cutoff),
        price_pages.where(F.col("fetched_at") <= cutoff),
    )


def refresh(
    spark: SparkSession,
    store_path: str,
    offer_files: DataFrame,
    price_pages: DataFrame,
    as_of: str | dt.datetime,
    max_age: dt.timedelta = MAX_AGE,
    force: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the stale (or forced) providers of the stored catalog and return it.

    The staleness check reads the store first; only then are the rebuilt
    providers' folders replaced with rows built from inputs landed by
    ``as_of``.  Fresh providers' files stay as they are.  The returned frame
    reads the store afterwards, so it is the new catalog.
    """
    stored = store.read_catalog(spark, store_path)
    # A handful of rows: one per provider.
    stale = {r["provider"] for r in stale_providers(stored, as_of, PROVIDERS, max_age).collect() if r["stale"]}
    rebuild = [p for p in PROVIDERS if p in stale or p in set(force)]
    if rebuild:
        files, pages = landed_until(offer_files, price_pages, as_of)
        store.replace_providers(build_catalog(files, pages, rebuild), store_path, rebuild)
    return store.read_catalog(spark, store_path)
