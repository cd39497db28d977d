"""Storing, replacing and refreshing provider partitions of the catalog."""

import glob
import json
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from offerscope import jobs
from offerscope.plans import catalog
from tests.frames import assert_same_rows


def _provider(df, name):
    return df.where(F.col("provider") == name)


def test_force_refresh_equals_build(spark, sf001):
    got = jobs.force_refresh_catalog(spark, sf001)
    files = spark.read.parquet(f"{sf001}/offer_files.parquet")
    pages = spark.read.parquet(f"{sf001}/price_pages.parquet")
    f, p = catalog.landed_until(files, pages, jobs.AS_OF)
    assert_same_rows(got, catalog.build_catalog(f, p).select(*got.columns))
