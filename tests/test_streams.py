"""Streams give exactly the batch results, also when stopped and restarted."""

import glob
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from offerscope import jobs
from offerscope.plans.aws import aws_catalog
from offerscope.streaming import offer_files as offer_files_stream
from offerscope.streaming import price_pages as pages_stream
from offerscope.streaming import requests as requests_stream
from tests.frames import assert_same_rows


def _parts(df, order, parts):
    """Split ``df`` into ``parts`` single-file Parquet parts following ``order``."""
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    files = []
    for i in range(1, parts + 1):
        folder = f"{scratch}/p{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        files.append(glob.glob(f"{folder}/*.parquet")[0])
    return files


def _land(files, landing):
    for i, f in enumerate(files):
        shutil.copy(f, f"{landing}/part-{i:03d}.parquet")


def _two_runs(files, start):
    """Land half the parts and run; then land the rest and restart from the checkpoint."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = len(files) // 2
    _land(files[:half], landing)
    start(landing).awaitTermination()
    for i, f in enumerate(files[half:], start=half):
        shutil.copy(f, f"{landing}/part-{i:03d}.parquet")
    start(landing).awaitTermination()


def test_offer_file_stream_equals_batch(spark, sf001):
    offer_files = spark.read.parquet(f"{sf001}/offer_files.parquet")
    files = _parts(offer_files, [F.col("landed_at").desc()], 3)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    _two_runs(files, lambda landing: offer_files_stream.start(spark, landing, out, max_files_per_trigger=1))
    expected = aws_catalog(offer_files)
    got = offer_files_stream.read_catalog(spark, out, expected.schema)
    assert_same_rows(got, expected)


def test_request_stream_equals_batch(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/search_requests.parquet")
    offers = spark.read.parquet(f"{sf001}/offers.parquet")
    files = _parts(requests, [F.col("submitted_at").desc()], 4)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    _two_runs(
        files,
        lambda landing: requests_stream.start(spark, offers, landing, out, max_files_per_trigger=1),
    )
    assert_same_rows(requests_stream.read_results(spark, out), jobs.batch_search(spark, sf001))
    assert_same_rows(requests_stream.read_rejects(spark, out), jobs.invalid_requests(spark, sf001))


def test_page_stream_equals_batch(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/price_pages.parquet")
    # Newest captures first: frames and re-captures land before what they replace.
    files = _parts(pages, [F.col("fetched_at").desc(), F.col("url")], 6)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    _two_runs(files, lambda landing: pages_stream.start(spark, landing, out, max_files_per_trigger=1))
    expected = jobs.azure_catalog(spark, sf001).unionByName(jobs.gcp_catalog(spark, sf001))
    assert_same_rows(pages_stream.read_catalog(spark, out), expected)
