"""Pages are parsed a few at a time, however many arrive together."""

import datetime

import pyarrow as pa

from pyspark.sql import functions as F

from offerscope.plans.pages import CapturedPages
from offerscope.sources import html_pages


def test_records_are_handed_on_before_the_next_pages_are_parsed():
    # Made-up pages, each a table of 2,000 cells.
    page = "<table>" + '<tr><td title="a name">0123456789</td></tr>' * 2000 + "</table>"
    n = 100
    batch = pa.RecordBatch.from_pydict({
        "url": [f"u{i}" for i in range(n)],
        "provider": ["azure"] * n,
        "html": [page] * (n - 1) + [None],
        "fetched_at": [datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)] * n,
        "copies": [1] * n,
        "changed": [False] * n,
    })
    found = list(html_pages._parse_batches(iter([batch])))
    most = 2001 * (html_pages.CHARACTERS_AT_ONCE // len(page) + 1)
    assert max(b.num_rows for b in found) <= most < 2001 * n / 2
    records = pa.Table.from_batches(found)
    assert records.num_rows == 2001 * (n - 1) + 1
    assert set(records["url"].to_pylist()) == {f"u{i}" for i in range(n)}
    cell = records.slice(1, 1).to_pylist()[0]
    assert (cell["record"], cell["text"], cell["attrs"]) == ("cell", "0123456789", [("title", "a name")])


def test_workers_get_a_few_megabytes_of_pages_at_a_time(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"pages": [batch.num_rows], "bytes": [batch.nbytes]})

    monkeypatch.setattr(html_pages, "parse_pages", lambda latest: latest.coalesce(1).mapInArrow(sizes, "pages long, bytes long"))
    # Made-up pages of 100,000 characters, 20 MB in all.
    pages = spark.range(200).select(
        F.format_string("https://azure-prices.example/%d", "id").alias("url"),
        F.lit("azure").alias("provider"),
        F.repeat(F.lit("0123456789"), F.lit(10_000)).alias("html"),
        F.lit(datetime.datetime(2026, 1, 1)).alias("fetched_at"),
    )
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    found = CapturedPages(pages).parsed.collect()
    assert sum(r.pages for r in found) == 200
    assert max(r.bytes for r in found) < 5_000_000
    assert spark.conf.get(setting, None) == before
