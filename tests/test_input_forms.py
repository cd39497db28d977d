"""Valid and invalid forms of the landed inputs, written by hand, with the rows they must give."""

import datetime as dt
import json
import shutil
import tempfile
from decimal import Decimal

import pytest

from offerscope import jobs
from offerscope.operators import configure
from offerscope.plans.gcp import GcpPrices
from offerscope.plans.pages import CapturedPages
from offerscope.plans.storage import storage_prices
from offerscope.streaming import price_pages as pages_stream
from offerscope.sources import offer_documents
from tests.frames import assert_same_rows

NOW = dt.datetime(2026, 3, 1)
PAGE = "url string, provider string, html string, fetched_at timestamp"

BODIES = {
    '{"products":{}} trailing': None,
    '{"products":{}}{"products":{}}': None,
    '{"products":{}}]trailing': None,
    '{"products":{}},{"products":{}}': None,
    "{'products':{}}": None,
    '{"products":NaN}': None,
    '{"products":{"a":': None,
    "[1]": None,
    "null": None,
    "": None,
    "{}": 0,
    '{"products":[]}': 0,
    ' {"products":{"a":{"sku":"a"}}}\n': 1,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_one_whole_json_object_parses(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        files = spark.createDataFrame([(body, "p", "r", NOW, body) for body in BODIES],
                                      "doc_id string, source_path string, region_code string, landed_at timestamp, body string")
        rows = offer_documents.document_summary(offer_documents.parse_documents(files)).collect()
        assert {r.doc_id: r.products for r in rows} == BODIES
        assert {r.doc_id for r in rows if r.parsed} == {b for b, n in BODIES.items() if n is not None}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def azure_page(spark, html):
    url = "https://azure-prices.example/captures/1/pricing/details/virtual-machines/linux/"
    return CapturedPages(spark.createDataFrame([(url, "azure", html, NOW)], PAGE))


AZURE = """<TABLE><TR><TH>Instance</TH><TH>vCPU(s)</TH><TH>RAM</TH><TH>Pay as you go
*</TH></TR><TR><TD>D2</TD><TD>2</TD><TD>8 GiB</TD>
<TD><span data-amount='{"regional":{"us-east":0.0960,"us-west":0.00001}}'>$-</span>
<b data-amount='{"regional":{"uk-south":1}}'>$-</b></TD></TR></TABLE>"""


def test_azure_prices_are_read_as_written(spark):
    rows = azure_page(spark, AZURE).azure_rows(["us-east", "us-west"]).where("title like 'Pay%'").collect()
    assert {(r.title, r.region, r.value) for r in rows} == {
        ("Pay as you go", "us-east", "0.0960"), ("Pay as you go", "us-west", "0.00001")
    }


def test_every_price_attribute_names_regions(spark):
    rows = azure_page(spark, AZURE).azure_rows(None).select("region").distinct().collect()
    assert {r.region for r in rows} == {"us-east", "us-west", "uk-south"}


def test_a_cell_holds_the_text_of_tables_in_it(spark):
    html = "<table><tr><td>a <table><tr><td>b</table> c</td></tr></table>"
    rows = azure_page(spark, html).table_cells.collect()
    assert {(r.table_idx, r.text) for r in rows} == {(0, "a b c"), (1, "b")}


def test_row_spans_of_titles_cover_no_data_row(spark):
    html = "<table><tr><th rowspan=2>Machine type<th>Memory<tr><td>n1<td>1GB<tr><td rowspan=2>n2<td>2GB<tr><td>3GB</table>"
    page = CapturedPages(spark.createDataFrame([("https://gcp-prices.example/f", "gcp", html, NOW)], PAGE))
    covered = {(r.row_idx, r.row_covered) for r in page.parsed.where("record = 'cell'").collect()}
    assert covered == {(0, False), (1, False), (2, False), (3, True)}


@pytest.mark.parametrize("job, name", [("stream_offer_files", "offer_files"), ("stream_batch_search", "search_requests")])
def test_streams_read_tables_of_many_files(spark, sf0001, job, name):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(f"{sf0001}/offers.parquet", folder)
    spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    batch = {"stream_offer_files": jobs.aws_catalog, "stream_batch_search": jobs.batch_search}[job]
    expected = batch(spark, folder)
    assert expected.count() > 0
    assert_same_rows(getattr(jobs, job)(spark, folder), expected)


def test_cards_above_the_broadcast_limit_give_the_same_quotes(spark, sf0001, monkeypatch):
    expected = jobs.quote_custom(spark, sf0001)
    expected.count()
    monkeypatch.setattr(configure, "MAX_BROADCAST_ROWS", 1)
    assert_same_rows(jobs.quote_custom(spark, sf0001), expected)


def shared_frame_pages():
    """Two index pages that embed the same machine, custom and GPU frames."""
    base = "https://gcp-prices.example"
    sections = "".join(
        f'<h2 data-text="{heading}">x</h2><p><iframe src="/{frame}"></iframe></p>'
        for heading, frame in (("Standard", "std"), ("N1 custom", "cus"), ("GPUs", "gpu"))
    )
    index = f'<div class="devsite-article-body">{sections}</div>'
    titles = {
        "std": ("Machine type", "vCPUs", "Memory", "Price", "Preemptible price"),
        "cus": ("Item", "On-demand price"),
        "gpu": ("Model", "GPUs", "GPU memory", "GPU price", "Preemptible GPU price"),
    }
    cells = {
        "std": [("n1-standard-1", "1", "4GB", "$0.05", "$0.01")],
        "cus": [("Custom vCPUs", "$0.03"), ("Memory", "$0.01")],
        "gpu": [("T4", "2 GPUs", "16 GB", "$0.35", "$0.10")],
    }
    def row(tag, values):
        return "<tr>" + "".join(f"<{tag}>{v}</{tag}>" for v in values) + "</tr>"

    rows = [(f"{base}/index{i}", "gcp", index, NOW) for i in (1, 2)]
    for frame, names in titles.items():
        html = "<table>" + row("th", names) + "".join(row("td", values) for values in cells[frame]) + "</table>"
        rows.append((f"{base}/{frame}", "gcp", html, NOW))
    return rows


def test_frames_on_two_index_pages_count_once(spark, tmp_path):
    pages = spark.createDataFrame(shared_frame_pages(), PAGE)
    prices = GcpPrices(CapturedPages(pages))
    (machine,), (bundle,) = prices.machines.collect(), prices.bundles.collect()
    assert (bundle.gpus, bundle.gpu_ram_gb, bundle.price_hr, bundle.spot_hr) == (2, 32.0, Decimal("0.75"), Decimal("0.21"))
    assert bundle.offer_id == machine.offer_id + "/T4x2"
    assert bundle.attrs == {"GPU Region": "us-east1", "GPU Price ($/hr)": "0.7000", "GPU Spot ($/hr)": "0.2000"}

    folder = str(tmp_path)
    pages.repartition(5).write.parquet(f"{folder}/price_pages.parquet")
    out = f"{folder}/out"
    pages_stream.start(spark, folder, out, file_glob="price_pages.parquet", max_files_per_trigger=1).awaitTermination()
    assert_same_rows(pages_stream.read_catalog(spark, out), prices.catalog)

    asked = [(1, 4, 8, 0, 10), (2, 4, 8, 1, 20), (3, 4, 8, 3, 10)]
    spark.createDataFrame(asked, "request_id long, cpus int, ram_gb int, gpus int, gpu_ram_gb int").write.parquet(
        f"{folder}/search_requests.parquet"
    )
    assert jobs.quote_custom_from_pages(spark, folder).count() == 3
    best = {r.request_id: (r.name, r.gpus, r.gpu_ram_gb, r.price_hr) for r in jobs.cheapest_quote_from_pages(spark, folder).collect()}
    assert best == {
        1: ("N1 custom", None, None, Decimal("0.2")),
        2: ("N1 custom", 2, 32.0, Decimal("0.9")),
        3: (None, None, None, None),
    }


def test_the_cheapest_quote_is_the_least_of_all(spark, sf0001):
    best = jobs.cheapest_quote_from_pages(spark, sf0001).select("request_id", "price_hr")
    every = jobs.quote_custom_from_pages(spark, sf0001).where("meets_request").groupBy("request_id").agg({"price_hr": "min"})
    requests = jobs.table(spark, sf0001, "search_requests").select("request_id")
    assert_same_rows(best, requests.join(every.toDF("request_id", "price_hr"), "request_id", "left"))


def test_storage_prices_come_from_the_latest_documents(spark):
    def body(prices, family="Storage", **attributes):
        dimensions = {str(i): {"unit": "GB-Mo", "pricePerUnit": {"USD": p}} for i, p in enumerate(prices)}
        product = {"sku": "S", "productFamily": family, "attributes": attributes}
        return json.dumps({"products": {"S": product}, "terms": {"OnDemand": {"S": {"t": {"priceDimensions": dimensions}}}}})

    later = NOW + dt.timedelta(days=1)
    bodies = [
        (NOW, body(["0.5"], location="X", usagetype="u")),
        (later, body(["0.10", "0.2", "0", "free"], location="X", usagetype="u")),
        (later, body(["0.3"], location="X", usagetype="u")),
        (later, body(["0"], usagetype="u")),
        (NOW, body(["0.7"], usagetype="u")),
        (later, body(["9"], family="Compute Instance", location="X", usagetype="u")),
        (later, body(["8"], location="X", usagetype="u")[:-1]),
    ]
    files = spark.createDataFrame([(str(i), "p", "r", at, text) for i, (at, text) in enumerate(bodies)],
                                  "doc_id string, source_path string, region_code string, landed_at timestamp, body string")
    assert {tuple(r) for r in storage_prices(files).collect()} == {
        ("X", "u", "GB-Mo", later, Decimal("0.1"), Decimal("0.3")), (None, "u", "GB-Mo", NOW, Decimal("0.7"), Decimal("0.7")),
    }
