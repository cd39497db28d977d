"""Hand-written documents and pages through every parser, and the searches over them."""

import decimal

import pytest
from pyspark.sql import functions as F

from offerscope.operators import configure, search
from offerscope.plans import aws, gcp
from offerscope.plans.pages import CapturedPages
from offerscope.schemas import CATALOG_SCHEMA
from offerscope.sources import offer_documents
from tests import fixtures

D = decimal.Decimal


@pytest.fixture(scope="module")
def offer_files(spark):
    return spark.createDataFrame(
        fixtures.offer_files_rows(),
        "doc_id string, source_path string, region_code string, landed_at timestamp, body string",
    )


@pytest.fixture(scope="module")
def pages(spark):
    df = spark.createDataFrame(
        fixtures.page_rows(), "url string, provider string, html string, fetched_at timestamp"
    )
    return CapturedPages(df, base_url=fixtures.GCP_BASE)


@pytest.fixture(scope="module")
def catalog(spark):
    lines = fixtures.CATALOG_CSV.splitlines()
    names = lines[0].split(",")
    rows = []
    for line in lines[1:]:
        v = dict(zip(names, line.split(",")))

        def num(k, cast=float):
            return cast(v[k]) if v[k] != "" else None

        rows.append((
            v["provider"], v["offer_id"], v["name"], "r", num("cpus"), num("ram_gb"), None,
            num("gpus", int), v["gpu_name"] or None, num("gpu_ram_gb"),
            num("price_hr", D), num("spot_hr", D), {}, fixtures.T0, [],
        ))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


# -- AWS ---------------------------------------------------------------------


def test_aws_catalog_rows(offer_files):
    rows = {
        (r.sku, r.offer_id): r
        for r in aws.aws_catalog(offer_files).collect()
    }
    assert set(k[0] for k in rows) == {"K1", "K2", "K3", "K4", "K5"}
    assert rows[("K1", "d1")].price_hr == D("0.192")
    assert rows[("K2", "d1")].price_hr == D("0")
    k3 = rows[("K3", "d1")]
    assert (k3.gpus, k3.gpu_name, k3.gpu_ram_gb, k3.ram_gb) == (4, "V100", 64.0, 244.0)
    k4 = sorted(r.price_hr for (s, _), r in rows.items() if s == "K4")
    assert k4 == [D("30.00"), D("32.77")]
    assert rows[("K4", "d1")].gpu_name is None and rows[("K4", "d1")].gpu_ram_gb == 0.0
    k5 = rows[("K5", "K5")]
    assert k5.price_hr is None and k5.gpus is None and k5.gpu_ram_gb == 0.0
    assert all(r.parse_errors == [] for r in rows.values())
    assert rows[("K1", "d1")].attrs == {"sku": "K1", "capacitystatus": "Used"}


def test_truncated_document_is_quarantined(offer_files):
    docs = offer_documents.parse_documents(offer_files)
    summary = {r.doc_id: r for r in offer_documents.document_summary(docs).collect()}
    assert summary["doc-1"].parsed and summary["doc-1"].products == 6 and summary["doc-1"].priced_skus == 5
    assert not summary["doc-2"].parsed and summary["doc-2"].products is None
    assert [r.doc_id for r in offer_documents.quarantine(docs).collect()] == ["doc-2"]


def test_duplicate_skus(offer_files):
    docs = offer_documents.parse_documents(offer_files)
    assert [tuple(r) for r in offer_documents.duplicate_skus(docs).collect()] == [("doc-1", "K4", 2)]


def test_unreadable_values_are_reported(spark):
    doc = {
        "products": {"X": {"sku": "X", "productFamily": "Compute Instance", "attributes": {
            "instanceType": "g4dn.xlarge", "vcpu": "four", "memory": "1.5 TiB", "gpu": "1"}}},
        "terms": {"OnDemand": {"X": {"t": {"priceDimensions": {"d": {"pricePerUnit": {"CNY": "1.0"}}}}}}},
    }
    import json
    files = spark.createDataFrame(
        [("d", "p", "r", fixtures.T0, json.dumps(doc))],
        "doc_id string, source_path string, region_code string, landed_at timestamp, body string",
    )
    (row,) = aws.aws_catalog(files).collect()
    assert row.cpus is None and row.ram_gb is None and row.price_hr is None
    assert sorted(row.parse_errors) == ["cpus: 'four'", "ram_gb: '1.5 TiB'"]
    assert (row.gpu_name, row.gpu_ram_gb) == ("T4", 16.0)


# -- Azure -------------------------------------------------------------------




# -- GCP ---------------------------------------------------------------------


def test_gcp_sections_and_frames(pages):
    kinds = {r.frame_url: r.kind for r in pages.resolved_frames.collect()}
    assert kinds == {
        "https://cloud.google.com/f/standard": "predefined",
        "https://cloud.google.com/f/custom": "custom",
        "https://cloud.google.com/f/gpu": "gpu",
    }


def test_gcp_row_spans(pages):
    rows = {
        (r.row_idx, r.title): r.values
        for r in pages.gcp_rows(["us-east1"]).where(F.col("url").endswith("/f/gpu")).collect()
    }
    assert rows[(1, "Model")] == ["NVIDIA T4"]
    assert rows[(1, "GPUs")] == ["1 GPU", "2 GPUs", "4 GPUs"]
    assert rows[(1, "GPU memory")] == ["16 GB", "32 GB", "64 GB"]
    assert rows[(1, "GPU price")] == ["$0.35 per GPU"]
    assert {k[0] for k in rows} == {1}


def test_gcp_catalog_rows(pages):
    got = sorted(
        (r.name, r.cpus, r.ram_gb, r.gpus, r.gpu_ram_gb, r.price_hr, r.spot_hr)
        for r in gcp.GcpPrices(pages).catalog.collect()
    )
    wg = "with GPU"
    expected = sorted([
        ("n1-standard-1", 1.0, 3.75, None, None, D("0.0475"), D("0.01")),
        ("n1-standard-8", 8.0, 30.0, None, None, D("0.38"), D("0.08")),
        ("e2-standard-4", 4.0, 16.0, None, None, D("0.134"), D("0.04")),
        (f"n1-standard-1 {wg}", 1.0, 3.75, 1, 16.0, D("0.3975"), D("0.12")),
        (f"n1-standard-1 {wg}", 1.0, 3.75, 2, 32.0, D("0.7475"), D("0.23")),
        (f"n1-standard-1 {wg}", 1.0, 3.75, 4, 64.0, D("1.4475"), D("0.45")),
        (f"n1-standard-8 {wg}", 8.0, 30.0, 1, 16.0, D("0.73"), D("0.19")),
        (f"n1-standard-8 {wg}", 8.0, 30.0, 2, 32.0, D("1.08"), D("0.30")),
        (f"n1-standard-8 {wg}", 8.0, 30.0, 4, 64.0, D("1.78"), D("0.52")),
    ])
    assert got == expected


def test_gcp_legacy_memory(pages):
    ram = {r.name: r.ram_gb for r in gcp.GcpPrices(pages, legacy=True).machines.collect()}
    assert ram["n1-standard-1"] == 3.0


def test_gcp_rate_cards(pages):
    prices = gcp.GcpPrices(pages)
    (cpu,) = prices.cpu_rate_cards.collect()
    assert (cpu.cpu_rate, cpu.ram_rate, cpu.type) == (D("0.033"), D("0.0045"), "custom")
    (g,) = prices.gpu_rate_cards.collect()
    assert (g.gpu_name, g.card_ram_gb, g.max_count, g.gpu_rate) == ("NVIDIA T4", 16.0, 4, D("0.35"))


# -- quotes ------------------------------------------------------------------


def test_custom_quotes(spark):
    requests = spark.createDataFrame(
        [(1, 4, 40, 1, 80), (2, 4, 35, 0, None), (3, 4, 36, None, None), (4, 0, 8, 0, 10)],
        "request_id long, cpus int, ram_gb int, gpus int, gpu_ram_gb int",
    )
    cpu = spark.createDataFrame(
        [("r", "N1 custom", "custom", D("0.033"), D("0.0045"))],
        "region string, name string, type string, cpu_rate decimal(18,10), ram_rate decimal(18,10)",
    )
    gpu = spark.createDataFrame(
        [("r", "T4", 16.0, 4, D("0.35")), ("r", "K80", 12.0, 8, D("0.45"))],
        "region string, gpu_name string, card_ram_gb double, max_count int, gpu_rate decimal(18,10)",
    )
    rows = configure.quote_custom(requests, cpu, gpu).collect()
    q = {(r.request_id, r.gpu_name): r for r in rows}
    t4, k80 = q[(1, "T4")], q[(1, "K80")]
    assert (t4.gpus, t4.gpu_ram_gb, t4.price_hr, t4.meets_request) == (4, 64.0, D("1.712"), False)
    assert (k80.gpus, k80.gpu_ram_gb, k80.price_hr, k80.meets_request) == (7, 84.0, D("3.462"), True)
    assert t4.high_memory is True
    assert q[(2, None)].high_memory is False and q[(3, None)].high_memory is True
    assert q[(4, None)].high_memory is None and q[(4, None)].meets_request is True


# -- searches ----------------------------------------------------------------

SEARCHES = [
    (dict(cpus=8, ram_gb=32, gpus=1, gpu_ram_gb=16), "z3 a3", ""),
    (dict(cpus=8, spot=True), "g2 g7 g8 z3 g9", "g2 g7 g8 z3"),
    (dict(cpus=8, providers="azure,gcp"), "g2 g7 g8 g9 z3", "g2 g7 g8 z3"),
    (dict(n=10), "g3 a1 z1 g2 g7 g8 g9 z3 a3 a4b", "g3 a1 z1 g2 g7 g8 z3 a3 a4b a4"),
    (dict(providers="aws", include_unknown_price=True), "a2 a1 a3 a4b a4 a5", "a2 a1 a3 a4b a4"),
    (dict(providers="aws", spot=True), "", ""),
]


@pytest.mark.parametrize("args,default,legacy", SEARCHES)
def test_searches(catalog, args, default, legacy):
    for is_legacy, expected in ((False, default), (True, legacy)):
        rows = search.search(catalog, legacy=is_legacy, **args).orderBy("rank").collect()
        assert [r.offer_id for r in rows] == expected.split(), (args, is_legacy)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_unknown_provider_is_an_error(catalog):
    with pytest.raises(ValueError):
        search.search(catalog, providers="aws,oracle")


def test_top_n_is_a_prefix(catalog):
    ten = [r.offer_id for r in search.search(catalog, n=10).orderBy("rank").collect()]
    for n in range(1, 10):
        assert [r.offer_id for r in search.search(catalog, n=n).orderBy("rank").collect()] == ten[:n]
    everything = search.search(catalog, n=None).orderBy("rank").collect()
    assert [r.offer_id for r in everything][:10] == ten
    assert [r.rank for r in everything] == list(range(1, len(everything) + 1))
