"""Commitment prices against a plain reading of the documents, and on small pages made here."""

import json
from collections import Counter

import pytest

from offerscope.plans.commitments import aws_commitments, commitment_prices
from offerscope.plans.pages import CapturedPages
from tests.fixtures import GCP_BASE, T0, page_rows


def test_reserved_terms_equal_a_plain_reading(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/offer_files.parquet")
    expected = Counter()
    for (body,) in files.select("body").collect():
        try:
            document = json.loads(body)
        except ValueError:
            continue
        for sku, product in document["products"].items():
            if product["productFamily"] != "Compute Instance":
                continue
            usd = lambda term, *units: [
                float(d["pricePerUnit"].get("USD", 0)) for d in term["priceDimensions"].values() if not units or d["unit"] in units
            ]
            listed = [p for t in document["terms"]["OnDemand"].get(sku, {}).values() for p in usd(t) if p]
            for term in document["terms"].get("Reserved", {}).get(sku, {}).values():
                years = int(term["termAttributes"]["LeaseContractLength"].removesuffix("yr"))
                cost = sum(usd(term, "Hrs")) + sum(usd(term, "Quantity")) / (years * 8760)
                row = sku, product["attributes"].get("instanceType"), years, term["termAttributes"]["PurchaseOption"]
                expected[*row, round(min(listed), 8) if listed else None, round(cost, 8)] += 1
    rows = aws_commitments(files).select("sku", "name", "years", "payment", "price_hr", "committed_hr").collect()
    got = Counter((*r[:4], None if r[4] is None else round(float(r[4]), 8), round(r[5], 8)) for r in rows)
    assert expected and got == expected


def test_listed_commitments(spark):
    azure = """<table><tr><th>Instance</th><th>vCPU(s)</th><th>RAM</th><th>Pay as you go</th><th>1 year savings plan</th></tr>
    <tr><td>D4</td><td>4</td><td>16 GiB</td><td><span data-amount='{"regional":{"us-east":0.2}}'></span></td>
        <td><span data-amount='{"regional":{"us-east":0.15}}'></span></td></tr>
    <tr><td>D8</td><td>8</td><td>32 GiB</td><td>N/A</td><td><span data-amount='{"regional":{"us-east":0.3}}'></span></td></tr>
    <tr><td>D2</td><td>2</td><td>8 GiB</td><td><span data-amount='{"regional":{"us-east":0.1}}'></span></td><td>N/A</td></tr></table>"""
    gcp = """<table><tr><th>Machine type</th><th>Virtual CPUs</th><th>Memory</th><th>Price (USD)</th>
        <th>1 year commitment price (USD)</th><th>3 year commitment price (USD)</th></tr>
    <tr><td>n1</td><td>1</td><td>4GB</td><td sc-hourly="$0.04"></td><td sc-hourly="$0.03"></td><td sc-hourly="$0.02"></td></tr>
    <tr><td>n2</td><td>2</td><td>8GB</td><td sc-hourly="$0.08"></td><td default="Not available in this region"></td>
        <td sc-hourly="$0.05"></td></tr></table>"""
    pages = [(u, p, azure if p == "azure" else gcp if u.endswith("/standard") else h, t) for u, p, h, t in page_rows()]
    pages = spark.createDataFrame(pages, "url string, provider string, html string, fetched_at timestamp")
    files = spark.createDataFrame([("broken", T0, '{"products"')], "doc_id string, landed_at timestamp, body string")
    rows = commitment_prices(files, CapturedPages(pages, base_url=GCP_BASE)).collect()
    assert {(r.provider, r.name, r.years, r.committed_hr) for r in rows} == {
        ("AZURE", "D4", 1, 0.15), ("AZURE", "D8", 1, 0.3), ("GCP", "n1", 1, 0.03), ("GCP", "n1", 3, 0.02), ("GCP", "n2", 3, 0.05)
    }
    shares = {r.name + str(r.years): r.break_even for r in rows}
    assert shares == {"D41": pytest.approx(0.75), "D81": None, "n11": pytest.approx(0.75), "n13": pytest.approx(0.5), "n23": pytest.approx(0.625)}
