"""The AWS ingestion jobs against a plain-Python reading of the same documents."""

import decimal
import json
import re
from collections import Counter

import pytest

from offerscope import jobs

FAMILIES = {"p3": ("V100", 16.0), "p2": ("K80", 12.0), "g4": ("T4", 16.0), "g3": ("M60", 8.0)}


def _num(text, pattern, cast):
    if text is None:
        return None
    m = re.fullmatch(pattern, text.replace(",", "").strip())
    return cast(m.group(1)) if m else None


def expected_catalog(offer_files):
    out = Counter()
    for doc_id, body in offer_files:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        terms = (doc.get("terms") or {}).get("OnDemand") or {}
        for sku, product in (doc.get("products") or {}).items():
            if product.get("productFamily") != "Compute Instance":
                continue
            a = product.get("attributes") or {}
            dims = [
                (dk, d) for t in (terms.get(sku) or {}).values()
                for dk, d in (t.get("priceDimensions") or {}).items()
            ] or [(None, None)]
            cpus = _num(a.get("vcpu"), r"([0-9]+(?:\.[0-9]+)?)", float)
            ram = _num(a.get("memory"), r"([0-9]+(?:\.[0-9]+)?)\s*(?:GiB|GB)?", float)
            gpus = _num(a.get("gpu"), r"([0-9]+)", int)
            name = a.get("instanceType")
            fam = FAMILIES.get((name or "")[:2]) if gpus and gpus > 0 else None
            for dk, d in dims:
                usd = ((d or {}).get("pricePerUnit") or {}).get("USD")
                price = None
                if usd is not None:
                    try:
                        price = format(decimal.Decimal(usd.strip()).quantize(decimal.Decimal("1e-10")), "f")
                    except decimal.InvalidOperation:
                        price = None
                out[(
                    doc_id, sku, dk or sku, name, a.get("location"), cpus, ram, gpus,
                    fam[0] if fam else None,
                    (fam[1] * gpus if fam else 0.0) if gpus and gpus > 0 else 0.0,
                    price,
                )] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_aws_catalog_matches_plain_reading(spark, data_root, scale):
    data = f"{data_root}/{scale}"
    files = spark.read.parquet(f"{data}/offer_files.parquet").select("doc_id", "body").collect()
    expected = expected_catalog(files)
    got = Counter()
    for r in jobs.aws_catalog(spark, data).collect():
        got[(
            r.doc_id, r.sku, r.offer_id, r.name, r.region, r.cpus, r.ram_gb, r.gpus, r.gpu_name,
            r.gpu_ram_gb, format(r.price_hr, "f") if r.price_hr is not None else None,
        )] += 1
    assert got == expected


def test_document_counts_and_dimensions(spark, sf001):
    files = spark.read.parquet(f"{sf001}/offer_files.parquet").select("doc_id", "body").collect()
    summary = {r.doc_id: r for r in jobs.read_offer_documents(spark, sf001).collect()}
    dims = Counter()
    for doc_id, body in files:
        try:
            doc = json.loads(body)
        except ValueError:
            assert not summary[doc_id].parsed
            continue
        assert summary[doc_id].products == len(doc.get("products") or {})
        od = (doc.get("terms") or {}).get("OnDemand") or {}
        assert summary[doc_id].priced_skus == len(od)
        for sku, t in od.items():
            for tk, term in t.items():
                for dk in (term.get("priceDimensions") or {}):
                    dims[(doc_id, sku, tk, dk)] += 1
    got = Counter(
        (r.doc_id, r.sku, r.term_key, r.dimension_key)
        for r in jobs.offer_price_dimensions(spark, sf001).collect()
    )
    assert got == dims
