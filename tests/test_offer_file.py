"""One offer file read in blocks against the same content as documents."""

import datetime as dt
import json
import re

import pytest

from offerscope.plans import aws
from offerscope.sources.offer_file import BlockScanner, read_offer_file
from tests.frames import assert_same_rows

LANDED = dt.datetime(2026, 3, 1)


def price_list(n):
    """Made-up products with braces, quotes and escapes in their texts."""
    attributes = {"instanceType": 'm5 "x} {', "location": "Zürich\\", "vcpu": "4", "memory": "1,952 GiB", "a}b": "}"}
    return {
        "note": '} before " all \\',
        "terms": {
            "Reserved": {"S1": {"S1.r": {}}},
            "OnDemand": {
                f"S{i}": {f"S{i}.t": {"priceDimensions": {f"S{i}.t.{d}": {"unit": "Hrs", "pricePerUnit": {"USD": f"0.{i}"}} for d in range(i % 3)}}}
                for i in range(n)
            },
        },
        "products": {
            f"S{i}": {"sku": f"S{i}", "productFamily": "Compute Instance", "attributes": attributes} for i in range(1, n + 1)
        },
        "end": [{"}": []}],
    }


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("written", [{"indent": 2}, {"ensure_ascii": False, "separators": (",", ":")}])
def test_a_file_gives_the_rows_of_its_documents(spark, tmp_path, small_blocks, written):
    content = price_list(40)
    path = tmp_path / "index.json"
    path.write_text(json.dumps(content, **written) + "\n" * ("indent" in written))
    body = json.dumps(content)
    files = spark.createDataFrame([("d", "p", "r", LANDED, body)], "doc_id string, source_path string, region_code string, landed_at timestamp, body string")
    expected = aws.aws_catalog(files).drop("doc_id")
    assert expected.count() > 40
    assert_same_rows(aws.catalog_from_file(spark, str(path), LANDED), expected)


@pytest.mark.parametrize("change", [lambda t: t[:-1], lambda t: t[:-2], lambda t: t[: len(t) // 2], lambda t: t + "}", lambda t: "", lambda t: t[:-40] + '"' + t[-40:]])
def test_a_broken_file_fails(spark, tmp_path, small_blocks, change):
    path = tmp_path / "index.json"
    path.write_text(change(json.dumps(price_list(20))))
    with pytest.raises(ValueError):
        read_offer_file(spark, str(path))


def test_every_cut_gives_the_same_entries():
    content = price_list(3)
    rows = json.dumps(content).split("}")
    expected = {("product", k): v for k, v in content["products"].items()}
    expected |= {("terms", k): v for k, v in content["terms"]["OnDemand"].items()}
    for cut in range(1, len(rows)):
        quotes, path, found = 0, [], {}
        for text in ("}".join([*part, ""]) for part in (rows[:cut], rows[cut:])):
            alone, placed = BlockScanner(quotes % 2 == 1), BlockScanner(quotes % 2 == 1, list(path))
            list(alone.read(text))
            for kind, sku, piece in (*placed.read(text), *placed.end()):
                found[kind, sku] = found.get((kind, sku), "") + piece
            path = path[: max(len(path) - alone.closed, 0)] + alone.path
            quotes += re.sub(r"(?s)\\.", "", text).count('"')
        assert {k: json.loads(v) for k, v in found.items()} == expected
