"""Groups of identical machines and the review of a rebuilt catalog, on rows made here."""

import itertools
from decimal import Decimal

import pytest

from offerscope.operators import fleet
from offerscope.operators.review import catalog_changes

OFFERS = "provider string, offer_id string, name string, cpus double, ram_gb double, gpus int, gpu_ram_gb double, price_hr decimal(18,10), spot_hr decimal(18,10)"
REQUESTS = (
    "request_id long, cpus int, ram_gb int, gpus int, gpu_ram_gb int, n int, include_unknown_price boolean, spot boolean, providers string"
)


def price(text):
    return None if text is None else Decimal(text)


@pytest.mark.parametrize("broadcast", [100, 0])
def test_groups_equal_a_search_by_counting(spark, broadcast):
    nan = float("nan")
    sizes = [(0.1, 0.7, None, None), (2.0, 3.0, 1, 5.0), (8.0, 8.0, 2, nan), (16.0, 0.0, 1, 16.0), (nan, 8.0, 0, 0.0), (4.0, 64.0, 4, 0.0)]
    prices = ["0.03", "0.5", "1.1", "0", None]
    offers = [
        (provider, f"{provider}{i}", "m", *size, price(prices[i % 5]), price(prices[(i + 2) % 5]))
        for i, (provider, size) in enumerate(itertools.product(["GCP", "AWS"], sizes * 2))
    ]
    requests = [
        (i, *size, n, None, spot, providers)
        for i, (size, n, spot, providers) in enumerate(
            itertools.product(
                [(3, 9, 0, 1), (None,) * 4, (8, 8, 2, 16), (1, 1, 3, 0), (0, 0, 0, 0)], [None, 0], [None, True], [None, "gcp", "ibm"]
            )
        )
    ]
    expected = set()
    for request_id, *size, _, _, spot, providers in requests:
        wanted = [d if s is None else s for s, d in zip(size, (4, 8, 0, 10))]
        wanted = wanted if wanted[2] > 0 else wanted[:2]
        lowest = None
        for machines in range(1, 200):
            found = [
                (machines * cost, offer[0], offer[1])
                for offer in offers
                if (cost := offer[8 if spot else 7]) and providers != "ibm" and (offer[0] == "GCP" or not providers and not spot)
                and all(s is not None and machines * s >= w - (1e-9 if machines > 1 else 0) for s, w in zip(offer[3:], wanted))
            ]
            if found and (lowest is None or min(found)[0] < lowest):
                lowest, *names = min(found)
                expected.add((request_id, machines, *names, lowest))
    got = fleet.fleet_options(spark.createDataFrame(offers * 2, OFFERS), spark.createDataFrame(requests, REQUESTS), broadcast)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_review_lists_changed_machines(spark):
    columns = "provider string, region string, name string, price_hr decimal(18,10)"
    stored = [("A", "x", "gone", "1"), ("A", None, "same", "2"), ("A", None, "same", "3"), ("A", "x", "up", "1"), ("A", "x", None, "0")]
    rebuilt = [("A", None, "same", "2"), ("A", "x", "up", "1.5"), ("A", "x", "up", "0"), ("A", "x", None, "4"), ("B", "x", "up", None)]
    stored, rebuilt = (
        spark.createDataFrame([(*key, price(cost)) for *key, cost in rows], columns) for rows in (stored, rebuilt)
    )
    assert set(map(tuple, catalog_changes(stored, rebuilt).collect())) == {
        ("A", "x", "gone", "removed", 1, 0, Decimal(1), None),
        ("A", "x", "up", "repriced", 1, 2, Decimal(1), Decimal("1.5")),
        ("A", "x", None, "repriced", 1, 1, None, Decimal(4)),
        ("B", "x", "up", "added", 0, 1, None, None),
    }
    assert catalog_changes(stored, stored).count() == catalog_changes(stored.limit(0), rebuilt.limit(0)).count() == 0
