"""offerscope: a Spark-native catalog and search engine for virtual-machine offers.

Landed AWS offer documents and captured Azure / GCP price pages become one typed
offer catalog; the catalog answers "cheapest machines with at least this much CPU,
memory and GPU" for one request or a whole table of them, and prices
build-to-order machines from unit rate cards.
"""

from offerscope.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA

__all__ = ["CATALOG_COLUMNS", "CATALOG_SCHEMA"]
