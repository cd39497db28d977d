"""AWS part of the catalog, from landed EC2 offer documents."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.functions import parsing
from offerscope.functions.lookups import AWS_GPU_FAMILIES, literal_map
from offerscope.schemas import CATALOG_COLUMNS
from offerscope.session import materialize
from offerscope.sources import offer_documents
from offerscope.sources.offer_file import read_offer_file

COMPUTE_FAMILY = "Compute Instance"

# Product attributes kept in ``attrs`` (the others become catalog columns or
# are not needed).
KEPT_ATTRIBUTES = (
    "sku",
    "instanceFamily",
    "currentGeneration",
    "physicalProcessor",
    "clockSpeed",
    "tenancy",
    "operatingSystem",
    "capacitystatus",
)


def _attrs(attributes: Column, sku: Column) -> Column:
    values = [sku if k == "sku" else F.try_element_at(attributes, F.lit(k)) for k in KEPT_ATTRIBUTES]
    m = F.map_from_arrays(F.array(*[F.lit(k) for k in KEPT_ATTRIBUTES]), F.array(*values))
    return F.map_filter(m, lambda k, v: v.isNotNull())


def catalog_rows(priced: DataFrame, gpu_families: dict[str, tuple[str, float]] = AWS_GPU_FAMILIES) -> DataFrame:
    """Priced compute products -> catalog rows (plus doc_id and sku)."""
    attributes = F.col("product.attributes")

    def attr(key: str) -> Column:
        return F.try_element_at(attributes, F.lit(key))

    names = literal_map({k: v[0] for k, v in gpu_families.items()})
    memory = literal_map({k: v[1] for k, v in gpu_families.items()})
    usd = F.try_element_at(F.col("price_per_unit"), F.lit("USD"))

    rows = priced.where(F.col("product.productFamily") == F.lit(COMPUTE_FAMILY)).select(
        "doc_id",
        "sku",
        "landed_at",
        "term_key",
        "dimension_key",
        attr("instanceType").alias("name"),
        attr("location").alias("region"),
        attr("storage").alias("storage"),
        attr("vcpu").alias("raw_cpus"),
        attr("memory").alias("raw_memory"),
        attr("gpu").alias("raw_gpus"),
        usd.alias("raw_price"),
        _attrs(attributes, F.col("sku")).alias("attrs"),
    )
    rows = rows.select(
        "*",
        parsing.strict_double(F.col("raw_cpus")).alias("cpus"),
        parsing.memory_gb(F.col("raw_memory")).alias("ram_gb"),
        parsing.strict_int(F.col("raw_gpus")).alias("gpus"),
        parsing.strict_money(F.col("raw_price")).alias("price_hr"),
    )
    family = F.substring(F.col("name"), 1, 2)
    has_gpu = F.col("gpus") > 0
    return rows.select(
        "doc_id",
        "sku",
        F.lit("AWS").alias("provider"),
        F.coalesce(F.col("dimension_key"), F.col("sku")).alias("offer_id"),
        "name",
        "region",
        "cpus",
        "ram_gb",
        "storage",
        "gpus",
        F.when(has_gpu, F.try_element_at(names, family)).alias("gpu_name"),
        F.when(has_gpu, F.coalesce(F.try_element_at(memory, family) * F.col("gpus"), F.lit(0.0)))
        .otherwise(F.lit(0.0))
        .cast("double")
        .alias("gpu_ram_gb"),
        "price_hr",
        F.lit(None).cast("decimal(18,10)").alias("spot_hr"),
        "attrs",
        F.col("landed_at").alias("fetched_at"),
        parsing.parse_errors(
            ("cpus", F.col("raw_cpus"), F.col("cpus")),
            ("ram_gb", F.col("raw_memory"), F.col("ram_gb")),
            ("gpus", F.col("raw_gpus"), F.col("gpus")),
            ("price_hr", F.col("raw_price"), F.col("price_hr")),
        ).alias("parse_errors"),
    )


@dataclass
class AwsIngest:
    """The AWS catalog from landed documents, with its side outputs."""

    offer_files: DataFrame

    @cached_property
    def documents(self) -> DataFrame:
        return offer_documents.parse_documents(self.offer_files)

    @property
    def quarantine(self) -> DataFrame:
        return offer_documents.quarantine(self.documents)

    @property
    def duplicate_skus(self) -> DataFrame:
        return offer_documents.duplicate_skus(self.documents)

    @property
    def catalog_with_keys(self) -> DataFrame:
        """Catalog rows with doc_id and sku in front."""
        return catalog_rows(offer_documents.priced_products(self.documents))

    @property
    def catalog(self) -> DataFrame:
        return self.catalog_with_keys.select(*CATALOG_COLUMNS)


def aws_catalog(offer_files: DataFrame) -> DataFrame:
    """doc_id, sku and the catalog columns for every compute product and price dimension."""
    return AwsIngest(offer_files).catalog_with_keys


def catalog_from_file(spark: SparkSession, path: str, landed_at: datetime) -> DataFrame:
    """sku and the catalog columns from one file with the provider's whole price list, however large.

    A file that is cut short or not valid JSON raises an error.
    """
    documents = materialize(read_offer_file(spark, path), "offer-file").withColumn("landed_at", F.lit(landed_at))
    parsed = offer_documents.parse_documents(documents)
    wrong = F.raise_error(F.concat(F.lit("not valid JSON: the entries of SKU "), "doc_id")).cast("boolean")
    parsed = parsed.withColumn("parsed", F.when(F.col("parsed"), True).otherwise(wrong))
    return catalog_rows(offer_documents.priced_products(parsed)).drop("doc_id")
