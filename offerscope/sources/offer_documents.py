"""Landed EC2 offer documents: parsing against a declared schema, then flattening.

A document is one JSON object per row of the landing table (``doc_id``,
``source_path``, ``region_code``, ``landed_at``, ``body``).  Parsing uses a
declared schema that names only ``products`` and ``terms.OnDemand``; schema
inference would make a column per SKU, and reserved terms are never needed.
Every flattening step stays inside a document's row, so none of them shuffles:
products and their on-demand terms are paired by SKU with ``map_zip_with``
rather than with a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.schemas import OFFER_DOCUMENT_SCHEMA

_EMPTY_TERMS = (
    "MAP<STRING, MAP<STRING, STRUCT<priceDimensions: MAP<STRING, STRUCT<unit: STRING, "
    "pricePerUnit: MAP<STRING, STRING>>>>>>"
)
_EMPTY_PRODUCTS = (
    "MAP<STRING, STRUCT<sku: STRING, productFamily: STRING, attributes: MAP<STRING, STRING>>>"
)


def parse_documents(offer_files: DataFrame, schema: str = OFFER_DOCUMENT_SCHEMA) -> DataFrame:
    """Landing rows with ``doc`` (the members that ``schema`` names) and ``parsed``.

    ``parsed`` is false when the body is not one valid JSON object (for
    example a truncated upload); such rows are the quarantine.
    """
    spark = offer_files.sparkSession
    width = spark.sparkContext.defaultParallelism
    if offer_files.rdd.getNumPartitions() < width:
        # Few large files: spread the documents so every core parses some.
        # With many input splits (the usual case at scale) nothing moves.
        offer_files = offer_files.repartition(width)
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # The JSON reader ignores what follows a first value.  Within brackets the
    # body must be the one object before a last element that it cannot hold: its
    # own hash.  Members read as text fit any type.
    mark = F.sha2("body", 256)
    listed = F.concat(F.lit("["), "body", F.lit(',{"products":"'), mark, F.lit('"}]'))
    members = F.from_json(listed, "array<struct<products: string>>", strict)
    whole = (F.size(members) == 2) & F.get(members, 0).isNotNull() & (F.get(members, 1)["products"] == mark)
    parsed = F.coalesce(whole, F.lit(False))
    doc = F.from_json(
        F.col("body"), schema, {**strict, "columnNameOfCorruptRecord": "_corrupt_record"}
    )
    return offer_files.withColumn("parsed", parsed).withColumn("doc", F.when(F.col("parsed"), doc))


def quarantine(parsed_docs: DataFrame) -> DataFrame:
    """Landing rows whose body did not parse, kept whole for review."""
    return parsed_docs.where(~F.col("parsed")).drop("doc", "parsed")


def document_summary(parsed_docs: DataFrame) -> DataFrame:
    """doc_id, parsed, products, priced_skus for every landed document."""
    def count(c: Column) -> Column:
        return F.when(F.col("parsed"), F.when(c.isNull(), 0).otherwise(F.size(c)))

    return parsed_docs.select(
        "doc_id",
        "parsed",
        count(F.col("doc.products")).cast("int").alias("products"),
        count(F.col("doc.terms.OnDemand")).cast("int").alias("priced_skus"),
    )


def _on_demand(parsed_docs: DataFrame) -> Column:
    return F.coalesce(F.col("doc.terms.OnDemand"), F.create_map().cast(_EMPTY_TERMS))


def products(parsed_docs: DataFrame) -> DataFrame:
    """One row per document and entry of its products object."""
    def attr(key: str) -> Column:
        return F.try_element_at(F.col("p.attributes"), F.lit(key))

    return (
        parsed_docs.where("parsed")
        .select("doc_id", F.explode("doc.products").alias("sku", "p"))
        .select(
            "doc_id",
            "sku",
            F.col("p.productFamily").alias("product_family"),
            attr("instanceType").alias("instance_type"),
            attr("location").alias("location"),
            attr("vcpu").alias("vcpu"),
            attr("memory").alias("memory"),
            attr("gpu").alias("gpu"),
            attr("storage").alias("storage"),
            attr("tenancy").alias("tenancy"),
            attr("operatingSystem").alias("operating_system"),
            attr("capacitystatus").alias("capacity_status"),
        )
    )


def _dimensions(terms: Column) -> Column:
    """A SKU's term map flattened to ARRAY<STRUCT<term_key, dimension_key, unit, price_per_unit>>."""
    return F.flatten(
        F.transform(
            F.map_entries(terms),
            lambda t: F.transform(
                F.map_entries(F.coalesce(t["value"]["priceDimensions"], F.create_map().cast(
                    "MAP<STRING, STRUCT<unit: STRING, pricePerUnit: MAP<STRING, STRING>>>"))),
                lambda d: F.struct(
                    t["key"].alias("term_key"),
                    d["key"].alias("dimension_key"),
                    d["value"]["unit"].alias("unit"),
                    d["value"]["pricePerUnit"].alias("price_per_unit"),
                ),
            ),
        )
    )


def price_dimensions(parsed_docs: DataFrame) -> DataFrame:
    """One row per document, on-demand SKU, term and price dimension."""
    return (
        parsed_docs.where("parsed")
        .select("doc_id", F.explode(_on_demand(parsed_docs)).alias("sku", "terms"))
        .select("doc_id", "sku", F.explode(_dimensions(F.col("terms"))).alias("d"))
        .select(
            "doc_id",
            "sku",
            F.col("d.term_key").alias("term_key"),
            F.col("d.dimension_key").alias("dimension_key"),
            F.col("d.unit").alias("unit"),
            F.try_element_at(F.col("d.price_per_unit"), F.lit("USD")).alias("price_usd"),
            F.array_sort(F.map_keys(F.col("d.price_per_unit"))).alias("currencies"),
        )
    )


def duplicate_skus(parsed_docs: DataFrame) -> DataFrame:
    """SKUs whose on-demand terms hold more than one price dimension in a document.

    Counted inside the document's row, so the report needs no shuffle.
    """
    dims = F.aggregate(
        F.map_values(F.col("terms")),
        F.lit(0).cast("bigint"),
        lambda acc, t: acc + F.coalesce(F.size(t["priceDimensions"]), F.lit(0)).cast("bigint"),
    )
    return (
        parsed_docs.where("parsed")
        .select("doc_id", F.explode(_on_demand(parsed_docs)).alias("sku", "terms"))
        .select("doc_id", "sku", dims.alias("dimensions"))
        .where(F.col("dimensions") > 1)
    )


def priced_products(parsed_docs: DataFrame) -> DataFrame:
    """One row per product and on-demand price dimension (a left join on SKU).

    A product without on-demand terms gives one row with NULL dimension
    fields.  Columns: doc_id, landed_at, sku, product (struct), term_key,
    dimension_key, unit, price_per_unit.
    """
    products_map = F.coalesce(F.col("doc.products"), F.create_map().cast(_EMPTY_PRODUCTS))
    paired = F.map_zip_with(
        products_map,
        _on_demand(parsed_docs),
        lambda k, p, t: F.struct(p.alias("product"), t.alias("terms")),
    )
    return (
        parsed_docs.where("parsed")
        .select("doc_id", "landed_at", F.explode(paired).alias("sku", "pt"))
        .where(F.col("pt.product").isNotNull())
        .select(
            "doc_id",
            "landed_at",
            "sku",
            F.col("pt.product").alias("product"),
            F.explode_outer(
                _dimensions(F.coalesce(F.col("pt.terms"), F.create_map().cast(
                    "MAP<STRING, STRUCT<priceDimensions: MAP<STRING, STRUCT<unit: STRING, "
                    "pricePerUnit: MAP<STRING, STRING>>>>>")))
            ).alias("d"),
        )
        .select(
            "doc_id",
            "landed_at",
            "sku",
            "product",
            F.col("d.term_key").alias("term_key"),
            F.col("d.dimension_key").alias("dimension_key"),
            F.col("d.unit").alias("unit"),
            F.col("d.price_per_unit").alias("price_per_unit"),
        )
    )
