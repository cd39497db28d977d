"""Hourly prices of machines under one- and three-year commitments, beside their on-demand price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.functions import parsing
from offerscope.plans.aws import COMPUTE_FAMILY
from offerscope.plans.azure import azure_catalog
from offerscope.plans.gcp import GcpPrices
from offerscope.plans.pages import CapturedPages
from offerscope.sources.offer_documents import parse_documents

HOURS_A_YEAR = 8760
COLUMNS = ["provider", "sku", "name", "region", "years", "payment", "price_hr", "committed_hr"]

PRODUCTS = "MAP<STRING, STRUCT<productFamily: STRING, attributes: MAP<STRING, STRING>>>"
TERMS = (
    "MAP<STRING, MAP<STRING, STRUCT<termAttributes: MAP<STRING, STRING>, "
    "priceDimensions: MAP<STRING, STRUCT<unit: STRING, pricePerUnit: MAP<STRING, STRING>>>>>>"
)
DOCUMENT_SCHEMA = f"products {PRODUCTS}, terms STRUCT<OnDemand: {TERMS}, Reserved: {TERMS}>, _corrupt_record STRING"


def _prices(term: Column) -> Column:
    """Unit and USD price of a term's price dimensions; unreadable prices are null."""
    return F.transform(
        F.coalesce(F.map_values(term["priceDimensions"]), F.array()),
        lambda d: F.named_struct(
            F.lit("unit"), d["unit"],
            F.lit("usd"), parsing.strict_money(F.try_element_at(d["pricePerUnit"], F.lit("USD"))),
        ),
    )


def _total(prices: Column, unit: str) -> Column:
    in_unit = F.filter(prices, lambda p: (p["unit"] == unit) & p["usd"].isNotNull())
    return F.aggregate(in_unit, F.lit(0.0), lambda total, p: total + p["usd"].cast("double"))


def aws_commitments(offer_files: DataFrame) -> DataFrame:
    """One row per document, compute product and reserved term.

    Products and terms are paired inside their document's row, so nothing is
    joined or shuffled.  An upfront payment is spread over the hours of the term.
    """
    docs = parse_documents(offer_files, DOCUMENT_SCHEMA).where("parsed")
    products = F.map_filter(
        F.coalesce("doc.products", F.create_map().cast(PRODUCTS)), lambda _, p: p["productFamily"] == COMPUTE_FAMILY
    )
    on_demand, reserved = (
        F.coalesce(f"doc.terms.{kind}", F.create_map().cast(TERMS)) for kind in ("OnDemand", "Reserved")
    )
    paired = F.map_zip_with(products, on_demand, lambda _, p, t: F.struct(p.alias("product"), t.alias("on_demand")))
    paired = F.map_zip_with(paired, reserved, lambda _, p, t: F.struct(p.alias("known"), t.alias("reserved")))
    machines = docs.select(F.explode(paired).alias("sku", "m")).where("m.known.product is not null and m.reserved is not null")

    listed = F.flatten(F.transform(F.map_values("m.known.on_demand"), _prices))
    attributes = F.col("m.known.product.attributes")
    terms = machines.select(
        F.lit("AWS").alias("provider"),
        "sku",
        F.try_element_at(attributes, F.lit("instanceType")).alias("name"),
        F.try_element_at(attributes, F.lit("location")).alias("region"),
        F.array_min(F.filter(F.transform(listed, lambda p: p["usd"]), lambda usd: usd != 0)).alias("price_hr"),
        F.explode(F.map_values("m.reserved")).alias("term"),
    )
    terms = terms.withColumns({
        "years": parsing.first_int(F.try_element_at("term.termAttributes", F.lit("LeaseContractLength"))),
        "payment": F.try_element_at("term.termAttributes", F.lit("PurchaseOption")),
        "prices": _prices(F.col("term")),
    }).where("years > 0")
    hourly = _total(F.col("prices"), "Hrs") + _total(F.col("prices"), "Quantity") / (F.col("years") * HOURS_A_YEAR)
    return terms.withColumn("committed_hr", hourly).select(*COLUMNS)


def _titled(machines: DataFrame, committed: dict[int, Column]) -> DataFrame:
    """Machines once for each term length, with the price listed for it."""
    terms = F.array(*[F.struct(F.lit(y).alias("years"), c.cast("double").alias("committed_hr")) for y, c in committed.items()])
    rows = machines.select("provider", "name", "region", "price_hr", F.inline(terms))
    return rows.withColumns({"sku": F.lit(None).cast("string"), "payment": F.lit(None).cast("string")}).select(*COLUMNS)


def commitment_prices(offer_files: DataFrame, pages: CapturedPages) -> DataFrame:
    """Every machine's hourly price under each commitment, and its share of the on-demand price (``break_even``).

    A machine that runs for a larger share of the term than ``break_even`` costs
    less with the commitment.  Terms without a price above zero are left out.
    """
    gcp = GcpPrices(pages).machines
    azure = azure_catalog(pages, more_titles={"one_year": "1 year savings plan"})
    rows = (
        aws_commitments(offer_files)
        .unionByName(_titled(azure, {1: parsing.strict_money(F.col("one_year"))}))
        .unionByName(
            _titled(gcp, {y: parsing.money(F.try_element_at("attrs", F.lit(f"{y} year commitment"))) for y in (1, 3)})
        )
    )
    share = F.try_divide("committed_hr", F.col("price_hr").cast("double"))
    return rows.where("committed_hr > 0").select(*COLUMNS, share.alias("break_even"))
