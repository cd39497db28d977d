"""Storage price list from landed offer documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.schemas import MONEY
from offerscope.sources import offer_documents


def storage_prices(offer_files: DataFrame) -> DataFrame:
    """Current storage prices: location, usage_type, unit, landed_at, lowest_price, highest_price.

    Only the documents landed last that price a location, usage type and unit
    count for it; an absent value is a group of its own.  Prices that are
    missing, zero or no number do not count, nor do documents that do not parse.
    """
    def attribute(name: str) -> Column:
        return F.try_element_at("product.attributes", F.lit(name))

    dimensions = offer_documents.priced_products(offer_documents.parse_documents(offer_files))
    prices = dimensions.where(F.col("product.productFamily") == "Storage").select(
        attribute("location").alias("location"),
        attribute("usagetype").alias("usage_type"),
        "unit",
        "landed_at",
        F.try_element_at("price_per_unit", F.lit("USD")).try_cast(MONEY).alias("price"),
    )
    group = ["location", "usage_type", "unit"]
    # By landing first, so that one much-priced group is reduced before it meets in one task.
    landings = prices.where("price <> 0").groupBy(*group, "landed_at").agg(
        F.min("price").alias("lowest_price"), F.max("price").alias("highest_price")
    )
    latest = F.max(F.struct("landed_at", "lowest_price", "highest_price")).alias("latest")
    return landings.groupBy(*group).agg(latest).select(*group, "latest.*")
