"""What a new catalog would change, machine by machine, before it replaces the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MACHINE = ["provider", "region", "name"]


def catalog_changes(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Machines that only one catalog has, or whose lowest known price differs between the two.

    A machine is a provider, region and name, where null is a value like any
    other.  Null and zero prices are unknown.  Both catalogs are counted in one
    aggregation, which each task starts on its own rows, so neither a join nor
    a machine with most of the offers weighs on a single task.
    """
    offers = stored.select(*MACHINE, "price_hr", F.lit(True).alias("stored")).unionByName(
        rebuilt.select(*MACHINE, "price_hr", F.lit(False).alias("stored"))
    )
    machines = offers.groupBy(*MACHINE).agg(
        F.count_if("stored").alias("stored_offers"),
        F.count_if(~F.col("stored")).alias("rebuilt_offers"),
        F.min(F.expr("if(stored and price_hr <> 0, price_hr, null)")).alias("stored_lowest"),
        F.min(F.expr("if(not stored and price_hr <> 0, price_hr, null)")).alias("rebuilt_lowest"),
    )
    status = (
        F.when(F.col("rebuilt_offers") == 0, "removed")
        .when(F.col("stored_offers") == 0, "added")
        .when(~F.col("stored_lowest").eqNullSafe(F.col("rebuilt_lowest")), "repriced")
    )
    counts = ["stored_offers", "rebuilt_offers", "stored_lowest", "rebuilt_lowest"]
    return machines.select(*MACHINE, status.alias("status"), *counts).where("status is not null")
