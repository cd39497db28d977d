"""Requests answered with several identical machines.

Of one provider's offers, one that costs more than another at least as large
never helps, however many machines a request takes.  What stays is the
provider's frontier, a small part of the catalog, and only that meets the
different requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.operators.batch import MAX_BROADCAST_ROWS, SHAPE_COLUMNS, BatchSearch, mode_rows
from offerscope.operators.frontier import SIZES, frontier
from offerscope.session import materialize

MARKET = ["basis", "provider"]
PAIRS_PER_TASK = 5_000_000
#: A shortfall of several machines together that counts as rounding.
ROUNDING = 1e-9


def _machines(size: Column, wanted: Column) -> Column:
    """The fewest machines of ``size`` that reach ``wanted``, null if none do; rounding is forgiven above one."""
    several = F.greatest(F.lit(2), F.ceil(F.try_divide(wanted - F.lit(ROUNDING), size)))
    return F.when(size >= wanted, 1).when(size > 0, several).cast("long")


def offers_worth_having(catalog: DataFrame, modes: list[tuple[str, str]]) -> DataFrame:
    """basis, provider, sizes, price and offer_id of each price basis and provider's frontier."""
    known = mode_rows(catalog, modes).where("not isnan(cpus) and not isnan(ram_gb)")
    known = known.withColumn("gpu_ram_gb", F.expr("nullif(gpu_ram_gb, double('NaN'))"))
    cheapest = known.groupBy(*MARKET, *SIZES).agg(F.min(F.struct("price", "offer_id")).alias("first"))
    order = [("price", "ascending"), ("offer_id", "ascending")]
    return frontier(cheapest.select(*MARKET, *SIZES, "first.*"), MARKET, order)


def fleet_options(catalog: DataFrame, requests: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """request_id, machines, provider, offer_id, total_hr: the cheapest group of each size that beats all smaller ones.

    A group is a number of machines of one offer that together reach the
    request's CPUs and memory, and its GPUs if it asks for any.  Requests name
    providers and the price basis as in a batch search; their ``n`` and
    ``include_unknown_price`` do not matter, as unknown prices never count.
    """
    ignored = {"n": F.lit(None).cast("int"), "include_unknown_price": F.lit(None).cast("boolean")}
    search = BatchSearch(catalog, requests.withColumns(ignored))
    offers = materialize(offers_worth_having(catalog, search.modes), "fleet-offers")
    offers = offers.select(*MARKET, "price", "offer_id", *[F.col(s).alias(f"offer_{s}") for s in SIZES])

    different, offered = search.shape_stats[0], offers.count()
    width = different * offered // PAIRS_PER_TASK + catalog.sparkSession.sparkContext.defaultParallelism
    asked = search.shape_providers.withColumn("_task", F.pmod(F.xxhash64(*SHAPE_COLUMNS), F.lit(width)))
    if offered <= max_broadcast_rows:
        pairs = asked.repartition(width, *SHAPE_COLUMNS).join(F.broadcast(offers), MARKET)
    else:  # every task gets a copy of the offers and its share of the requests
        copies = offers.withColumn("_task", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(width - 1).cast("long"))))
        pairs = asked.join(copies, [*MARKET, "_task"])

    needed = {s: _machines(F.col(f"offer_{s}").cast("double"), F.col(s).cast("double")) for s in SIZES}
    without_gpus = F.col("gpus") <= 0
    for size in ("gpus", "gpu_ram_gb"):
        needed[size] = F.when(without_gpus, 1).otherwise(needed[size])
    counts = F.array(*needed.values())
    groups = pairs.withColumn("machines", F.when(~F.exists(counts, F.isnull), F.array_max(counts))).where("machines is not null")
    total = F.col("machines").cast("decimal(19,0)") * F.col("price")
    best = groups.groupBy(*SHAPE_COLUMNS, "machines").agg(
        F.min(F.struct(total.cast("decimal(38,10)").alias("total_hr"), "provider", "offer_id")).alias("best")
    )
    fewer = Window.partitionBy(*SHAPE_COLUMNS).orderBy("machines").rowsBetween(Window.unboundedPreceding, -1)
    worth = best.select(*SHAPE_COLUMNS, "machines", "best.*").withColumn("_lowest", F.min("total_hr").over(fewer))
    answers = materialize(worth.where("_lowest is null or total_hr < _lowest").drop("_lowest"), "fleets")
    return search.to_requests(answers, answers.count()).select("request_id", "machines", "provider", "offer_id", "total_hr")
