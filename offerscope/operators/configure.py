"""Priced configurations: GPU options, machine-plus-GPU bundles, build-to-order quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.functions.lookups import GCP_GPU_FAMILIES
from offerscope.operators.search import (
    DEFAULT_CPUS,
    DEFAULT_GPU_RAM_GB,
    DEFAULT_GPUS,
    DEFAULT_RAM_GB,
)
from offerscope.schemas import MONEY
from offerscope.session import materialize

# GPU options and rate cards are broadcast up to this many rows; larger tables
# of them join as Spark plans it, with the same result.
MAX_BROADCAST_ROWS = 100_000

REQUESTED = ["cpus", "ram_gb", "gpus", "gpu_ram_gb"]

# Requests that ask for the same are priced once for so many of them.
PRICED_TOGETHER = 500
# Lists of such requests are collected from about this many requests at a time.
COLLECTED_FROM = 100_000


def checked_broadcast(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it is small."""
    small = df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return F.broadcast(df) if small else df


def money_times(price: Column, count: Column) -> Column:
    """Exact money x card count, kept at DECIMAL(18,10)."""
    return (price * count.cast("int")).cast(MONEY)


def gpu_options(accelerators: DataFrame) -> DataFrame:
    """One priced option per accelerator row and allowed card count.

    An empty or NULL list of counts gives no option.
    """
    c = F.col("gpus")
    return accelerators.select(
        "region", "gpu_name", "card_ram_gb", "price_hr", "spot_hr",
        F.explode("gpu_counts").alias("gpus"),
    ).select(
        "region",
        "gpu_name",
        c.cast("int").alias("gpus"),
        (c * F.col("card_ram_gb")).cast("double").alias("gpu_ram_gb"),
        money_times(F.col("price_hr"), c).alias("price_hr"),
        money_times(F.col("spot_hr"), c).alias("spot_hr"),
    )


def gpu_capable(machines: DataFrame, families: Sequence[str] = GCP_GPU_FAMILIES) -> Column:
    cond = F.lit(False)
    for fam in families:
        cond = cond | F.col("name").startswith(fam)
    return cond


def gpu_bundles(
    offers: DataFrame,
    accelerators: DataFrame,
    families: Sequence[str] = GCP_GPU_FAMILIES,
) -> DataFrame:
    """Every GPU option of a region attached to every GPU-capable GCP machine there.

    Machines are catalog rows of provider GCP whose name starts with an
    attachable family and that carry no GPUs yet.  Prices add up; a missing
    part makes the sum missing.  The options side is a reference table,
    broadcast after a size check, so the machine side never shuffles.
    """
    machines = offers.where(
        (F.col("provider") == F.lit("GCP")) & gpu_capable(offers, families) & F.col("gpus").isNull()
    ).select(
        "provider",
        F.col("offer_id").alias("machine_offer_id"),
        "name", "region", "cpus", "ram_gb",
        F.col("price_hr").alias("m_price"),
        F.col("spot_hr").alias("m_spot"),
    )
    options = checked_broadcast(gpu_options(accelerators))
    return machines.join(options, "region").select(
        "provider",
        "machine_offer_id",
        F.concat(F.col("name"), F.lit(" with GPU")).alias("name"),
        "region",
        "cpus",
        "ram_gb",
        "gpus",
        "gpu_name",
        "gpu_ram_gb",
        (F.col("m_price") + F.col("price_hr")).cast(MONEY).alias("price_hr"),
        (F.col("m_spot") + F.col("spot_hr")).cast(MONEY).alias("spot_hr"),
    )


def request_values(requests: DataFrame, id_columns: Sequence[str] = ("request_id",)) -> DataFrame:
    """Identity columns with CPU, memory, GPU and GPU-memory minimums after defaults."""
    return requests.select(
        *id_columns,
        F.coalesce("cpus", F.lit(DEFAULT_CPUS)).cast("int").alias("cpus"),
        F.coalesce("ram_gb", F.lit(DEFAULT_RAM_GB)).cast("int").alias("ram_gb"),
        F.coalesce("gpus", F.lit(DEFAULT_GPUS)).cast("int").alias("gpus"),
        F.coalesce("gpu_ram_gb", F.lit(DEFAULT_GPU_RAM_GB)).cast("int").alias("gpu_ram_gb"),
    )


def _sized_count(gpus: Column, gpu_ram_gb: Column, card_ram_gb: Column, max_count: Column) -> Column:
    """min(max(gpus, ceil(gpu_ram_gb / card_ram_gb)), max_count); NULL if any input is."""
    needed = F.ceil(F.try_divide(gpu_ram_gb.cast("double"), card_ram_gb))
    grown = F.when(needed.isNotNull(), F.greatest(gpus.cast("bigint"), needed))
    return F.when(grown.isNotNull() & max_count.isNotNull(), F.least(grown, max_count.cast("bigint"))).cast("int")


def quote_custom(
    requests: DataFrame,
    cpu_cards: DataFrame,
    gpu_cards: DataFrame,
    pair_keys: Sequence[str] = ("region",),
    id_columns: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Build-to-order quotes for every request from unit rate cards.

    ``cpu_cards``: region, name, type, cpu_rate, ram_rate (and the pair keys).
    ``gpu_cards``: gpu_name, card_ram_gb, max_count, gpu_rate (and the pair keys).
    A request without GPUs gets one quote per CPU card; with GPUs, one per CPU
    card and GPU card sharing the pair keys.  GPUs are sized to the requested
    memory and capped at the card's largest count, so ``meets_request`` says
    whether the quote really delivers what was asked.

    Both card tables are reference data: they are paired once, checked for
    size and broadcast.  There is a quote for every request and card, but the
    prices are computed once for all requests of a group that ask for the same.
    """
    keys = list(pair_keys)
    cpu = cpu_cards.select(
        *keys,
        *[c for c in ["region", "name", "type"] if c not in keys],
        "cpu_rate", "ram_rate",
    )
    paired = cpu.join(
        gpu_cards.select(*keys, "gpu_name", "card_ram_gb", "max_count", "gpu_rate"), keys
    )
    quotes = _quotes(_grouped(request_values(requests, id_columns), id_columns), cpu, paired, ["asked_by"])
    values = [c for c in quotes.columns if c != "asked_by"]
    single = quotes.select(F.explode("asked_by").alias("by"), *values)
    return single.select(*[F.col(f"by.{c}").alias(c) for c in id_columns], *values)


def _grouped(asked: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """REQUESTED, and in ``asked_by`` the identities of up to PRICED_TOGETHER requests with these values.

    Frequent values fill many groups, which are spread over all tasks.
    """
    part = F.pmod(F.xxhash64(*id_columns), F.lit(asked.count() // COLLECTED_FROM + 1))
    by = F.sort_array(F.collect_list(F.struct(*id_columns)))
    lists = asked.groupBy(*REQUESTED, part.alias("part")).agg(by.alias("by"))
    starts = F.sequence(F.lit(1), F.size("by"), F.lit(PRICED_TOGETHER))
    groups = F.transform(starts, lambda i: F.slice("by", i, PRICED_TOGETHER))
    width = asked.sparkSession.sparkContext.defaultParallelism
    return lists.select(*REQUESTED, F.explode(groups).alias("asked_by")).repartition(4 * width)


def _quotes(req: DataFrame, cpu: DataFrame, paired: DataFrame, ids: list[str]) -> DataFrame:
    """Quotes of CPU cards for requests without GPUs, and of paired cards for those with."""
    base = (F.col("cpu_rate") * F.col("cpus") + F.col("ram_rate") * F.col("ram_gb"))
    high_memory = F.floor(F.try_divide(F.col("ram_gb"), F.col("cpus"))) > 8

    plain = req.where(F.col("gpus") <= 0).join(checked_broadcast(cpu), how="cross")
    plain = plain.select(
        *ids, "region", "name", "type", "cpus", "ram_gb",
        F.lit(None).cast("int").alias("gpus"),
        F.lit(None).cast("string").alias("gpu_name"),
        F.lit(None).cast("double").alias("gpu_ram_gb"),
        base.cast(MONEY).alias("price_hr"),
        high_memory.alias("high_memory"),
        F.lit(True).alias("meets_request"),
    )

    with_gpu = req.where(F.col("gpus") > 0).join(checked_broadcast(paired), how="cross")
    count = _sized_count(F.col("gpus"), F.col("gpu_ram_gb"), F.col("card_ram_gb"), F.col("max_count"))
    with_gpu = with_gpu.withColumn("_count", count).withColumn(
        "_gpu_ram", (F.col("_count") * F.col("card_ram_gb")).cast("double")
    )
    with_gpu = with_gpu.select(
        *ids, "region", "name", "type", "cpus", "ram_gb",
        F.col("_count").alias("gpus"),
        "gpu_name",
        F.col("_gpu_ram").alias("gpu_ram_gb"),
        (base + F.col("gpu_rate") * F.col("_count")).cast(MONEY).alias("price_hr"),
        high_memory.alias("high_memory"),
        ((F.col("_count") >= F.col("gpus")) & (F.col("_gpu_ram") >= F.col("gpu_ram_gb"))).alias(
            "meets_request"
        ),
    )
    return plain.unionByName(with_gpu)


def _distinct_rates(cards: DataFrame, rates: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One card for all that quote alike: the first by ``names``, nulls last."""
    first = F.struct(*[part for n in names for part in (F.col(n).isNull().alias(f"no_{n}"), F.col(n))])
    return cards.groupBy(*rates).agg(F.min(first).alias("first")).select(*rates, *[f"first.{n}" for n in names])


def cheapest_quotes(
    requests: DataFrame,
    cpu_cards: DataFrame,
    gpu_cards: DataFrame,
    pair_keys: Sequence[str] = ("region",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """request_id, ``keep``, and the cheapest quote of ``quote_custom`` that meets each request.

    Ties go to the first region, name, GPU name, count and memory.  A request
    that no priced quote meets keeps its row, with nulls.

    Requests that ask for the same are quoted once, and so are cards with the
    same rates, so the work follows the different values on both sides rather
    than requests x cards.
    """
    cpu = cpu_cards.select(*{*pair_keys, "region", "name"}, "cpu_rate", "ram_rate")
    paired = cpu.join(gpu_cards.select(*pair_keys, "gpu_name", "card_ram_gb", "max_count", "gpu_rate"), list(pair_keys))
    gpu_rates = ["cpu_rate", "ram_rate", "card_ram_gb", "max_count", "gpu_rate"]
    plain = materialize(_distinct_rates(cpu, ["cpu_rate", "ram_rate"], ["region", "name"]), "cpu-rates")
    paired = materialize(_distinct_rates(paired, gpu_rates, ["region", "name", "gpu_name"]), "gpu-rates")

    asked = request_values(requests, ("request_id", *keep))
    custom = F.lit("custom").alias("type")
    different = asked.select(*REQUESTED).distinct().withColumn("asked", F.struct(*REQUESTED))
    quotes = _quotes(different, plain.select("*", custom), paired.select("*", custom), ["asked"])
    chosen = ["region", "name", "gpu_name", "gpus", "gpu_ram_gb"]
    order = F.struct("price_hr", *[part for c in chosen for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    best = materialize(
        quotes.where("meets_request and price_hr is not null").groupBy("asked").agg(F.min(order).alias("best")),
        "cheapest-quotes",
    ).select(*[F.col(f"asked.{c}") for c in REQUESTED], "best")
    return asked.join(checked_broadcast(best), REQUESTED, "left").select(
        "request_id", *keep, *[f"best.{c}" for c in ("region", "name", "gpus", "gpu_name", "gpu_ram_gb", "price_hr")]
    )
