"""Cheapest-offer search over the catalog, for one request.

A request asks for minimum CPUs, memory and (optionally) GPUs and GPU memory,
on the on-demand or the spot price, over all or some providers.  Results are
ordered by the chosen price (ascending, unknown prices last), then provider,
then offer id, and numbered from 1.

The plan is a pruned Parquet scan, a filter and a ``TakeOrderedAndProject``:
each task keeps only its own cheapest ``n`` rows, so only those leave the
executors whatever the catalog size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.operators.ranking import rank_globally
from offerscope.schemas import CATALOG_COLUMNS, PROVIDERS

DEFAULT_CPUS = 4
DEFAULT_RAM_GB = 8
DEFAULT_GPUS = 0
DEFAULT_GPU_RAM_GB = 10
DEFAULT_N = 10


def parse_providers(text: str | None) -> tuple[str, ...] | None:
    """Loosely typed provider list -> sorted provider names, or None for all.

    ``None`` and ``'ALL'`` (any case, any spacing) mean every provider.  Names
    are split on commas, trimmed and compared without case; a repeated name
    counts once.  An unknown or empty name raises ``ValueError``.
    """
    if text is None or text.strip().upper() == "ALL":
        return None
    names = [piece.strip().upper() for piece in text.split(",")]
    unknown = [n for n in names if n not in PROVIDERS]
    if unknown:
        raise ValueError(f"unknown providers {unknown!r} in {text!r}")
    return tuple(sorted(set(names)))


@dataclass(frozen=True)
class Request:
    """One search request, with the command-line defaults."""

    cpus: float = DEFAULT_CPUS
    ram_gb: float = DEFAULT_RAM_GB
    gpus: int = DEFAULT_GPUS
    gpu_ram_gb: float = DEFAULT_GPU_RAM_GB
    n: int | None = DEFAULT_N
    include_unknown_price: bool = False
    spot: bool = False
    providers: str | None = None
    legacy: bool = False

    @property
    def price_column(self) -> str:
        return "spot_hr" if self.spot else "price_hr"


def at_least(c: Column, minimum) -> Column:
    """``c >= minimum`` where NULL and NaN fail."""
    return (c >= F.lit(minimum)) & ~F.isnan(c)


def eligibility(req: Request) -> Column:
    """The predicate a catalog row must meet to be a candidate for ``req``."""
    price = F.col(req.price_column)
    cond = at_least(F.col("cpus"), req.cpus) & at_least(F.col("ram_gb"), req.ram_gb)
    if req.gpus > 0:
        cond = cond & (F.col("gpus") >= F.lit(req.gpus)) & at_least(
            F.col("gpu_ram_gb"), req.gpu_ram_gb
        )
    if not req.include_unknown_price:
        if req.legacy:
            # Historic behaviour: only zero prices were dropped, unknown ones kept.
            cond = cond & (price.isNull() | (price != 0))
        else:
            cond = cond & price.isNotNull() & (price != 0)
    if req.spot:
        # The AWS price list has no spot prices, so a spot search leaves it out.
        cond = cond & (F.col("provider") != F.lit("AWS"))
    selected = parse_providers(req.providers)
    if selected is not None:
        cond = cond & F.col("provider").isin(*selected)
    return cond


def result_columns(req: Request, verbose: bool) -> list[str]:
    if verbose:
        return list(CATALOG_COLUMNS)
    cols = ["provider", "offer_id", "name", "cpus", "ram_gb"]
    if req.gpus > 0:
        cols += ["gpus", "gpu_ram_gb"]
    return cols + [req.price_column]


def price_order(price: str | Column, tie_breakers: list[str]) -> list[Column]:
    """Ascending price with unknown prices last, then the given columns.

    The trailing columns make the order total over what is returned, so equal
    prices never give different answers on different runs.
    """
    p = F.col(price) if isinstance(price, str) else price
    return [p.asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]


def _tie_breakers(cols: list[str], first: list[str]) -> list[str]:
    rest = [c for c in cols if c not in first and c not in ("attrs",)]
    return first + rest


def search(
    catalog: DataFrame,
    cpus: float = DEFAULT_CPUS,
    ram_gb: float = DEFAULT_RAM_GB,
    gpus: int = DEFAULT_GPUS,
    gpu_ram_gb: float = DEFAULT_GPU_RAM_GB,
    n: int | None = DEFAULT_N,
    verbose: bool = False,
    include_unknown_price: bool = False,
    spot: bool = False,
    providers: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """The ``n`` cheapest catalog offers meeting the request (``n=None``: all).

    Returns ``rank`` followed by provider, offer_id, name, cpus, ram_gb, the GPU
    columns when ``gpus > 0``, and the chosen price column (``spot_hr`` for a
    spot search); ``verbose`` returns every catalog column instead.  With
    ``legacy`` the historic quirks are kept: unknown prices stay, and each
    provider's most expensive candidate is dropped.
    """
    req = Request(cpus, ram_gb, gpus, gpu_ram_gb, n, include_unknown_price, spot, providers, legacy)
    cols = result_columns(req, verbose)
    candidates = catalog.where(eligibility(req)).select(*cols)
    if legacy:
        candidates = drop_last_per_provider(candidates, req.price_column, cols)
    order = price_order(
        req.price_column, _tie_breakers(cols, ["provider", "offer_id"])
    )
    if n is None:
        return rank_globally(candidates, order, "rank").select("rank", *cols)
    if n <= 0:
        return candidates.limit(0).select(F.lit(1).alias("rank"), *cols)
    top = candidates.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one partition is cheap.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *cols)


def drop_last_per_provider(candidates: DataFrame, price: str, cols: list[str]) -> DataFrame:
    """Remove each provider's last candidate by (price asc nulls last, offer_id).

    A provider with one candidate keeps nothing; when the last row has exact
    copies, only one copy goes.  The last row is found with a partial
    aggregate per provider (a few rows), not a window over the whole provider,
    so a provider holding most of the catalog does not land in one task.
    """
    tie = _tie_breakers(cols, ["offer_id"])
    key_fields = [F.col(price).isNull().alias("k0"), F.col(price).alias("k1")] + [
        F.col(c).alias(f"k{i + 2}") for i, c in enumerate(tie)
    ]
    keyed = candidates.withColumn("_key", F.struct(*key_fields))
    last = keyed.groupBy("provider").agg(F.max("_key").alias("_last"))
    marked = keyed.join(F.broadcast(last), "provider").withColumn(
        "_is_last", F.col("_key").eqNullSafe(F.col("_last"))
    )
    rest = marked.where(~F.col("_is_last"))
    # Only the copies of each provider's last row reach this window.
    copies = marked.where(F.col("_is_last")).withColumn(
        "_copy", F.row_number().over(Window.partitionBy("provider").orderBy("_key"))
    )
    kept_copies = copies.where(F.col("_copy") > 1).drop("_copy")
    return rest.unionByName(kept_copies).select(*cols)


def cheapest_per_provider(
    catalog: DataFrame,
    n: int = DEFAULT_N,
    cpus: float = DEFAULT_CPUS,
    ram_gb: float = DEFAULT_RAM_GB,
    gpus: int = DEFAULT_GPUS,
    gpu_ram_gb: float = DEFAULT_GPU_RAM_GB,
    include_unknown_price: bool = False,
    spot: bool = False,
    providers: str | None = None,
) -> DataFrame:
    """The ``n`` cheapest eligible offers of each provider separately.

    Ranked within a provider by price (unknown last), then offer_id.  The
    literal bound lets Spark plan a ``WindowGroupLimit`` that trims every task
    to ``n`` rows per provider before the shuffle.
    """
    req = Request(cpus, ram_gb, gpus, gpu_ram_gb, n, include_unknown_price, spot, providers)
    price = req.price_column
    cols = ["provider", "offer_id", "name", "cpus", "ram_gb", "gpus", "gpu_ram_gb", price]
    w = Window.partitionBy("provider").orderBy(
        *price_order(price, ["offer_id", "name", "cpus", "ram_gb", "gpus", "gpu_ram_gb"])
    )
    ranked = (
        catalog.where(eligibility(req))
        .select(*cols)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(n))
    )
    return ranked.select("provider", "rank", "offer_id", "name", F.col(price).alias(price))
