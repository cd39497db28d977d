"""Which providers' stored catalog rows are too old to answer from."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.schemas import PROVIDERS

MAX_AGE = dt.timedelta(days=7)


def utc_timestamp(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal read as UTC whatever the session time zone."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value).cast("timestamp")
    text = value.strip().replace(" ", "T")
    if not text.endswith("Z") and "+" not in text[10:]:
        text += "Z"
    return F.lit(text).cast("timestamp")


def stale_providers(
    catalog: DataFrame,
    as_of: str | dt.datetime,
    providers: Sequence[str] = PROVIDERS,
    max_age: dt.timedelta = MAX_AGE,
) -> DataFrame:
    """provider, last_fetched, stale for each listed provider.

    A provider is stale when it has no rows or its newest row is ``max_age``
    or more older than ``as_of``.  The newest row per provider comes from a
    partial aggregate, so only one row per provider and task is shuffled.
    """
    listed = F.array(*[F.lit(p) for p in providers])
    wanted = catalog.sparkSession.range(1).select(F.explode(listed).alias("provider"))
    newest = (
        catalog.where(F.col("provider").isin(*providers))
        .groupBy("provider")
        .agg(F.max("fetched_at").alias("last_fetched"))
    )
    cutoff = utc_timestamp(as_of) - F.make_dt_interval(
        F.lit(max_age.days), F.lit(0), F.lit(0), F.lit(max_age.seconds + max_age.microseconds / 1e6)
    )
    return wanted.join(F.broadcast(newest), "provider", "left").select(
        "provider",
        "last_fetched",
        (F.col("last_fetched").isNull() | (F.col("last_fetched") <= cutoff)).alias("stale"),
    )
