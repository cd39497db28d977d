"""Sharding through fixed virtual slots.

Records hash into a fixed number of virtual slots, far more than there will
ever be shards.  Only the bytes per slot are aggregated, and a small stored
table says which shard holds which slot.  Rebalancing writes a new version of
that table that moves no more bytes than the sizes call for; records never rehash.

Everything here is a DataFrame expression.  The slot table has at most
``slots`` rows whatever the data size, so it may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096

MAP_SCHEMA = "slot int, shard int, bytes bigint, records bigint"


def virtual_slot(*record: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, from a hash of the columns that identify it."""
    return F.pmod(F.xxhash64(*record), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """slot, bytes, records for every slot from 0, empty ones included.

    ``records`` has a slot and a size column.
    """
    sizes = records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(sizes, "slot", "left").fillna(0, ["bytes", "records"])


def edit_map(sizes: DataFrame, shards: int, current: DataFrame | None = None, slack: float = 0.001) -> DataFrame:
    """The slot map for these sizes: slot, shard, bytes, records.

    Without ``current`` every slot is dealt, largest first, to the shard that
    holds least.  With it, a shard keeps its largest slots up to the fair
    share (plus ``slack``) and only the rest, with the slots of shards that
    are gone, is dealt again.
    """
    spark = sizes.sparkSession
    current = current if current is not None else spark.createDataFrame([], MAP_SCHEMA)
    held = current.where(F.col("shard") < shards).select("slot", "shard")
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
    fair = sizes.agg((F.sum("bytes") * (1 + slack) / shards).alias("fair"))
    placed = (
        sizes.join(held, "slot", "left")
        .join(F.broadcast(fair))
        .withColumn("shard", F.when(F.sum("bytes").over(largest_first) <= F.col("fair"), F.col("shard")))
    )
    kept = F.filter("all", lambda s: s["shard"].isNotNull())
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda i: F.aggregate(
            F.filter("kept", lambda s: s["shard"] == i), F.lit(0).cast("bigint"), lambda total, s: total + s["bytes"]
        ),
    )

    def deal(state, slot):
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(
                state["loads"], lambda load, i: F.when(i == least, load + slot["bytes"]).otherwise(load)
            ).alias("loads"),
            F.concat(state["shards"], F.array(least)).alias("shards"),
        )

    slot = F.struct((-F.col("bytes")).alias("order"), "slot", "bytes", "records", "shard")
    return (
        placed.agg(F.sort_array(F.collect_list(slot)).alias("all"))
        .select(kept.alias("kept"), F.filter("all", lambda s: s["shard"].isNull()).alias("free"))
        .select("kept", "free", loads.alias("loads"))
        .select(
            "kept",
            "free",
            F.aggregate(
                "free",
                F.struct("loads", F.array().cast("array<int>").alias("shards")),
                deal,
                lambda state: state["shards"],
            ).alias("dealt"),
        )
        .select(
            F.explode(
                F.concat(
                    F.transform("kept", lambda s: F.struct(s["slot"], s["shard"], s["bytes"], s["records"])),
                    F.transform(
                        F.arrays_zip("free", "dealt"),
                        lambda z: F.struct(
                            z["free"]["slot"], z["dealt"].alias("shard"), z["free"]["bytes"], z["free"]["records"]
                        ),
                    ),
                )
            ).alias("s")
        )
        .select("s.*")
    )


def store_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Write one version of the map; a version is never overwritten."""
    slot_map.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def place(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add shard and position (gapless from 0 in each shard) to records with a slot.

    Positions count within a slot, in ``order``, after the records of the
    shard's earlier slots, so no task sorts a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select("slot", "shard", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("slot").orderBy(*order))
    return (
        records.withColumn("position", within.cast("bigint") - 1)
        .join(F.broadcast(starts), "slot")
        .withColumn("position", F.col("position") + F.col("start"))
        .drop("start")
    )
