"""Numbering rows in a global order without funnelling them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.session import materialize

_POSITION_BITS = 33


def rank_globally(df: DataFrame, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """Add a 1-based, gap-free row number following ``order`` (which must be total).

    A window with ``orderBy`` and no ``partitionBy`` would move every row into
    one task.  Instead the rows are range-partitioned and sorted on ``order``,
    each row takes its position inside its partition, and a per-partition
    count (one row per partition) gives the offsets.  The sorted rows are
    written once to the shared folder (with their position ids) so that the
    counts and the numbering see the very same rows, even if an executor is
    lost in between.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = materialize(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id()),
        "ranked_rows",
    )
    located = sorted_rows.withColumn(
        "_part", F.shiftrightunsigned(F.col("_row_id"), _POSITION_BITS)
    ).withColumn(
        "_pos", F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    ).fillna(0, ["_offset"])
    # One row per partition: bounded by spark.sql.shuffle.partitions.
    numbered = located.join(F.broadcast(offsets), "_part").withColumn(
        rank_name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_row_id", "_part", "_pos", "_offset")
