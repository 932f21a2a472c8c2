"""Stable, partition-independent row ids computed without a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .sizing import materialize


def stable_row_ids(
    df: DataFrame,
    order_by: Sequence[Column],
    id_col: str = "row_id",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 0, 1, 2 ... in ``order_by`` order, the same on every run.

    The rows are range-partitioned on the ordering (partition i holds the
    i-th key range), numbered inside each partition, and shifted by the row
    count of all earlier partitions. Only the per-partition counts, one row
    per partition, are combined in one place, so the numbering scales with
    the cluster instead of sorting everything in one task. ``order_by``
    should identify rows uniquely; rows tied on it get ids in an arbitrary
    but valid order.

    Range bounds come from a sample whose content can change between two
    evaluations (rows arrive from a shuffle in no fixed order), so the
    partition-local numbering is stored once in the checkpoint folder and
    the partition sizes are counted from that stored copy.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).withColumn("__part", F.spark_partition_id())
    within = materialize(
        ranged.withColumn(
            "__pos", F.row_number().over(Window.partitionBy("__part").orderBy(*order_by)) - 1
        )
    )
    counts = within.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (
            F.coalesce(
                F.sum("__n").over(
                    Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("__offset"),
    )
    return within.join(F.broadcast(offsets), "__part").select(
        (F.col("__offset") + F.col("__pos")).cast("long").alias(id_col),
        *[F.col(c) for c in df.columns],
    )
