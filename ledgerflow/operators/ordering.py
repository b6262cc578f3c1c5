"""Positions of rows in a sort order, without putting a whole group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_keys
from ledgerflow.operators.materialize import materialize


def numbered(ordered: DataFrame, name: str) -> DataFrame:
    """Add name: the place, from 1, of each row of a DataFrame that ends in a global sort.

    A range-partitioned sort spreads the rows over many tasks. A row's place is the number of rows
    in earlier partitions (one count per partition, so the broadcast is bounded) plus its place
    inside its own. The tagged rows are written once so that the counts and the rows come from the
    same partitioning.
    """
    tagged = materialize(ordered.withColumn("_part", F.spark_partition_id())
                         .withColumn("_mono", F.monotonically_increasing_id()), "ordinal")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local + 1).cast("bigint")).drop("_part", "_mono", "_offset"))


def ordinal_within(df: DataFrame, part_cols: list[str], order_cols: list[str], name: str) -> DataFrame:
    """Add name: the 1-based position of each row within its part_cols group, by order_cols.

    Rows are numbered over all groups first, so even a huge group is spread over many tasks; the
    group's first number is then subtracted. order_cols must make the order total within a group.
    """
    placed = numbered(df.orderBy(*part_cols, *order_cols), "_global")
    first = placed.groupBy(*part_cols).agg(F.min("_global").alias("_first"))
    return (join_keys(placed, first, part_cols)
            .withColumn(name, (F.col("_global") - F.col("_first") + 1).cast("bigint")).drop("_global", "_first"))
