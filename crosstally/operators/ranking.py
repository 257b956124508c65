"""Ranks over a whole group without sorting the group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def global_rank(spark: SparkSession, df: DataFrame, group: str, order: list[Column],
                rank: str = "rank") -> DataFrame:
    """Add ``rank``: 1-based position of each row within ``group`` under ``order``.

    Rows are range-partitioned on (group, order), so every partition holds
    a contiguous slice of one or a few groups. Each slice is numbered
    locally, and a slice's offset is the row count of the slices before it,
    taken from a tiny per-partition count table. No group is ever gathered
    into one task, however large it is. The partition assignment is pinned
    with a checkpoint, so a retried task sees the same slice.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    tagged = (df.repartitionByRange(parts, F.col(group), *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    counts = tagged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = W.partitionBy(group).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(W.partitionBy(group, "_part").orderBy(*order))
    return (tagged.withColumn("_local", local).join(offsets, [group, "_part"])
            .withColumn(rank, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))
