"""Dense 0-based row numbers in a given order, computed without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_row_number(df: DataFrame, order_cols: list[str], name: str = "row_id",
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0..n−1 following ascending ``order_cols`` (which must be unique).

    Only the key columns are range-partitioned and sorted; every partition
    counts its keys, a prefix sum over the (few) partition counts gives each
    partition's offset, and a broadcast join of that tiny table adds the offset
    to the position inside the partition.  The numbered keys are checkpointed
    once (to the shared checkpoint folder), so the counting pass and the
    numbering pass see the same partitions even if a task is recomputed, and
    the numbers are joined back to the rows on the key.  No step moves more
    than one row per partition to a single task.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (df.select(*order_cols).repartitionByRange(parts, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbers = (ranked.join(F.broadcast(offsets), "_part")
                     .select(*order_cols, (F.col("_offset") + F.col("_mono") - F.col("_first")).alias(name)))
    return df.join(numbers, list(order_cols))
