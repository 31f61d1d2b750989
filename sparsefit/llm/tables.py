"""Reading corpus tables and grouping that later joins can rebalance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.session import new_run_dir, remove_own_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def totals(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate ``rows`` by ``key`` without tying the result to the key's partitions.

    A join on the key then shuffles both of its sides anew, which lets adaptive
    execution split a key that holds a large share of the rows.
    """
    return (rows.groupBy(F.struct(key).alias("_key")).agg(*aggregates)
            .select(F.col("_key")[key].alias(key), "*").drop("_key"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Write the steps of a loop as tables in the shared checkpoint folder, and remove them afterwards.

    Each step then starts from a plain scan: a lost executor costs no earlier step, and query
    planning doesn't slow down from pass to pass. Results that outlive the loop need a
    ``checkpoint()`` before it ends.
    """
    folder, numbers = new_run_dir(spark, "steps"), count()

    def save(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield save
    finally:
        remove_own_path(spark, folder)
