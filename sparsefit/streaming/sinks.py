"""Exactly-once file sinks for ``foreachBatch``.

Every micro-batch writes to a folder named by its batch id, overwriting it,
so a batch that is replayed after a restart replaces its own output instead
of adding to it.  Snapshot tables (current labels, running sums) are written
as one version per batch, computed from the previous batch's version, so a
replayed batch produces the same version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit import session


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id):012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(session.own(batch_path(root, batch_id)))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch outputs under ``root`` (empty when nothing was written yet)."""
    if not session.path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*[c.split()[0] for c in schema.split(",")])


def read_earlier(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame:
    """The outputs of the batches before ``batch_id``, so a replayed batch doesn't find its own."""
    return read_batches(spark, root, schema + ", batch_id bigint").where(F.col("batch_id") < batch_id).drop("batch_id")


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Newest snapshot version under ``root`` (optionally older than ``before``)."""
    names = [n for n in session.list_dir(spark, root) if n.startswith("batch_id=")]
    ids = sorted(int(n.split("=")[1]) for n in names if session.path_exists(spark, f"{root}/{n}/_SUCCESS"))
    if before is not None:
        ids = [i for i in ids if i < before]
    return ids[-1] if ids else None


def read_snapshot(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    v = latest_version(spark, root, before)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, v))


def write_snapshot(spark: SparkSession, df: DataFrame, root: str, batch_id: int) -> None:
    """Write version ``batch_id`` and release those of this run that no replay can need any more.

    A batch that is replayed, because its stream stopped before it was committed, starts again
    from the version before it. That version therefore stays until the next batch is written.
    """
    write_batch(df, root, batch_id)
    previous = latest_version(spark, root, before=batch_id)
    for n in session.list_dir(spark, root):
        if previous is not None and n.startswith("batch_id=") and int(n.split("=")[1]) < previous and session.is_own(f"{root}/{n}"):
            session.remove_own_path(spark, f"{root}/{n}")
