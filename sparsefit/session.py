"""Session helpers: shared checkpoint folder, run-scoped state folders, file removal."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage of iterative jobs is cut by writing state there, so it must be a
    folder every executor can reach (HDFS, S3, a shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, or ``default`` when none is configured."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.conf.set("spark.checkpoint.dir", default)
        spark.sparkContext.setCheckpointDir(default)
        return default.rstrip("/")


_made: set[str] = set()


def own(path: str) -> str:
    """Note that this run makes ``path``, which lets it remove it again."""
    _made.add(path)
    return path


def is_own(path: str) -> bool:
    """Whether this run made the folder, or one that it lies in."""
    return any(path == made or path.startswith(made + "/") for made in _made)


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the checkpoint root for one run's state."""
    return own(f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run.

    Nothing given by a user, found in the data or left by another run is ever removed.
    """
    if not is_own(path):
        raise ValueError(f"{path} was not made by this run")
    fs, jpath = _hadoop_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (for example the last completed round)."""
    fs, jpath = _hadoop_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else str(line)
    finally:
        stream.close()
