"""Training problems of the project's data sets, as ``(entries, labels)`` pairs.

``entries`` is ``row_id, feature_id, value`` (stored cells) and ``labels`` is
``row_id, label`` (every training row).  Data sets:

* ``lines`` — accepted sparse-format training lines, row ids 0..n−1 in file order
* ``cells`` — cleaned long-form observations joined to current labels; row key is ``example_id``
* ``dense`` — valid dense float vectors; row key is ``example_id``
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.operators import matrix
from sparsefit.sources import cells as cellsrc
from sparsefit.sources import libsvm
from sparsefit.sources.tables import read_table

LINES_WIDTH = 20000

# Declared width of each data set.
WIDTHS = {"lines": LINES_WIDTH, "cells": cellsrc.CELLS_WIDTH, "dense": cellsrc.DENSE_WIDTH}


@dataclass
class Problem:
    entries: DataFrame
    labels: DataFrame
    width: int
    rows: DataFrame | None = None

    @property
    def examples(self) -> DataFrame:
        """The same as labelled sparse rows, without a shuffle where the data come as such."""
        return self.rows if self.rows is not None else matrix.to_examples(self.entries, self.labels)


def lines_examples(lines: DataFrame, width: int = LINES_WIDTH) -> DataFrame:
    return libsvm.load_examples(lines, width)


def lines_problem(spark: SparkSession, data_dir: str, table: str = "train_lines",
                  width: int = LINES_WIDTH) -> Problem:
    ex = lines_examples(read_table(spark, data_dir, table), width)
    return Problem(matrix.to_entries(ex), matrix.to_labels(ex), width, ex.select("row_id", "label", "indices", "values"))


def cells_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cellsrc.clean_entries(read_table(spark, data_dir, "cells"))


def current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cellsrc.latest_targets(read_table(spark, data_dir, "targets"))


def cells_problem(spark: SparkSession, data_dir: str) -> Problem:
    """Labelled examples: current labels, with the entries of those examples only."""
    labels = current_labels(spark, data_dir).select(F.col("example_id").alias("row_id"),
                                                    F.col("target").alias("label"))
    ent = cells_entries(spark, data_dir).withColumnRenamed("example_id", "row_id")
    ent = ent.join(labels.select("row_id"), "row_id", "left_semi")
    return Problem(ent, labels, cellsrc.CELLS_WIDTH)


def dense_problem(spark: SparkSession, data_dir: str) -> Problem:
    rows = read_table(spark, data_dir, "dense_rows")
    ent = cellsrc.dense_clean_entries(rows).withColumnRenamed("example_id", "row_id")
    labels = cellsrc.dense_valid_rows(rows).select(F.col("example_id").alias("row_id"),
                                                   F.col("target").alias("label"))
    return Problem(ent, labels, cellsrc.DENSE_WIDTH)


def problem(spark: SparkSession, data_dir: str, dataset: str) -> Problem:
    if dataset == "lines":
        return lines_problem(spark, data_dir)
    if dataset == "cells":
        return cells_problem(spark, data_dir)
    if dataset == "dense":
        return dense_problem(spark, data_dir)
    raise ValueError(f"unknown data set {dataset!r}")


def test_lines_problem(spark: SparkSession, data_dir: str, width: int = LINES_WIDTH) -> Problem:
    """Accepted held-out lines, numbered 0.. in (file_name, line_no) order."""
    return lines_problem(spark, data_dir, "test_lines", width)
