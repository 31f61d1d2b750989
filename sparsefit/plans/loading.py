"""Jobs over the sparse-format training and test text: parsing, auditing, loading, matrix operators.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that must
also write tables take an optional ``output_dir`` (a fresh folder under the
session's checkpoint folder is used when it is not given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit import session
from sparsefit.operators import matrix
from sparsefit.operators.solver import block_sizes, merge_updates, proximal_update as prox, sample_features as draw
from sparsefit.operators.solver import solve_blocks as solve
from sparsefit.plans import datasets
from sparsefit.plans.datasets import LINES_WIDTH
from sparsefit.plans.trainer import steps_per_block
from sparsefit.sources import libsvm
from sparsefit.sources.tables import read_table


def _train_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only the text and its position are read; nothing else of the source files matters.
    return read_table(spark, data_dir, "train_lines").select("line_id", "file_name", "line_no", "line", "received_at")


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir.rstrip("/") if output_dir else session.new_run_dir(spark, name)


def coef_set(spark: SparkSession, data_dir: str, set_id: int) -> DataFrame:
    """One saved coefficient vector: ``feature_id, coef``."""
    return (read_table(spark, data_dir, "coef_sets").filter(F.col("set_id") == int(set_id))
            .select("feature_id", "coef"))


def parse_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-skipped training line decoded (status ok) or rejected with a reason."""
    return libsvm.parse_result(_train_lines(spark, data_dir), LINES_WIDTH)


def with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted training lines numbered 0..n−1 in (file_name, line_no) order."""
    return libsvm.with_row_id(_train_lines(spark, data_dir), LINES_WIDTH).select(
        "line_id", "file_name", "line_no", "row_id")


def libsvm_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every physical training line classified as data, blank, comment or rejected."""
    return libsvm.line_audit(_train_lines(spark, data_dir), LINES_WIDTH)


def libsvm_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rejected lines set aside unchanged with a reason; written to ``<output_dir>/quarantine``."""
    out = _out(spark, output_dir, "libsvm-quarantine")
    q = libsvm.quarantine(_train_lines(spark, data_dir), LINES_WIDTH)
    q.write.mode("overwrite").parquet(out + "/quarantine")
    return spark.read.parquet(out + "/quarantine")


def libsvm_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training file: line counts by kind, row-id range, stored cells and landing time."""
    return libsvm.file_summary(_train_lines(spark, data_dir), LINES_WIDTH)


def load_lines(spark: SparkSession, lines: DataFrame, output_dir: str, width: int = LINES_WIDTH) -> DataFrame:
    """Load accepted lines as examples and quarantine the rejected ones.

    Writes ``<output_dir>/quarantine`` and ``<output_dir>/examples`` and returns
    the examples read back from the written table.
    """
    parsed = libsvm.parsed_lines(lines, width).persist()
    (parsed.filter(F.col("kind") == libsvm.REJECTED)
           .select("line_id", "file_name", "line_no", "line", "reason")
           .write.mode("overwrite").parquet(output_dir + "/quarantine"))
    from sparsefit.operators.rowid import ordered_row_number
    ok = parsed.filter(F.col("kind") == libsvm.DATA)
    ex = ordered_row_number(ok, ["file_name", "line_no"], "row_id").select("row_id", "label", "indices", "values")
    ex.write.mode("overwrite").parquet(output_dir + "/examples")
    parsed.unpersist()
    return spark.read.parquet(output_dir + "/examples")


def libsvm_load_examples(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Training text loaded as labelled sparse rows with stable 0-based row ids."""
    out = _out(spark, output_dir, "libsvm-examples")
    lines = read_table(spark, data_dir, "train_lines").select("line_id", "file_name", "line_no", "line")
    return load_lines(spark, lines, out)


def libsvm_load_columns(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Training text loaded by feature (transposed); labels and quarantine written beside it."""
    out = _out(spark, output_dir, "libsvm-columns")
    lines = read_table(spark, data_dir, "train_lines").select("line_id", "file_name", "line_no", "line")
    ex = load_lines(spark, lines, out)
    matrix.to_labels(ex).write.mode("overwrite").parquet(out + "/labels")
    matrix.to_columns(matrix.to_entries(ex)).write.mode("overwrite").parquet(out + "/columns")
    return spark.read.parquet(out + "/columns")


def to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target of every training row, label-only rows included."""
    return datasets.lines_problem(spark, data_dir).labels


def to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored cell of the training matrix."""
    return datasets.lines_problem(spark, data_dir).entries


def assign_blocks(spark: SparkSession, data_dir: str, num_blocks: int = 4) -> DataFrame:
    """Stored features split into K blocks (feature_id mod K) and ranked inside each block."""
    return matrix.assign_blocks(datasets.lines_problem(spark, data_dir).entries, num_blocks)


def _lines_blocks(spark, data_dir, num_blocks):
    p = datasets.lines_problem(spark, data_dir)
    blocks = matrix.assign_blocks(p.entries, num_blocks).withColumn("fit_id", F.lit(0).cast("bigint"))
    return p, blocks


def sample_features(spark: SparkSession, data_dir: str, num_blocks: int = 4, local_fraction: float = 0.1,
                    seed: int = 0, rounds=(1, 2)) -> DataFrame:
    """Reproducible per-round, per-block feature draws (uniform, with replacement)."""
    _, blocks = _lines_blocks(spark, data_dir, num_blocks)
    h = steps_per_block(local_fraction, LINES_WIDTH, num_blocks)
    cfg = spark.createDataFrame([(0, h, seed)], "fit_id bigint, steps int, seed int")
    return draw(blocks, cfg, list(rounds)).drop("fit_id")


def _labelled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cells next to their line's label, for sums that need no row numbers."""
    lines = libsvm.parsed_lines(read_table(spark, data_dir, "train_lines").select("line"), LINES_WIDTH)
    return (lines.filter(F.col("kind") == libsvm.DATA)
            .select("label", F.inline(F.arrays_zip(F.col("indices").alias("feature_id"), F.col("values").alias("value")))))


def describe_matrix(spark: SparkSession, data_dir: str, num_blocks: int = 4,
                    local_fraction: float = 0.1) -> DataFrame:
    """Training matrix size and the derived coordinate steps per block and round."""
    lines = libsvm.parsed_lines(read_table(spark, data_dir, "train_lines").select("line"), LINES_WIDTH)
    n = lines.filter(F.col("kind") == libsvm.DATA).agg(F.count(F.lit(1)).alias("n"))
    features = _labelled_cells(spark, data_dir).groupBy("feature_id").agg(F.count(F.lit(1)).alias("cells"))
    e = features.agg(F.count(F.lit(1)).alias("stored_features"), F.coalesce(F.sum("cells"), F.lit(0)).alias("cells"),
                     F.max("feature_id").alias("max_feature_id"))
    h = steps_per_block(local_fraction, LINES_WIDTH, num_blocks)
    return matrix._one_row_join(n, e).select(
        "n", "stored_features", "cells", "max_feature_id",
        F.lit(LINES_WIDTH).cast("bigint").alias("num_features"), F.lit(num_blocks).cast("int").alias("num_blocks"),
        F.lit(h).cast("bigint").alias("steps_per_block"))


def feature_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared norm of every stored feature column."""
    return matrix.feature_norms(_labelled_cells(spark, data_dir))


def residual_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Aᵀb``: each stored feature's product with the labels (the starting residual)."""
    return (_labelled_cells(spark, data_dir).groupBy("feature_id")
            .agg(F.sum(F.col("value") * F.col("label")).alias("product")))


def update_residuals(spark: SparkSession, data_dir: str, set_id: int = 501) -> DataFrame:
    """Residual ``b − Aα`` of every training row for a saved coefficient vector."""
    p = datasets.lines_problem(spark, data_dir)
    return matrix.update_residuals(p.entries, p.labels, coef_set(spark, data_dir, set_id))


def proximal_update(spark: SparkSession, data_dir: str, set_id: int = 501, lam: float = 0.01,
                    eta: float = 0.5, sigma: float = 1.0) -> DataFrame:
    """Every stored feature's soft-thresholded one-step value for a saved vector."""
    p = datasets.lines_problem(spark, data_dir)
    coefs = coef_set(spark, data_dir, set_id)
    res = matrix.update_residuals(p.entries, p.labels, coefs)
    n = p.labels.count()
    return prox(p.entries, res, coefs, n, lam, eta, sigma)


def _round_one(spark, data_dir, num_blocks=4, local_fraction=0.1, lam=0.001, eta=1.0, seed=0):
    """Round 1 of block coordinate descent from α = 0 on the training text."""
    p, blocks = _lines_blocks(spark, data_dir, num_blocks)
    blocks = blocks.persist()
    n = p.labels.count()
    h = steps_per_block(local_fraction, LINES_WIDTH, num_blocks)
    cfg = spark.createDataFrame([(0, h, seed)], "fit_id bigint, steps int, seed int")
    draws = draw(blocks, cfg, 1)
    cells = p.entries.withColumn("fit_id", F.lit(0).cast("bigint")).join(
        blocks.select("fit_id", "feature_id", "block_id"), ["fit_id", "feature_id"])
    labels = p.labels.withColumn("fit_id", F.lit(0).cast("bigint"))
    resid = labels.select("fit_id", "row_id", F.col("label").alias("residual"))
    coefs = spark.createDataFrame([], "fit_id bigint, feature_id bigint, coef double")
    params = {0: (lam, eta, float(num_blocks), float(n))}
    updates = solve(cells, draws, coefs, resid, params)
    return p, blocks, labels, resid, coefs, updates


def solve_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round of block-local coordinate descent: each block's coefficient and residual changes.

    Every block reports a residual change for every training row (0 for rows its
    drawn features do not touch).
    """
    p, blocks, labels, resid, coefs, updates = _round_one(spark, data_dir)
    updates = updates.persist()
    busy = block_sizes(blocks, ["fit_id"]).select("block_id")
    k = 4
    per_block = (labels.select("row_id", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("block_id"))
                 .join(F.broadcast(busy), "block_id", "left_semi"))
    res_d = updates.filter(F.col("kind") == "residual").select("block_id", F.col("id").alias("row_id"), "delta")
    residual_rows = (per_block.join(res_d, ["block_id", "row_id"], "left")
                     .select("block_id", F.lit("residual").alias("kind"), F.col("row_id").alias("id"),
                             F.coalesce(F.col("delta"), F.lit(0.0)).alias("delta")))
    coef_rows = updates.filter(F.col("kind") == "coef").select("block_id", "kind", "id", "delta")
    return coef_rows.unionByName(residual_rows)


def merge_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-1 block changes added into the coefficient and residual tables."""
    p, blocks, labels, resid, coefs, updates = _round_one(spark, data_dir)
    new_coefs, new_resid = merge_updates(coefs, resid, updates)
    return (new_coefs.select(F.lit("coef").alias("kind"), F.col("feature_id").alias("id"), F.col("coef").alias("value"))
            .unionByName(new_resid.select(F.lit("residual").alias("kind"), F.col("row_id").alias("id"),
                                          F.col("residual").alias("value"))))


def predict(spark: SparkSession, data_dir: str, set_id: int = 501) -> DataFrame:
    """Held-out rows scored with a saved vector (row · α, no intercept)."""
    t = datasets.test_lines_problem(spark, data_dir)
    return matrix.predict(t.entries, t.labels, coef_set(spark, data_dir, set_id))


def rmse(spark: SparkSession, data_dir: str, set_id: int = 501) -> DataFrame:
    """Root mean squared error of a saved vector over all held-out rows."""
    return matrix.rmse(predict(spark, data_dir, set_id))


def objective(spark: SparkSession, data_dir: str, set_id: int = 501, lam: float = 0.01, eta: float = 1.0) -> DataFrame:
    """Penalized training objective of a saved vector; norms over all its coefficients."""
    p = datasets.lines_problem(spark, data_dir)
    coefs = coef_set(spark, data_dir, set_id)
    res = matrix.update_residuals(p.entries, p.labels, coefs)
    return matrix.objective(res, coefs, lam, eta)


def unseen_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features stored in held-out rows but in no training row, with their test row counts."""
    train = datasets.lines_problem(spark, data_dir).entries.select("feature_id").distinct()
    test = datasets.test_lines_problem(spark, data_dir).entries
    return (test.join(train, "feature_id", "left_anti").groupBy("feature_id")
                .agg(F.countDistinct("row_id").alias("test_rows")))


def top_correlated_features(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """The features with the largest |x_j·b|/n, a screen before lasso."""
    from pyspark.sql import Window
    p = datasets.lines_problem(spark, data_dir)
    n = p.labels.count()
    prod = matrix.residual_products(p.entries, p.labels, "row_id", "label")
    scored = prod.select("feature_id", (F.col("product") / F.lit(float(n))).alias("score"))
    # A top-k report: each partition keeps its best rows before the final ranking.
    best = scored.orderBy(F.abs("score").desc(), F.col("feature_id").asc()).limit(top)
    w = Window.orderBy(F.abs("score").desc(), F.col("feature_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "feature_id", "score")
