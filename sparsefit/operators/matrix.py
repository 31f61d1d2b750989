"""Training-matrix reshaping, products, scoring and objective, as DataFrame jobs.

Tables (see README):

* ``examples``  — ``row_id, label, indices array<bigint>, values array<double>``
* ``labels``    — ``row_id, label``; its row count is n
* ``entries``   — ``row_id, feature_id, value``; one row per stored (finite, non-zero) cell
* ``columns``   — ``feature_id, row_ids, values, cells``; the transposed matrix
* ``coefficients`` — ``feature_id, coef``; a missing feature has coefficient 0
* ``residuals`` — ``row_id, residual``

Every function takes an optional ``by`` list of key columns (for example
``["fit_id"]``) so that many independent problems can be handled in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsefit.operators.rowid import ordered_row_number


def to_labels(examples: DataFrame, row: str = "row_id", by: list[str] = ()) -> DataFrame:
    """The target of every row, rows without features included."""
    return examples.select(*by, row, "label")


def to_entries(examples: DataFrame, row: str = "row_id", by: list[str] = ()) -> DataFrame:
    """One row per stored cell of sparse ``examples``."""
    return (examples.select(*by, row, F.inline(F.arrays_zip(F.col("indices").alias("feature_id"),
                                                            F.col("values").alias("value")))))


def dense_to_entries(df: DataFrame, array_col: str, row: str = "row_id") -> DataFrame:
    """Stored cells of a dense array column: position p becomes feature_id p, zeros dropped."""
    return (df.select(row, F.posexplode(array_col).alias("feature_id", "value"))
              .select(row, F.col("feature_id").cast("bigint"), F.col("value").cast("double"))
              .filter(F.col("value") != 0.0))


def to_columns(entries: DataFrame, row: str = "row_id", by: list[str] = (),
               row_ids_name: str = "row_ids") -> DataFrame:
    """Transpose: one row per stored feature with ascending row ids and aligned values."""
    agg = (entries.groupBy(*by, "feature_id")
                  .agg(F.array_sort(F.collect_list(F.struct(F.col(row).alias("r"), F.col("value").alias("v"))))
                       .alias("_cells")))
    return agg.select(*by, "feature_id",
                      F.transform("_cells", lambda c: c["r"]).alias(row_ids_name),
                      F.transform("_cells", lambda c: c["v"]).alias("values"),
                      F.size("_cells").cast("bigint").alias("cells"))


def to_examples(entries: DataFrame, labels: DataFrame, row: str = "row_id", by: list[str] = ()) -> DataFrame:
    """Labelled sparse rows: every labelled row, with its entries sorted by feature.

    Rows without entries get empty arrays; entries of rows without a label are
    dropped by the join.
    """
    grouped = (entries.join(labels.select(*by, row), [*by, row], "left_semi")
                      .groupBy(*by, row)
                      .agg(F.array_sort(F.collect_list(F.struct("feature_id", "value"))).alias("_cells")))
    out = labels.join(grouped, [*by, row], "left")
    empty_l = F.array().cast("array<bigint>")
    empty_d = F.array().cast("array<double>")
    return out.select(*by, row, "label",
                      F.coalesce(F.transform("_cells", lambda c: c["feature_id"]), empty_l).alias("indices"),
                      F.coalesce(F.transform("_cells", lambda c: c["value"]), empty_d).alias("values"))


def renumber(labels: DataFrame, key: str, name: str = "row_id") -> DataFrame:
    """Dense 0-based ids in ascending ``key`` (for keys with gaps)."""
    return ordered_row_number(labels.select(key).distinct(), [key], name)


def assign_blocks(entries: DataFrame, num_blocks, by: list[str] = ()) -> DataFrame:
    """Split stored features into K disjoint blocks (``feature_id mod K``) and rank them.

    ``num_blocks`` is an int or a Column (per-problem K).  ``pos`` is the 0-based
    rank of the feature inside its block, ascending by feature id.
    """
    k = num_blocks if isinstance(num_blocks, Column) else F.lit(int(num_blocks))
    feats = (entries.select(*by, "feature_id", k.alias("_k")).distinct()
                    .withColumn("block_id", F.pmod(F.col("feature_id"), F.col("_k")).cast("int")).drop("_k"))
    ranked = ordered_row_number(feats, [*by, "block_id", "feature_id"], "_rank")
    starts = ranked.groupBy(*by, "block_id").agg(F.min("_rank").alias("_start"))
    return (ranked.join(starts, [*by, "block_id"])
                  .select(*by, "feature_id", "block_id", (F.col("_rank") - F.col("_start")).alias("pos")))


def feature_norms(entries: DataFrame, by: list[str] = ()) -> DataFrame:
    """``q_j = ‖x_j‖²`` for every stored feature."""
    return entries.groupBy(*by, "feature_id").agg(F.sum(F.col("value") * F.col("value")).alias("sq_norm"))


def residual_products(entries: DataFrame, residuals: DataFrame, row: str = "row_id",
                      value: str = "residual", by: list[str] = ()) -> DataFrame:
    """``x_j · r`` for every stored feature (``Aᵀr``)."""
    return (entries.join(residuals.select(*by, row, value), [*by, row])
                   .groupBy(*by, "feature_id")
                   .agg(F.sum(F.col("value") * F.col(value)).alias("product")))


def row_products(entries: DataFrame, coefficients: DataFrame, row: str = "row_id",
                 by: list[str] = ()) -> DataFrame:
    """``A α`` for rows that have at least one non-zero product term."""
    coefs = coefficients.select(*by, "feature_id", "coef")
    return (entries.join(coefs, [*by, "feature_id"])
                   .groupBy(*by, row)
                   .agg(F.sum(F.col("value") * F.col("coef")).alias("_dot")))


def predict(entries: DataFrame, labels: DataFrame, coefficients: DataFrame, row: str = "row_id",
            by: list[str] = ()) -> DataFrame:
    """``row · α`` for every labelled row (no intercept; rows without features predict 0)."""
    dots = row_products(entries, coefficients, row, by)
    return (labels.join(dots, [*by, row], "left")
                  .select(*by, row, "label", (F.coalesce(F.col("_dot"), F.lit(0.0)) + F.lit(0.0)).alias("prediction")))


def update_residuals(entries: DataFrame, labels: DataFrame, coefficients: DataFrame, row: str = "row_id",
                     by: list[str] = ()) -> DataFrame:
    """``r = b − Aα`` for every labelled row."""
    p = predict(entries, labels, coefficients, row, by)
    return p.select(*by, row, (F.col("label") - F.col("prediction")).alias("residual"))


def rmse(predictions: DataFrame, by: list[str] = ()) -> DataFrame:
    """Root mean squared error of ``prediction`` against ``label``."""
    err = F.col("prediction") - F.col("label")
    return predictions.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                        F.sqrt(F.avg(err * err)).alias("rmse"))


def coefficient_norms(coefficients: DataFrame, by: list[str] = ()) -> DataFrame:
    return coefficients.groupBy(*by).agg(F.coalesce(F.sum(F.abs("coef")), F.lit(0.0)).alias("l1_norm"),
                                         F.coalesce(F.sum(F.col("coef") * F.col("coef")), F.lit(0.0)).alias("l2_norm_sq"))


def penalized(loss: Column, l1: Column, l2: Column, lam: Column, eta: Column) -> Column:
    """``F = loss + λ(η‖α‖₁ + (1 − η)/2 ‖α‖²)``."""
    return loss + lam * (eta * l1 + (F.lit(1.0) - eta) / F.lit(2.0) * l2)


def objective(residuals: DataFrame, coefficients: DataFrame, lam: float, eta: float,
              value: str = "residual") -> DataFrame:
    """One row: ``loss = ‖r‖²/(2n)``, ``l1_norm``, ``l2_norm_sq`` and the penalized objective."""
    loss = residuals.agg((F.sum(F.col(value) * F.col(value)) / (F.lit(2.0) * F.count(F.lit(1)))).alias("loss"))
    norms = coefficient_norms(coefficients)
    out = _one_row_join(loss, norms)
    return out.select("loss", "l1_norm", "l2_norm_sq",
                      penalized(F.col("loss"), F.col("l1_norm"), F.col("l2_norm_sq"),
                                F.lit(float(lam)), F.lit(float(eta))).alias("objective"))


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join two one-row aggregates side by side."""
    return a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one").drop("_one")


def duality_gap(entries: DataFrame, labels: DataFrame, coefficients: DataFrame, lam: float,
                row: str = "row_id", by: list[str] = ()) -> DataFrame:
    """Lasso (η = 1) primal, dual and gap of ``coefficients``.

    With ``r = b − Aα``, ``g_j = x_j·r/n`` and ``u = r·min(1, λ/max|g|)``, the dual
    is ``u·b/n − ‖u‖²/(2n)``; the gap is non-negative and 0 only at a minimizer.
    """
    res = update_residuals(entries, labels, coefficients, row, by).join(labels.select(*by, row, "label"), [*by, row])
    stats = res.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                 F.sum(F.col("residual") * F.col("residual")).alias("rr"),
                                 F.sum(F.col("residual") * F.col("label")).alias("rb"))
    grads = (residual_products(entries, res, row, "residual", by)
             .groupBy(*by).agg(F.max(F.abs("product")).alias("gmax_raw")))
    norms = coefficient_norms(coefficients, by)
    if by:
        out = stats.join(grads, list(by), "left").join(norms, list(by), "left")
    else:
        out = _one_row_join(_one_row_join(stats, grads), norms)
    n = F.col("n").cast("double")
    gmax = F.coalesce(F.col("gmax_raw"), F.lit(0.0)) / n
    scale = F.when(gmax > F.lit(float(lam)), F.lit(float(lam)) / gmax).otherwise(F.lit(1.0))
    loss = F.col("rr") / (F.lit(2.0) * n)
    primal = loss + F.lit(float(lam)) * F.coalesce(F.col("l1_norm"), F.lit(0.0))
    dual = scale * F.col("rb") / n - scale * scale * F.col("rr") / (F.lit(2.0) * n)
    return out.select(*by, primal.alias("primal"), dual.alias("dual"), (primal - dual).alias("gap"))
