"""One training round as DataFrame jobs: draws, block solves, merging and one-step updates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsefit.functions import draw_position, soft_threshold_step
from sparsefit.operators.kernel import BlockSums

#: What a row of a block's sums holds: a drawn step, a product with the residual, or one of two features.
DRAW, PRODUCT, PAIR = 0, 1, 2


def block_sizes(blocks: DataFrame, by: list[str] = ()) -> DataFrame:
    """Feature count ``m`` of every non-empty block."""
    return blocks.groupBy(*by, "block_id").agg(F.count(F.lit(1)).alias("m"))


def sample_features(blocks: DataFrame, settings: DataFrame, rounds, by: list[str] = ("fit_id",),
                    sizes: DataFrame | None = None) -> DataFrame:
    """Draws: per round, block and step 1..H, a feature chosen uniformly with replacement.

    ``blocks``: ``by…, feature_id, block_id, pos``.  ``settings``: ``by…, steps, seed``
    (one small row per problem), plus ``rounds`` when ``rounds`` is None.
    ``rounds`` is one round number, a list of them, or None for 1..rounds of
    each problem.  The position is the MD5 rule of
    :func:`sparsefit.functions.draw_position`.  Blocks without features draw
    nothing.
    """
    by = list(by)
    sizes = sizes if sizes is not None else block_sizes(blocks, by)
    if rounds is None:
        cfg = settings.select(*by, "steps", "seed", F.sequence(F.lit(1), F.col("rounds")).alias("_rounds"))
    else:
        rs = [int(rounds)] if isinstance(rounds, int) else [int(r) for r in rounds]
        cfg = settings.select(*by, "steps", "seed", F.array(*[F.lit(r) for r in rs]).alias("_rounds"))
    per_block = sizes.join(F.broadcast(cfg), by)
    steps = (per_block.withColumn("round", F.explode("_rounds"))
                      .withColumn("step", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                               F.col("steps").cast("bigint")))))
    steps = steps.withColumn("pos", draw_position(F.col("seed"), F.col("round"), F.col("block_id"),
                                                  F.col("step"), F.col("m")))
    return (steps.join(blocks.select(*by, "block_id", "pos", "feature_id"), [*by, "block_id", "pos"])
                 .select(*by, F.col("round").cast("int").alias("round"), "block_id", "step", "feature_id"))


def _block_changes(params: dict):
    """Grouped-map function: one block's steps on its sums."""
    def run(rows: pa.Table) -> pa.Table:
        fit_id, block_id = rows["fit_id"][0].as_py(), rows["block_id"][0].as_py()
        kind, i, j, total = (rows[c].to_numpy() for c in ("kind", "i", "j", "total"))
        draws = kind == DRAW
        order = np.argsort(i[draws])
        features, first, sequence = np.unique(j[draws][order], return_index=True, return_inverse=True)
        coefs = total[draws][order][first]
        place = lambda ids: np.searchsorted(features, ids)
        products = np.zeros(len(features))
        products[place(i[kind == PRODUCT])] = total[kind == PRODUCT]
        pairs = kind == PAIR
        start = coefs.copy()
        BlockSums.of_pairs(len(features), place(i[pairs]), place(j[pairs]), total[pairs]).descend(sequence, products, coefs, *params[fit_id])
        size = len(features)
        return pa.table({"fit_id": np.full(size, fit_id), "block_id": np.full(size, block_id, np.int32),
                         "feature_id": features, "delta": coefs - start + 0.0})
    return run


def solve_blocks(cells: DataFrame, draws: DataFrame, coefficients: DataFrame, residuals: DataFrame, params: dict) -> DataFrame:
    """Run every block's steps for one round and return the ``updates`` table.

    ``cells``: ``fit_id, block_id, feature_id, row_id, value``. ``draws``: ``fit_id, block_id,
    step, feature_id``. ``coefficients``: ``fit_id, feature_id, coef``. ``residuals``: ``fit_id,
    row_id, residual``. ``params[fit_id] = (lam, eta, sigma, n)``.

    The drawn features' products with the residual and with each other are summed first. A
    block's task gets these sums alone, and its changes then meet the cells again, so a feature
    that stands in every row is dealt over all tasks. Output: ``fit_id, block_id, kind, id,
    delta`` with kind ``coef`` (one row per distinct drawn feature) or ``residual`` (one row per
    row that these features touch).
    """
    key = ["fit_id", "block_id"]
    drawn = cells.join(draws.select("fit_id", "feature_id").distinct(), ["fit_id", "feature_id"], "left_semi")
    sums = lambda kind, i, j, total: (F.lit(kind).alias("kind"), F.col(i).alias("i"), F.col(j).alias("j"), total.alias("total"))
    products = (drawn.join(residuals.select("fit_id", "row_id", "residual"), ["fit_id", "row_id"])
                .groupBy(*key, "feature_id").agg(F.sum(F.col("value") * F.col("residual")).alias("t"))
                .select(*key, *sums(PRODUCT, "feature_id", "feature_id", F.col("t"))))
    other = drawn.select(*key, "row_id", F.col("feature_id").alias("other_id"), F.col("value").alias("other"))
    pairs = (drawn.join(other, [*key, "row_id"]).where("feature_id <= other_id")
             .groupBy(*key, "feature_id", "other_id").agg(F.sum(F.col("value") * F.col("other")).alias("t"))
             .select(*key, *sums(PAIR, "feature_id", "other_id", F.col("t"))))
    steps = (draws.select(*key, "step", "feature_id").join(coefficients.select("fit_id", "feature_id", "coef"), ["fit_id", "feature_id"], "left")
             .select(*key, *sums(DRAW, "step", "feature_id", F.coalesce("coef", F.lit(0.0)))))
    changes = (steps.unionByName(products).unionByName(pairs).groupBy(*key)
               .applyInArrow(_block_changes(params), "fit_id bigint, block_id int, feature_id bigint, delta double").checkpoint())
    touched = (drawn.join(changes, [*key, "feature_id"]).groupBy(*key, "row_id")
               .agg((F.lit(0.0) - F.sum(F.col("value") * F.col("delta"))).alias("delta"))
               .select(*key, F.lit("residual").alias("kind"), F.col("row_id").alias("id"), "delta"))
    return changes.select(*key, F.lit("coef").alias("kind"), F.col("feature_id").alias("id"), "delta").unionByName(touched)


def merge_updates(coefficients: DataFrame, residuals: DataFrame, updates: DataFrame,
                  by: list[str] = ("fit_id",)) -> tuple[DataFrame, DataFrame]:
    """Add (never average) all blocks' changes to the coefficient and residual tables.

    Returns ``(coefficients, residuals)``; coefficients that become exactly 0 are
    dropped, since a missing feature means 0.  Residual deltas are summed per row
    with a partial (map-side) aggregate before they meet the residual table.
    """
    by = list(by)
    d_coef = (updates.filter(F.col("kind") == "coef").groupBy(*by, "id")
                     .agg(F.sum("delta").alias("_d")).withColumnRenamed("id", "feature_id"))
    d_res = (updates.filter(F.col("kind") == "residual").groupBy(*by, "id")
                    .agg(F.sum("delta").alias("_d")).withColumnRenamed("id", "row_id"))
    coefs = (coefficients.select(*by, "feature_id", "coef").join(d_coef, [*by, "feature_id"], "full_outer")
             .select(*by, "feature_id",
                     (F.coalesce(F.col("coef"), F.lit(0.0)) + F.coalesce(F.col("_d"), F.lit(0.0))).alias("coef"))
             .filter(F.col("coef") != 0.0))
    res = (residuals.join(d_res, [*by, "row_id"], "left")
                    .select(*by, "row_id",
                            (F.col("residual") + F.coalesce(F.col("_d"), F.lit(0.0))).alias("residual")))
    return coefs, res


def proximal_update(entries: DataFrame, residuals: DataFrame, coefficients: DataFrame, n: int,
                    lam: float, eta: float, sigma: float = 1.0, row: str = "row_id") -> DataFrame:
    """Every stored feature's soft-thresholded one-step value, other coefficients held fixed.

    ``z = x_j·r + σ q_j α_j`` and ``new = sign(z)·max(|z| − nλη, 0)/(σq_j + nλ(1 − η))``.
    """
    per_feature = (entries.join(residuals.select(row, "residual"), row)
                          .groupBy("feature_id")
                          .agg(F.sum(F.col("value") * F.col("residual")).alias("xr"),
                               F.sum(F.col("value") * F.col("value")).alias("q")))
    with_coef = per_feature.join(coefficients.select("feature_id", "coef"), "feature_id", "left")
    alpha = F.coalesce(F.col("coef"), F.lit(0.0))
    z = F.col("xr") + F.lit(float(sigma)) * F.col("q") * alpha
    out = with_coef.select("feature_id", alpha.alias("old_coef"), z.alias("z"), "q")
    return out.select("feature_id", "old_coef", "z",
                      soft_threshold_step(F.col("z"), F.col("q"), F.lit(float(n)), F.lit(float(lam)),
                                          F.lit(float(eta)), F.lit(float(sigma))).alias("new_coef"))
