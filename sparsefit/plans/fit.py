"""User-level training API for one problem: lasso, ridge and elastic net.

>>> model = fit_lasso(spark, entries, labels, lam=0.01, num_blocks=8, local_fraction=0.05, rounds=20)
>>> model.coefficients   # feature_id, coef (non-zero only)
>>> model.trace          # round, run, elapsed_ms, objective, test_rmse

``entries`` is ``row_id, feature_id, value`` and ``labels`` is ``row_id, label``
(every training row).  Row ids only need to be unique.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.operators.matrix import to_examples
from sparsefit.plans.trainer import FitResult, FitSettings, steps_per_block, train


@dataclass
class Model:
    """A trained model: its coefficients, progress trace and settings."""

    coefficients: DataFrame
    trace: DataFrame
    settings: FitSettings
    num_features: int
    rounds: int
    result: FitResult


def width_of(entries: DataFrame, num_features: int | None) -> int:
    """Declared width, or the largest stored feature_id + 1."""
    if num_features is not None:
        return int(num_features)
    top = entries.agg(F.max("feature_id").alias("m")).collect()[0]["m"]
    return 0 if top is None else int(top) + 1


def fit_examples(spark: SparkSession, examples: DataFrame, lam: float = 0.01, eta: float = 1.0, num_blocks: int = 1,
                 local_fraction: float = 1.0, rounds: int = 200, seed: int = 0, num_features: int | None = None,
                 eval_every: int = 10, test: DataFrame | None = None, init_coefficients: DataFrame | None = None,
                 gap_tolerance: float | None = None, state_dir: str | None = None, stop_after: int | None = None,
                 gap_every: int = 1, after: int = 0) -> Model:
    """Least squares with penalty ``λ(η‖α‖₁ + (1 − η)/2‖α‖²)`` by T rounds of block coordinate descent.

    ``examples`` and ``test`` are labelled sparse rows (``row_id, label, indices, values``).
    ``gap_tolerance`` stops early once the duality gap is at most that value. See
    :func:`sparsefit.plans.trainer.train` for the other arguments.
    """
    d = num_features if num_features is not None else 1 + (examples.agg(F.max(F.array_max("indices"))).first()[0] or 0)
    h = steps_per_block(local_fraction, d, num_blocks) if num_blocks >= 1 else 1
    s = FitSettings(0, lam, eta, num_blocks, h, rounds, seed, eval_every)
    init = None if init_coefficients is None else init_coefficients.select(F.lit(0).cast("bigint").alias("fit_id"), "feature_id", "coef")
    res = train(spark, examples, [s], test, init, None if gap_tolerance is None else {0: gap_tolerance}, state_dir, stop_after, gap_every, after)
    return Model(res.coefficients.select("feature_id", "coef"), res.trace.drop("fit_id"), s, d, res.rounds[0], res)


def fit_elastic_net(spark: SparkSession, entries: DataFrame, labels: DataFrame, lam: float = 0.01, eta: float = 1.0,
                    test_entries: DataFrame | None = None, test_labels: DataFrame | None = None, **kw) -> Model:
    """:func:`fit_examples` on a matrix in long form: stored cells and the labels of all rows."""
    test = None if test_labels is None else to_examples(test_entries, test_labels)
    return fit_examples(spark, to_examples(entries, labels), lam=lam, eta=eta, test=test, **kw)


def fit_lasso(spark: SparkSession, entries: DataFrame, labels: DataFrame, lam: float = 0.01, **kw) -> Model:
    """Pure L1 penalty (η = 1): exact zeros in the coefficients."""
    return fit_elastic_net(spark, entries, labels, lam=lam, eta=1.0, **kw)


def fit_ridge(spark: SparkSession, entries: DataFrame, labels: DataFrame, lam: float = 0.01, **kw) -> Model:
    """Pure L2 penalty (η = 0)."""
    return fit_elastic_net(spark, entries, labels, lam=lam, eta=0.0, **kw)
