"""Training jobs: fixed-round fits on every data set, settings grids, folds, paths and traces.

All fits follow the same round rule: every block starts from the current α
and r, runs its H drawn coordinate steps, and all blocks' changes are added.
Jobs that train several models (settings grids, folds, penalty paths) run
them together in the same Spark jobs, keyed by ``fit_id``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsefit import session
from sparsefit.operators import matrix
from sparsefit.plans import datasets
from sparsefit.plans.datasets import LINES_WIDTH
from sparsefit.plans.fit import fit_elastic_net, fit_examples, width_of
from sparsefit.plans.tables import settings_with_defaults
from sparsefit.plans.trainer import FitSettings, steps_per_block, train
from sparsefit.sources import derived, libsvm
from sparsefit.sources.tables import read_table


def _coefs(model) -> DataFrame:
    return model.coefficients.select("feature_id", "coef")


def embeddings_lasso_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five lasso rounds on the 64-dimensional embeddings (λ = 0.01, K = 4, H = 16)."""
    entries, labels = derived.embedding_problem(read_table(spark, data_dir, "embeddings"))
    return _coefs(fit_elastic_net(spark, entries, labels, lam=0.01, eta=1.0, num_blocks=4, local_fraction=1.0,
                                  rounds=5, seed=0, num_features=64, eval_every=0))


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso on the training text: λ = 0.01, K = 8, local_fraction 0.05, 20 rounds."""
    p = datasets.lines_problem(spark, data_dir)
    return _coefs(fit_examples(spark, p.examples, lam=0.01, eta=1.0, num_blocks=8,
                                  local_fraction=0.05, rounds=20, seed=0, num_features=LINES_WIDTH, eval_every=0))


def fit_elastic_net_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net on the training text: λ = 0.01, η = 0.5, K = 8, 20 rounds, seed 3."""
    p = datasets.lines_problem(spark, data_dir)
    return _coefs(fit_examples(spark, p.examples, lam=0.01, eta=0.5, num_blocks=8,
                                  local_fraction=0.05, rounds=20, seed=3, num_features=LINES_WIDTH, eval_every=0))


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge on the dense vectors: λ = 0.01, K = 4, H = 8, 50 rounds."""
    p = datasets.dense_problem(spark, data_dir)
    return _coefs(fit_examples(spark, p.examples, lam=0.01, eta=0.0, num_blocks=4,
                                  local_fraction=1.0, rounds=50, seed=0, num_features=32, eval_every=0))


def dense_train_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso on the dense vectors, converted to stored cells at the input boundary."""
    p = datasets.dense_problem(spark, data_dir)
    return _coefs(fit_examples(spark, p.examples, lam=0.01, eta=1.0, num_blocks=4,
                                  local_fraction=1.0, rounds=5, seed=0, num_features=32, eval_every=0))


CELLS_SETTINGS = dict(lam=0.01, eta=1.0, num_blocks=16, local_fraction=0.02, rounds=10, seed=0,
                      num_features=50000, eval_every=0)


def cells_train_lasso(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lasso on the long-form observations joined to their current labels; writes the coefficients.

    Observations are deduplicated and faulty ones quarantined
    (``<output_dir>/quarantine``) before training.
    """
    from sparsefit.sources import cells as cellsrc
    out = output_dir.rstrip("/") if output_dir else session.new_run_dir(spark, "cells-lasso")
    cellsrc.cells_quarantine(read_table(spark, data_dir, "cells")).write.mode("overwrite").parquet(out + "/quarantine")
    p = datasets.cells_problem(spark, data_dir)
    model = fit_examples(spark, p.examples, **CELLS_SETTINGS)
    _coefs(model).write.mode("overwrite").parquet(out + "/coefficients")
    return spark.read.parquet(out + "/coefficients")


def resume_interrupted_fit(spark: SparkSession, data_dir: str, stop_after: int = 4,
                           state_dir: str | None = None) -> DataFrame:
    """The long-form lasso stopped after ``stop_after`` rounds and resumed from its saved state.

    The first call saves α, r and the round number after every round and stops;
    the second call on the same state folder continues from the last saved
    round, so no round is lost or repeated.
    """
    p = datasets.cells_problem(spark, data_dir)
    folder = state_dir or session.new_run_dir(spark, "resumable-fit")
    first = fit_examples(spark, p.examples, state_dir=folder, stop_after=stop_after, **CELLS_SETTINGS)
    if first.result.completed:
        return _coefs(first)
    return _coefs(fit_examples(spark, p.examples, state_dir=folder, **CELLS_SETTINGS))


def document_word_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso on the word-presence matrix of labelled documents: words tied to quality."""
    docs, labs = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    words = derived.document_words(docs, labs).persist()
    labels = derived.labelled_documents(docs, labs).select(F.col("doc_id").alias("row_id"), "label")
    entries = words.select(F.col("doc_id").alias("row_id"), "feature_id", "value")
    vocab = words.select("feature_id", "token").distinct()
    d = width_of(entries, None)
    model = fit_elastic_net(spark, entries, labels, lam=0.01, eta=1.0, num_blocks=8, local_fraction=0.05,
                            rounds=10, seed=0, num_features=d, eval_every=0)
    return _coefs(model).join(vocab, "feature_id").select("feature_id", "token", "coef")


def order_basket_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso on the planted-answer order matrix (rows are order keys, which have gaps)."""
    li = read_table(spark, data_dir, "lineitem")
    entries = derived.basket_cells(li).select(F.col("l_orderkey").alias("row_id"), "feature_id", "value")
    labels = derived.basket_labels(li).select(F.col("l_orderkey").alias("row_id"), "label")
    return _coefs(fit_elastic_net(spark, entries, labels, lam=0.001, eta=1.0, num_blocks=4, local_fraction=1.0,
                                  rounds=20, seed=0, num_features=None, eval_every=0))


def warm_start_fit(spark: SparkSession, data_dir: str, set_id: int = 720) -> DataFrame:
    """Lasso on the dense vectors continued from a saved vector, with ``r = b − Aα₀``."""
    p = datasets.dense_problem(spark, data_dir)
    init = (read_table(spark, data_dir, "coef_sets").filter(F.col("set_id") == set_id)
            .select("feature_id", "coef"))
    return _coefs(fit_examples(spark, p.examples, lam=0.01, eta=1.0, num_blocks=4,
                                  local_fraction=1.0, rounds=5, seed=0, num_features=32, eval_every=0,
                                  init_coefficients=init))


def _trace_job(spark, data_dir, lam, num_blocks, local_fraction, rounds, eval_every, seed,
               output_dir=None, name="trace"):
    out = output_dir.rstrip("/") if output_dir else session.new_run_dir(spark, name)
    # Only the text column carries data; file name and line number give the order.
    train_lines = read_table(spark, data_dir, "train_lines").select("line_id", "file_name", "line_no", "line")
    test_lines = read_table(spark, data_dir, "test_lines").select("line_id", "file_name", "line_no", "line")
    libsvm.quarantine(train_lines, LINES_WIDTH).write.mode("overwrite").parquet(out + "/quarantine")
    tr, te = libsvm.load_examples(train_lines, LINES_WIDTH), libsvm.load_examples(test_lines, LINES_WIDTH)
    model = fit_examples(spark, tr, lam=lam, eta=1.0,
                            num_blocks=num_blocks, local_fraction=local_fraction, rounds=rounds, seed=seed,
                            num_features=LINES_WIDTH, eval_every=eval_every, test=te)
    s = model.settings
    settings_cols = [F.lit(s.lam).alias("lam"), F.lit(s.eta).alias("eta"), F.lit(s.num_blocks).alias("num_blocks"),
                     F.lit(s.steps).alias("steps_per_block"), F.lit(s.rounds).alias("rounds"),
                     F.lit(s.seed).alias("seed"), F.lit(LINES_WIDTH).alias("num_features")]
    model.trace.drop("run").write.mode("overwrite").parquet(out + "/trace")
    model.coefficients.select("feature_id", "coef", *settings_cols).write.mode("overwrite").parquet(out + "/coefficients")
    return model, out


def training_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso progress every 5 rounds (λ = 0.003, K = 8, 20 rounds): objective and test RMSE."""
    model, out = _trace_job(spark, data_dir, 0.003, 8, 0.05, 20, 5, 0, name="training-trace")
    return spark.read.parquet(out + "/trace")


LIBSVM_JOB = dict(lam=0.001, num_blocks=4, local_fraction=0.1, rounds=100, eval_every=10, seed=0)


def libsvm_train_trace(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole training job on the text: load, quarantine, train 100 rounds, report every 10."""
    model, out = _trace_job(spark, data_dir, output_dir=output_dir, name="libsvm-job", **LIBSVM_JOB)
    return spark.read.parquet(out + "/trace")


def libsvm_train_coefficients(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Final coefficients of the whole training job (written with the run's settings)."""
    model, out = _trace_job(spark, data_dir, output_dir=output_dir, name="libsvm-job", **LIBSVM_JOB)
    return spark.read.parquet(out + "/coefficients").select("feature_id", "coef")


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso on four fifths of the training rows; error on the held-out fifth and on the test text."""
    rows = datasets.lines_problem(spark, data_dir).examples
    held = F.pmod(F.col("row_id"), F.lit(5)) == 0
    model = fit_examples(spark, rows.filter(~held), lam=0.01, eta=1.0, num_blocks=8, local_fraction=0.05, rounds=20, seed=0,
                         num_features=LINES_WIDTH, eval_every=0, test=rows.filter(held))
    t = datasets.test_lines_problem(spark, data_dir)
    held_out = rows.agg(F.count_if(~held).alias("train_rows"), F.count_if(held).alias("holdout_rows"),
                        F.lit(model.result.test_rmse.get(0)).cast("double").alias("holdout_rmse"))
    te = matrix.rmse(matrix.predict(t.entries, t.labels, model.coefficients)).select(F.col("rmse").alias("test_rmse"))
    return matrix._one_row_join(held_out, te)


def regularization_path(spark: SparkSession, data_dir: str, steps: int = 8, ratio: float = 0.5) -> DataFrame:
    """Lasso along λ_k = λ_max · ratio^k, k = 1..steps, all fits trained together on one matrix."""
    p = datasets.lines_problem(spark, data_dir)
    n = p.labels.count()
    top = (matrix.residual_products(p.entries, p.labels, "row_id", "label")
           .agg(F.max(F.abs("product")).alias("m")).collect()[0]["m"])
    lam_max = float(top) / n
    h = steps_per_block(0.05, LINES_WIDTH, 8)
    settings = [FitSettings(k, lam_max * ratio ** k, 1.0, 8, h, 10, 0, 0) for k in range(1, steps + 1)]
    res = train(spark, p.examples, settings)
    lams = spark.createDataFrame([(s.fit_id, s.lam) for s in settings], "fit_id bigint, lam double")
    return (res.coefficients.join(F.broadcast(lams), "fit_id")
            .select(F.col("fit_id").cast("int").alias("step"), "lam", "feature_id", "coef"))


# --- settings grids -------------------------------------------------------

def valid_configs(spark: SparkSession, data_dir: str) -> list:
    """Valid training settings after defaults (a small table that does not grow with the data)."""
    return [r.asDict() for r in settings_with_defaults(read_table(spark, data_dir, "fit_configs"))
            .filter("valid").orderBy("config_id").collect()]


def _settings(config: dict, width: int, fit_id: int, eval_every: int) -> FitSettings:
    """A valid setting of the table as settings of a fit; ``width`` stands in for an undeclared one."""
    d = int(config["num_features"]) if config["num_features"] is not None else width
    h = steps_per_block(config["local_fraction"], d, config["num_blocks"])
    return FitSettings(fit_id, float(config["lam"]), float(config["eta"]), int(config["num_blocks"]), h, int(config["rounds"]),
                       int(config["seed"]), eval_every)


def _train_grid(spark: SparkSession, data_dir: str, reports: bool) -> list:
    """Results of all valid settings; those of one data set train together on its one matrix."""
    configs, results = valid_configs(spark, data_dir), []
    for name in sorted({c["dataset"] for c in configs}):
        p = datasets.problem(spark, data_dir, name)
        width = width_of(p.entries, None)
        settings = [_settings(c, width, int(c["config_id"]), int(c["eval_every"]) if reports else 0)
                    for c in configs if c["dataset"] == name]
        test = datasets.test_lines_problem(spark, data_dir).examples if reports and name == "lines" else None
        results.append(train(spark, p.examples, settings, test))
    return results


def _union(dfs):
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def config_grid_fit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One model per valid training setting, all coefficient vectors in one table keyed by config_id.

    Invalid settings are rejected with their reason before training
    (``<output_dir>/rejected``); the coefficients go to ``<output_dir>/coefficients``.
    """
    out = output_dir.rstrip("/") if output_dir else session.new_run_dir(spark, "config-grid")
    allc = settings_with_defaults(read_table(spark, data_dir, "fit_configs"))
    allc.filter(~F.col("valid")).select("config_id", "reason").write.mode("overwrite").parquet(out + "/rejected")
    coefficients = _union([result.coefficients for result in _train_grid(spark, data_dir, reports=False)])
    (coefficients.select(F.col("fit_id").alias("config_id"), "feature_id", "coef")
        .write.mode("overwrite").parquet(out + "/coefficients"))
    return spark.read.parquet(out + "/coefficients")


def config_grid_trace(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Progress reports of every valid setting; test RMSE for the text settings, null otherwise."""
    out = output_dir.rstrip("/") if output_dir else session.new_run_dir(spark, "config-trace")
    trace = _union([result.trace for result in _train_grid(spark, data_dir, reports=True)])
    (trace.select(F.col("fit_id").alias("config_id"), "round", "elapsed_ms", "objective", "test_rmse")
        .write.mode("overwrite").parquet(out + "/trace"))
    return spark.read.parquet(out + "/trace")


def config_work_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid setting's work before it runs: rows, width, blocks and coordinate steps."""
    configs = valid_configs(spark, data_dir)
    rows = []
    for ds in sorted({c["dataset"] for c in configs}):
        p = datasets.problem(spark, data_dir, ds)
        feats = p.entries.select("feature_id").distinct().persist()
        width = width_of(p.entries, None)
        n = p.labels.count()
        for c in (c for c in configs if c["dataset"] == ds):
            k = int(c["num_blocks"])
            busy = feats.select(F.pmod("feature_id", F.lit(k)).alias("b")).distinct().count()
            d = int(c["num_features"]) if c["num_features"] is not None else width
            h = steps_per_block(c["local_fraction"], d, k)
            rows.append((int(c["config_id"]), n, d, k, h, busy, h * busy * int(c["rounds"])))
        feats.unpersist()
    return spark.createDataFrame(rows, "config_id bigint, n bigint, d bigint, num_blocks int, "
                                       "steps_per_block bigint, busy_blocks bigint, total_steps bigint")


FOLDS = 5


def cross_validate_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated error of every valid text setting.

    All folds of all settings train together on one matrix, whose rows say which fits use them.
    """
    configs = [c for c in valid_configs(spark, data_dir) if c["dataset"] == "lines"]
    p = datasets.lines_problem(spark, data_dir)
    width = width_of(p.entries, None)
    fits = {int(c["config_id"]) * FOLDS + fold: (c, fold) for c in configs for fold in range(FOLDS)}
    settings = [_settings(c, width, fit_id, 0) for fit_id, (c, _) in fits.items()]
    ids = F.array(*[F.lit(int(c["config_id"]) * FOLDS).cast("bigint") for c in configs])
    fold = F.pmod(F.col("row_id"), F.lit(FOLDS))
    of_fold = lambda keep: F.flatten(F.transform(ids, lambda i: F.transform(
        F.filter(F.array(*[F.lit(f) for f in range(FOLDS)]), keep), lambda f: i + f)))
    res = train(spark, p.examples.withColumn("fits", of_fold(lambda f: f != fold)), settings,
                test=p.examples.withColumn("fits", of_fold(lambda f: f == fold)))
    rows = [(int(c["config_id"]), fold, res.train_rows[i], res.test_rmse[i]) for i, (c, fold) in fits.items() if i in res.test_rmse]
    return spark.createDataFrame(rows, "config_id bigint, fold int, train_rows bigint, rmse double")


def select_best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """The setting with the lowest mean cross-validated error, and the runner-up."""
    cv = cross_validate_configs(spark, data_dir)
    means = cv.groupBy("config_id").agg(F.avg("rmse").alias("mean_rmse"))
    w = Window.orderBy(F.col("mean_rmse").asc(), F.col("config_id").asc())
    ranked = means.withColumn("_rank", F.row_number().over(w)).withColumn("runner_up", F.lead("config_id").over(w))
    return ranked.filter(F.col("_rank") == 1).select("config_id", "mean_rmse", "runner_up")


# --- converged solutions --------------------------------------------------

def fit_until_gap(spark: SparkSession, data_dir: str, lam: float = 0.01, rel_gap: float = 1e-9,
                  max_rounds: int = 500) -> DataFrame:
    """Lasso on the dense vectors, stopped at the first round whose duality gap is certified small."""
    p = datasets.dense_problem(spark, data_dir)
    zero = p.labels.agg((F.sum(F.col("label") ** 2) / (2.0 * F.count(F.lit(1)))).alias("z")).collect()[0]["z"]
    model = fit_examples(spark, p.examples, lam=lam, eta=1.0, num_blocks=1, local_fraction=8.0,
                            rounds=max_rounds, seed=0, num_features=32, eval_every=0,
                         gap_tolerance=rel_gap * float(zero))
    if model.result.gaps[0] > rel_gap * float(zero):
        raise RuntimeError(f"the duality gap is still {model.result.gaps[0]:.3g} after {max_rounds} rounds")
    feats = spark.range(32).select(F.col("id").alias("feature_id"))
    return (feats.join(model.coefficients, "feature_id", "left")
            .select("feature_id", F.coalesce("coef", F.lit(0.0)).alias("coef"),
                    F.lit(int(model.rounds)).alias("rounds")))


def fit_ridge_converged(spark: SparkSession, data_dir: str, lam: float = 0.01) -> DataFrame:
    """The exact ridge solution on the dense vectors: ``(AᵀA/n + λI) α = Aᵀb/n``.

    ``AᵀA`` and ``Aᵀb`` are summed with a per-partition NumPy partial product
    (one d×d block per partition, never per-row pairs) and a final aggregate,
    so the data stays distributed; only the d×d system is solved on the driver.
    """
    p = datasets.dense_problem(spark, data_dir)
    from sparsefit.operators.gram import gram_matrix
    d = 32
    gram, atb, n = gram_matrix(p.entries, p.labels, d)
    alpha = np.linalg.solve(gram / n + lam * np.eye(d), atb / n)
    return spark.createDataFrame([(int(j), float(alpha[j])) for j in range(d)], "feature_id bigint, coef double")
