"""Training: exact rounds on a tiny problem, the embedding checks, and rounds against a plain dense version."""

import hashlib
import tracemalloc
from fractions import Fraction as Fr

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparsefit.operators import gram, matrix, packed
from sparsefit.operators.solver import merge_updates, solve_blocks
from sparsefit.plans import datasets, trainer
from sparsefit.plans.fit import fit_elastic_net, fit_examples
from sparsefit.plans.trainer import FitSettings, train

# Tiny exact problem: 4 rows, 3 features (0-based), and two held-out rows.
TRAIN = [(0, 3.0, {0: 1.0, 2: 2.0}), (1, -1.0, {1: 1.0, 2: 1.0}), (2, 1.0, {0: 1.0, 1: 1.0}), (3, 4.0, {0: 2.0})]
TEST = [(0, 2.0, {0: 1.0, 2: 1.0}), (1, -1.0, {1: 2.0})]


def _tables(spark, rows):
    ent = spark.createDataFrame([(0, r, f, v) for r, _, cells in rows for f, v in cells.items()],
                                "fit_id long, row_id long, feature_id long, value double")
    lab = spark.createDataFrame([(0, r, y) for r, y, _ in rows], "fit_id long, row_id long, label double")
    return ent, lab


EXPECTED = {
    1.0: [(Fr(11, 12), 0, Fr(1, 30)), (Fr(493, 360), 0, Fr(47, 900))],
    0.5: [(Fr(23, 25), 0, Fr(41, 525)), (Fr(17707, 13125), Fr(-523, 4725), Fr(3891, 30625))],
    0.0: [(Fr(12, 13), 0, Fr(17, 143)), (Fr(2474, 1859), Fr(-149, 715), Fr(3936, 20449))],
}


@pytest.mark.parametrize("eta", [1.0, 0.5, 0.0])
def test_two_exact_rounds_with_given_draws(spark, eta):
    ent, lab = _tables(spark, TRAIN)
    cells = ent.withColumn("block_id", F.pmod("feature_id", F.lit(2)).cast("int"))
    # Block 0 visits features 0 then 2; block 1 visits feature 1 twice.
    draws = spark.createDataFrame([(0, 0, 1, 0), (0, 0, 2, 2), (0, 1, 1, 1), (0, 1, 2, 1)],
                                  "fit_id long, block_id int, step long, feature_id long")
    coefs = spark.createDataFrame([], "fit_id long, feature_id long, coef double")
    resid = lab.select("fit_id", "row_id", F.col("label").alias("residual"))
    params = {0: (0.25, eta, 2.0, 4.0)}
    for rnd in range(2):
        updates = solve_blocks(cells, draws, coefs, resid, params).persist()
        coefs, resid = merge_updates(coefs, resid, updates)
        coefs, resid = coefs.checkpoint(), resid.checkpoint()
        got = {r["feature_id"]: r["coef"] for r in coefs.collect()}
        for j, want in enumerate(EXPECTED[eta][rnd]):
            assert got.get(j, 0.0) == pytest.approx(float(want), abs=1e-12)
        # r = b − Aα after every round.
        again = {r["row_id"]: r["residual"] for r in matrix.update_residuals(ent, lab, coefs, by=["fit_id"]).collect()}
        for r in resid.collect():
            assert r["residual"] == pytest.approx(again[r["row_id"]], abs=1e-12)


def test_lasso_round_one_objective_and_test_rmse(spark):
    ent, lab = _tables(spark, TRAIN)
    coefs = spark.createDataFrame([(j, float(c)) for j, c in enumerate(EXPECTED[1.0][0]) if c],
                                  "feature_id long, coef double")
    e, l_ = ent.drop("fit_id"), lab.drop("fit_id")
    obj = matrix.objective(matrix.update_residuals(e, l_, coefs), coefs, 0.25, 1.0).collect()[0]
    assert obj["objective"] == pytest.approx(1.467013889, abs=1e-9)
    te, tl = _tables(spark, TEST)
    pred = matrix.predict(te.drop("fit_id"), tl.drop("fit_id"), coefs)
    assert sorted(r["prediction"] for r in pred.collect()) == pytest.approx([0.0, 0.95])
    assert matrix.rmse(pred).collect()[0]["rmse"] == pytest.approx(1.025304833, abs=1e-9)


def test_duality_gap_vanishes_at_the_lasso_optimum(spark):
    ent, lab = _tables(spark, TRAIN)
    opt = spark.createDataFrame([(0, float(Fr(28, 15))), (1, float(Fr(-23, 45))), (2, float(Fr(7, 45)))],
                                "feature_id long, coef double")
    g = matrix.duality_gap(ent.drop("fit_id"), lab.drop("fit_id"), opt, 0.25).collect()[0]
    assert g["primal"] == pytest.approx(0.794444444, abs=1e-9)
    assert abs(g["gap"]) < 1e-12


def _examples(spark, rows, fits=None):
    table = [(r, y, sorted(cells), [cells[f] for f in sorted(cells)], fits(r) if fits else None) for r, y, cells in rows]
    out = spark.createDataFrame(table, "row_id long, label double, indices array<long>, values array<double>, fits array<long>")
    return out if fits else out.drop("fits")


def _plain_rounds(rows, s, after=0, start=None):
    """All rounds of a fit on a dense matrix: coefficients by feature id, and the objective after each round."""
    ids = sorted({f for _, _, cells in rows for f in cells})
    a = np.array([[cells.get(f, 0.0) for f in ids] for _, _, cells in rows])
    b, n = np.array([y for _, y, _ in rows]), len(rows)
    coefs = np.array([(start or {}).get(f, 0.0) for f in ids])
    objectives = []
    for rnd in range(after + 1, s.rounds + 1):
        changes = np.zeros(len(ids))
        for block in range(s.num_blocks):
            own = [j for j, f in enumerate(ids) if f % s.num_blocks == block]
            v, c = b - a @ coefs, coefs.copy()
            for step in range(1, s.steps + 1) if own else ():
                j = own[int(hashlib.md5(f"{s.seed}:{rnd}:{block}:{step}".encode()).hexdigest()[:8], 16) % len(own)]
                q = s.num_blocks * a[:, j] @ a[:, j]
                z = a[:, j] @ v + q * c[j]
                new = np.sign(z) * max(abs(z) - n * s.lam * s.eta, 0) / (q + n * s.lam * (1 - s.eta))
                v -= s.num_blocks * (new - c[j]) * a[:, j]
                c[j] = new
            changes += c - coefs
        coefs = coefs + changes
        r = b - a @ coefs
        objectives.append(r @ r / (2 * n) + s.lam * (s.eta * abs(coefs).sum() + (1 - s.eta) / 2 * coefs @ coefs))
    return dict(zip(ids, coefs)), objectives


def _made_up_rows(seed, n=60, width=40):
    """Rows of a few cells each; feature 7 stands in every row, and one row has no other."""
    rng = np.random.default_rng(seed)
    rows = []
    for r in range(n):
        cells = {int(f): float(rng.normal()) for f in rng.choice(width, 0 if r == 3 else rng.integers(1, 9), replace=False)} | {7: 1.0 + r % 3}
        rows.append((r * 10, float(sum(v * (f % 4 == 0) for f, v in cells.items()) + rng.normal() / 5), cells))
    return rows


def test_rounds_of_several_fits_on_one_matrix_equal_the_plain_version(spark):
    """Each fit has settings and rows of its own. One has a single block, and one goes through all its features."""
    rows = _made_up_rows(1)
    settings = [FitSettings(1, 0.02, 1.0, 4, 3, 6, 5, 2), FitSettings(2, 0.01, 0.5, 1, 9, 5, 0, 2), FitSettings(5, 0.0, 1.0, 3, 40, 3, 2, 1),
                FitSettings(9, 0.3, 0.0, 64, 1, 4, 7, 0)]
    uses = lambda r: [i for i, k in ((1, 2), (2, 3), (5, 1), (9, 7)) if r // 10 % k == 0]
    result = train(spark, _examples(spark, rows, uses).repartition(5), settings)
    got = {}
    for r in result.coefficients.collect():
        got.setdefault(r["fit_id"], {})[r["feature_id"]] = r["coef"]
    trace = {(r["fit_id"], r["round"]): r["objective"] for r in result.trace.collect()}
    for s in settings:
        coefs, objectives = _plain_rounds([row for row in rows if s.fit_id in uses(row[0])], s)
        assert got[s.fit_id] == pytest.approx({f: c for f, c in coefs.items() if c}, abs=1e-11)
        reported = range(s.eval_every, s.rounds + 1, s.eval_every) if s.eval_every else []
        assert {t: v for (fit, t), v in trace.items() if fit == s.fit_id} == pytest.approx({t: objectives[t - 1] for t in reported})


def test_products_are_summed_only_for_features_that_may_move(spark, monkeypatch):
    """Feature 1 starts at right angles to the labels, moves once feature 0 has moved, and feature 2 never does."""
    asked, summed = [], packed.moving_products
    monkeypatch.setattr(packed, "moving_products", lambda rows, ids, fits: asked.append(fits[0][2].tolist()) or summed(rows, ids, fits))
    rows = [(0, 1.0, {0: 2.0, 1: 1.0}), (1, 1.0, {0: 1.0, 1: -1.0}), (2, 0.0, {2: 1.0})]
    settings = FitSettings(0, 0.01, 1.0, 1, 6, 3, 0, 0)
    coefs = {r["feature_id"]: r["coef"] for r in train(spark, _examples(spark, rows), [settings]).coefficients.collect()}
    assert coefs == pytest.approx({f: c for f, c in _plain_rounds(rows, settings)[0].items() if c}, abs=1e-12) and len(coefs) == 2
    assert asked == [[True, False, False], [True, True, False]]


@pytest.mark.parametrize("most, passes", [(1 << 25, 1), (1, 6)])
def test_rounds_without_a_report_share_one_pass_over_the_rows(spark, monkeypatch, most, passes):
    """Only where their products are too many for one task do the blocks' rounds need passes of their own."""
    taken, summed = [], packed.residual_sums
    monkeypatch.setattr(trainer, "MOST_PRODUCTS", most)
    monkeypatch.setattr(packed, "residual_sums", lambda *given: taken.append(1) or summed(*given))
    rows, settings = _made_up_rows(2), FitSettings(0, 0.02, 0.9, 4, 3, 6, 5, 0)
    coefs = {r["feature_id"]: r["coef"] for r in train(spark, _examples(spark, rows), [settings]).coefficients.collect()}
    assert coefs == pytest.approx({f: c for f, c in _plain_rounds(rows, settings)[0].items() if c}, abs=1e-11)
    assert len(taken) == passes


def test_identical_columns_need_sigma_equal_to_blocks(spark):
    rows = [(0, 1.0, {0: 1.0, 1: 1.0, 2: 1.0}), (1, 1.0, {0: 1.0, 1: 1.0, 2: 1.0})]
    res = train(spark, _examples(spark, rows), [FitSettings(0, 0.0, 1.0, 3, 1, 4, 0, 1)])
    coefs = {r["feature_id"]: r["coef"] for r in res.coefficients.collect()}
    assert coefs == pytest.approx({0: 1 / 3, 1: 1 / 3, 2: 1 / 3})
    assert [r["objective"] for r in res.trace.orderBy("round").collect()] == pytest.approx([0.0] * 4, abs=1e-15)


def test_training_on_text_equals_the_plain_version(spark, small):
    examples = datasets.lines_problem(spark, small).examples
    rows = [(r["row_id"], r["label"], dict(zip(r["indices"], r["values"]))) for r in examples.collect()]
    m = fit_examples(spark, examples, lam=0.01, eta=0.5, num_blocks=4, local_fraction=0.1, rounds=3, seed=3, num_features=20000, eval_every=1)
    coefs, objectives = _plain_rounds(rows, m.settings)
    assert {r["feature_id"]: r["coef"] for r in m.coefficients.collect()} == pytest.approx({f: c for f, c in coefs.items() if c}, abs=1e-11)
    assert [r["objective"] for r in m.trace.orderBy("round").collect()] == pytest.approx(objectives, rel=1e-12)


def test_resume_equals_uninterrupted(spark, small, scratch):
    p = datasets.dense_problem(spark, small)
    kw = dict(lam=0.01, eta=1.0, num_blocks=4, local_fraction=1.0, rounds=5, seed=0, num_features=32,
              eval_every=0)
    whole = {r["feature_id"]: r["coef"] for r in fit_elastic_net(spark, p.entries, p.labels, **kw).coefficients.collect()}
    folder = f"file://{scratch}/state"
    first = fit_elastic_net(spark, p.entries, p.labels, state_dir=folder, stop_after=2, **kw)
    assert not first.result.completed and first.rounds == 2
    second = fit_elastic_net(spark, p.entries, p.labels, state_dir=folder, **kw)
    assert second.rounds == 5
    got = {r["feature_id"]: r["coef"] for r in second.coefficients.collect()}
    assert got.keys() == whole.keys() and all(abs(got[k] - whole[k]) < 1e-12 for k in got)


def test_warm_start_does_not_increase_objective(spark, small):
    p = datasets.dense_problem(spark, small)
    init = spark.read.parquet(f"{small}/coef_sets.parquet").filter("set_id = 720").select("feature_id", "coef")
    before = matrix.objective(matrix.update_residuals(p.entries, p.labels, init), init, 0.01, 1.0).collect()[0]
    m = fit_elastic_net(spark, p.entries, p.labels, lam=0.01, eta=1.0, num_blocks=4, local_fraction=1.0,
                        rounds=5, seed=0, num_features=32, eval_every=5, init_coefficients=init)
    after = m.trace.collect()[0]["objective"]
    assert after <= before["objective"] + 1e-12


def test_invalid_settings_and_empty_data_are_refused(spark):
    for settings in (FitSettings(0, -1.0, 1.0, 2, 1, 1, 0, 0), FitSettings(0, 0.1, 1.5, 2, 1, 1, 0, 0)):
        with pytest.raises(ValueError):
            train(spark, _examples(spark, TRAIN), [settings])
    with pytest.raises(ValueError):
        train(spark, _examples(spark, TRAIN).limit(0), [FitSettings(0, 0.1, 1.0, 2, 1, 1, 0, 0)])


def test_exact_ridge_matches_normal_equations(spark, small):
    from sparsefit.plans.training import fit_ridge_converged
    got = {r["feature_id"]: r["coef"] for r in fit_ridge_converged(spark, small).collect()}
    p = datasets.dense_problem(spark, small)
    lab = p.labels.toPandas().sort_values("row_id")
    pos = {r: i for i, r in enumerate(lab.row_id)}
    a = np.zeros((len(lab), 32))
    for r in p.entries.collect():
        a[pos[r["row_id"]], r["feature_id"]] = r["value"]
    n = len(lab)
    want = np.linalg.solve(a.T @ a / n + 0.01 * np.eye(32), a.T @ lab.label.to_numpy() / n)
    assert [got[j] for j in range(32)] == pytest.approx(list(want), rel=1e-9, abs=1e-12)


def test_products_of_a_partition_hold_one_batch_at_a_time():
    values = np.arange(32.0)
    batch = pa.record_batch({"label": np.ones(5000), "indices": pa.array([list(range(32))] * 5000), "values": pa.array([values] * 5000)})
    tracemalloc.start()
    try:
        found = [*gram._partial_products(32)(batch for _ in range(60))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found[0]["v"].to_numpy()[:1024] == pytest.approx(300_000 * np.outer(values, values).ravel())
    assert peak < 20 * batch.nbytes
