"""Stopped runs, random halves, label history and the model-based reports."""

import pytest
from pyspark.sql import functions as F

from sparsefit import session
from sparsefit.plans import datasets, scorecards, trainer
from sparsefit.plans.fit import fit_examples

SETTINGS = dict(lam=0.01, eta=1.0, num_blocks=4, local_fraction=1.0, rounds=6, seed=0, num_features=32, eval_every=2)


def _trace(model):
    return [(r["round"], r["run"], round(r["objective"], 12), round(r["test_rmse"], 12)) for r in model.trace.orderBy("round").collect()]


def test_a_report_that_a_stop_prevented_is_made_up_for(spark, small, scratch, monkeypatch):
    rows = datasets.dense_problem(spark, small).examples.checkpoint()
    whole = _trace(fit_examples(spark, rows, test=rows, **SETTINGS))
    folder = f"file://{scratch}/state"

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(trainer.State, "report", stop)
        with pytest.raises(KeyboardInterrupt):
            fit_examples(spark, rows, test=rows, state_dir=folder, **SETTINGS)
    resumed = fit_examples(spark, rows, test=rows, state_dir=folder, **SETTINGS)
    assert _trace(resumed) == [(rnd, 1 if rnd == 2 else 2, *rest) for rnd, _, *rest in whole]
    times = [r["elapsed_ms"] for r in resumed.trace.orderBy("round").collect()]
    assert times == sorted(times) and times[0] > 0
    assert sorted(session.list_dir(spark, folder)) == ["reports", "round=6"]
    assert {"coefficients", "residuals", "_saved"} <= set(session.list_dir(spark, f"{folder}/round=6"))
    with pytest.raises(ValueError):
        fit_examples(spark, rows, test=rows, state_dir=folder, **SETTINGS | {"lam": 0.02})


def test_only_own_folders_can_be_removed(spark, scratch):
    with pytest.raises(ValueError):
        session.remove_own_path(spark, f"file://{scratch}")


def test_the_scorecard_counts_every_line(spark, odd):
    rows = scorecards.supplier_return_scorecard(spark, odd).collect()
    lines = spark.read.parquet(f"{odd}/lineitem.parquet").where("l_returnflag IS NOT NULL AND l_suppkey IS NOT NULL")
    assert sum(r["lines"] for r in rows) == lines.count() and all(0 < r["expected"] < r["lines"] for r in rows)


def test_a_forecast_needs_eight_days_and_ignores_copies(spark, odd, scratch):
    events = spark.read.parquet(f"{odd}/events.parquet")
    once = {r["user_id"]: r["expected_events"] for r in scorecards.user_activity_forecast(spark, odd).collect()}
    events.union(events.limit(50)).write.parquet(f"{scratch}/twice/events.parquet")
    twice = {r["user_id"]: r["expected_events"] for r in scorecards.user_activity_forecast(spark, f"{scratch}/twice").collect()}
    assert once and twice == pytest.approx(once)
    first = events.agg(F.min("ts")).first()[0]
    events.where(F.datediff("ts", F.lit(first)) < 7).write.parquet(f"{scratch}/short/events.parquet")
    assert scorecards.user_activity_forecast(spark, f"{scratch}/short").count() == 0


def test_an_effect_is_adjusted_for_the_other_features(spark, odd):
    row = scorecards.adjusted_feature_effect(spark, odd).first()
    assert row["n"] == datasets.cells_problem(spark, odd).labels.count()
    assert row["ci_low"] < row["effect"] < row["ci_high"]
