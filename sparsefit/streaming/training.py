"""Training that goes on as new sparse text lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.operators import matrix
from sparsefit.plans.fit import fit_examples
from sparsefit.sources import libsvm
from sparsefit.streaming import sinks
from sparsefit.streaming.jobs import LINES_SCHEMA, _run, _stream

ROWS_SCHEMA = "row_id bigint, label double, indices array<bigint>, values array<double>"
MODEL_SCHEMA = "feature_id bigint, coef double"
PROGRESS_SCHEMA = "day date, rows_seen bigint, last_round int, start_objective double, objective double"


def train_on_arrival(spark: SparkSession, source: str, out: str, checkpoint: str, rounds: int = 5, lam: float = 0.01,
                     eta: float = 1.0, width: int = 20000, **settings) -> None:
    """Continue a model by ``rounds`` rounds with each landed file, over all rows received so far.

    A file holds the lines of one day (UTC). Accepted lines go to ``out/examples``, rejected ones to
    ``out/quarantine``, the model to ``out/model`` and its progress to ``out/progress``. Each
    batch starts from what the batch before it left, so one that is replayed after a stop gives the
    same model again. A day without accepted lines trains no round.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = libsvm.parsed_lines(batch, width).persist()
        new = parsed.where(F.col("kind") == libsvm.DATA)
        sinks.write_batch(new.select(F.xxhash64("file_name", "line_no").alias("row_id"), "label", "indices", "values"),
                          f"{out}/examples", batch_id)
        sinks.write_batch(parsed.where(F.col("kind") == libsvm.REJECTED).select("line_id", "file_name", "line_no", "line", "reason"),
                          f"{out}/quarantine", batch_id)
        day = new.agg(F.max(F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())))).first()[0]
        parsed.unpersist()
        if day is None:
            return
        before = sinks.read_snapshot(spark, f"{out}/progress", PROGRESS_SCHEMA, before=batch_id)
        model = sinks.read_snapshot(spark, f"{out}/model", MODEL_SCHEMA, before=batch_id)
        done = before.agg(F.max("last_round")).first()[0] or 0
        rows = sinks.read_batches(spark, f"{out}/examples", ROWS_SCHEMA)
        residuals = matrix.update_residuals(matrix.to_entries(rows), matrix.to_labels(rows), model)
        start = matrix.objective(residuals, model, lam, eta).first()["objective"]
        fit = fit_examples(spark, rows, lam=lam, eta=eta, num_features=width, init_coefficients=model, after=done,
                           rounds=done + rounds, eval_every=done + rounds, **settings)
        progress = [(day, fit.result.train_rows[0], done + rounds, start, fit.trace.first()["objective"])]
        sinks.write_snapshot(spark, fit.coefficients, f"{out}/model", batch_id)
        sinks.write_snapshot(spark, before.union(spark.createDataFrame(progress, PROGRESS_SCHEMA)).coalesce(1), f"{out}/progress", batch_id)

    _run(_stream(spark, source, LINES_SCHEMA, files_per_batch=1), handle, checkpoint)


def training_progress(spark: SparkSession, out: str) -> DataFrame:
    """One row per day that trained: rows seen so far, rounds in all, and the objective before and after its rounds."""
    return sinks.read_snapshot(spark, f"{out}/progress", PROGRESS_SCHEMA)
