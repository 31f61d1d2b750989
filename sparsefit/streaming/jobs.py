"""Streaming jobs over landing folders of parquet files.

Each job reads its source with an explicit schema, keeps its progress in a
checkpoint folder (so a restart neither loses nor repeats input) and writes
with the exactly-once sinks of :mod:`sparsefit.streaming.sinks`.  Runs use
``availableNow`` triggers: everything that has landed is processed in
micro-batches, then the query stops; the next run continues from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsefit.operators import matrix
from sparsefit.sources import cells as cellsrc
from sparsefit.sources import libsvm
from sparsefit.streaming import sinks

LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string, received_at timestamp"
CELLS_SCHEMA = "obs_id bigint, example_id bigint, feature_id bigint, value double"
TARGETS_SCHEMA = "example_id bigint, target double, observed_at timestamp"

EXAMPLES_SCHEMA = ("file_name string, line_no bigint, label double, indices array<bigint>, "
                   "values array<double>")
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string, reason string"


#: Landed data that a micro-batch takes, however many files hold it.
BATCH_BYTES = 256 << 20


def _stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def _run(df: DataFrame, handler, checkpoint: str) -> None:
    q = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start())
    q.awaitTermination()


def ingest_lines(spark: SparkSession, source: str, out: str, checkpoint: str, width: int = 20000) -> None:
    """Parse landed text lines; append accepted rows to ``out/examples`` and rejected ones
    to ``out/quarantine``.  Row ids are not assigned here: files that sort earlier may land later."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = libsvm.parsed_lines(batch, width).persist()
        sinks.write_batch(parsed.filter(F.col("kind") == libsvm.DATA)
                          .select("file_name", "line_no", "label", "indices", "values"),
                          out + "/examples", batch_id)
        sinks.write_batch(parsed.filter(F.col("kind") == libsvm.REJECTED)
                          .select("line_id", "file_name", "line_no", "line", "reason"),
                          out + "/quarantine", batch_id)
        parsed.unpersist()

    _run(_stream(spark, source, LINES_SCHEMA), handle, checkpoint)


def _scored(batch: DataFrame, coefficients: DataFrame, width: int) -> DataFrame:
    ok = libsvm.parsed_lines(batch, width).filter(F.col("kind") == libsvm.DATA)
    cells = ok.select("line_id", F.inline(F.arrays_zip(F.col("indices").alias("feature_id"),
                                                       F.col("values").alias("value"))))
    dots = (cells.join(coefficients.select("feature_id", "coef"), "feature_id")
                 .groupBy("line_id").agg(F.sum(F.col("value") * F.col("coef")).alias("_dot")))
    return (ok.select("line_id", "file_name", "received_at", "label").join(dots, "line_id", "left")
              .select("line_id", "file_name", "received_at", "label",
                      (F.coalesce("_dot", F.lit(0.0)) + F.lit(0.0)).alias("prediction")))


def score_lines(spark: SparkSession, source: str, coefficients: DataFrame, out: str, checkpoint: str,
                width: int = 20000) -> None:
    """Score landed held-out lines with a fixed model; append ``line_id, label, prediction``."""
    coefs = coefficients.select("feature_id", "coef").persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(_scored(batch, coefs, width).select("line_id", "label", "prediction"),
                          out + "/predictions", batch_id)

    _run(_stream(spark, source, LINES_SCHEMA), handle, checkpoint)


def cumulative_test_rmse(spark: SparkSession, source: str, coefficients: DataFrame, out: str,
                         checkpoint: str, width: int = 20000) -> None:
    """Per landed test file: accepted rows and squared error, for running held-out error."""
    coefs = coefficients.select("feature_id", "coef").persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
        s = _scored(batch, coefs, width).groupBy("file_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum((F.col("prediction") - F.col("label")) ** 2).alias("sse"))
        per_file = files.join(s, "file_name", "left").select(
            "file_name", "received_at", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("sse", F.lit(0.0)).alias("sse"))
        sinks.write_batch(per_file, out + "/files", batch_id)

    _run(_stream(spark, source, LINES_SCHEMA), handle, checkpoint)


def running_rmse(spark: SparkSession, out: str) -> DataFrame:
    """``file_name, received_at, rows_seen, rmse`` over this and all earlier files."""
    files = sinks.read_batches(spark, out + "/files", "file_name string, received_at timestamp, rows bigint, sse double")
    # One row per landed file: a small table ordered by landing time.
    w = Window.orderBy("received_at", "file_name").rowsBetween(Window.unboundedPreceding, 0)
    seen = F.sum("rows").over(w)
    return files.select("file_name", "received_at", seen.alias("rows_seen"),
                        F.when(seen > 0, F.sqrt(F.sum("sse").over(w) / seen)).alias("rmse"))


def upsert_targets(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Merge a stream of label rows into ``out/labels`` keyed by example_id.

    The stream keeps, per example, the current row by the rule "latest
    observed_at; at a tie non-null beats null, then the greater target", so a
    late older row never overwrites or revives a label.  Each micro-batch
    merges the changed keys into a new version of the labels table: updates
    and inserts replace the key, a current null target deletes it.
    """
    current = F.max_by(F.struct("target", "observed_at"),
                       F.struct("observed_at", F.col("target").isNotNull(), "target"))
    changes = (_stream(spark, source, TARGETS_SCHEMA)
               .groupBy("example_id").agg(current.alias("_cur"))
               .select("example_id", F.col("_cur.target").alias("target"), F.col("_cur.observed_at").alias("observed_at")))
    root = out + "/labels"

    def handle(batch: DataFrame, batch_id: int) -> None:
        old = sinks.read_snapshot(spark, root, TARGETS_SCHEMA, before=batch_id)
        kept = old.join(batch.select("example_id"), "example_id", "left_anti")
        new = kept.unionByName(batch.filter(F.col("target").isNotNull()))
        sinks.write_snapshot(spark, new, root, batch_id)

    q = (changes.writeStream.outputMode("update").foreachBatch(handle)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_labels_table(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_snapshot(spark, out + "/labels", TARGETS_SCHEMA)


def dedupe_cells(spark: SparkSession, source: str, out: str, checkpoint: str,
                 width: int = cellsrc.CELLS_WIDTH) -> None:
    """Deduplicate landed observations by obs_id (every id is remembered, with no time limit),
    quarantine faulty ones and append each batch's per-(example, feature) sums to ``out/sums``.

    Sums are additive, so a batch writes only the sums of its own kept rows
    (pre-aggregated, keyed by its batch id so a replay replaces them) and
    never rewrites earlier batches; :func:`clean_sums` adds them up on read. The ids
    are kept the same way, in ``out/seen``, and a batch is held against those of earlier ones.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = sinks.read_earlier(spark, out + "/seen", "obs_id bigint", batch_id)
        marked = (cellsrc.unique_observations(batch).join(seen, "obs_id", "left_anti")
                  .withColumn("reason", cellsrc._fault(width)).persist())
        sinks.write_batch(marked.select("obs_id"), out + "/seen", batch_id)
        sinks.write_batch(marked.filter(F.col("reason").isNotNull())
                          .select("obs_id", "example_id", "feature_id", "value", "reason"),
                          out + "/quarantine", batch_id)
        add = (marked.filter(F.col("reason").isNull()).groupBy("example_id", "feature_id")
                     .agg(F.sum("value").alias("value")))
        sinks.write_batch(add, out + "/sums", batch_id)
        marked.unpersist()

    _run(_stream(spark, source, CELLS_SCHEMA), handle, checkpoint)


def clean_sums(spark: SparkSession, out: str) -> DataFrame:
    """Current entry sums over all batches so far, pairs summing to exactly 0 left out."""
    parts = sinks.read_batches(spark, out + "/sums", "example_id bigint, feature_id bigint, value double")
    return (parts.groupBy("example_id", "feature_id").agg(F.sum("value").alias("value"))
                 .filter(F.col("value") != 0.0))


def daily_label_stats(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Deduplicate arriving label rows (exact copies count once, kept in state without
    a time limit, so late rows are never dropped) and append them to ``out/rows``."""
    unique = _stream(spark, source, TARGETS_SCHEMA).dropDuplicates(["example_id", "target", "observed_at"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        utc = F.to_utc_timestamp("observed_at", F.current_timezone())
        sinks.write_batch(batch.withColumn("day", F.to_date(utc)), out + "/rows", batch_id)

    _run(unique, handle, checkpoint)


def day_stats(spark: SparkSession, out: str) -> DataFrame:
    """``day, rows, null_targets, examples, mean_target`` over the deduplicated rows."""
    rows = sinks.read_batches(spark, out + "/rows", TARGETS_SCHEMA + ", day date")
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("target").isNull(), 1)).alias("null_targets"),
        F.countDistinct("example_id").alias("examples"), F.avg("target").alias("mean_target"))


def ingested_examples(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, out + "/examples", EXAMPLES_SCHEMA)


def stream_predictions(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, out + "/predictions", "line_id bigint, label double, prediction double")
