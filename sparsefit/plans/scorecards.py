"""Questions that a certified sparse model answers: one feature's own effect, returned goods, tomorrow's activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit import session
from sparsefit.operators import packed
from sparsefit.plans import datasets
from sparsefit.plans.minimum import minimize, settle
from sparsefit.plans.trainer import FitSettings, Matrix
from sparsefit.sources.tables import read_table

FOLDS = 5


def _out_of_fold_residuals(spark: SparkSession, examples: DataFrame, lam: float, eta: float, folder: str) -> DataFrame:
    """``row_id`` and what a model fitted on the other folds leaves of its label; a row's fold is ``row_id mod 5``."""
    others = F.filter(F.array(*[F.lit(fold).cast("bigint") for fold in range(FOLDS)]), lambda fold: fold != F.pmod("row_id", F.lit(FOLDS)))
    matrix = Matrix(spark, examples.withColumn("fits", others), list(range(FOLDS)), folder)
    held_out = {}
    for fold in range(FOLDS):
        fit = matrix.fit(FitSettings(fold, lam, eta), {})
        settle(matrix, fit, "squared")
        held_out[fold] = fit.coefs, ~fit.used
    left = packed.residual_rows(matrix.packed, held_out).select("row_id", "residual").checkpoint()
    matrix.packed.unpersist()
    return left


def adjusted_feature_effect(spark: SparkSession, data_dir: str, feature_id: int = 7, lam: float = 0.01, eta: float = 0.7) -> DataFrame:
    """A feature's own effect on the label with a 95% interval, adjusted for all other features.

    Label and feature are each predicted from the other features by models that never saw the row.
    The effect is the slope between what both predictions leave.
    """
    rows = datasets.cells_problem(spark, data_dir).examples
    cells = F.arrays_zip(F.col("indices").alias("i"), F.col("values").alias("v"))
    others = F.filter(cells, lambda cell: cell["i"] != feature_id)
    value = F.coalesce(F.try_element_at(F.filter(cells, lambda cell: cell["i"] == feature_id), F.lit(1))["v"], F.lit(0.0))
    split = rows.select("row_id", "label", value.alias("value"), others["i"].alias("indices"), others["v"].alias("values")).checkpoint()
    folder = session.new_run_dir(spark, "effect")
    u = _out_of_fold_residuals(spark, split.drop("value"), lam, eta, f"{folder}/label")
    v = _out_of_fold_residuals(spark, split.drop("label").withColumnRenamed("value", "label"), lam, eta, f"{folder}/feature")
    session.remove_own_path(spark, folder)
    both = u.withColumnRenamed("residual", "u").join(v.withColumnRenamed("residual", "v"), "row_id")
    slope = both.agg(F.count("*").alias("n"), (F.sum(F.col("u") * F.col("v")) / F.nullif(F.sum(F.col("v") ** 2), F.lit(0.0))).alias("effect"))
    left = F.col("v") * (F.col("u") - F.col("effect") * F.col("v"))
    error = F.sqrt(F.sum(left ** 2)) / F.nullif(F.sum(F.col("v") ** 2), F.lit(0.0))
    return (both.join(F.broadcast(slope)).groupBy("n", "effect").agg(error.alias("std_err"))  # slope is one row
            .withColumns({"ci_low": F.col("effect") - 1.96 * F.col("std_err"), "ci_high": F.col("effect") + 1.96 * F.col("std_err")}))


def supplier_return_scorecard(spark: SparkSession, data_dir: str, lam: float = 0.001, eta: float = 0.5) -> DataFrame:
    """Each supplier's returned lines beside the number that their parts, customers and months lead to expect."""
    table = lambda name: read_table(spark, data_dir, name)
    lines = (table("lineitem").where("l_returnflag IS NOT NULL AND l_suppkey IS NOT NULL")
             .join(table("part").select(F.col("p_partkey").alias("l_partkey"), "p_brand", "p_type"), "l_partkey", "left")
             .join(table("orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_orderpriority", "o_custkey"), "l_orderkey", "left")
             .join(table("customer").select(F.col("c_custkey").alias("o_custkey"), "c_nationkey"), "o_custkey", "left")
             .withColumn("month", F.month("l_shipdate")))
    levels = [F.xxhash64(F.lit(name), F.col(name)) for name in ("p_brand", "p_type", "o_orderpriority", "c_nationkey", "month")]
    rows = lines.select("l_suppkey", (F.col("l_returnflag") == "R").alias("returned"), F.array_sort(F.array(*levels)).alias("indices")).checkpoint()
    examples = rows.select(F.monotonically_increasing_id().alias("row_id"), F.when(F.col("returned"), 1.0).otherwise(-1.0).alias("label"),
                           "indices", F.transform("indices", lambda i: F.lit(1.0)).alias("values"))
    coefs = minimize(spark, examples, lam, eta, "logistic").coefficients
    alike = rows.groupBy("l_suppkey", "indices").agg(F.count("*").alias("lines"), F.count_if("returned").alias("returned"))
    scored = (alike.select("*", F.explode("indices").alias("feature_id")).join(coefs, "feature_id", "left")
              .groupBy("l_suppkey", "indices", "lines", "returned").agg(F.coalesce(F.sum("coef"), F.lit(0.0)).alias("score")))
    return (scored.groupBy("l_suppkey").agg(F.sum("lines").alias("lines"), F.sum("returned").alias("returned"),
                                            F.sum(F.col("lines") / (1 + F.exp(-F.col("score")))).alias("expected"))
            .withColumn("ratio", F.col("returned") / F.col("expected")))


def user_activity_forecast(spark: SparkSession, data_dir: str, lam: float = 0.01, eta: float = 0.5, lags: int = 7) -> DataFrame:
    """How many events each user will have on the day after the last, by a sparse count model of their last seven days."""
    counts = (read_table(spark, data_dir, "events")
              .select("user_id", F.to_date("ts").alias("day"), "event_type", "event_id")
              .na.drop().groupBy("user_id", "day", "event_type").agg(F.count_distinct("event_id").cast("double").alias("n"))).checkpoint()
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    constant = F.xxhash64(F.lit("constant"))
    later = counts.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(lags))).alias("lag"), "day", "event_type", "n")
    cells = (later.select("user_id", F.date_add("day", F.col("lag")).alias("day"), F.xxhash64("event_type", "lag").alias("i"), F.col("n").alias("v"))
             .groupBy("user_id", "day").agg(F.collect_list(F.struct("i", "v")).alias("cells")))
    start = F.date_add(F.lit(first), lags)
    days = F.when(start <= F.lit(last), F.sequence(start, F.date_add(F.lit(last), 1)))
    every = counts.select("user_id").distinct().select("user_id", F.explode(days).alias("day"))
    events = counts.groupBy("user_id", "day").agg(F.sum("n").alias("label"))
    always = F.array(F.struct(constant.alias("i"), F.lit(1.0).alias("v")))
    rows = (every.join(cells, ["user_id", "day"], "left").join(events, ["user_id", "day"], "left").na.fill(0.0, ["label"])
            .withColumn("cells", F.array_sort(F.when(F.col("cells").isNull(), always).otherwise(F.concat("cells", always))))
            .select(F.xxhash64("user_id", "day").alias("row_id"), "user_id", "day", "label", F.col("cells.i").alias("indices"),
                    F.col("cells.v").alias("values"))).checkpoint()
    schema = "user_id bigint, day date, expected_events double"
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    coefs = minimize(spark, rows.where(F.col("day") <= F.lit(last)), lam, eta, "poisson").coefficients
    coming = rows.where(F.col("day") > F.lit(last))
    scores = (coming.select("user_id", "day", F.inline(F.arrays_zip(F.col("indices").alias("feature_id"), F.col("values").alias("value"))))
              .join(coefs, "feature_id", "left").groupBy("user_id", "day").agg(F.sum(F.col("value") * F.coalesce("coef", F.lit(0.0))).alias("score")))
    return scores.select("user_id", "day", F.exp("score").alias("expected_events"))
