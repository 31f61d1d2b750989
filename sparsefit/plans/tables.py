"""Jobs over the long-form observations, label history, dense vectors, settings and saved vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsefit import session
from sparsefit.operators import matrix
from sparsefit.plans import datasets
from sparsefit.plans.datasets import WIDTHS
from sparsefit.sources import cells as cellsrc
from sparsefit.sources import derived
from sparsefit.sources import libsvm
from sparsefit.sources.tables import read_table

# Defaults applied to null training settings.
CONFIG_DEFAULTS = {"lam": 0.01, "eta": 1.0, "num_blocks": 1, "rounds": 200, "local_fraction": 1.0,
                   "eval_every": 10, "seed": 0}


def cells_clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean stored value per (example_id, feature_id)."""
    return datasets.cells_entries(spark, data_dir)


def cells_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Faulty observations with a reason code, written to ``<output_dir>/quarantine``."""
    out = output_dir.rstrip("/") if output_dir else session.new_run_dir(spark, "cells-quarantine")
    cellsrc.cells_quarantine(read_table(spark, data_dir, "cells")).write.mode("overwrite").parquet(out + "/quarantine")
    return spark.read.parquet(out + "/quarantine")


def latest_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current label of each example (latest wins; withdrawn labels give no row)."""
    return datasets.current_labels(spark, data_dir)


def dense_clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cells of the valid dense vectors, keyed by position."""
    return cellsrc.dense_clean_entries(read_table(spark, data_dir, "dense_rows"))


def to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled long-form matrix transposed: one row per feature."""
    p = datasets.cells_problem(spark, data_dir)
    return matrix.to_columns(p.entries, "row_id", row_ids_name="example_ids")


def to_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sparse rows of the long-form matrix (featureless ones with empty arrays)."""
    p = datasets.cells_problem(spark, data_dir)
    return matrix.to_examples(p.entries, p.labels).withColumnRenamed("row_id", "example_id")


def renumber_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based row ids for the labelled examples, in ascending example_id."""
    p = datasets.cells_problem(spark, data_dir)
    return matrix.renumber(p.labels.withColumnRenamed("row_id", "example_id"), "example_id", "row_id")


def settings_with_defaults(configs: DataFrame) -> DataFrame:
    """Training settings with defaults applied and a validity flag with reasons."""
    d = CONFIG_DEFAULTS
    c = configs.select(
        "config_id", "dataset",
        F.coalesce("lam", F.lit(d["lam"])).alias("lam"),
        F.coalesce("eta", F.lit(d["eta"])).alias("eta"),
        F.coalesce("num_blocks", F.lit(d["num_blocks"])).cast("int").alias("num_blocks"),
        F.coalesce("rounds", F.lit(d["rounds"])).cast("int").alias("rounds"),
        F.coalesce("local_fraction", F.lit(d["local_fraction"])).alias("local_fraction"),
        F.coalesce("eval_every", F.lit(d["eval_every"])).cast("int").alias("eval_every"),
        F.coalesce("seed", F.lit(d["seed"])).cast("int").alias("seed"),
        F.col("num_features").cast("bigint").alias("num_features"))
    width = F.coalesce(*[F.when(F.col("dataset") == k, F.lit(v)) for k, v in WIDTHS.items()])
    problems = F.array_compact(F.array(
        F.when(~(F.col("lam").isNotNull() & ~F.isnan("lam") & (F.abs("lam") < float("inf")) & (F.col("lam") >= 0)),
               F.lit("lam must be finite and >= 0")),
        F.when(F.isnan("eta") | (F.col("eta") < 0) | (F.col("eta") > 1), F.lit("eta must lie in [0, 1]")),
        F.when(F.col("num_blocks") < 1, F.lit("num_blocks must be >= 1")),
        F.when(F.col("rounds") < 0, F.lit("rounds must be >= 0")),
        F.when(F.isnan("local_fraction") | (F.col("local_fraction") <= 0), F.lit("local_fraction must be > 0")),
        F.when(width.isNull(), F.lit("unknown dataset")),
        F.when(F.col("num_features").isNotNull() & (F.col("num_features") < width),
               F.lit("num_features is smaller than the data set's width"))))
    return c.select("*", (F.size(problems) == 0).alias("valid"),
                    F.when(F.size(problems) > 0, F.concat_ws("; ", problems)).alias("reason"))


def validate_fit_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training setting with defaults applied, marked valid or rejected with a reason."""
    return settings_with_defaults(read_table(spark, data_dir, "fit_configs"))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature statistics of the cleaned long-form matrix over all examples."""
    ent = datasets.cells_entries(spark, data_dir)
    examples = ent.agg(F.countDistinct("example_id").alias("_rows"))
    stats = ent.groupBy("feature_id").agg(
        F.count(F.lit(1)).alias("examples"), F.sum("value").alias("total"),
        F.sum(F.col("value") * F.col("value")).alias("sq_norm"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return _feature_summary(stats, examples)


def _feature_summary(stats: DataFrame, examples: DataFrame) -> DataFrame:
    joined = stats.withColumn("_one", F.lit(1)).join(F.broadcast(examples.withColumn("_one", F.lit(1))), "_one")
    return joined.select("feature_id", "examples", "total", "sq_norm", "min_value", "max_value",
                         (F.col("total") / F.col("_rows")).alias("mean_all"))


def top_features_by_frequency(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most frequent features of the cleaned long-form matrix, with their share of entries."""
    ent = datasets.cells_entries(spark, data_dir)
    total = ent.agg(F.count(F.lit(1)).alias("_n"))
    counts = ent.groupBy("feature_id").agg(F.count(F.lit(1)).alias("examples"))
    best = counts.orderBy(F.col("examples").desc(), F.col("feature_id").asc()).limit(top)
    w = Window.orderBy(F.col("examples").desc(), F.col("feature_id").asc())
    ranked = best.select(F.row_number().over(w).cast("int").alias("rank"), "feature_id", "examples")
    return matrix._one_row_join(ranked, total).select(
        "rank", "feature_id", "examples", (F.col("examples") / F.col("_n")).alias("share"))


def block_balance(spark: SparkSession, data_dir: str, num_blocks: int = 16) -> DataFrame:
    """How features and stored cells of the labelled matrix spread over K blocks."""
    p = datasets.cells_problem(spark, data_dir)
    per_feature = p.entries.groupBy("feature_id").agg(F.count(F.lit(1)).alias("_cells"))
    per_block = (per_feature.groupBy(F.pmod("feature_id", F.lit(num_blocks)).cast("int").alias("block_id"))
                 .agg(F.count(F.lit(1)).alias("features"), F.sum("_cells").alias("cells"),
                      F.max("_cells").alias("max_cells")))
    total = per_block.agg(F.sum("cells").alias("_all"))
    return matrix._one_row_join(per_block, total).select(
        "block_id", "features", "cells", "max_cells", (F.col("cells") / F.col("_all")).alias("share"))


def coef_set_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, sparsity, norms and out-of-range entries of each saved coefficient vector."""
    cs = read_table(spark, data_dir, "coef_sets")
    width = F.coalesce(*[F.when(F.col("dataset") == k, F.lit(v)) for k, v in WIDTHS.items()])
    return cs.groupBy("set_id").agg(
        F.first("dataset").alias("dataset"), F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("coef") != 0.0, 1)).alias("nonzero"),
        F.sum(F.abs("coef")).alias("l1_norm"), F.sum(F.col("coef") * F.col("coef")).alias("l2_norm_sq"),
        F.max(F.abs("coef")).alias("max_abs"),
        F.count(F.when((F.col("feature_id") < 0) | (F.col("feature_id") >= width), 1)).alias("outside"))


def model_diff(spark: SparkSession, data_dir: str, set_a: int = 501, set_b: int = 502) -> DataFrame:
    """Every feature whose coefficient differs between two saved vectors (absent means 0)."""
    cs = read_table(spark, data_dir, "coef_sets")
    a = cs.filter(F.col("set_id") == set_a).select("feature_id", F.col("coef").alias("a"))
    b = cs.filter(F.col("set_id") == set_b).select("feature_id", F.col("coef").alias("b"))
    j = a.join(b, "feature_id", "full_outer")
    ca, cb = F.coalesce("a", F.lit(0.0)), F.coalesce("b", F.lit(0.0))
    return j.filter(ca != cb).select("feature_id", ca.alias("coef_a"), cb.alias("coef_b"), (cb - ca).alias("diff"))


def _sets_of(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return (read_table(spark, data_dir, "coef_sets").filter(F.col("dataset") == dataset)
            .select("set_id", "feature_id", "coef"))


def _replicate(labels: DataFrame, set_ids: list[int]) -> DataFrame:
    """Pair every row with every listed vector (the vector count is small and fixed)."""
    return labels.withColumn("set_id", F.explode(F.array(*[F.lit(int(s)).cast("bigint") for s in set_ids])))


def _set_ids(spark: SparkSession, data_dir: str, dataset: str) -> list[int]:
    # The saved vectors form a small table that does not grow with the data.
    return sorted(int(r["set_id"]) for r in read_table(spark, data_dir, "coef_sets")
                  .filter(F.col("dataset") == dataset).select("set_id").distinct().collect())


def predict_coef_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled long-form example scored with every saved vector for that data set."""
    p = datasets.cells_problem(spark, data_dir)
    ids = _set_ids(spark, data_dir, "cells")
    labels = _replicate(p.labels, ids)
    coefs = _sets_of(spark, data_dir, "cells")
    pred = _predict_sets(p.entries, labels, coefs)
    return pred.select("set_id", F.col("row_id").alias("example_id"), "label", "prediction")


def _predict_sets(entries: DataFrame, labels: DataFrame, coefs: DataFrame) -> DataFrame:
    dots = (entries.join(coefs, "feature_id").groupBy("set_id", "row_id")
                   .agg(F.sum(F.col("value") * F.col("coef")).alias("_dot")))
    return (labels.join(dots, ["set_id", "row_id"], "left")
                  .select("set_id", "row_id", "label", (F.coalesce("_dot", F.lit(0.0)) + F.lit(0.0)).alias("prediction")))


def predict_unlabelled_cells(spark: SparkSession, data_dir: str, set_id: int = 611,
                             output_dir: str | None = None) -> DataFrame:
    """Examples with entries but no current label, scored with a saved vector; written as a table."""
    ent = datasets.cells_entries(spark, data_dir)
    labelled = datasets.current_labels(spark, data_dir).select("example_id")
    todo = ent.join(labelled, "example_id", "left_anti")
    coefs = _sets_of(spark, data_dir, "cells").filter(F.col("set_id") == set_id).select("feature_id", "coef")
    scored = (todo.join(coefs, "feature_id", "left").groupBy("example_id")
                  .agg((F.coalesce(F.sum(F.col("value") * F.col("coef")), F.lit(0.0)) + F.lit(0.0)).alias("prediction"),
                       F.count(F.lit(1)).alias("entries")))
    out = output_dir.rstrip("/") if output_dir else session.new_run_dir(spark, "cells-predictions")
    scored.write.mode("overwrite").parquet(out + "/predictions")
    return spark.read.parquet(out + "/predictions")


def _scoring_rows(spark: SparkSession, data_dir: str, dataset: str, held_out: bool):
    if dataset == "lines":
        return datasets.test_lines_problem(spark, data_dir) if held_out else datasets.lines_problem(spark, data_dir)
    return datasets.problem(spark, data_dir, dataset)


def _per_set(spark: SparkSession, data_dir: str, held_out: bool):
    """``(dataset, set ids, problem, coefficients)`` per data set that has saved vectors."""
    for ds in ("lines", "cells", "dense"):
        ids = _set_ids(spark, data_dir, ds)
        if ids:
            yield ds, ids, _scoring_rows(spark, data_dir, ds, held_out), _sets_of(spark, data_dir, ds)


def rmse_by_coef_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of every saved vector on its data set (held-out text for the lines vectors)."""
    outs = []
    for ds, ids, p, coefs in _per_set(spark, data_dir, True):
        pred = _predict_sets(p.entries, _replicate(p.labels, ids), coefs)
        outs.append(matrix.rmse(pred, ["set_id"]).select("set_id", F.lit(ds).alias("dataset"), "n", "rmse"))
    return _union(outs)


def _union(dfs: list[DataFrame]) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def objective_by_coef_set(spark: SparkSession, data_dir: str, lam: float = 0.01, eta: float = 1.0) -> DataFrame:
    """Penalized training objective of every saved vector on its data set."""
    outs = []
    for ds, ids, p, coefs in _per_set(spark, data_dir, False):
        pred = _predict_sets(p.entries, _replicate(p.labels, ids), coefs)
        loss = pred.groupBy("set_id").agg(
            (F.sum((F.col("label") - F.col("prediction")) ** 2) / (F.lit(2.0) * F.count(F.lit(1)))).alias("loss"))
        norms = matrix.coefficient_norms(coefs, ["set_id"])
        j = loss.join(norms, "set_id", "left").fillna(0.0, ["l1_norm", "l2_norm_sq"])
        outs.append(j.select("set_id", "loss", "l1_norm", "l2_norm_sq",
                             matrix.penalized(F.col("loss"), F.col("l1_norm"), F.col("l2_norm_sq"),
                                              F.lit(lam), F.lit(eta)).alias("objective")))
    return _union(outs)


def duality_gap(spark: SparkSession, data_dir: str, lam: float = 0.01) -> DataFrame:
    """Lasso primal-dual gap of every saved vector on its data set."""
    outs = []
    for ds, ids, p, coefs in _per_set(spark, data_dir, False):
        labels = _replicate(p.labels, ids)
        ent_sets = p.entries.withColumn("set_id", F.explode(F.array(*[F.lit(int(s)).cast("bigint") for s in ids])))
        outs.append(matrix.duality_gap(ent_sets, labels, coefs, lam, "row_id", ["set_id"]))
    return _union(outs)


def _all_problems(spark: SparkSession, data_dir: str):
    for ds in ("lines", "cells", "dense"):
        yield ds, datasets.problem(spark, data_dir, ds)


def lambda_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data set, the smallest lasso penalty at which every coefficient is 0, and its feature."""
    outs = []
    for ds, p in _all_problems(spark, data_dir):
        n = p.labels.agg(F.count(F.lit(1)).alias("n"))
        prod = matrix.residual_products(p.entries, p.labels, "row_id", "label")
        best = prod.agg(F.max_by("feature_id", F.struct(F.abs("product"), -F.col("feature_id"))).alias("top_feature"),
                        F.max(F.abs("product")).alias("_top"))
        outs.append(matrix._one_row_join(n, best).select(
            F.lit(ds).alias("dataset"), "n", "top_feature", (F.col("_top") / F.col("n")).alias("lambda_max")))
    return _union(outs)


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data set: label count, mean, population standard deviation, range and F(0)."""
    outs = []
    for ds, p in _all_problems(spark, data_dir):
        outs.append(p.labels.agg(
            F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean_label"),
            F.stddev_pop("label").alias("stddev_label"), F.min("label").alias("min_label"),
            F.max("label").alias("max_label"),
            (F.sum(F.col("label") * F.col("label")) / (F.lit(2.0) * F.count(F.lit(1)))).alias("zero_objective"))
            .select(F.lit(ds).alias("dataset"), "*"))
    return _union(outs)


def approx_feature_frequencies(spark: SparkSession, data_dir: str, support: float = 0.005) -> DataFrame:
    """Heavy-hitter features of the cleaned long-form matrix.

    Counts are exact per-feature aggregates (partial, then final) and a
    feature is reported when its count reaches 90% of ``support · N``, which
    satisfies any error budget of at least ``0.1 · support · N``.
    """
    ent = datasets.cells_entries(spark, data_dir)
    total = ent.agg(F.count(F.lit(1)).alias("_n"))
    counts = ent.groupBy("feature_id").agg(F.count(F.lit(1)).alias("est_examples"))
    return (matrix._one_row_join(counts, total)
            .filter(F.col("est_examples") >= F.lit(0.9 * support) * F.col("_n"))
            .select("feature_id", "est_examples"))


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_label_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the current labels (Greenwald–Khanna sketch, rank error ≤ 1/10000)."""
    t = datasets.current_labels(spark, data_dir)
    qs = t.agg(F.percentile_approx("target", QUANTILES, 10000).alias("_v"))
    return qs.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"),
                                           F.col("_v").alias("value"))))


def approx_distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stored features per data set (HyperLogLog++)."""
    lines = datasets.lines_problem(spark, data_dir).entries
    cells = datasets.cells_entries(spark, data_dir)
    dense = dense_clean_entries(spark, data_dir)
    outs = [df.agg(F.approx_count_distinct("feature_id", 0.01).alias("distinct_features"))
            .select(F.lit(name).alias("dataset"), "distinct_features")
            for name, df in (("lines", lines), ("cells", cells), ("dense", dense))]
    return _union(outs)


def document_word_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary word-presence matrix of the labelled documents, words numbered in sorted order."""
    return derived.document_words(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def order_basket_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-by-part matrix of summed quantities."""
    return derived.basket_cells(read_table(spark, data_dir, "lineitem"))


def order_basket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planted-answer label of every order."""
    return derived.basket_labels(read_table(spark, data_dir, "lineitem"))


def libsvm_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Labelled long-form examples written as sparse-format text that reads back to the same rows."""
    p = datasets.cells_problem(spark, data_dir)
    ex = matrix.to_examples(p.entries, p.labels).withColumnRenamed("row_id", "example_id")
    out = output_dir.rstrip("/") if output_dir else session.new_run_dir(spark, "libsvm-export")
    libsvm.export_libsvm(ex, out + "/text", "example_id")
    return ex.select("example_id", libsvm.to_libsvm_line(F.col("label"), F.col("indices"), F.col("values")).alias("line"))


# --- the same results stated in SQL ---------------------------------------
# DuckDB SQL over the raw tables (registered as views under their table names)
# that states what several jobs above return; the tests compare each job with it.

_CLEAN_CELLS_CTE = """
clean AS (
    SELECT example_id, feature_id, sum(value) AS value
    FROM (SELECT DISTINCT obs_id, example_id, feature_id, value FROM cells)
    WHERE example_id IS NOT NULL AND feature_id BETWEEN 0 AND 49999
      AND value IS NOT NULL AND isfinite(value)
    GROUP BY example_id, feature_id
    HAVING sum(value) <> 0
)"""

_CURRENT_LABELS_CTE = """
versions AS (
    SELECT example_id, target, observed_at,
           row_number() OVER (PARTITION BY example_id
                              ORDER BY observed_at DESC, target IS NOT NULL DESC, target DESC) AS pick,
           count(*) OVER (PARTITION BY example_id) AS versions
    FROM (SELECT DISTINCT example_id, target, observed_at FROM targets)
),
current AS (
    SELECT example_id, target, observed_at, versions FROM versions WHERE pick = 1 AND target IS NOT NULL
)"""

CLEAN_CELLS_SQL = f"WITH {_CLEAN_CELLS_CTE}\nSELECT example_id, feature_id, value FROM clean"

CURRENT_LABELS_SQL = f"WITH {_CURRENT_LABELS_CTE}\nSELECT example_id, target, observed_at, versions FROM current"

DENSE_CELLS_SQL = """
WITH kept AS (
    SELECT DISTINCT example_id, features, target FROM dense_rows
    WHERE target IS NOT NULL AND features IS NOT NULL AND len(features) = 32
      AND list_count(features) = 32
      AND NOT list_bool_or(list_transform(features, lambda x: isnan(x)))
),
cells AS (
    SELECT example_id, generate_subscripts(features, 1) AS p, unnest(features) AS v FROM kept
)
SELECT example_id, CAST(p - 1 AS BIGINT) AS feature_id, CAST(v AS DOUBLE) AS value
FROM cells WHERE CAST(v AS DOUBLE) <> 0
"""

EXAMPLE_ROW_NUMBERS_SQL = f"""WITH {_CURRENT_LABELS_CTE}
SELECT example_id, CAST(row_number() OVER (ORDER BY example_id) - 1 AS BIGINT) AS row_id FROM current"""

FEATURE_STATISTICS_SQL = f"""WITH {_CLEAN_CELLS_CTE}
SELECT feature_id, count(*) AS examples, sum(value) AS total, sum(value * value) AS sq_norm,
       min(value) AS min_value, max(value) AS max_value,
       sum(value) / (SELECT count(DISTINCT example_id) FROM clean) AS mean_all
FROM clean GROUP BY feature_id"""

MOST_FREQUENT_FEATURES_SQL = f"""WITH {_CLEAN_CELLS_CTE},
counts AS (SELECT feature_id, count(*) AS examples FROM clean GROUP BY feature_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY examples DESC, feature_id) AS INTEGER) AS rank,
                  feature_id, examples FROM counts)
SELECT rank, feature_id, examples, examples / (SELECT count(*) FROM clean) AS share
FROM ranked WHERE rank <= 20"""

BLOCK_SPREAD_SQL = f"""WITH {_CLEAN_CELLS_CTE}, {_CURRENT_LABELS_CTE},
train AS (SELECT clean.* FROM clean JOIN current USING (example_id)),
per_feature AS (SELECT feature_id, count(*) AS n FROM train GROUP BY feature_id)
SELECT CAST(feature_id % 16 AS INTEGER) AS block_id, count(*) AS features, CAST(sum(n) AS BIGINT) AS cells,
       max(n) AS max_cells, sum(n) / (SELECT count(*) FROM train) AS share
FROM per_feature GROUP BY 1"""

COEFFICIENT_SET_SUMMARY_SQL = """
SELECT set_id, min(dataset) AS dataset, count(*) AS entries, count(*) FILTER (WHERE coef <> 0) AS nonzero,
       sum(abs(coef)) AS l1_norm, sum(coef * coef) AS l2_norm_sq, coalesce(max(abs(coef)), 0.0) AS max_abs,
       count(*) FILTER (WHERE feature_id < 0 OR feature_id >= CASE dataset WHEN 'lines' THEN 20000
                                                                         WHEN 'cells' THEN 50000
                                                                         ELSE 32 END) AS outside
FROM coef_sets GROUP BY set_id
"""

COEFFICIENT_DIFFERENCES_SQL = """
WITH a AS (SELECT feature_id, coef FROM coef_sets WHERE set_id = 501),
     b AS (SELECT feature_id, coef FROM coef_sets WHERE set_id = 502)
SELECT coalesce(a.feature_id, b.feature_id) AS feature_id,
       coalesce(a.coef, 0.0) AS coef_a, coalesce(b.coef, 0.0) AS coef_b,
       coalesce(b.coef, 0.0) - coalesce(a.coef, 0.0) AS diff
FROM a FULL OUTER JOIN b ON a.feature_id = b.feature_id
WHERE coalesce(a.coef, 0.0) <> coalesce(b.coef, 0.0)
"""

_ORDER_CELLS_CTE = """
order_cells AS (
    SELECT l_orderkey, CAST(l_partkey AS BIGINT) AS feature_id, sum(CAST(l_quantity AS DOUBLE)) AS value
    FROM lineitem
    WHERE l_partkey IS NOT NULL AND l_partkey >= 0
      AND l_quantity IS NOT NULL AND isfinite(CAST(l_quantity AS DOUBLE))
    GROUP BY l_orderkey, l_partkey
    HAVING sum(CAST(l_quantity AS DOUBLE)) <> 0
)"""

ORDER_PART_QUANTITIES_SQL = f"WITH {_ORDER_CELLS_CTE}\nSELECT l_orderkey, feature_id, value FROM order_cells"

PLANTED_ORDER_LABELS_SQL = f"""WITH {_ORDER_CELLS_CTE},
planted AS (
    SELECT l_orderkey,
           sum(value * CASE WHEN feature_id % 20 = 0 THEN 1 + feature_id % 3 ELSE 0 END) AS label
    FROM order_cells GROUP BY l_orderkey
)
SELECT o.l_orderkey, coalesce(p.label, 0.0) AS label
FROM (SELECT DISTINCT l_orderkey FROM lineitem) o LEFT JOIN planted p USING (l_orderkey)"""
