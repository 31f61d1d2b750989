"""Long-form observations (``cells``), label history (``targets``) and dense vectors (``dense_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsefit.functions import is_finite

CELLS_WIDTH = 50000
DENSE_WIDTH = 32

# Quarantine reason codes, in the order they are tested.
NULL_EXAMPLE, NULL_FEATURE, OUT_OF_RANGE, NULL_VALUE, NON_FINITE = (
    "null_example", "null_feature", "feature_out_of_range", "null_value", "non_finite_value")


def _fault(width: int):
    return (F.when(F.col("example_id").isNull(), F.lit(NULL_EXAMPLE))
             .when(F.col("feature_id").isNull(), F.lit(NULL_FEATURE))
             .when((F.col("feature_id") < 0) | (F.col("feature_id") >= width), F.lit(OUT_OF_RANGE))
             .when(F.col("value").isNull(), F.lit(NULL_VALUE))
             .when(~is_finite(F.col("value")), F.lit(NON_FINITE)))


def unique_observations(cells: DataFrame) -> DataFrame:
    """One row per ``obs_id``: redelivered copies are identical, so any one is kept."""
    return cells.dropDuplicates(["obs_id"])


def cells_quarantine(cells: DataFrame, width: int = CELLS_WIDTH) -> DataFrame:
    """Faulty observations (one row per obs_id) with the first reason code that applies."""
    obs = unique_observations(cells).withColumn("reason", _fault(width))
    return obs.filter(F.col("reason").isNotNull()).select("obs_id", "example_id", "feature_id", "value", "reason")


def clean_entries(cells: DataFrame, width: int = CELLS_WIDTH) -> DataFrame:
    """One stored value per (example_id, feature_id): deduplicated, faults dropped, values summed.

    Sums that are exactly 0 are not stored.  The aggregation is partial
    (map-side) first, so a hot feature or example does not move all its rows
    to one task before they are combined.
    """
    obs = unique_observations(cells).filter(_fault(width).isNull())
    return (obs.groupBy("example_id", "feature_id").agg(F.sum("value").alias("value"))
               .filter(F.col("value") != 0.0))


def latest_targets(targets: DataFrame) -> DataFrame:
    """Current label per example: latest ``observed_at`` wins; at a tie non-null beats null,
    then the greater target.  A current null means withdrawn: no row.  ``versions`` counts
    distinct (observed_at, target) pairs.
    """
    distinct = targets.select("example_id", "target", "observed_at").distinct()
    best = F.max_by(F.struct("target", "observed_at"),
                    F.struct("observed_at", F.col("target").isNotNull(), "target"))
    per = distinct.groupBy("example_id").agg(best.alias("_cur"), F.count(F.lit(1)).alias("versions"))
    return (per.select("example_id", F.col("_cur.target").alias("target"),
                       F.col("_cur.observed_at").alias("observed_at"), "versions")
               .filter(F.col("target").isNotNull()))


def dense_valid_rows(dense_rows: DataFrame, width: int = DENSE_WIDTH) -> DataFrame:
    """Dense rows kept for training: one per example_id, non-null target, full-width array,
    no null or NaN element."""
    rows = dense_rows.dropDuplicates(["example_id"])
    ok = (F.col("target").isNotNull() & F.col("features").isNotNull() & (F.size("features") == width)
          & F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x)))
    return rows.filter(ok)


def dense_clean_entries(dense_rows: DataFrame, width: int = DENSE_WIDTH) -> DataFrame:
    """Stored cells of the kept dense rows: feature_id = position, value widened exactly to double."""
    rows = dense_valid_rows(dense_rows, width)
    return (rows.select("example_id", F.posexplode("features").alias("feature_id", "value"))
                .select("example_id", F.col("feature_id").cast("bigint"), F.col("value").cast("double"))
                .filter(F.col("value") != 0.0))
