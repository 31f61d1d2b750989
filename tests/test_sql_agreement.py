"""Jobs over the long-form tables, saved vectors and order lines agree with their SQL statements."""

import os

import duckdb
import pandas as pd
import pytest

from sparsefit.plans import tables

TABLES = ["cells", "targets", "dense_rows", "coef_sets", "lineitem"]

CASES = [
    ("cells_clean_entries", tables.cells_clean_entries, tables.CLEAN_CELLS_SQL, ["example_id", "feature_id"]),
    ("latest_targets", tables.latest_targets, tables.CURRENT_LABELS_SQL, ["example_id"]),
    ("dense_clean_entries", tables.dense_clean_entries, tables.DENSE_CELLS_SQL, ["example_id", "feature_id"]),
    ("renumber_examples", tables.renumber_examples, tables.EXAMPLE_ROW_NUMBERS_SQL, ["example_id"]),
    ("feature_summary", tables.feature_summary, tables.FEATURE_STATISTICS_SQL, ["feature_id"]),
    ("top_features_by_frequency", tables.top_features_by_frequency, tables.MOST_FREQUENT_FEATURES_SQL, ["rank"]),
    ("block_balance", tables.block_balance, tables.BLOCK_SPREAD_SQL, ["block_id"]),
    ("coef_set_summary", tables.coef_set_summary, tables.COEFFICIENT_SET_SUMMARY_SQL, ["set_id"]),
    ("model_diff", tables.model_diff, tables.COEFFICIENT_DIFFERENCES_SQL, ["feature_id"]),
    ("order_basket_entries", tables.order_basket_entries, tables.ORDER_PART_QUANTITIES_SQL,
     ["l_orderkey", "feature_id"]),
    ("order_basket_labels", tables.order_basket_labels, tables.PLANTED_ORDER_LABELS_SQL, ["l_orderkey"]),
]


def _duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c] + 0.0
        elif pd.api.types.is_integer_dtype(out[c]):
            out[c] = out[c].astype("int64")
    return out.sort_values(key).reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql, key):
    data_dir = os.path.join(data_root, folder)
    got = job(spark, data_dir).toPandas()
    want = _duck(data_dir, sql)
    assert list(got.columns) == list(want.columns)
    got, want = _normal(got, key), _normal(want, key)
    assert len(got) == len(want), (len(got), len(want))
    pd.testing.assert_frame_equal(got, want, check_dtype=False, atol=1e-6, rtol=1e-9)
