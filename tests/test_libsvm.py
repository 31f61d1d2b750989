"""Sparse-format text: parser against a plain-Python reading of the rules, row ids, export."""

import math
import os
import re

import numpy as np
from pyspark.sql import functions as F

from sparsefit.operators import matrix
from sparsefit.plans import loading
from sparsefit.sources import libsvm

NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TOK = re.compile(r"^[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def plain_parse(line, d):
    """Plain-Python statement of the line rules: None for skipped, 'rejected' or (label, idx, vals)."""
    if line.startswith("﻿"):
        line = line[1:]
    body = line.split("#", 1)[0]
    toks = [t for t in re.split(r"[ \t\n\x0b\f\r]+", body) if t]
    if not toks:
        return None
    if not NUM.match(toks[0]) or not math.isfinite(float(toks[0])):
        return "rejected"
    pairs = []
    for t in toks[1:]:
        if not TOK.match(t):
            return "rejected"
        i, v = t.split(":")
        i, v = int(i), float(v)
        if not (1 <= i <= d) or not math.isfinite(v):
            return "rejected"
        pairs.append((i, v))
    if len({i for i, _ in pairs}) != len(pairs):
        return "rejected"
    pairs = sorted(p for p in pairs if p[1] != 0.0)
    return float(toks[0]), [i - 1 for i, _ in pairs], [v for _, v in pairs]


# Lines made up for the test, covering the accepted and rejected forms.
EDGE_LINES = [
    "+1 1:2 3:1e-1", "1", "", "   ", "# c", "1 1:1 # c", "1  2:1", "1\t2:1", "1 2:1 1:1", "1 1:1 1:2",
    "1 0:1", "1 9:1", "1 qid:3 1:1", "1 1:2:3", "1 1:NaN", "1 1:0", "﻿2 1:1", "n/a 1:1", "3 2:1\r",
    "-4.1e-01 3:-0", "1 1:1e999", ".5 2:.25", "1 01:1",
]


def test_edge_lines_match_plain_parser(spark):
    d = 3
    df = spark.createDataFrame([(i, "f", i + 1, s) for i, s in enumerate(EDGE_LINES)],
                               "line_id long, file_name string, line_no long, line string")
    got = {r["line_id"]: r for r in libsvm.parsed_lines(df, d).collect()}
    for i, s in enumerate(EDGE_LINES):
        want, row = plain_parse(s, d), got[i]
        if want is None:
            assert row["kind"] in ("blank", "comment"), s
        elif want == "rejected":
            assert row["kind"] == "rejected" and row["reason"] and row["label"] is None, s
        else:
            assert row["kind"] == "data", s
            assert (row["label"], list(row["indices"]), list(row["values"])) == want, s


def test_audit_kinds(spark):
    df = spark.createDataFrame([(0, "f", 1, "   "), (1, "f", 2, "# c"), (2, "f", 3, "1 1:1 # x"),
                                (3, "f", 4, "1 0:1")], "line_id long, file_name string, line_no long, line string")
    kinds = {r["line_id"]: (r["kind"], r["tokens"]) for r in libsvm.line_audit(df, 3).collect()}
    assert kinds == {0: ("blank", 0), 1: ("comment", 0), 2: ("data", 2), 3: ("rejected", 2)}


def test_table_lines_match_plain_parser(spark, small, odd):
    for folder in (small, odd):
        lines = spark.read.parquet(f"{folder}/train_lines.parquet")
        got = {r["line_id"]: r for r in libsvm.parsed_lines(lines, 20000).collect()}
        for r in lines.select("line_id", "line").collect():
            want, row = plain_parse(r["line"], 20000), got[r["line_id"]]
            if want is None:
                assert row["kind"] in ("blank", "comment")
            elif want == "rejected":
                assert row["kind"] == "rejected"
            else:
                assert row["kind"] == "data"
                assert row["label"] == want[0] and list(row["indices"]) == want[1]
                assert list(row["values"]) == want[2]


def test_row_ids_follow_file_order(spark, small):
    lines = spark.read.parquet(f"{small}/train_lines.parquet")
    ids = libsvm.with_row_id(lines, 20000).orderBy("file_name", "line_no").collect()
    assert [r["row_id"] for r in ids] == list(range(len(ids)))
    again = libsvm.with_row_id(lines.repartition(7), 20000)
    assert {(r["line_id"], r["row_id"]) for r in again.collect()} == {(r["line_id"], r["row_id"]) for r in ids}


def test_text_files_read_in_order_across_splits(spark, scratch):
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("\n".join(str(i) for i in range(0, 3000)) + "\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("\n".join(str(i) for i in range(3000, 20000)) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        df = libsvm.read_text_lines(spark, folder)
        parsed = libsvm.parsed_lines(df, 3)
        rows = libsvm.with_row_id(df, 3).join(parsed.select("line_id", "label"), "line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 20000
    assert all(r["row_id"] == int(r["label"]) for r in rows)


def test_text_files_load_by_path(spark, scratch):
    # Made-up lines; the carriage return inside the second one is white space, not a line end.
    os.makedirs(os.path.join(scratch, "lines"))
    for name, text in (("b", "3 1:1\n"), ("a", "1 2:5\n2 1:1\r2:0.5\nn/a 1:1\n# note\n")):
        with open(os.path.join(scratch, "lines", name), "w", newline="") as f:
            f.write(text)
    rows = libsvm.read_libsvm(spark, os.path.join(scratch, "lines"), 2).orderBy("row_id").collect()
    assert [tuple(r) for r in rows] == [(0, 1.0, [1], [5.0]), (1, 2.0, [0, 1], [1.0, 0.5]), (2, 3.0, [0], [1.0])]


def test_sums_without_row_numbers_match_numpy(spark, small):
    rows = [p for r in spark.read.parquet(f"{small}/train_lines.parquet").select("line").collect()
            if (p := plain_parse(r["line"], 20000)) not in (None, "rejected")]
    norms, products = np.zeros(20000), np.zeros(20000)
    for label, at, values in rows:
        norms[at] += np.square(values)
        products[at] += label * np.array(values)
    for job, column, want in ((loading.feature_norms, "sq_norm", norms), (loading.residual_products, "product", products)):
        got = {r["feature_id"]: r[column] for r in job(spark, small).collect()}
        assert set(got) == {i for _, at, _ in rows for i in at}
        assert np.allclose([want[i] for i in got], list(got.values()), rtol=1e-12, atol=1e-9)
    shape = loading.describe_matrix(spark, small).first()
    assert (shape["n"], shape["cells"]) == (len(rows), sum(len(at) for _, at, _ in rows))
    assert (shape["stored_features"], shape["max_feature_id"]) == (len(got), max(got))


def test_a_line_is_tokenised_once(spark, small):
    parsed = libsvm.parse_result(spark.read.parquet(f"{small}/train_lines.parquet"), 20000)
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_export_round_trip(spark, scratch):
    # Made-up examples, including a featureless one and awkward doubles.
    ex = spark.createDataFrame([(10, 0.1, [0, 4], [1e-7, -2.5]), (11, -3.0, [], []),
                                (12, 1.0 / 3.0, [49999], [123456.789])],
                               "example_id long, label double, indices array<long>, values array<double>")
    out = libsvm.export_libsvm(ex, os.path.join(scratch, "export"), "example_id")
    back = libsvm.parse_libsvm(out, "line", 50000).collect()
    want = {r["example_id"]: (r["label"], list(r["indices"]), list(r["values"])) for r in ex.collect()}
    for r in back:
        assert r["kind"] == "data"
        assert (r["label"], list(r["indices"]), list(r["values"])) == want[r["example_id"]]
    text = spark.read.text(os.path.join(scratch, "export")).collect()
    assert [t["value"].split(" ")[0] for t in text] == ["0.1", "-3.0", str(1.0 / 3.0)]


def test_entries_and_columns_transpose(spark, small):
    lines = spark.read.parquet(f"{small}/train_lines.parquet")
    ex = libsvm.load_examples(lines, 20000)
    ent = matrix.to_entries(ex)
    cols = matrix.to_columns(ent)
    assert cols.agg(F.sum("cells")).collect()[0][0] == ent.count()
    back = matrix.to_examples(ent, matrix.to_labels(ex))
    a = {r["row_id"]: (r["label"], list(r["indices"]), list(r["values"])) for r in ex.collect()}
    b = {r["row_id"]: (r["label"], list(r["indices"]), list(r["values"])) for r in back.collect()}
    assert a == b
