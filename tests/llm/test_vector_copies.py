"""Near copies of made-up vectors against a comparison of all pairs."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from sparsefit.llm import vector_copies


def brute_force(vectors, least):
    """Number of links and smallest reachable id of every vector, and the links."""
    ids = np.array([*vectors])
    unit = np.array([*vectors.values()], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    first = ids.copy()
    while True:
        lower = np.minimum(first, np.where(linked, first, ids.max()).min(axis=1))
        if (lower == first).all():
            return dict(zip(ids, linked.sum(axis=1))), dict(zip(ids, first))
        first = lower


def made_up(rng, groups, n_alone, width=64):
    """Vectors near a centre for each (size, noise) in groups, and others alone."""
    rows = [rng.normal(size=width) for _ in range(n_alone)]
    for size, noise in groups:
        centre = rng.normal(size=width)
        rows += [centre + noise * rng.normal(size=width) for _ in range(size)]
    return {int(i): row.tolist() for i, row in zip(rng.permutation(len(rows)) * 3, rows)}


def run(spark, rows, **settings):
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").withColumn("vector", F.lit("x")).withColumn("id", F.lit(1))
    return [tuple(r) for r in vector_copies.mark_near_vectors(table.repartition(4), F.col("v"), **settings).collect()]


def test_all_links_of_tight_groups_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "BLOCK", 16)
    monkeypatch.setattr(vector_copies, "TASK_ROWS", 300)
    monkeypatch.setattr(vector_copies, "PAIRS", 50)
    rng = np.random.default_rng(1)
    vectors = made_up(rng, [(70, .03), (2, .05), (3, .02)], 150)
    some = [*vectors][:5]
    vectors |= {10_000 + i: vectors[some[i % 5]] for i in range(40)}
    links, first = brute_force(vectors, .95)
    assert max(links.values()) >= 69
    got = run(spark, [*vectors.items()])
    assert sorted(got) == sorted((i, links[i], first[i], first[i] == i) for i in vectors)


def test_nearly_all_links_at_the_threshold_are_found_and_none_below(spark):
    rng = np.random.default_rng(2)
    vectors = made_up(rng, [(4, .22)] * 400, 0)
    links, _ = brute_force(vectors, .95)
    got = {i: n for i, n, _, _ in run(spark, [*vectors.items()])}
    assert all(n <= links[i] for i, n in got.items())
    assert sum(got.values()) >= .93 * sum(links.values()) > 500


def test_vectors_that_share_cells_without_being_near(spark):
    rng = np.random.default_rng(3)
    apart = {i: row.tolist() for i, row in enumerate(np.linalg.qr(rng.normal(size=(8, 8)))[0])}
    assert sorted(run(spark, [*apart.items()])) == [(i, 0, i, True) for i in range(8)]


def test_odd_vectors_link_with_nothing(spark):
    odd = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [1.0, float("nan")]), (6, [float("inf"), 1.0])]
    rows = run(spark, [*odd, (7, [1e200, 0.0]), (8, [1e-200, 0.0]), (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (10, [-1.0, 0.0]), (10, [-1.0, 0.0])])
    found = defaultdict(set)
    for vec_id, *rest in rows:
        found[vec_id].add(tuple(rest))
    assert len(rows) == 12 and found == {None: {(0, None, True)}, 7: {(1, 7, True)}, 8: {(1, 7, False)},
                                         **{i: {(0, i, True)} for i in (1, 2, 3, 4, 5, 6, 9, 10)}}
    assert run(spark, []) == []
