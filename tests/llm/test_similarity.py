"""Searches and duplicate detection against brute force on made-up texts and vectors."""

import random

import numpy as np
import pytest

import corpus_pipeline
from sparsefit.llm import passages, vector_search
from tests.llm.rows import documents


def words(rng, n):
    return ["".join(rng.choices("abcdefghilmnoprstuvz", k=rng.randint(3, 8))) for _ in range(n)]


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 8)
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, 6).tolist() for i in range(200)}
    odd = [(500, None), (501, [1, None]), (None, [9] * 6), (7, vectors[7])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<long>").withColumnRenamed("x", "y")
    rows = vector_search.nearest(table, table["vec_id"] % 10 == 0, k=5).collect()
    expected = [(q, rank, i, score) for q in range(0, 200, 10) for rank, (score, i) in enumerate(sorted(
        ((int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)]
    assert sorted(map(tuple, rows)) == expected


def changed(rng, page, n):
    version = page[:]
    for place in rng.sample(range(len(page)), n):
        version[place] = "".join(rng.choices("uvwxyz", k=12))
    return version


def versions_of_one_page(rng, n):
    """Pairs of near copies: versions of a page that are alike two by two and differ too much from all others."""
    page = words(rng, 150)
    firsts = [changed(rng, page, 5) for _ in range(n // 2)]
    return [" ".join(version) for first in firsts for version in (first, changed(rng, first, 3))]


def test_shared_passages_are_found_with_their_places(spark):
    rng = random.Random(3)
    passage = words(rng, 70)
    changed = passage[:30] + ["other"] + passage[31:]
    texts = [" ".join(words(rng, 60) + shared + words(rng, 40)) for shared in (passage, passage, changed, [])] + [None, "short"]
    rows = {r["doc_id"]: r for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert rows.keys() == {1, 2}
    assert texts[1][rows[1]["start"]:rows[1]["end"]] == " ".join(passage) == texts[0][rows[1]["source_start"]:rows[1]["source_end"]]
    assert rows[2]["n_words"] == 70 and 0.9 < rows[2]["identity"] < 1
