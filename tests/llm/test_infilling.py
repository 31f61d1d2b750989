"""Cuts and training texts against a plain version over made-up texts."""

import hashlib
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparsefit.llm import infilling
from tests.llm.rows import documents

UNIT = re.compile("[ \t\n\v\f\r]*[^ \t\n\v\f\r]+|[ \t\n\v\f\r]+")
TEXTS = [None, "", " ", "a", " two  words ", "naïve 漢字 😀 x\r\n", "has <M> inside", "<P", "S> < S>", "long " * 50_000 + "end",
         "漢" * 100_000, "<<P x <S y", *[f"text number {i}, línea {i}\nof the test " for i in range(60)]]


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_training_texts_equal_the_plain_version_and_can_be_undone(spark):
    docs = documents(spark, TEXTS).withColumn("cut", F.lit(1)).withColumn("form", F.lit("x")).withColumn("output", F.lit(None))
    docs = docs.union(docs.where("doc_id = 5"))
    made = infilling.fill_in_middle(docs)
    rows = made.withColumn("restored", infilling.restore(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(TEXTS) + 1 and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = TEXTS[r["doc_id"]]
        assert tuple(r)[1:6] == expected(r["doc_id"], text)
        assert r["restored"] == (text or "")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text(st.sampled_from(" \nab é漢😀"), max_size=12), st.integers(0, 99), st.integers(0, 99))))
def test_cuts_of_any_text(rows):
    texts = pa.array([text for text, _, _ in rows], pa.string())
    for by_words, cut in ((True, UNIT.findall), (False, list)):
        found = infilling.cut_texts(texts, *[pa.array([r[i] for r in rows], pa.int64()).to_numpy() for i in (1, 2)], by_words)
        for (text, first, second), got in zip(rows, found.to_pylist(), strict=True):
            units = cut(text)
            a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
            parts = "".join(units[:a]), "".join(units[a:b])
            assert list(got.values()) == [len(units), *[len(p.encode()) for p in parts], *map(len, parts)]


def test_missing_ids_and_an_empty_table(spark):
    docs = documents(spark, ["one two three"] * 2)
    rows = infilling.fill_in_middle(docs.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert rows[0] == rows[1] and rows[0]["n"] == 3
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
