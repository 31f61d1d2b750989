import hashlib
from collections import defaultdict

from sparsefit.llm import copies
from tests.llm.rows import SCHEMA, documents

TEXTS = ["a b", None, "a b", "", "A b", "a b ", "x" * 200_000, "é", "x" * 200_000, *["hot"] * 300, *map(str, range(200))]


def test_every_row_is_marked_with_the_largest_id_of_its_text(spark):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    rows = copies.mark_copies(documents(spark, TEXTS)).collect()
    assert len(rows) == len(TEXTS)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows} == expected


def test_a_full_filter_still_finds_all_copies(spark, monkeypatch):
    monkeypatch.setattr(copies, "MAX_FILTER_BITS", 8)
    assert copies.keep_one_copy(documents(spark, TEXTS)).count() == len({t or "" for t in TEXTS})


def test_one_whole_row_of_each_text_stays(spark):
    docs = documents(spark, TEXTS).withColumnRenamed("lang", "_row")
    kept = copies.keep_one_copy(docs)
    assert kept.columns == docs.columns
    last = {text or "": i for i, text in enumerate(TEXTS)}
    assert {r["text"] or "": r["doc_id"] for r in kept.collect()} == last


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "same", "en", "s", 4)] * 3 + [(None, "lone", None, None, None)] * 2 + [(None, "same", "en", "s", 4)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r["text"], r["doc_id"]) for r in copies.keep_one_copy(docs).collect()) == [("lone", None), ("same", 1)]
    assert copies.mark_copies(docs).count() == 6
    assert copies.keep_one_copy(docs.limit(0)).count() == copies.mark_copies(docs.limit(0)).count() == 0


def test_other_columns_may_have_any_name(spark):
    names = ["_digest", "_bits", "_piece", "_again", "_slot", "digest", "row", "id"]
    docs = documents(spark, TEXTS).selectExpr("*", *[f"doc_id + {i} AS {name}" for i, name in enumerate(names)])
    kept = copies.keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert all(r[name] == r["doc_id"] + i for r in kept.collect() for i, name in enumerate(names))
