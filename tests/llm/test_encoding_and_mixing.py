import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparsefit.llm import mixing, piece_transducer, token_counts
from tests.llm.rows import documents

MODEL = token_counts.model_bytes()
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
COUNTS = token_counts.PieceCounts(MODEL)
TRANSDUCER = piece_transducer.PieceTransducer(MODEL)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" ▁aethnosi.,\n\r}){é漢T0"), max_size=30))
def test_shortest_paths_equal_the_tokenizer(text):
    ids = TRANSDUCER.encode(text)
    assert ids == LIBRARY.encode(text)
    assert TRANSDUCER.decode(ids) == text.replace("▁", " ")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("  ▁aethno.\n\r漢T0"), max_size=20), max_size=8))
def test_counts_of_whole_columns_equal_the_tokenizer(texts):
    assert COUNTS.totals(pa.array(texts, pa.string())).tolist() == [len(LIBRARY.encode(text)) for text in texts]


def test_long_columns_are_cut_in_slices(monkeypatch):
    """The words of a whole column would take many times its memory."""
    sizes, cut = [], COUNTS.slice_totals
    monkeypatch.setattr(token_counts, "SLICE_BYTES", 400)
    monkeypatch.setattr(COUNTS, "slice_totals", lambda texts: sizes.append(texts.nbytes) or cut(texts), raising=False)
    texts = ["some words", "", "more words of it "] * 40
    assert COUNTS.totals(pa.array(texts)).tolist() == [len(LIBRARY.encode(text)) for text in texts]
    assert len(sizes) > 3 and max(sizes) < 800


def test_documents_come_back(spark):
    texts = [None, "", "a  b ", "long " * 20_000, "😀"]
    rows = {r["doc_id"]: r for r in piece_transducer.encode_documents(documents(spark, texts), MODEL).collect()}
    assert all(rows[i]["round_trip"] and rows[i]["token_ids"] == LIBRARY.encode(text or "") for i, text in enumerate(texts))


def test_rates_weigh_texts_by_their_tokens(spark):
    texts = ["one\ntwo\tthree\n" * 9, "unbroken" * 40, "plain words", "", None]
    rows = mixing.with_features(documents(spark, texts)).select("doc_id", "_tokens").collect()
    assert dict(map(tuple, rows)) == {i: len(LIBRARY.encode(text or "")) for i, text in enumerate(texts)}


def test_rates_reach_the_target_shares(spark):
    texts = ["plain words in a row " * (i % 5 + 1) if i % 4 else "LOUD!! WORDS!! " * (i % 5 + 1) for i in range(400)] + [None]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, domain int")
    docs = documents(spark, texts)
    measured, add_rates = mixing.fit_mixing(docs, labels, (0.5, 0.5))
    rows = add_rates(measured).select("_rate", "_tokens", F.col("_share")[1].alias("good")).collect()
    total = sum(r["_rate"] * r["_tokens"] for r in rows)
    assert abs(sum(r["_rate"] * r["_tokens"] * r["good"] for r in rows) / total - 0.5) < 0.01
    mixed = mixing.mix(docs, labels, (0.5, 0.5), least=1.0)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == len(texts)
    assert mixing.mix(docs.limit(0), labels, (0.5, 0.5)).count() == 0
