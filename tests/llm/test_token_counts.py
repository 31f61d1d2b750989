import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from sparsefit.llm import token_counts
from tests.llm.rows import documents

MODEL = token_counts.model_bytes()
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
TEXTS = [None, "", " ", "  two  spaces ", "line\nbreak\r\n", "<s> [INST] </s> <unk>", "naïve 漢字 😀\u0000x", "▁ ▁▁a", "word " * 30_000,
         "a" * 5_000, "\t tab"]


def test_counts_equal_the_tokenizer_on_whole_texts(spark):
    rows = token_counts.count_tokens(documents(spark, TEXTS), MODEL, limit=100).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        n = len(LIBRARY.encode(text))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 100), text[:20]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" ▁ab\n.é漢the"), max_size=40))
def test_any_text(text):
    assert token_counts.PieceCounts(MODEL).total(text) == len(LIBRARY.encode(text))


def test_forgotten_pre_tokens_are_cut_again(monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_PRE_TOKENS", 3)
    counts = token_counts.PieceCounts(MODEL)
    for text in ("one two three four five", "six seven one", "one one two"):
        assert counts.total(text) == len(LIBRARY.encode(text))


def test_empty_table(spark):
    assert token_counts.count_tokens(documents(spark, ["x"]).limit(0), MODEL).count() == 0
