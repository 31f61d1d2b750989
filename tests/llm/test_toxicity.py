"""The insults and texts of these tests are made up or mild."""

import random

from sparsefit.llm import toxicity
from tests.llm.rows import documents


def corpus():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(400)]
    texts, toxic = [], []
    for i in range(240):
        text = rng.choices(words, k=rng.randint(40, 120))
        if i % 4 == 0:
            text[5:5] = rng.choices(["idiot", "grumblefeet", "Grumbleface"], k=4)
        texts.append(" ".join(text))
        toxic.append(int(i % 4 == 0))
    return texts, toxic


def model(spark, texts, toxic):
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 160] + [(3, None), (None, 1)], "doc_id long, toxic int")
    return toxicity.learn(documents(spark, texts), labels)


def test_held_out_documents_are_told_apart(spark):
    texts, toxic = corpus()
    learned = model(spark, texts, toxic)
    extra = [None, "", "You 1d10t, уou іdiot of a grumblefoot!", "a clown fish", "word " * 100_000]
    docs = documents(spark, texts + extra)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(toxicity.whole_text(), learned)).collect()}
    assert len(scores) == len(texts) + len(extra) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= toxicity.THRESHOLD) == toxic[i] for i in range(160, 240)]
    assert sum(right) >= 79
    assert [scores[len(texts) + i] >= toxicity.THRESHOLD for i in range(5)] == [False, False, True, False, False]


def test_ordinary_words_that_begin_like_an_insult_are_not_toxic(spark):
    texts, toxic = corpus()
    for i, label in enumerate(toxic):
        texts[i] += " pathetic pathetic" if label else [" path", " paths", " worthy", ""][i % 16 // 4] if i % 4 == 1 else ""
        texts[i] += " worthless worthless" if label else ""
    weights, _ = model(spark, texts, toxic)
    lexicon = toxicity.Lexicon(weights)
    assert [lexicon.weight(word) > 0 for word in ("pathetic", "worthless", "path", "paths", "pathway", "worthy")] == [True] * 2 + [False] * 4


def test_exception_phrases_and_longer_entries_win():
    lexicon = toxicity.Lexicon({"clow": 3.0, "clown": 4.0})
    assert lexicon.weight("clown") == 4.0 / (1 + toxicity.SPARE_WORDS)
    assert lexicon.weight("a clown fish") == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, ["a", None])
    learned = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r[0] < toxicity.THRESHOLD for r in docs.select(toxicity.toxicity(toxicity.whole_text(), learned)).collect())
