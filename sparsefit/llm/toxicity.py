"""Toxicity of documents by a weighted lexicon that is learned from labelled ones."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.llm.tables import read, whole_text

THRESHOLD = 0.3
#: Labelled documents that the lexicon is learned from, at most, of either label.
LABELLED_SAMPLE = 3000
LEXICON_SIZE = 5000
STEM_LENGTHS = range(4, 13)
#: A word start enters the lexicon when it is this many times as frequent in toxic texts.
LEAST_LIFT = 8.0
LEAST_DOCUMENTS = 8
#: A word start that so many different ordinary words share is no mark; its longer starts and whole words can be.
ORDINARY_WORDS = 2
#: Words added to each text's length, so that one word alone doesn't decide on a short text.
SPARE_WORDS = 20
NEVER = -10.0
#: Harmless phrases whose words would count otherwise.
EXCEPTIONS = ("clown fish", "clownfish", "trash can", "trash bag", "trash bin", "idiot proof", "pond scum", "sore loser")
#: Cyrillic and Greek letters that look like Latin ones, then digits and signs written for letters.
LOOKALIKES = ("аеорсухіјѕԁһαοερικντυ" "0134578@$€£", "aeopcyxijsdhaoepikvtu" "oieastbasel")
FOLD = str.maketrans(*LOOKALIKES)
WORD_END = "."
NOT_A_WORD = re.compile(r"[^\w]+|_+")


def fold(text: str) -> str:
    """The text's words in plain lowercase letters, each after one space."""
    return " " + NOT_A_WORD.sub(" ", text.lower().translate(FOLD)).strip()


def with_ends(words: str) -> str:
    """Folded words, each but the last followed by a sign that tells whole words from word starts."""
    return words.replace(" ", WORD_END + " ")


def count_stems(docs: DataFrame) -> DataFrame:
    """How often each word start, and each whole word with its end sign, occurs in toxic and in clean texts.

    ``docs`` has ``text`` and ``toxic``. Returns ``stem``, ``toxic_uses``, ``toxic_docs``,
    ``clean_uses``; the stem ``""`` stands for all words.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            uses, docs_with = (Counter(), Counter()), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = Counter(fold(text).split())
                stems = Counter({"": words.total()})
                for word, n in words.items():
                    for length in STEM_LENGTHS:
                        if length <= len(word):
                            stems[word[:length]] += n
                    if len(word) >= STEM_LENGTHS[0]:
                        stems[word + WORD_END] += n
                uses[toxic].update(stems)
                if toxic:
                    docs_with.update(stems.keys())
            stems = [*(uses[0].keys() | uses[1].keys())]
            yield pd.DataFrame({"stem": stems, "toxic_uses": [uses[1][s] for s in stems],
                                "toxic_docs": [docs_with[s] for s in stems], "clean_uses": [uses[0][s] for s in stems]})

    parts = docs.mapInPandas(count, "stem string, toxic_uses long, toxic_docs long, clean_uses long")
    return parts.groupBy("stem").agg(*[F.sum(c).alias(c) for c in ("toxic_uses", "toxic_docs", "clean_uses")])


def learn_lexicon(docs: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Word starts and whole words that mark toxic texts, with the logarithm of how much more frequent they are there.

    Longer starts and whole words that begin alike but are not more frequent in toxic texts get
    weight 0: being longer, they win over the shorter one and so serve as exceptions. A start
    of several such words is left out, as it would begin others too that the texts don't show.
    """
    counts = count_stems(docs).checkpoint()
    whole = counts.where("stem = ''").first()
    if not whole or not whole["toxic_uses"] or not whole["clean_uses"]:
        return {}
    rate = lambda c, more: (F.col(c) + more) / F.lit(float(whole[c]))
    lift = rate("toxic_uses", 0.5) / rate("clean_uses", 0.5)
    stems = counts.where("stem != ''").withColumn("lift", lift)
    starts = F.transform(F.sequence(F.lit(STEM_LENGTHS[0]), F.length("stem") - 1), lambda n: F.substring("stem", F.lit(1), n))
    ordinary = (stems.where((F.col("lift") <= 1) & (F.length("stem") > STEM_LENGTHS[0]))
                .select(F.col("stem").alias("longer"), F.explode(starts).alias("stem")))
    shared = (ordinary.where(F.col("longer").endswith(WORD_END)).groupBy("stem").agg(F.count("*").alias("words"))
              .where(F.col("words") >= ORDINARY_WORDS))
    marks = (stems.where((F.col("lift") >= LEAST_LIFT) & (F.col("toxic_docs") >= LEAST_DOCUMENTS)).join(shared, "stem", "left_anti")
             .orderBy(F.desc(F.col("toxic_docs") * F.log("lift")), "stem").limit(size)).checkpoint()
    exceptions = ordinary.join(F.broadcast(marks.select("stem")), "stem").select("longer").distinct()
    return ({row["longer"]: 0.0 for row in exceptions.collect()}
            | {row["stem"]: math.log(row["lift"]) for row in marks.collect()})


class Lexicon:
    """An Aho-Corasick automaton of weighted word starts, whole words and exception phrases."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for entry, weight in [*weights.items(), *((with_ends(fold(phrase)[1:]), 0.0) for phrase in exceptions)]:
            self.automaton.add_word(" " + entry, weight)
        self.automaton.make_automaton()

    def weight(self, text: str) -> float:
        """Summed weight of the longest entries found in the text, for each of its words."""
        words = fold(text)
        found = sum(weight for _, weight in self.automaton.iter_long(with_ends(words) + WORD_END))
        return found / (words.count(" ") + SPARE_WORDS)


def lexicon_weight(text: Column, weights: dict[str, float]) -> Column:
    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(weights)
        for texts in batches:
            yield pd.Series([lexicon.weight(text) for text in texts], dtype="float64")

    return weigh(text)


def fit_probability(bins: list[tuple[float, int, int]], steps: int = 50) -> tuple[float, float]:
    """Logistic curve through (weight, documents, toxic documents), by Newton's method with a slight ridge.

    Without toxic documents the curve stays near 0.
    """
    x, n, toxic = np.array(bins, dtype=float).reshape(-1, 3).T
    if not toxic.sum():
        return NEVER, 0.0
    features, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (toxic - n * p) - 1e-3 * beta
        beta += np.clip(np.linalg.solve((features.T * (n * p * (1 - p))) @ features + 1e-3 * np.eye(2), slope), -5, 5)
    return float(beta[0]), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> tuple[dict[str, float], tuple[float, float]]:
    """Learn the lexicon and the probability curve from at most ``sample`` documents of either label.

    ``labels`` has ``doc_id`` and ``toxic``; rows with another label than 0 or 1 are left out.
    The documents are drawn by a hash of their id, and copies of a text teach once. Without both labels the lexicon is empty.
    """
    drawn = [labels.where(F.col("toxic") == label).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    share = {row["toxic"]: row["count"] for row in labels.where("toxic IN (0, 1)").groupBy("toxic").count().collect()}
    known = (docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
             .select("text", "toxic").dropDuplicates(["text"]).checkpoint())
    weights = learn_lexicon(known)
    bins = (known.groupBy(F.round(lexicon_weight(F.col("text"), weights), 3).alias("weight"))
            .agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.sum("toxic").alias("toxic")).collect())
    # The two samples stand for all documents of their label.
    scale = [share.get(label, 0) / max(min(share.get(label, 0), sample), 1) for label in (0, 1)]
    return weights, fit_probability([(b["weight"], b["clean"] * scale[0] + b["toxic"] * scale[1], b["toxic"] * scale[1])
                                     for b in bins])


def toxicity(text: Column, model: tuple[dict[str, float], tuple[float, float]]) -> Column:
    """Probability that a text is toxic; a missing text counts as empty."""
    weights, (base, slope) = model
    return 1 / (1 + F.exp(-(F.lit(base) + F.lit(max(slope, 0.0)) * lexicon_weight(text, weights))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones.

    Documents whose id's CRC-32 leaves 2 when divided by 4 are held out of learning. Repeated
    rows are scored each.
    """
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn(docs, labels.where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(whole_text(), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
