"""The comparison of sources against a plain version in whole numbers, over made-up texts."""

import random
import re
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from sparsefit.llm import divergence
from tests.llm.rows import SCHEMA, documents

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, top):
    groups, holds = {}, {}
    for text, lang, source in rows:
        terms = [term.translate(LOWER) for term in TERM.findall(text or "")]
        groups.setdefault(((lang or ""), (source or "")), Counter()).update(terms)
        holds.setdefault(lang or "", Counter()).update(set(terms))
    f = lambda p, q: (p - q) ** 2 // (p + q)
    found = set()
    for (lang, source), _ in groups.items():
        kept = [term for term, n in holds[lang].items() if n >= least]

        def shares(*counters):
            total = sum(c[t] for c in counters for t in kept)
            return {t: 1 + 10**9 * (sum(c[t] for c in counters) + 2) // (total + 2 * len(kept)) for t in kept}

        same = {s: shares(c) for (other, s), c in groups.items() if other == lang}
        own, whole = same[source], shares(*[c for (other, _), c in groups.items() if other == lang])
        pairs = [(sum(f(own[t], other[t]) for t in kept), s) for s, other in same.items() if s != source]
        terms = [(f(own[t], whole[t]), t) for t in kept if groups[lang, source][t] and own[t] > whole[t]]
        for part, items, most in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
            found |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


def test_sources_differ_as_in_the_plain_version(spark, monkeypatch):
    for name, size in {"HELD_TERMS": 300, "COMPARED_TERMS": 7, "RANKED_TERMS": 20, "STEP": 4}.items():
        monkeypatch.setattr(divergence, name, size)
    rng = random.Random(5)
    words = ["Über", "über", "straße", "ÄB", "漢字", "don't", "x1y", *[chr(97 + i % 26) * (1 + i // 26) for i in range(60)]]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30), weights=range(1, len(words) + 1))) + " Word_" * (i % 4),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None])) for i in range(250)]
    rows += [(None, "en", "empty"), ("", "xx", "only"), ("alone", "yy", "p"), ("other", "yy", "q")] + [("same text", "en", "a")] * 20
    docs = spark.createDataFrame([(i, text, lang, source, 0) for i, (text, lang, source) in enumerate(rows)], SCHEMA)
    docs = docs.withColumn("term", F.lit("clash")).withColumn("count", F.lit(1)).repartition(3)
    got = divergence.audit(docs, least_documents=5, top=4).collect()
    assert set(map(tuple, got)) == expected(rows, 5, 4) and len(got) == len(set(got))


def test_a_skyband_holds_the_best_terms_of_any_fitting_score():
    rng = random.Random(6)
    rows = pd.DataFrame([(str(i), rng.randint(1, 9), rng.randint(9, 30)) for i in range(3000)], columns=["term", "count", "lang_count"])
    kept = set(divergence.skyband(rows, 5)["term"])
    assert len(kept) < 600
    for weight in (0.1, 1, 10):
        score = rows["lang_count"] - weight * rows["count"]
        assert set(rows.assign(score=score).sort_values(["score", "term"])["term"][:5]) <= kept


def test_long_texts_and_an_empty_table(spark):
    docs = documents(spark, ["word " * 100_000, "b" * 300_000] * 6, source=lambda i: f"s{i % 2}")
    rows = divergence.audit(docs, least_documents=2).collect()
    assert {(r["source"], r["part"], len(r["item"])) for r in rows} == {
        ("s0", "pair", 2), ("s1", "pair", 2), ("s0", "term", 4), ("s1", "term", 300_000)}
    assert divergence.audit(docs.limit(0)).count() == 0
