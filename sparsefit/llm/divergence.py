"""How the sources of a language differ in their words, and which words set each apart."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsefit.llm.tables import read, scratch_tables

#: ASCII letters and all characters beyond ASCII make terms, found in UTF-8 bytes.
TERM = re.compile(rb"[a-z\x80-\xff]+")
LEAST_DOCUMENTS = 10
TOP = 10
#: Counted terms that a task holds before it passes them on.
HELD_TERMS = 500_000
#: Terms of one language that a task compares between all sources, and terms of one source that it ranks.
COMPARED_TERMS, RANKED_TERMS = 1024, 8192
STEP = 512

#: A term's smoothed share of a group's words in billionths, and how much two shares differ. Both are exact.
SHARE = "1 + ({count} + 2) * 1000000000bd div greatest({total} + 2 * n_terms, 1)"
DIFFERENCE = "(p - q) * (p - q) div (p + q)"


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its ``count`` and the ``documents`` that hold it.

    One more row for each group, without a term, stands for the group itself.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = defaultdict(Counter), defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                held = documents[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()),
                     pa.array([*found], pa.binary()).cast(pa.string()), pa.array([*found.values()], pa.int64()),
                     pa.array([held[term] for term in found], pa.int64())],
                    ["lang", "source", "term", "count", "documents"])
            counts.clear()
            documents.clear()

        for batch in batches:
            for lang, source, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                terms = TERM.findall(text.lower())
                counts[lang, source].update(terms)
                counts[lang, source][None] += 1
                documents[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from rows()
        yield from rows()

    known = lambda name: F.coalesce(F.col(name), F.lit(""))
    return (docs.select(known("lang"), known("source"), known("text").cast("binary"))
            .mapInArrow(count, "lang string, source string, term string, count long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))


def skyband(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The terms of one group that fewer than ``k`` others dominate.

    One term dominates another if it is as frequent or more in the group, as rare or rarer in the
    language, and earlier in UTF-8 order. Any score that rises with the first and falls with the
    second has its ``k`` best terms among those that stay.
    """
    place = np.argsort(np.argsort(np.array([term.encode() for term in rows["term"]], object)))
    count, common = rows["count"].to_numpy(), rows["lang_count"].to_numpy()
    order = np.lexsort((place, common, -count))
    common, place = common[order], place[order]
    kept = np.empty(0, np.int64)
    for start in range(0, len(order), STEP):  # only earlier terms can dominate, and those kept are enough to tell
        here = np.arange(start, min(start + STEP, len(order)))
        others = np.concatenate([kept, here])
        dominates = (others < here[:, None]) & (common[others] <= common[here, None]) & (place[others] <= place[here, None])
        kept = np.concatenate([kept, here[dominates.sum(axis=1) < k]])
    return rows.iloc[order[kept]]


def distinctive_terms(shares: DataFrame, k: int) -> DataFrame:
    """Each group's terms that may be among the ``k`` whose share exceeds the language's by the greatest difference.

    Parts of a group first drop what can't be among them; what stays of all parts meets once more.
    """
    retain = lambda rows: skyband(rows, k)
    above = shares.where("p > q")
    retained = (above.groupBy("lang", "source", _part(RANKED_TERMS)).applyInPandas(retain, above.schema)
                .groupBy("lang", "source").applyInPandas(retain, above.schema))
    return retained.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(DIFFERENCE).alias("value"))


def source_differences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The difference of each two sources of a language, summed over all its terms.

    A task takes some terms of a language with all its sources, as a source without a term has a share of it too.
    """
    def compare(sources: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
        names = pd.Index(sources["source"])
        column, found = pd.factorize(terms["term"])
        p = np.repeat(sources["p"].to_numpy()[:, None], len(found), axis=1)
        p[names.get_indexer(terms["source"]), column] = terms["p"]
        values = np.concatenate([((own - p) ** 2 // (own + p)).sum(axis=1) for own in p])
        pairs = pd.DataFrame({"lang": sources["lang"].iloc[0], "source": names.repeat(len(names)),
                              "item": np.tile(names, len(names)), "value": values})
        return pairs[pairs["source"] != pairs["item"]]

    last = F.greatest(F.ceil(F.col("n_terms") / COMPARED_TERMS), F.lit(1)) - 1
    everywhere = groups.select("lang", "source", F.expr(SHARE.format(count=0, total="total")).alias("p"),
                               F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("part"))
    terms = shares.select("lang", "source", "term", "p", _part(COMPARED_TERMS).alias("part"))
    sums = (everywhere.groupBy("lang", "part").cogroup(terms.groupBy("lang", "part"))
            .applyInPandas(compare, "lang string, source string, item string, value long"))
    return (sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def _part(size: int) -> Column:
    """A term's part of its language's terms, of about ``size`` terms each."""
    return F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / size))


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP) -> DataFrame:
    """Compare the sources of each language by their words.

    Terms are runs of letters, lower-cased only within ASCII, that stand in ``least_documents``
    documents of the language or more. Rows of part ``pair`` give every other source of the same
    language and how much the two differ; rows of part ``term`` give the ``top`` terms that a source uses
    more than its language does. The greatest ``value`` has ``rank`` 1, and ties go by UTF-8 order.

    Missing texts, languages and sources count as empty ones, and repeated rows count each. A source
    without terms is compared as well. Other columns are not read.
    """
    with scratch_tables(docs.sparkSession) as save:
        counts = save(term_counts(docs))
        of_lang = (counts.where("term IS NOT NULL").groupBy("lang", "term")
                   .agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
                   .where(F.col("documents") >= least_documents).drop("documents"))
        kept = save(counts.drop("documents").join(of_lang, ["lang", "term"]))
        langs = of_lang.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_total"))
        totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
        groups = save(counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
                      .join(langs, "lang", "left").na.fill(0))
        shares = save(kept.join(groups, ["lang", "source"])
                      .withColumn("p", F.expr(SHARE.format(count="count", total="total")))
                      .withColumn("q", F.expr(SHARE.format(count="lang_count", total="lang_total"))))
        found = source_differences(shares, groups).union(distinctive_terms(shares, top))
        best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
        return (found.withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= top))
                .checkpoint())


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ, and their most distinctive words."""
    return audit(read(spark, data_dir, "documents"))
