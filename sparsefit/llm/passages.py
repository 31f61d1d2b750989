"""Passages that documents share, found by chaining their common word seeds."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.llm.tables import read, totals, whole_text
from sparsefit.llm.words import shingle_codes, text_slices, word_codes

SEED_WORDS = 8
#: Of so many seeds in a row the one with the lowest code is used. Texts that share
#: SEED_WORDS + WINDOW - 1 words in a row therefore always share a used seed.
WINDOW = 20
LEAST_WORDS = 50
IDENTITY = 0.8
GAP_COST = 0.05  # for each character between two matches, in either text
LONGEST_GAP = 600  # characters
MARGIN = 1000  # characters around a chain that its alignment may grow into
WORD = re.compile(r"[^\W_]+")


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The lowest or highest of each ``width`` values in a row, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values, reach = best(values[:-reach], values[reach:]), reach * 2
    rest = width - reach
    return best(values[:len(values) - rest], values[rest:]) if rest else values


def lowest_seeds(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each seed is the lowest of any ``WINDOW`` seeds in a row of the same text."""
    if len(codes) < WINDOW:
        return np.zeros(len(codes), bool)
    lowest = np.where(rows[:len(rows) - WINDOW + 1] == rows[WINDOW - 1:], _sliding(codes, WINDOW, np.minimum), np.uint64(0))
    around = np.concatenate([np.zeros(WINDOW - 1, np.uint64), lowest, np.zeros(WINDOW - 1, np.uint64)])
    return (_sliding(around, WINDOW, np.maximum) == codes) & (codes > 0)


def first_in_run(seeds: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a seed is the first of its kind within ``WINDOW`` words, so that words said over and over count once."""
    order = np.lexsort((at, seeds))
    new = np.ones(len(seeds), bool)
    same = (seeds[order][1:] == seeds[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    new[order[1:]] = ~(same & (np.diff(at[order]) <= WINDOW))
    return new


def find_seeds(texts: DataFrame) -> DataFrame:
    """``seed``, ``doc_id`` and the seed's place in the text (``start``, ``end`` in code points)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_slices(batch["text"]):
                codes, words_before, first, end = word_codes(data, offsets)
                seeds, rows, at = shingle_codes(codes, words_before, SEED_WORDS)
                used = lowest_seeds(seeds, rows)
                seeds, rows, at = seeds[used], rows[used], at[used]
                new = first_in_run(seeds, rows, at)
                seeds, rows, at = seeds[new], rows[new], at[new]
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                places = [chars[b] - chars[offsets[rows]] for b in (first[at], end[at + SEED_WORDS - 1])] if len(at) else [at, at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds.view(np.int64)), batch["doc_id"].take(pa.array(rows + row)),
                     *[pa.array(place.astype(np.int32)) for place in places]], ["seed", "doc_id", "start", "end"])

    return texts.mapInArrow(run, "seed long, doc_id long, start int, end int")


def chain_matches(matches: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Chain matches (start in one text, start in the other, length) that follow each other in both.

    A chain's score is the length of its matches less the cost of its gaps. A Fenwick tree over
    the second text's places holds the best score so far, so that n matches take n log n steps.
    Every match ends up in one chain at most.
    """
    matches = sorted(set(matches))
    places = {y: i + 1 for i, y in enumerate(sorted({y for _, y, _ in matches}))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(places) + 1)
    scores, before = [], []
    waiting: list[int] = []
    for i, (x, y, length) in enumerate(matches):
        if waiting and matches[waiting[0]][0] < x:  # matches at the same place can't follow each other
            for j in waiting:
                value = scores[j] + GAP_COST * (matches[j][0] + matches[j][1]), j
                at = places[matches[j][1]]
                while at < len(tree):
                    tree[at] = max(tree[at], value)
                    at += at & -at
            waiting = []
        best, at = (0.0, -1), places[y] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain, previous = best[0] - GAP_COST * (x + y), best[1]
        near = previous >= 0 and max(x - matches[previous][0], y - matches[previous][1]) <= LONGEST_GAP + matches[previous][2]
        scores.append(length + (gain if near and gain > 0 else 0.0))
        before.append(previous if near and gain > 0 else -1)
        waiting.append(i)
    chains, used = [], set()
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def find_chains(matches: DataFrame) -> DataFrame:
    """Chains of each pair of documents, with the places of their matches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(row.doc_id, row.source_id, [x for x, _, _ in chain], [y for _, y, _ in chain], chain[-1][2])
                     for row in batch.itertuples()
                     for chain in chain_matches([*zip(row.starts.tolist(), row.source_starts.tolist(), row.lengths.tolist(), strict=True)])]
            yield pd.DataFrame(found, columns=["doc_id", "source_id", "starts", "source_starts", "last"])

    pairs = matches.groupBy("doc_id", "source_id").agg(F.collect_list(F.struct("start", "source_start", "length")).alias("m"))
    return (pairs.select("doc_id", "source_id", F.col("m.start").alias("starts"), F.col("m.source_start").alias("source_starts"),
                         F.col("m.length").alias("lengths"))
            .mapInPandas(run, "doc_id long, source_id long, starts array<int>, source_starts array<int>, last int"))


def edits(left: list[str], right: list[str]) -> int:
    """Words to insert, drop or replace to turn one list into the other."""
    if left == right:
        return 0
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        corner, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (a != b))
    return row[-1]


def grow(left: list[str], right: list[str]) -> tuple[int, int, int]:
    """How far two word lists run alike from their starts, over single changes that three equal words follow.

    Returns the words taken from each and the edits among them.
    """
    i = j = changed = 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        for a, b in ((1, 1), (1, 0), (0, 1), (2, 2), (2, 0), (0, 2)):
            if len(ahead := left[i + a:i + a + 3]) == 3 and ahead == right[j + b:j + b + 3]:
                i, j, changed = i + a, j + b, changed + max(a, b)
                break
        else:
            break
    return i, j, changed


def align(text: str, source: str, starts: list[int], source_starts: list[int]) -> tuple[int, int, int, int, int, float] | None:
    """Align two texts along a chain of matches, and outwards from its ends.

    Returns start and end in both texts, the number of words, and the share that is unchanged.
    """
    sides = []
    for own, at in ((text, starts), (source, source_starts)):
        found = [*WORD.finditer(own)]
        index = {m.start(): i for i, m in enumerate(found)}
        sides.append((found, [m[0].lower() for m in found], [index.get(s) for s in at]))
    (found, words, at), (source_found, source_words, source_at) = sides
    anchors = [(i, j) for i, j in zip(at, source_at, strict=True) if i is not None and j is not None]
    if not anchors:
        return None
    changed = sum(edits(words[i:k], source_words[j:m]) for (i, j), (k, m) in zip(anchors, anchors[1:], strict=False))
    (i, j), (k, m) = anchors[0], anchors[-1]
    back, source_back, more = grow(words[:i][::-1], source_words[:j][::-1])
    on, source_on, rest = grow(words[k:], source_words[m:])
    first, last, source_first, source_last = i - back, k + on - 1, j - source_back, m + source_on - 1
    if last < first or source_last < source_first:
        return None
    n = last - first + 1
    return (found[first].start(), found[last].end(), source_found[source_first].start(), source_found[source_last].end(),
            n, 1 - min((changed + more + rest) / n, 1))


def align_chains(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Passages of the chains: each chain's neighbourhood is cut from both texts and aligned."""
    def window(rows: DataFrame, key: str, starts: str, text: str) -> DataFrame:
        joined = rows.join(texts.select(F.col("doc_id").alias(key), F.col("text").alias("_text")), key)
        begin = F.greatest(F.element_at(starts, 1) - MARGIN, F.lit(0))
        length = F.element_at(starts, -1) + F.col("last") + MARGIN - begin
        return joined.withColumns({f"{text}_begin": begin, text: F.col("_text").substr(begin + 1, length)}).drop("_text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples():
                a, b = row.own_begin, row.source_begin
                if passage := align(row.own, row.source, [s - a for s in row.starts], [s - b for s in row.source_starts]):
                    start, end, source_start, source_end, n, same = passage
                    found.append((row.doc_id, start + a, end + a, row.source_id, source_start + b, source_end + b, n, same))
            yield pd.DataFrame(found, columns=["doc_id", "start", "end", "source_id", "source_start", "source_end", "n_words", "identity"])

    both = window(window(chains, "doc_id", "starts", "own"), "source_id", "source_starts", "source")
    return both.mapInPandas(run, "doc_id long, start int, end int, source_id long, source_start int, source_end int, n_words int, identity double")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, identity: float = IDENTITY) -> DataFrame:
    """Passages of ``least_words`` or more words that a document shares with another, changed in places or not.

    Every seed that several documents hold leads to the one with the smallest id, the source,
    so a passage in n documents gives n - 1 rows and not all pairs. Returns ``doc_id``,
    ``start``, ``end``, ``source_id``, ``source_start``, ``source_end`` (code points, end
    exclusive), ``n_words`` and ``identity``, the share of unchanged words.

    A word or line said over and over is no passage. Rows without an id take no part, nor do texts without so many words. Rows that repeat an
    id count as one document.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    seeds = find_seeds(texts)
    sources = (totals(seeds, "seed", F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
               .where("first.doc_id < last").select("seed", F.col("first.doc_id").alias("source_id"), F.col("first.start").alias("source_start")))
    matches = (seeds.join(sources, "seed").where("doc_id != source_id")
               .select("doc_id", "source_id", "start", "source_start", (F.col("end") - F.col("start")).alias("length")))
    passages = align_chains(find_chains(matches), texts)
    return passages.where((F.col("n_words") >= least_words) & (F.col("identity") >= identity)).distinct()


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that repeat across documents."""
    return repeated_passages(read(spark, data_dir, "documents"))
