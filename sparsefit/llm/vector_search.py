"""Exact nearest vectors by inner product: weighted postings added up term at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsefit.llm.tables import read

K = 20
#: Vectors in a block of candidates and in a block of queries; a task scores one block against one other.
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 4096
QUERY_TILE = 64  # queries whose score arrays are filled together
DENSE_SHARE = 0.3  # postings of a term in more of the block than this are kept for every candidate


def postings(terms: np.ndarray) -> list[tuple[slice | np.ndarray, np.ndarray]]:
    """For each term, the candidates that have it and their weights."""
    lists = []
    for weights in terms:
        having = np.flatnonzero(weights)
        lists.append((slice(None), weights) if len(having) > DENSE_SHARE * len(weights) else (having, weights[having]))
    return lists


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, terms: np.ndarray, k: int) -> Iterator[tuple]:
    """The ``k`` best candidates of a block for each query, and more only where the last score is tied.

    ``queries`` has a row for each query, ``terms`` a row for each term; ``ids`` ascend.
    """
    lists = postings(terms)
    for tile in range(0, len(queries), QUERY_TILE):
        weights = queries[tile:tile + QUERY_TILE]
        scores = np.zeros((len(ids), len(weights)), terms.dtype)
        for term in np.flatnonzero(weights.any(axis=0)):
            having, posted = lists[term]
            scores[having] += posted[:, None] * weights[:, term]
        for query_id, own in zip(query_ids[tile:tile + QUERY_TILE], scores.T, strict=True):
            found = np.flatnonzero(ids != query_id)
            own = own[found]
            if len(own) > k:
                last = np.partition(own, len(own) - k)[len(own) - k]
                chosen = np.flatnonzero(own >= last)
                chosen = chosen[np.lexsort((chosen, -own[chosen]))][:k]
                found, own = found[chosen], own[chosen]
            yield query_id, ids[found], own


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of equal width; missing terms are 0."""
    vectors = vectors.combine_chunks()
    values, lengths = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy()
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def score_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Best candidates of one block of vectors for one block of queries."""
    widest = [max(t["vector"].combine_chunks().value_lengths().to_pylist(), default=0) for t in (queries, candidates)]
    asked, offered = (_matrix(t["vector"], max(widest)) for t in (queries, candidates))
    order = np.argsort(candidates["vec_id"].to_numpy())
    ids, offered = candidates["vec_id"].to_numpy()[order], offered[order]
    largest = float(np.abs(asked).max(initial=0)) * float(np.abs(offered).max(initial=0)) * max(max(widest), 1)
    kind = np.int32 if largest < 2**31 else np.int64
    found = [*best_in_block(queries["vec_id"].to_numpy(), asked.astype(kind), ids, np.ascontiguousarray(offered.T, kind), k)]
    return pa.table({"query_id": np.repeat(np.array([q for q, _, _ in found], np.int64), [len(i) for _, i, _ in found]),
                     "vec_id": np.concatenate([i for _, i, _ in found] or [np.empty(0, np.int64)]),
                     "score": np.concatenate([s for _, _, s in found] or [np.empty(0)]).astype(np.int64)})


def nearest(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """For each query, the ``k`` other vectors with the highest inner product, by exhaustive search.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers: a term's position and its
    weight. Equal scores go to the smaller id, and vectors may differ in length. Rows without id,
    without vector or with a missing weight take no part. An id that is given more than once
    takes part once, with its smallest vector.

    Every block of queries meets every block of candidates in a task of its own, whose size
    doesn't depend on the table's. Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    whole = (vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
             .groupBy("vec_id").agg(F.min("vector").alias("vector")).checkpoint())
    queries = whole.where(is_query)
    query_blocks, candidate_blocks = (rows.count() // size + 1 for rows, size in ((queries, QUERY_BLOCK), (whole, CANDIDATE_BLOCK)))
    own_block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every_block = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    keys = ("query_block", "candidate_block")
    asked = queries.select("*", own_block(query_blocks).alias(keys[0]), every_block(candidate_blocks).alias(keys[1]))
    offered = whole.select("*", every_block(query_blocks).alias(keys[0]), own_block(candidate_blocks).alias(keys[1]))
    found = (asked.groupBy(*keys).cogroup(offered.groupBy(*keys))
             .applyInArrow(lambda q, c: score_blocks(q, c, k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_numbers(embedding: Column, scale: int = 64) -> Column:
    """An embedding's components as floor(scale x), or nothing if any is missing or not finite."""
    parts = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, parts)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
