"""The training matrix as packed runs of rows, and the sums that training takes from them.

A run of examples becomes one row of binary columns, so a pass over the matrix costs little
more than reading its bytes. Every pass returns sums over the rows: their size depends on the
features and the fits, never on the examples, and a frequent feature is summed by many tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: For each loss, from labels and predictions: the loss of each row, how strongly the row pulls its prediction up
#: (the negative slope), and the curvature. Labels are 1 and −1 for ``logistic``, and counts for ``poisson``.
LOSSES = {
    "squared": lambda b, m: ((b - m) ** 2 / 2, b - m, np.ones(len(b))),
    "logistic": lambda b, m: (np.logaddexp(0, -b * m), b / (1 + np.exp(b * m)), 1 / ((1 + np.exp(m)) * (1 + np.exp(-m)))),
    "poisson": lambda b, m: (np.exp(m) - b * m, b - np.exp(m), np.exp(m)),
}

PACKED = "rows binary, labels binary, members binary, at binary, features binary, values binary"
#: Products of two cells of a row that a task holds before it adds them up.
PAIRS = 1 << 21
#: Tasks that add up the products of one fit, shared out over its blocks.
ADDERS = 16
PRODUCTS = "fit_id long, block_id int, part int, pairs binary, totals binary"


def pack(examples: DataFrame, feature_ids: np.ndarray, member: Column, partitions: int) -> DataFrame:
    """Pack ``examples``; features become their places in ``feature_ids``, and unknown ones are left out.

    ``member`` is a number that tells which fits use the row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels, members, indices, values = batch.columns
            at = np.repeat(np.arange(len(rows)), indices.value_lengths().to_numpy())
            ids, values = indices.flatten().to_numpy(), values.flatten().to_numpy()
            place = np.minimum(np.searchsorted(feature_ids, ids), max(len(feature_ids) - 1, 0))
            known = feature_ids[place] == ids if len(feature_ids) else np.zeros(len(ids), bool)
            columns = [rows.to_numpy(), labels.to_numpy(), members.to_numpy(), at[known].astype(np.int32),
                       place[known].astype(np.int32), values[known]]
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns],
                                             ["rows", "labels", "members", "at", "features", "values"])

    return (examples.select("row_id", F.col("label").cast("double"), member.cast("int"), "indices", "values")
            .repartition(partitions, "row_id").mapInArrow(run, PACKED))


class Run:
    """One packed run of rows."""

    def __init__(self, batch: pa.RecordBatch, i: int):
        kinds = {"rows": np.int64, "labels": float, "members": np.int32, "at": np.int32, "features": np.int32, "values": float}
        for name, kind in kinds.items():
            setattr(self, name, np.frombuffer(batch[name][i].as_buffer(), kind))

    def rates(self, coefs: np.ndarray, used: np.ndarray, loss: str) -> list[np.ndarray]:
        """Loss, pull and curvature of the rows whose members are ``used``, and 0 for others."""
        predicted = np.bincount(self.at, self.values * coefs[self.features], len(self.labels))
        with np.errstate(over="ignore"):
            return [np.where(used[self.members], rate, 0.0) for rate in LOSSES[loss](self.labels, predicted)]


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Run]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield Run(batch, i)


def residual_sums(packed: DataFrame, fits: dict, wanted: dict, loss: str = "squared") -> DataFrame:
    """For each fit, the products of its ``wanted`` features with the rows' pulls, which are the residuals of squared loss.

    ``fits[fit_id]`` holds the coefficients and the members that the fit uses; ``wanted[fit_id]`` holds places
    of features and their blocks. Returns ``fit_id``, ``block_id``, ``feature``, ``total``; in block −1, feature −1
    has the sum of the losses and feature −2 that of the pulls' products with the labels.
    """
    shared = packed.sparkSession.sparkContext.broadcast((fits, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fits, wanted = shared.value
        sums = {fit: np.zeros(len(coefs)) for fit, (coefs, _) in fits.items()}
        whole = {fit: np.zeros(2) for fit in fits}
        for part in runs(batches):
            for fit, (coefs, used) in fits.items():
                losses, pull, _ = part.rates(coefs, used, loss)
                whole[fit] += losses.sum(), pull @ part.labels
                if len(wanted[fit][0]):
                    sums[fit] += np.bincount(part.features, part.values * pull[part.at], len(coefs))
        for fit, (features, blocks) in wanted.items():
            total = np.concatenate([whole[fit], sums[fit][features]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(total), fit, np.int64)), pa.array(np.concatenate([[-1, -1], blocks]).astype(np.int32)),
                 pa.array(np.concatenate([[-1, -2], features]).astype(np.int32)), pa.array(total)],
                ["fit_id", "block_id", "feature", "total"])

    return (packed.mapInArrow(run, "fit_id long, block_id int, feature int, total double")
            .groupBy("fit_id", "block_id", "feature").agg(F.sum("total").alias("total")))


def feature_products(packed: DataFrame, feature_ids: np.ndarray, drawn: dict[int, np.ndarray],
                     curved: tuple[np.ndarray, str] | None = None) -> DataFrame:
    """``xᵢ·xⱼ`` for any two features of one block that stand in a row together.

    ``drawn[k]`` marks the features that matter to fits of ``k`` blocks. With ``curved``, coefficients and a
    loss, each row counts by its curvature there. Returns ``member``, ``num_blocks``,
    ``i`` ≤ ``j`` and ``total``.
    """
    shared = packed.sparkSession.sparkContext.broadcast((feature_ids, drawn, curved))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_ids, drawn, curved = shared.value
        size = len(feature_ids)

        def added(found: list, k: int) -> pa.RecordBatch:
            keys, totals = (np.concatenate(side) for side in zip(*found, strict=True))
            keys, at = np.unique(keys, return_inverse=True)
            member, pair = np.divmod(keys, size * size)
            columns = [member, np.full(len(keys), k), *np.divmod(pair, size)]
            return pa.RecordBatch.from_arrays([*[pa.array(c.astype(np.int32)) for c in columns], pa.array(np.bincount(at, totals))],
                                              ["member", "num_blocks", "i", "j", "total"])

        for part in runs(batches):
            weights = part.rates(curved[0], np.ones(1 + part.members.max(initial=0), bool), curved[1])[2] if curved else np.ones(len(part.labels))
            for k, marked in drawn.items():
                cells = np.flatnonzero(marked[part.features])
                cells = cells[np.lexsort((part.features[cells], feature_ids[part.features[cells]] % k, part.at[cells]))]
                place = part.at[cells].astype(np.int64) * k + feature_ids[part.features[cells]] % k
                feature, value, weight = part.features[cells].astype(np.int64), part.values[cells], weights[part.at[cells]]
                member = part.members[part.at[cells]].astype(np.int64) * size * size
                found, first, apart = [], np.arange(len(cells)), 0
                while len(first):
                    found.append((member[first] + feature[first] * size + feature[first + apart], weight[first] * value[first] * value[first + apart]))
                    apart += 1
                    first = first[first + apart < len(cells)]
                    first = first[place[first] == place[first + apart]]
                    if sum(len(keys) for keys, _ in found) > PAIRS:
                        yield added(found, k)
                        found = []
                if found:
                    yield added(found, k)

    return (packed.mapInArrow(run, "member int, num_blocks int, i int, j int, total double")
            .groupBy("member", "num_blocks", "i", "j").agg(F.sum("total").alias("total")))


def add_up(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order with the sums of their values."""
    keys, at = np.unique(np.concatenate([keys for keys, _ in found]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([values for _, values in found]), len(keys))


def read_products(products: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs, each as one number, and their totals, from each row of :func:`moving_products`."""
    return [(np.frombuffer(pairs.as_buffer(), np.int64), np.frombuffer(totals.as_buffer(), float))
            for pairs, totals in zip(products["pairs"], products["totals"], strict=True)]


def moving_products(packed: DataFrame, feature_ids: np.ndarray, fits: dict) -> DataFrame:
    """``xᵢ·xⱼ`` for each feature i that may move and each drawn feature j of its block, over the rows of each fit.

    ``fits[fit_id]`` holds the members that the fit uses, its number of blocks, and which features may move
    and which are drawn. Returns ``fit_id``, ``block_id``, ``part`` and, packed, ``pairs`` (i times the number of
    features, plus j) and their ``totals``. A feature i stands in one part only.
    """
    shared = packed.sparkSession.sparkContext.broadcast((feature_ids, fits))

    def pairs(part: Run, used: np.ndarray, block: np.ndarray, k: int, moving: np.ndarray, drawn: np.ndarray) -> Iterator[tuple]:
        cells = np.flatnonzero(drawn[part.features] & used[part.members][part.at])
        place = part.at[cells].astype(np.int64) * k + block[part.features[cells]]
        order = np.argsort(place, kind="stable")
        place, feature, value = place[order], part.features[cells[order]].astype(np.int64), part.values[cells[order]]
        movers = np.flatnonzero(moving[feature])
        first = np.searchsorted(place, place[movers])
        lengths = np.searchsorted(place, place[movers], "right") - first
        ends = np.cumsum(lengths)
        for piece in np.split(np.arange(len(movers)), np.flatnonzero(np.diff(ends // PAIRS)) + 1):
            one = np.repeat(movers[piece], lengths[piece])
            other = np.arange(len(one)) + np.repeat(first[piece] - (np.cumsum(lengths[piece]) - lengths[piece]), lengths[piece])
            if len(one):
                yield feature[one] * len(feature_ids) + feature[other], value[one] * value[other]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_ids, fits = shared.value
        blocks = {k: feature_ids % k for _, k, _, _ in fits.values()}
        found, held = {fit: [] for fit in fits}, 0

        def added() -> Iterator[pa.RecordBatch]:
            for fit, (keys, totals) in ((fit, parts[0]) for fit, parts in found.items() if parts):
                k = fits[fit][1]
                adders = max(ADDERS // k, 1)
                i = keys // len(feature_ids)
                place = blocks[k][i] * adders + i % adders
                order = np.argsort(place, kind="stable")
                places, first = np.unique(place[order], return_index=True)
                packs = [pa.array([x.tobytes() for x in np.split(column[order], first[1:])], pa.binary()) for column in (keys, totals)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), fit, np.int64)), *[pa.array(c.astype(np.int32)) for c in np.divmod(places, adders)],
                                                  *packs], ["fit_id", "block_id", "part", "pairs", "totals"])
                found[fit] = []

        for part in runs(batches):
            for fit, (used, k, moving, drawn) in fits.items():
                for piece in pairs(part, used, blocks[k], k, moving, drawn):
                    found[fit].append(piece)
                    held += len(piece[0])
                    if held > 2 * PAIRS:
                        found = {fit: [add_up(parts)] if parts else [] for fit, parts in found.items()}
                        held = sum(len(parts[0][0]) for parts in found.values() if parts)
                        if held > PAIRS:
                            yield from added()
                            held = 0
        found = {fit: [add_up(parts)] if parts else [] for fit, parts in found.items()}
        yield from added()

    def total(key: tuple, products: pa.Table) -> pa.Table:
        sums = [pa.array([column.tobytes()], pa.binary()) for column in add_up(read_products(products))]
        return pa.table([*[pa.array([k.as_py()], kind) for k, kind in zip(key, (pa.int64(), pa.int32(), pa.int32()), strict=True)], *sums],
                        ["fit_id", "block_id", "part", "pairs", "totals"])

    return packed.mapInArrow(run, PRODUCTS).groupBy("fit_id", "block_id", "part").applyInArrow(total, PRODUCTS)


def residual_rows(packed: DataFrame, fits: dict) -> DataFrame:
    """``fit_id``, ``row_id``, ``residual`` of every row that a fit uses."""
    shared = packed.sparkSession.sparkContext.broadcast(fits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches):
            for fit, (coefs, used) in shared.value.items():
                own = used[part.members]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(own.sum(), fit, np.int64)), pa.array(part.rows[own]),
                                                  pa.array(part.rates(coefs, used, "squared")[1][own])], ["fit_id", "row_id", "residual"])

    return packed.mapInArrow(run, "fit_id long, row_id long, residual double")


# Tasks get these functions by value, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
