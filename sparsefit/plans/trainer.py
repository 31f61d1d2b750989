"""Distributed training: T rounds of block-local coordinate descent for one or many fits.

The matrix is packed once and stays where it is. A pass over it sums every drawn feature's product
with the residual. A feature without weight moves only if this product exceeds the penalty, so the
products with other features are summed for the few that may move. Rounds are then taken on these sums
alone: a single round in one task for each feature block, or all rounds up to the next report in
one task for each fit. After each round, all blocks' changes are added. Should another feature want to
move, these rounds are taken again with its products.

What grows with the examples never leaves the cluster. The Spark driver holds each fit's
coefficients, one number for each stored feature. Fits of one data set share its matrix,
and every row says which of them use it.
"""

from __future__ import annotations

import json
import math
import sys
import time
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit import session
from sparsefit.operators import packed
from sparsefit.operators.kernel import BlockSums, drawn_places

#: Products that one task may hold to take several rounds of a fit; with more, fewer rounds go together.
MOST_PRODUCTS = 1 << 25
#: Features whose product with the residual reaches this share of the penalty get their products too, as they may move in a later round.
NEARLY_MOVING = 0.8

COEF_SCHEMA = "fit_id bigint, feature_id bigint, coef double"
TRACE_SCHEMA = "fit_id bigint, round int, run int, elapsed_ms double, objective double, test_rmse double"


def steps_per_block(local_fraction: float, num_features: int, num_blocks: int) -> int:
    """``H = max(1, ⌊local_fraction · d / K⌋)`` — uses the declared width d."""
    return max(1, int(math.floor(local_fraction * num_features / num_blocks)))


@dataclass(frozen=True)
class FitSettings:
    """Settings of one fit.  ``steps`` is H, the coordinate steps per block per round."""

    fit_id: int = 0
    lam: float = 0.01
    eta: float = 1.0
    num_blocks: int = 1
    steps: int = 1
    rounds: int = 200
    seed: int = 0
    eval_every: int = 10

    def problems(self) -> list[str]:
        out = []
        if self.lam is None or not math.isfinite(self.lam) or self.lam < 0:
            out.append("lam must be finite and >= 0")
        if self.eta is None or not (0.0 <= self.eta <= 1.0):
            out.append("eta must lie in [0, 1]")
        if self.num_blocks is None or self.num_blocks < 1:
            out.append("num_blocks must be >= 1")
        if self.rounds is None or self.rounds < 0:
            out.append("rounds must be >= 0")
        if self.steps is None or self.steps < 1:
            out.append("steps per block must be >= 1")
        return out


@dataclass
class FitResult:
    coefficients: DataFrame
    trace: DataFrame
    rounds: dict = field(default_factory=dict)
    completed: bool = True
    #: By fit: the last duality gap that was taken, the error over the test rows, and the training rows.
    gaps: dict = field(default_factory=dict)
    test_rmse: dict = field(default_factory=dict)
    train_rows: dict = field(default_factory=dict)


@dataclass
class Fit:
    """One fit while it trains: its coefficients by feature, and the places of its stored features by block."""

    settings: FitSettings
    n: int
    used: np.ndarray  # for each kind of row, whether the fit uses it
    blocks: dict[int, np.ndarray]
    coefs: np.ndarray
    norms: np.ndarray  # each feature's squared norm over the fit's rows
    moving: np.ndarray  # whether a feature moved before, or may do so now
    unseen: dict[int, float]  # starting coefficients of features without cells never change
    done: int = 0
    elapsed_ms: float = 0.0
    stopped: bool = False

    def draws(self, rnd: int, block: int) -> np.ndarray:
        s = self.settings
        return drawn_places(s.seed, rnd, block, s.steps, len(self.blocks[block]))

    def drawn_in(self, rounds: range) -> np.ndarray:
        """Which features are drawn in these rounds; all of a block where they are many, so that their sums can be used again."""
        drawn = np.zeros(len(self.coefs), bool)
        for block, features in self.blocks.items():
            if 2 * self.settings.steps * len(rounds) > len(features):
                drawn[features] = True
            for rnd in rounds if not drawn[features[0]] else ():
                drawn[features[self.draws(rnd, block)]] = True
        return drawn

    def next_rounds(self, single: bool) -> range:
        """The ``single`` next round, or all rounds up to the next report."""
        s, first = self.settings, self.done + 1
        if single:
            return range(first, first + 1)
        return range(first, 1 + (min(s.rounds, -(-first // s.eval_every) * s.eval_every) if s.eval_every > 0 else s.rounds))

    def penalty(self) -> float:
        coefs = np.concatenate([self.coefs, [*self.unseen.values()]])
        s = self.settings
        return s.lam * (s.eta * np.abs(coefs).sum() + (1 - s.eta) / 2 * coefs @ coefs)


class Matrix:
    """The packed examples with their stored features, shared by all fits."""

    def __init__(self, spark: SparkSession, examples: DataFrame, fit_ids: list[int], folder: str):
        columns = ["row_id", "label", "indices", "values"]
        fits = F.col("fits") if "fits" in examples.columns else F.array(*[F.lit(i).cast("bigint") for i in sorted(fit_ids)])
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        examples = self._saved(spark, examples.select(*columns, fits.alias("fits")), f"{folder}/examples")
        counts = examples.groupBy("fits").agg(F.count("*").alias("n")).collect()
        self.members = [row["fits"] or [] for row in counts]
        self.counts = [row["n"] for row in counts]
        kinds = F.coalesce(*[F.when(F.col("fits").eqNullSafe(F.lit(row["fits"]).cast("array<bigint>")), F.lit(i))
                             for i, row in enumerate(counts)], F.lit(0))
        cells = examples.select(kinds.alias("kind"), F.explode(F.arrays_zip("indices", "values")).alias("cell"))
        stored = (cells.groupBy("kind", F.col("cell.indices").alias("feature_id"))
                  .agg(F.sum(F.col("cell.values") * F.col("cell.values")).cast("double").alias("norm"))).toArrow()
        kind, ids, norms = (stored[c].to_numpy() for c in ("kind", "feature_id", "norm"))
        self.feature_ids = np.unique(ids)
        place = np.searchsorted(self.feature_ids, ids)
        self.stored = [(place[kind == i], norms[kind == i]) for i in range(len(counts))]
        self.kept: tuple[dict, DataFrame] | None = None
        self.packed = self._saved(spark, packed.pack(examples, self.feature_ids, kinds, parts), f"{folder}/packed").persist()

    @staticmethod
    def _saved(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
        rows.write.parquet(session.own(path))
        return spark.read.schema(rows.schema).parquet(path)

    def fit(self, settings: FitSettings, start: dict[int, float]) -> Fit:
        """A fit before its first round, with the coefficients ``start`` by feature id."""
        used = np.array([settings.fit_id in fits for fits in self.members], bool)
        n = sum(count for count, own in zip(self.counts, used, strict=True) if own)
        problems = settings.problems() + ([] if n else ["no training rows"])
        if problems:
            raise ValueError(f"fit {settings.fit_id}: " + "; ".join(problems))
        stored, norms = np.zeros(len(self.feature_ids), bool), np.zeros(len(self.feature_ids))
        for kind in np.flatnonzero(used):
            places, squares = self.stored[kind]
            stored[places] = True
            norms[places] += squares
        features = np.flatnonzero(stored)
        of_block = self.feature_ids[features] % settings.num_blocks
        blocks = {int(b): features[of_block == b] for b in np.unique(of_block)}
        coefs, unseen, own = np.zeros(len(self.feature_ids)), {}, set(self.feature_ids[features].tolist())
        for feature_id, coef in start.items():
            if feature_id in own:
                coefs[np.searchsorted(self.feature_ids, feature_id)] = coef
            elif coef:
                unseen[feature_id] = coef
        return Fit(settings, n, used, blocks, coefs, norms, coefs != 0, unseen)

    def products(self, fits: dict[int, Fit], drawn: dict[int, np.ndarray], groups: dict[int, int]) -> DataFrame:
        """The products of the features that may move with the drawn ones of their group. They are kept where the next rounds can use them."""
        wanted = {i: (fit.used, groups[i], fit.moving & drawn[i], drawn[i]) for i, fit in fits.items()}
        held = self.kept[0] if self.kept else {}
        if all(i in held and held[i][1] == groups[i] and not (moving & ~held[i][2]).any() and not (own & ~held[i][3]).any()
               for i, (_, _, moving, own) in wanted.items()):
            return self.kept[1].where(F.col("fit_id").isin([*wanted]))
        found = packed.moving_products(self.packed, self.feature_ids, wanted)
        if all(drawn[i].sum() == sum(map(len, fit.blocks.values())) for i, fit in fits.items()):
            if self.kept:
                self.kept[1].unpersist()
            self.kept = wanted, found.persist()
        return found

    def release(self) -> None:
        self.packed.unpersist()
        if self.kept:
            self.kept[1].unpersist()


def solve_rounds(matrix: Matrix, fits: list[Fit], rounds: dict[int, range]) -> None:
    """Run the given rounds of each fit and add all blocks' changes to its coefficients.

    Where the products for several rounds of a fit would be too many for a task, only the first of these rounds are run.
    """
    waiting = {fit.settings.fit_id: fit for fit in fits}
    drawn = {i: fit.drawn_in(rounds[i]) for i, fit in waiting.items()}
    features = {i: np.flatnonzero(own) for i, own in drawn.items()}
    sums = packed.residual_sums(matrix.packed, {i: (fit.coefs, fit.used) for i, fit in waiting.items()},
                                {i: (own, np.zeros(len(own), np.int64)) for i, own in features.items()}).where("feature >= 0").toArrow()
    pulls, rounds = {}, dict(rounds)
    for i, fit in waiting.items():
        own, pulls[i] = sums.filter(pc.equal(sums["fit_id"], i)), np.zeros(len(fit.coefs))
        pulls[i][own["feature"].to_numpy()] = own["total"].to_numpy()
        fit.moving |= (fit.coefs != 0) | (np.abs(pulls[i]) > NEARLY_MOVING * fit.n * fit.settings.lam * fit.settings.eta)
        while len(rounds[i]) > 1 and int((fit.moving & drawn[i]).sum()) * int(drawn[i].sum()) > MOST_PRODUCTS:
            rounds[i] = rounds[i][:len(rounds[i]) // 2]
            drawn[i] = fit.drawn_in(rounds[i])
    # The blocks of a single round don't meet, so each has a task of its own.
    groups = {i: fit.settings.num_blocks if len(rounds[i]) == 1 else 1 for i, fit in waiting.items()}

    def steps(key: tuple, pairs: pa.Table) -> pa.Table:
        fit_id, group = (k.as_py() for k in key)
        fit, s = waiting[fit_id], waiting[fit_id].settings
        blocks = {group: fit.blocks[group]} if groups[fit_id] > 1 else fit.blocks
        features = np.sort(np.concatenate([*blocks.values()]))
        places = {block: np.searchsorted(features, own) for block, own in blocks.items()}
        current, coefs = pulls[fit_id][features], fit.coefs[features]
        place = np.searchsorted(features, np.arange(len(fit.coefs)))
        others, values = [None] * len(features), [None] * len(features)
        for keys, totals in packed.read_products(pairs):
            i, j = np.divmod(keys, len(fit.coefs))
            moving, first = np.unique(i, return_index=True)
            for u, other, value in zip(place[moving].tolist(), np.split(place[j].astype(np.int32), first[1:]), np.split(totals, first[1:]), strict=True):
                others[u], values[u] = other, value
        sums = BlockSums(fit.norms[features], others, values)
        for rnd in rounds[fit_id]:
            before = coefs.copy()
            for block, own in places.items():  # each starts from what the round before left
                sums.descend(own[fit.draws(rnd, block)], current.copy(), coefs, s.lam, s.eta, float(s.num_blocks), float(fit.n))
            sums.add(current, coefs - before)
        changed = np.array(sorted(sums.lacking), np.int64) if sums.lacking else np.flatnonzero(coefs != fit.coefs[features])
        return pa.table({"fit_id": np.full(len(changed), fit_id), "feature": features[changed].astype(np.int32), "coef": coefs[changed],
                         "lacking": np.full(len(changed), bool(sums.lacking))})

    while waiting:
        changes = (matrix.products(waiting, drawn, groups).groupBy("fit_id", "block_id")
                   .applyInArrow(steps, "fit_id long, feature int, coef double, lacking boolean")).toArrow()
        for i, fit in [*waiting.items()]:
            own = changes.filter(pc.equal(changes["fit_id"], i))
            feature, lacking = own["feature"].to_numpy(), own["lacking"].to_numpy()
            if lacking.any():
                fit.moving[feature[lacking]] = True
                continue
            fit.coefs[feature] = own["coef"].to_numpy()
            fit.done = rounds[i][-1]
            del waiting[i]


def measure(matrix: Matrix, fits: list[Fit], gap: bool = False) -> dict[int, dict]:
    """Each fit's squared error over its rows and its objective, and its duality gap if wanted."""
    none = np.empty(0, np.int64)
    every = lambda fit: np.concatenate([none, *fit.blocks.values()]) if gap else none
    wanted = {fit.settings.fit_id: (every(fit), np.zeros(len(every(fit)), np.int64)) for fit in fits}
    found = packed.residual_sums(matrix.packed, {f.settings.fit_id: (f.coefs, f.used) for f in fits}, wanted).toArrow()
    out = {}
    for fit in fits:
        s, own = fit.settings, found.filter(pc.equal(found["fit_id"], fit.settings.fit_id))
        total = dict(zip(own["feature"].to_pylist(), own["total"].to_pylist(), strict=True))
        squares, fitted = 2 * total.pop(-1, 0.0), total.pop(-2, 0.0)
        out[s.fit_id] = {"squares": squares, "objective": squares / (2 * fit.n) + fit.penalty()}
        if gap:
            g = np.abs([*total.values(), 0.0]) / fit.n
            if s.eta < 1:  # the dual of a penalty with a squared part needs no scaling
                excess = np.maximum(g - s.lam * s.eta, 0)
                dual = fitted / fit.n - squares / (2 * fit.n) - excess @ excess / (2 * s.lam * (1 - s.eta))
            else:
                scale = min(1.0, s.lam / g.max()) if g.max() else 1.0
                dual = scale * fitted / fit.n - scale**2 * squares / (2 * fit.n)
            out[s.fit_id]["gap"] = out[s.fit_id]["objective"] - dual
    return out


def coefficient_table(spark: SparkSession, matrix: Matrix, fits: list[Fit]) -> DataFrame:
    """``fit_id``, ``feature_id``, ``coef`` of all coefficients that aren't 0."""
    ids, features, coefs = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
    for fit in fits:
        kept = np.flatnonzero(fit.coefs)
        features += [matrix.feature_ids[kept], np.array([*fit.unseen], np.int64)]
        coefs += [fit.coefs[kept], np.array([*fit.unseen.values()], float)]
        ids.append(np.full(len(kept) + len(fit.unseen), fit.settings.fit_id))
    table = pa.table({"fit_id": np.concatenate(ids), "feature_id": np.concatenate(features), "coef": np.concatenate(coefs)})
    return spark.createDataFrame(table, COEF_SCHEMA)


class State:
    """What a stopped run needs to go on: a folder for each of the last rounds, and one for each report.

    A round counts as saved once its ``_saved`` file is there, which is written last.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: list[FitSettings], after: int):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.settings = [asdict(s) for s in sorted(settings, key=lambda s: s.fit_id)] + [{"after": after}]
        rounds = [name for name in session.list_dir(spark, self.folder) if name.startswith("round=")]
        saved = [int(name[6:]) for name in rounds if session.path_exists(spark, f"{self.folder}/{name}/_saved")]
        self.last = max(saved, default=None)
        self.run, self.elapsed = 1, {}
        if self.last is not None:
            saved = json.loads(session.read_text_file(spark, f"{self.path(self.last)}/_saved"))
            if saved["settings"] != self.settings:
                raise ValueError(f"{folder} holds a run with other settings")
            self.run, self.elapsed = saved["run"] + 1, {int(i): ms for i, ms in saved["elapsed_ms"].items()}

    def path(self, rnd: int) -> str:
        return f"{self.folder}/round={rnd}"

    def coefficients(self) -> DataFrame:
        return self.spark.read.schema(COEF_SCHEMA).parquet(f"{self.path(self.last)}/coefficients")

    def save(self, rnd: int, coefficients: DataFrame, residuals: DataFrame, fits: list[Fit]) -> None:
        path = session.own(self.path(rnd))
        coefficients.write.mode("overwrite").parquet(f"{path}/coefficients")
        residuals.write.mode("overwrite").parquet(f"{path}/residuals")
        elapsed = {fit.settings.fit_id: fit.elapsed_ms for fit in fits}
        session.write_text_file(self.spark, f"{path}/_saved", json.dumps({"settings": self.settings, "run": self.run, "elapsed_ms": elapsed}))
        before, self.last = self.last, rnd
        if before is not None and before != rnd and session.is_own(self.path(before)):
            session.remove_own_path(self.spark, self.path(before))

    def report(self, rnd: int, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, TRACE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/reports/at={rnd}")

    def reported(self, rnd: int) -> bool:
        return session.path_exists(self.spark, f"{self.folder}/reports/at={rnd}/_SUCCESS")

    def trace(self) -> DataFrame:
        if not session.list_dir(self.spark, f"{self.folder}/reports"):
            return self.spark.createDataFrame([], TRACE_SCHEMA)
        return self.spark.read.schema(TRACE_SCHEMA).parquet(f"{self.folder}/reports/*")


def held_out_errors(tested: Matrix, matrix: Matrix, fits: list[Fit]) -> dict[int, float]:
    """Root mean squared error of each fit over the test rows that name it."""
    moved = {}
    for fit in fits:
        if any(fit.settings.fit_id in members for members in tested.members):
            coefs = dict(zip(matrix.feature_ids.tolist(), fit.coefs.tolist(), strict=True)) | fit.unseen
            moved[fit.settings.fit_id] = tested.fit(fit.settings, coefs)
    return {i: math.sqrt(found["squares"] / moved[i].n) for i, found in measure(tested, [*moved.values()]).items()} if moved else {}


def train(spark: SparkSession, examples: DataFrame, settings: list[FitSettings], test: DataFrame | None = None,
          init_coefficients: DataFrame | None = None, gap_bound: dict | None = None, state_dir: str | None = None,
          stop_after: int | None = None, gap_every: int = 1, after: int = 0) -> FitResult:
    """Train every fit in ``settings`` on its rows.

    ``examples``: ``row_id, label, indices, values``, and optionally ``fits``, an array of the
    fits that use the row; without it all do. ``test`` has the same columns and gives
    ``test_rmse`` in the trace. ``init_coefficients`` (``fit_id, feature_id, coef``) warm-starts
    with ``r = b − Aα₀``, and ``after`` is the number of rounds that led to it.

    ``gap_bound[fit_id]`` stops that fit at the first round whose duality gap is at most the
    bound; ``gap_every`` is how often (in rounds) the gap is taken.

    With ``state_dir``, α, r, the round, the time and the settings are saved there after every round, and
    each report before the next round starts. A call on a folder with a saved round goes on
    after it, and refuses other settings. ``stop_after`` ends the call after that many rounds.
    """
    if len({s.fit_id for s in settings}) != len(settings) or not settings:
        raise ValueError("fits need ids of their own, and there must be one")
    folder = session.new_run_dir(spark, "fit")
    matrix = Matrix(spark, examples, [s.fit_id for s in settings], folder)
    tested = None if test is None else Matrix(spark, test, [s.fit_id for s in settings], f"{folder}/test")
    state = State(spark, state_dir, settings, after) if state_dir else None
    if state and state.last is not None:
        after, init_coefficients = state.last, state.coefficients()
    start = {s.fit_id: {} for s in settings}
    for row in init_coefficients.collect() if init_coefficients is not None else []:  # no more than one for each feature
        start[row["fit_id"]][row["feature_id"]] = row["coef"]
    fits = [matrix.fit(s, start[s.fit_id]) for s in settings]
    for fit in fits:
        fit.done, fit.elapsed_ms = min(after, fit.settings.rounds), state.elapsed.get(fit.settings.fit_id, 0.0) if state else 0.0
    reports, gaps = [], {}

    def report(fits: list[Fit]) -> None:
        due = [f for f in fits if f.settings.eval_every > 0 and f.done > 0 and f.done % f.settings.eval_every == 0]
        if not due or state and state.reported(due[0].done):
            return
        found, errors = measure(matrix, due), held_out_errors(tested, matrix, due) if tested else {}
        rows = [(f.settings.fit_id, f.done, state.run if state else 1, f.elapsed_ms, float(found[f.settings.fit_id]["objective"]),
                 errors.get(f.settings.fit_id)) for f in due]
        reports.extend(rows)
        if state:
            state.report(due[0].done, rows)

    try:
        if state and state.last is not None:
            state.run -= 1  # a report that was lost with the stop belongs to the run before
            report([f for f in fits if f.done == after])
            state.run += 1
        single = bool(state or stop_after or gap_bound)  # then all fits are at the same round
        while active := [f for f in fits if f.done < f.settings.rounds and not f.stopped and (stop_after is None or f.done - after < stop_after)]:
            began = time.perf_counter()
            solve_rounds(matrix, active, {f.settings.fit_id: f.next_rounds(single) for f in active})
            for fit in active:
                fit.elapsed_ms += (time.perf_counter() - began) * 1000
            if state:
                used = {f.settings.fit_id: (f.coefs, f.used) for f in fits}
                state.save(active[0].done, coefficient_table(spark, matrix, fits), packed.residual_rows(matrix.packed, used), fits)
            report(active)
            checked = [f for f in active if gap_bound and f.settings.fit_id in gap_bound and (f.done % gap_every == 0 or f.done == f.settings.rounds)]
            if checked:
                gaps |= {fit_id: found["gap"] for fit_id, found in measure(matrix, checked, gap=True).items()}
                for fit in checked:
                    fit.stopped = gaps[fit.settings.fit_id] <= gap_bound[fit.settings.fit_id]
        errors = held_out_errors(tested, matrix, fits) if tested else {}
    finally:
        for cached in (matrix, tested):
            if cached:
                cached.release()
        session.remove_own_path(spark, folder)
    return FitResult(coefficient_table(spark, matrix, fits), state.trace() if state else spark.createDataFrame(reports, TRACE_SCHEMA),
                     {f.settings.fit_id: f.done for f in fits}, all(f.stopped or f.done >= f.settings.rounds for f in fits),
                     gaps, errors, {f.settings.fit_id: f.n for f in fits})


# Tasks get these classes by value, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
