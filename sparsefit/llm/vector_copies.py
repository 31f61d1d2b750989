"""Near copies among embeddings: vectors that fall into the same or neighbouring cells of E8 lattices."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.llm.classes import connected
from sparsefit.llm.tables import read, scratch_tables, totals
from sparsefit.llm.words import mix

COSINE = 0.95
#: Each table projects the vectors to LATTICES times 8 dimensions, where SCALE sets how fine the cells are. A vector
#: lies in one cell and also looks into the NEIGHBOURS nearest others. By simulation, two vectors of cosine 0.95
#: meet in one table 55 times in 100, so in one of the four 96 times; two unrelated ones 2 times in 10,000.
TABLES, LATTICES, SCALE, NEIGHBOURS = 4, 2, 3.5, 2
#: Vectors of one cell that a task compares with as many others, and the rows that make a task.
BLOCK, TASK_ROWS = 4096, 16384
PAIRS = 1 << 16  # compared at a time

#: The 240 steps from a point of the E8 lattice to the nearest others.
STEPS = np.array([
    *[[sign[(i, j).index(k)] if k in (i, j) else 0 for k in range(8)] for i, j in combinations(range(8), 2) for sign in product((1, -1), repeat=2)],
    *[signs for signs in product((.5, -.5), repeat=8) if np.prod(signs) > 0]])


def _even(points: np.ndarray) -> np.ndarray:
    """The nearest whole numbers with an even sum."""
    near = np.rint(points)
    off = points - near
    worst = np.abs(off).argmax(axis=-1)[..., None]
    step = np.where(np.take_along_axis(off, worst, -1) < 0, -1, 1) * (near.sum(axis=-1, keepdims=True) % 2)
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + step, -1)
    return near


def lattice_points(points: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice: all coordinates whole, or all halfway between, with an even sum."""
    whole, half = _even(points), _even(points - .5) + .5
    nearer = ((points - whole) ** 2).sum(axis=-1) <= ((points - half) ** 2).sum(axis=-1)
    return np.where(nearer[..., None], whole, half)


@lru_cache(maxsize=8)
def projections(width: int) -> np.ndarray:
    """For each table, random directions at right angles where the width allows it."""
    rng = np.random.default_rng(width)
    size = 8 * LATTICES
    return np.stack([np.linalg.qr(rng.normal(size=(max(width, size), size)))[0][:width] for _ in range(TABLES)])


def unit_length(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares stay in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each vector's own cell in every table, and of the neighbouring cells it looks into."""
    n, width = vectors.shape
    points = np.einsum("nw,twp->ntp", unit_length(vectors), projections(width)).reshape(n, TABLES, LATTICES, 8) * SCALE * np.sqrt(width / 64)
    own = lattice_points(points)
    toward = ((points - own) @ STEPS.T).reshape(n, TABLES, -1)
    nearest = np.argpartition(-toward, NEIGHBOURS, axis=-1)[..., :NEIGHBOURS]
    near = np.repeat(own[:, :, None], NEIGHBOURS, axis=2)
    lattice, step = np.divmod(nearest, len(STEPS))
    np.put_along_axis(near, lattice[..., None, None], np.take_along_axis(near, lattice[..., None, None], 3) + STEPS[step][..., None, :], 3)
    table = mix(np.arange(TABLES, dtype=np.uint64) + np.uint64(TABLES * width))

    def codes(cell: np.ndarray, code: np.ndarray) -> np.ndarray:
        for part in np.moveaxis((2 * cell).astype(np.int64).view(np.uint64).reshape(*cell.shape[:-2], -1), -1, 0):
            code = mix(code + part)
        return code.view(np.int64)

    return codes(own, np.broadcast_to(table, (n, TABLES))), codes(near, np.broadcast_to(table[:, None], (n, TABLES, NEIGHBOURS)))


def _rows(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def with_cells(vectors: DataFrame) -> DataFrame:
    """``vectors`` (``id``, ``copies``, ``vector``) with their ``own`` and ``near`` cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["vector"].value_lengths().to_numpy()
            for width in np.unique(widths):
                some = batch.filter(pa.array(widths == width))
                lists = [pa.array([*codes.reshape(some.num_rows, -1)], pa.list_(pa.int64())) for codes in cells(_rows(some["vector"]))]
                yield pa.RecordBatch.from_arrays([*some.columns, *lists], [*some.schema.names, "own", "near"])

    return vectors.mapInArrow(run, "id long, copies long, vector array<double>, own array<long>, near array<long>")


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of linked vectors; each vector points to the first of its group."""
    while (apart := root[i] != root[j]).any():
        ends = np.sort([root[i][apart], root[j][apart]], axis=0)
        np.minimum.at(root, ends[1], ends[0])
        while (root[root] != root).any():
            root = root[root]
    return root


def _met_first(table: np.ndarray, cell: np.ndarray, own: tuple[np.ndarray, np.ndarray], near: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether pairs meet in this cell before any other, so that each pair counts once."""
    visits = [(n.reshape(len(n), TABLES, NEIGHBOURS) == o[..., None]).any(axis=2) for n, o in zip(near, own[::-1], strict=True)]
    first = ((own[0] == own[1]) | visits[0] | visits[1]).argmax(axis=1) == table
    at = np.arange(len(table)), table
    return first & ~(visits[0][at] & visits[1][at] & (cell != np.minimum(own[0][at], own[1][at])))


def compare(rows: pa.Table, least: float) -> pa.Table:
    """Links among the vectors that share a cell: for each linked vector ``a``, a vector ``b`` that it is joined to,
    and how many links of ``a`` were met here first."""
    rows = rows.sort_by([("cell", "ascending"), ("i", "ascending"), ("j", "ascending")])
    ids, member = np.unique(rows["id"].to_numpy(), return_inverse=True)
    cell, i, j, block, table, copies = (rows[c].to_numpy() for c in ("cell", "i", "j", "block", "table", "copies"))
    resident = rows["resident"].to_numpy()
    widths = rows["vector"].combine_chunks().value_lengths().to_numpy()
    unit = np.zeros((len(member), widths.max()))
    unit[np.arange(widths.max()) < widths[:, None]] = rows["vector"].combine_chunks().flatten().to_numpy()
    unit, own, near = unit_length(unit), _rows(rows["own"].combine_chunks()), _rows(rows["near"].combine_chunks())
    root, links, linked = np.arange(len(ids)), np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)

    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        waiting, first, apart = [], np.arange(len(member)), 0
        while len(first):
            apart += 1
            first = first[first + apart < len(member)]
            second = first + apart
            together = (cell[first] == cell[second]) & (i[first] == i[second]) & (j[first] == j[second])
            first, second = first[together], second[together]
            new = (resident[first] | resident[second]) & ((i[first] == j[first]) | (block[first] != block[second]))
            waiting.append((first[new], second[new]))
            if sum(len(a) for a, _ in waiting) > PAIRS or not len(first):
                yield tuple(np.concatenate(side) for side in zip(*waiting, strict=True))
                waiting = []

    for a, b in pairs():
        for start in range(0, len(a), PAIRS):
            left, right = a[start:start + PAIRS], b[start:start + PAIRS]
            near_enough = np.einsum("ij,ij->i", unit[left], unit[right]) >= least
            left, right = left[near_enough], right[near_enough]
            root = _merge(root, member[left], member[right])
            linked[member[left]] = linked[member[right]] = True
            new = _met_first(table[left], cell[left], (own[left], own[right]), (near[left], near[right]))
            np.add.at(links, member[left][new], copies[right][new])
            np.add.at(links, member[right][new], copies[left][new])
    return pa.table({"a": ids[linked], "b": ids[root][linked], "links": links[linked]})


def near_links(vectors: DataFrame, least: float) -> DataFrame:
    """``a``, ``b`` and ``links`` as :func:`compare` gives them, for vectors with their cells.

    A cell with many vectors is cut into blocks, each of which meets every other in a task. The vectors themselves
    go only where others share their cell.
    """
    places = F.expr(f"""concat(
        transform(own, (cell, t) -> struct(cast(t AS int) AS table, cell, true AS resident)),
        transform(near, (cell, k) -> struct(cast(k div {NEIGHBOURS} AS int) AS table, cell, false AS resident)))""")
    placed = vectors.select("id", F.explode(places).alias("place")).select("id", "place.*")
    crowded = (totals(placed, "cell", F.count("*").alias("n"), F.max("resident").alias("lived_in")).where("n > 1 AND lived_in")
               .select("cell", "n", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    tasks = (crowded.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) // TASK_ROWS + 1
    block, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = (placed.join(crowded, "cell").select("*", block.alias("block"), other.alias("other"))
           .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("n", "blocks", "other"))
    return (met.join(vectors, "id").groupBy(F.pmod(F.xxhash64("cell", "i", "j"), F.lit(tasks)))
            .applyInArrow(lambda rows: compare(rows, least), "a long, b long, links long"))


def mark_near_vectors(vectors: DataFrame, vector: Column, least: float = COSINE) -> DataFrame:
    """Per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and whether it is ``kept``.

    Vectors of cosine ``least`` or more that share a cell are linked; none below it is. ``n_links`` counts the other
    vectors linked directly, and ``component_id`` is the smallest id reached over links, whose vector stays.

    Equal vectors are compared as one, and no pair is ever a row. A vector that is missing or zero, or has a missing
    or infinite component, has no links, nor has one without an id. Only vectors of equal length are compared. An id
    that is given more than once takes part once, with its smallest vector, and its rows are marked alike.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    with scratch_tables(vectors.sparkSession) as save:
        whole = save(vectors.select("vec_id", vector.cast("array<double>").alias("vector")).where("vec_id IS NOT NULL").where(usable)
                     .groupBy("vec_id").agg(F.min("vector").alias("vector")))
        alike = save(with_cells(whole.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                                .select("id", "copies", "vector")))
        found = save(near_links(alike, least))
        classes = connected(found.where("a != b").select("a", "b")).withColumnRenamed("doc_id", "id")
        links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
        of_vector = (alike.select("id", "copies", "vector").join(links, "id", "left").join(classes, "id", "left")
                     .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                             F.coalesce("class_id", "id").alias("component_id")))
        marked = whole.join(of_vector, "vector").drop("vector").checkpoint()
    component = F.coalesce("component_id", "vec_id")
    return (vectors.select("vec_id").join(marked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    component.eqNullSafe(F.col("vec_id")).alias("kept")))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near copies and the one that stays of them."""
    return mark_near_vectors(read(spark, data_dir, "embeddings"), F.col("embedding"))
