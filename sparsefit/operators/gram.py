"""``AᵀA`` and ``Aᵀb`` for narrow matrices, by partial products per partition.

Each partition turns its rows into dense chunks, one after the other, and adds
``XᵀX`` and ``Xᵀy`` with NumPy; a final aggregate sums the d×d partial blocks.
Nothing is emitted per pair of cells, so the work is linear in the stored cells, and
a task holds one chunk at a time. Only the d×d result reaches the driver.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsefit.operators.matrix import to_examples

GRAM_SCHEMA = "j int, k int, v double"

# Rows per dense chunk inside a partition, and the most cells one chunk may hold
# (4M doubles, 32 MB), so wide products use shorter chunks.
CHUNK_ROWS = 65536
CHUNK_CELLS = 4_000_000


def _partial_products(width: int):
    def run(batches):
        gram, atb = np.zeros((width, width)), np.zeros(width)
        step = max(1, min(CHUNK_ROWS, CHUNK_CELLS // max(1, width)))
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                labels, indices, values = batch.slice(first, step).columns
                x = np.zeros((len(labels), width))
                rows = np.repeat(np.arange(len(labels)), indices.value_lengths().to_numpy())
                np.add.at(x, (rows, indices.flatten().to_numpy()), values.flatten().to_numpy())
                gram += x.T @ x
                atb += x.T @ labels.to_numpy()
        jj, kk = np.meshgrid(np.arange(width), np.arange(width), indexing="ij")
        yield pa.record_batch({
            "j": pa.array(np.concatenate([jj.ravel(), np.arange(width)]).astype(np.int32)),
            "k": pa.array(np.concatenate([kk.ravel(), np.full(width, -1)]).astype(np.int32)),
            "v": pa.array(np.concatenate([gram.ravel(), atb])),
        })
    return run


def gram_matrix(entries: DataFrame, labels: DataFrame, width: int):
    """Return ``(AᵀA, Aᵀb, n)`` as NumPy arrays for feature ids ``0..width−1``."""
    rows = to_examples(entries, labels).where("size(indices) > 0").select(F.col("label").cast("double"), "indices", "values")
    partial = rows.mapInArrow(_partial_products(int(width)), GRAM_SCHEMA)
    total = partial.groupBy("j", "k").agg(F.sum("v").alias("v")).collect()
    gram = np.zeros((width, width))
    atb = np.zeros(width)
    for row in total:
        if row["k"] < 0:
            atb[row["j"]] = row["v"]
        else:
            gram[row["j"], row["k"]] = row["v"]
    n = labels.count()
    return gram, atb, float(n)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
