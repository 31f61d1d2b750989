"""Coordinate descent in one block of features, on sums over all rows.

The steps of a block need only each drawn feature's product with the residual and the products
of the drawn features among themselves. Both are summed on the cluster beforehand, so a
block's task never sees a row, and its size doesn't grow with the number of examples.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle


def drawn_places(seed: int, rnd: int, block: int, steps: int, size: int) -> np.ndarray:
    """A block's draws of one round, by the rule of :func:`sparsefit.functions.draw_position`."""
    start = f"{seed}:{rnd}:{block}:"
    words = b"".join(hashlib.md5(f"{start}{step}".encode()).digest()[:4] for step in range(1, steps + 1))
    return np.frombuffer(words, ">u4").astype(np.int64) % size


class BlockSums:
    """The sums of one block: each feature's squared norm, the features it stands with in a row, and its products with them.

    Features that were not expected to move have no products (None). ``lacking`` collects those that
    move all the same; steps taken after that are a guess, which tells what else may lack products.
    """

    def __init__(self, norms: np.ndarray, others: list[np.ndarray | None], values: list[np.ndarray | None]):
        self.norms, self.others, self.values = norms, others, values
        self.lacking: set[int] = set()

    @classmethod
    def of_pairs(cls, size: int, i: np.ndarray, j: np.ndarray, total: np.ndarray) -> BlockSums:
        """From the products of pairs ``i`` ≤ ``j`` of ``size`` features."""
        apart = i != j
        one, other = np.concatenate([i, j[apart]]), np.concatenate([j, i[apart]]).astype(np.int32)
        order = np.argsort(one, kind="stable")
        ends = np.searchsorted(one[order], np.arange(1, size))
        norms = np.zeros(size)
        norms[i[~apart]] = total[~apart]
        return cls(norms, np.split(other[order], ends), np.split(np.concatenate([total, total[apart]])[order], ends))

    def descend(self, draws: np.ndarray, products: np.ndarray, coefs: np.ndarray, lam: float, eta: float, sigma: float, n: float) -> None:
        """Take the drawn coordinate steps in order, changing ``products`` and ``coefs`` in place.

        With ``q`` the feature's squared norm, each step sets its coefficient ``a`` to
        ``sign(z)·max(|z| − nλη, 0) / (σq + nλ(1 − η))`` where ``z = x·v + σqa``, and the block's
        own residual ``v`` moves by ``−σ`` times the change.
        """
        threshold, ridge = n * lam * eta, n * lam * (1.0 - eta)
        for u in self.moves(draws, products, coefs, threshold, sigma):
            scaled = sigma * self.norms[u]
            if scaled == 0.0:
                continue
            old = coefs[u]
            z = products[u] + scaled * old
            new = math.copysign(abs(z) - threshold, z) / (scaled + ridge) if abs(z) > threshold else 0.0
            if new != old:
                if self.others[u] is None:
                    self.lacking.add(u)
                    products[u] -= scaled * (new - old)
                else:
                    products[self.others[u]] -= sigma * (new - old) * self.values[u]
                coefs[u] = new

    def moves(self, draws: np.ndarray, products: np.ndarray, coefs: np.ndarray, threshold: float, sigma: float) -> Iterator[int]:
        """The draws in order, without those that stay at 0. Those ahead are looked at together until one may move."""
        at, ahead = 0, 64
        while at < len(draws):
            following = draws[at:at + ahead]
            may_move = (coefs[following] != 0) | (np.abs(products[following]) > threshold)
            first = int(may_move.argmax())
            if not may_move[first]:
                at, ahead = at + ahead, min(2 * ahead, 4096)
            elif first < 8:  # where many move, looking ahead costs more than it saves
                yield from draws[at:at + 64].tolist()
                at += 64
            else:
                yield int(following[first])
                at, ahead = at + first + 1, max(2 * first, 64)

    def add(self, products: np.ndarray, changes: np.ndarray) -> None:
        """Bring ``products`` with the residual, in place, to where the ``changes`` of all coefficients leave them."""
        for u in np.flatnonzero(changes).tolist():
            if self.others[u] is None:
                products[u] -= self.norms[u] * changes[u]
            else:
                products[self.others[u]] -= changes[u] * self.values[u]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
