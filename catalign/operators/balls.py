"""Exact search for the most cosine-similar row of a matrix that skips most of it.

Rows are grouped in balls: each row goes with the nearest of a few rows that lie far
apart, the centres, and the widest angle within a ball is kept. A query can't be closer to a
row than its angle to the centre less that width, so a ball is only multiplied
with the queries whose best row so far it might still beat or tie. Queries start
with the ball that looks best.
"""

from __future__ import annotations

import numpy as np

#: Cosines this close count as equal, as rounding differs with the shape of a product.
SAME = 1e-12
SLACK = 1e-7
TILE_ROWS = 8192
#: Centres are chosen among so many rows, drawn at random.
MOST_CANDIDATES = 20_000


def _units(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return rows / np.where(norms > 0, norms, 1.0)[:, None], norms


def _far_apart(units: np.ndarray, k: int) -> np.ndarray:
    """``k`` rows, each the one furthest from those before it."""
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < k:
        chosen.append(int(nearest.argmin()))
        np.maximum(nearest, units @ units[chosen[-1]], out=nearest)
    return units[chosen]


class BallIndex:
    """``rows`` in order of preference among equals, for repeated searches."""

    def __init__(self, rows: np.ndarray, seed: int = 0):
        units, norms = _units(rows)
        zero = np.flatnonzero(norms == 0)
        self.width, self.first_zero = rows.shape[1], int(zero[0]) if len(zero) else -1
        kept = np.flatnonzero(norms > 0)
        units = units[kept]
        k = int(np.ceil(np.sqrt(len(kept))))
        drawn = np.random.default_rng(seed).permutation(len(kept))[:max(k, MOST_CANDIDATES)]
        self.centres = _far_apart(units[drawn], k) if k else units
        ball, near = np.zeros(len(kept), np.int64), np.ones(len(kept))
        for start in range(0, len(kept), TILE_ROWS):
            cosines = units[start:start + TILE_ROWS] @ self.centres.T
            ball[start:start + TILE_ROWS] = cosines.argmax(axis=1)
            near[start:start + TILE_ROWS] = cosines.max(axis=1)
        order = np.argsort(ball, kind="stable")
        self.rows, self.units = kept[order], units[order]
        self.ends = np.searchsorted(ball[order], np.arange(k + 1))
        widest = np.ones(k)
        np.minimum.at(widest, ball, near)
        self.angles = np.arccos(np.clip(widest, -1, 1))
        #: Pairs of a query and a row multiplied so far.
        self.multiplied = 0

    def best(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the row of highest cosine, the first among equals, and that cosine.

        A zero query or row has cosine 0 with everything. Without rows the answer is -1.
        """
        units, norms = _units(queries)
        row = np.full(len(queries), self.first_zero, np.int64)
        cosine = np.full(len(queries), 0.0 if self.first_zero >= 0 else -np.inf)
        if len(self.rows):
            angle = np.arccos(np.clip(units @ self.centres.T, -1, 1)) - self.angles
            bound = np.cos(np.clip(angle, 0, np.pi)) + SLACK
            start = bound.argmax(axis=1)
            for ball in range(len(self.centres)):
                self._try(ball, np.flatnonzero(start == ball), units, row, cosine)
            for ball in range(len(self.centres)):
                self._try(ball, np.flatnonzero((start != ball) & (bound[:, ball] >= cosine)), units, row, cosine)
            if not norms.all():
                nothing = norms == 0
                row[nothing] = self.rows.min() if self.first_zero < 0 else min(self.first_zero, self.rows.min())
                cosine[nothing] = 0.0
        return row, cosine

    def _try(self, ball: int, who: np.ndarray, units: np.ndarray, row: np.ndarray, cosine: np.ndarray) -> None:
        low, high = self.ends[ball], self.ends[ball + 1]
        for start in range(0, len(who) if high > low else 0, TILE_ROWS):
            part = who[start:start + TILE_ROWS]
            cosines = units[part] @ self.units[low:high].T
            self.multiplied += cosines.size
            top = cosines.max(axis=1)
            found = self.rows[low + (cosines >= top[:, None] - SAME).argmax(axis=1)]
            better = (top > cosine[part] + SAME) | ((top >= cosine[part] - SAME) & (found < row[part]))
            row[part[better]], cosine[part[better]] = found[better], top[better]
