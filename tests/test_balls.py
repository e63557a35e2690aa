import numpy as np
import pytest

from catalign.operators.balls import BallIndex


def plain_best(rows, q):
    """The first row of highest cosine, one pair at a time."""
    def cosine(a, b):
        n = np.linalg.norm(a) * np.linalg.norm(b)
        return float(np.dot(a, b) / n) if n else 0.0
    scores = [cosine(r, q) for r in rows]
    top = max(scores)
    return next(i for i, s in enumerate(scores) if s >= top - 1e-12), top


@pytest.mark.parametrize("n,width,spread", [(1, 3, 1.0), (40, 2, 1.0), (300, 8, 0.1), (300, 8, 1.0), (7, 1, 1.0)])
def test_equals_trying_every_row(n, width, spread):
    rng = np.random.default_rng(n)
    base = rng.normal(size=(5, width))
    rows = base[rng.integers(0, 5, n)] + spread * rng.normal(size=(n, width))
    rows[n // 2:n // 2 + 3] = rows[0] * 2  # the same direction, longer
    if n > 10:
        rows[3] = 0
    queries = np.vstack([rows[::3], rng.normal(size=(30, width)), np.zeros((1, width)), -rows[:2]])
    got = BallIndex(rows).best(queries)
    for q, i, c in zip(queries, *got, strict=True):
        assert (i, c) == (plain_best(rows, q)[0], pytest.approx(plain_best(rows, q)[1], abs=1e-9))


def test_balls_that_cannot_win_are_skipped():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(100, 32))
    rows = np.repeat(centres, 50, axis=0) + 0.05 * rng.normal(size=(5000, 32))
    index = BallIndex(rows)
    queries = rows[::10] + 0.01 * rng.normal(size=(500, 32))
    assert (index.best(queries)[0] == np.arange(0, 5000, 10)).mean() > 0.9
    assert index.multiplied < 0.1 * len(rows) * len(queries)


def test_no_rows():
    assert BallIndex(np.zeros((0, 4))).best(np.ones((2, 4)))[0].tolist() == [-1, -1]
