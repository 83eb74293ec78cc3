"""Eigenvalues and eigenvectors of a growing covariance, kept current by rank-one updates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TINY = 8 * np.finfo(float).eps
#: A root is accepted once the terms of its equation cancel to this share.
SETTLED = 1e-12
MOST_STEPS = 80


def _roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(squares / (poles - x))``, one above each pole, and every pole minus every root.

    Each root is held as a distance from the nearer of its two poles, so that the
    differences keep all their digits. Steps follow a curve with both poles and the
    slope at the last point; a step that leaves the bracket halves it instead.
    """
    ends = np.append(poles[1:], poles[-1] + squares.sum() * (1 + TINY) + abs(poles[-1]) * TINY)
    half = (ends - poles) / 2
    below = 1 + (squares / (poles - (poles + half)[:, None])).sum(axis=1) < 0
    origin = np.where(below, ends, poles)
    gaps = poles - origin[:, None]
    left, right = poles - origin, ends - origin
    low, high = np.where(below, -half, 0.0), np.where(below, 0.0, half)
    x = (low + high) / 2
    # Shares of the poles up to a root's own; they pull its curve down, the others pull it up.
    lower = np.tril(np.broadcast_to(squares, gaps.shape))
    for _ in range(MOST_STEPS):
        inverse = 1 / (gaps - x[:, None])
        value = 1 + inverse @ squares
        settled = np.abs(value) <= SETTLED * (value - 2 * np.einsum("ij,ij->i", inverse, lower))
        if settled.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        inverse *= inverse
        slope, near = inverse @ squares, np.einsum("ij,ij->i", inverse, lower)
        a, b = left - x, right - x
        c = value - a * near - b * (slope - near)
        p, q = (a + b) * value - a * b * slope, a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = x + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        inside = (step > low) & (step < high)
        x = np.where(settled, x, np.where(inside, step, (low + high) / 2))
    return origin + x, gaps - x[:, None]


def rank_one(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``vectors diag(values) vectors' + added added'``, values rising.

    Directions that ``added`` does not touch keep their eigenpair. Where eigenvalues
    coincide, their eigenvectors are turned so that only one of them is touched.
    """
    z = vectors.T @ added
    size = np.sqrt(z @ z)
    limit = TINY * max(values[-1], size * size)
    if not size:
        return values, vectors
    close = np.diff(values) <= limit
    if close.any():
        vectors = vectors.copy()
        edges = np.flatnonzero(np.concatenate([[True], ~close, [True]]))
        for first, last in zip(edges[:-1], edges[1:]):
            if last - first > 1 and z[first:last].any():
                mirror = z[first:last].copy()
                length = np.sqrt(mirror @ mirror)
                turned = -np.copysign(length, mirror[-1])
                mirror[-1] -= turned
                vectors[:, first:last] -= np.outer(vectors[:, first:last] @ mirror, 2 / (mirror @ mirror) * mirror)
                z[first:last], z[last - 1] = 0, turned
    touched = np.abs(z) * size > limit
    poles, part = values[touched], z[touched]
    if not len(poles):
        return values, vectors
    roots, apart = _roots(poles, part * part)
    # The vector for which the computed roots are exact makes the eigenvectors orthogonal.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    part = np.copysign(np.sqrt(np.abs(np.prod(apart / between, axis=0))), part)
    turn = (part / apart).T
    turn /= np.sqrt((turn * turn).sum(axis=0))
    if touched.all():
        return roots, vectors @ turn
    values, vectors = values.copy(), vectors.copy()
    values[touched], vectors[:, touched] = roots, vectors[:, touched] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Rows seen, their exact sum, and the eigenpairs of their scatter around the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0, np.zeros(dims, np.int64), np.zeros(dims), np.eye(dims))

    def _shift(self, n: int, sums: np.ndarray) -> None:
        """Take in the distance between the mean so far and that of ``n`` more rows."""
        if self.n:
            apart = sums / n - self.sums / self.n
            self.values, self.vectors = rank_one(self.values, self.vectors, apart * np.sqrt(self.n * n / (self.n + n)))
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, rows: np.ndarray) -> None:
        """Take in whole-number rows, one update for each distinct one."""
        for row, copies in zip(*np.unique(rows, axis=0, return_counts=True)):
            self._shift(int(copies), row * copies)

    def merge(self, other: Spectrum) -> None:
        """Take in another part's rows through its eigenpairs."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = rank_one(self.values, self.vectors, vector * np.sqrt(value))
        self._shift(other.n, other.sums)
