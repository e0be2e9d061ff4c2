"""Leading eigenvectors of a symmetric matrix by contour integration.

The spectrum is cut into intervals that each hold few eigenvalues.  For one
interval, shifted complex solves along a circle through its ends, weighted by
Gauss-Legendre quadrature, project random vectors onto its eigenvectors, and a
Rayleigh-Ritz step takes these out.  Inertia counts say how many eigenvalues an
interval holds, so none can be missed.
"""

from __future__ import annotations

import numpy as np

NODES = 8  # on half a circle; the other half is its mirror image
PER_INTERVAL = 8
_SPLIT = 0.4871  # not one half, so that round eigenvalues rarely fall on a cut


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``a``."""
    a = a.copy()
    for i in range(len(a) - 2):
        x = a[i + 1 :, i].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size == 0:
            continue
        x /= size
        a[i + 1 :, i:] -= 2 * np.outer(x, x @ a[i + 1 :, i:])
        a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: positive pivots of the shifted matrix."""
    count, pivot = 0, 1.0
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    for d, b in zip(diagonal, np.concatenate([[0.0], beside])):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def intervals(a: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals from the top down, with the eigenvalues in each, that hold the ``wanted`` largest."""
    diagonal, beside = tridiagonal(a)
    bound = np.abs(a).sum(axis=1).max() * 1.01
    waiting, found = [(-bound, bound, 0, len(a))], []
    while waiting and sum(n for *_, n in found) < wanted:
        low, high, above, total = waiting.pop()
        n = total - above
        if n == 0:
            continue
        if n <= PER_INTERVAL or high - low < 1e-9 * bound:
            found.append((low, high, n))
            continue
        cut = low + (high - low) * _SPLIT
        middle = count_above(diagonal, beside, cut)
        waiting += [(low, cut, middle, total), (cut, high, above, middle)]
    return found


def project(a: np.ndarray, low: float, high: float, x: np.ndarray) -> np.ndarray:
    """``x`` with all but its parts along eigenvectors of the interval nearly gone."""
    radius, centre = (high - low) / 2, (high + low) / 2
    out = np.zeros_like(x)
    for node, weight in zip(*np.polynomial.legendre.leggauss(NODES)):
        turn = np.exp(1j * np.pi / 2 * (1 - node))
        solved = np.linalg.solve((centre + radius * turn) * np.eye(len(a)) - a, x)
        out += weight / 2 * (radius * turn * solved).real
    return out


def rayleigh_ritz(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best eigenvalues and unit eigenvectors of ``a`` within the span of the columns of ``x``."""
    basis = np.linalg.qr(x)[0]
    inner = basis.T @ a @ basis
    values, turned = np.linalg.eigh((inner + inner.T) / 2)
    return values, basis @ turned


def in_interval(a: np.ndarray, low: float, high: float, n: int) -> np.ndarray:
    """The ``n`` eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    scale = np.abs(a).sum(axis=1).max()
    rng = np.random.default_rng(11)
    size = min(len(a), 2 * n + 4)
    while True:
        x = rng.normal(size=(len(a), size))
        for _ in range(12):
            values, x = rayleigh_ritz(a, project(a, low, high, x))
            # Of the vectors found, those nearest the middle belong to the interval.
            inside = np.argsort(np.abs(values - (low + high) / 2), kind="stable")[:n]
            rest = np.abs(a @ x[:, inside] - x[:, inside] * values[inside]).max()
            held = (values[inside] >= low - 1e-12 * scale) & (values[inside] <= high + 1e-12 * scale)
            if rest <= 1e-13 * scale and held.all():
                return x[:, inside]
        if size == len(a):
            return x[:, inside]
        size = min(len(a), 2 * size)


def leading(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of ``a``, falling, and their unit eigenvectors as columns."""
    if not len(a) or not np.abs(a).max():
        return np.zeros(0), np.zeros((len(a), 0))
    parts = [in_interval(a, *one) for one in intervals(a, min(wanted, len(a)))]
    values, vectors = rayleigh_ritz(a, np.concatenate(parts, axis=1))
    return values[::-1][:wanted], vectors[:, ::-1][:, :wanted]
