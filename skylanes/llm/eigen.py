"""Leading eigenpairs of a symmetric matrix.

The matrix is reduced to tridiagonal form by Householder reflections. Counts of
the eigenvalues below a number (Sturm counts) enclose each wanted eigenvalue by
bisection, and inverse iteration finds its vector.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues closer than this share of the matrix norm form a cluster, whose vectors are kept orthogonal.
CLUSTER = 1e-3
# Halvings of the interval that holds an eigenvalue; more than a double has bits.
HALVINGS = 64
INVERSE_STEPS = 4


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections that lead there."""
    a = np.array(matrix, float)
    mirrors = []
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        image = -np.copysign(length, mirror[0])
        mirror[0] -= image
        if length:
            mirror /= np.linalg.norm(mirror)
        rest = a[k + 1 :, k + 1 :]
        product = rest @ mirror
        product -= (mirror @ product) * mirror
        rest -= 2 * (np.outer(mirror, product) + np.outer(product, mirror))
        a[k + 1, k] = image
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of eigenvalues below each value of ``at``: the negative pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    below = np.zeros(at.shape, int)
    pivot = np.ones_like(at)
    for d, b in zip(diagonal, np.append(0, beside)):
        pivot = d - at - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, in falling order."""
    radius = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    place = len(diagonal) - np.arange(count)  # so many eigenvalues lie below anything above the wanted one
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        above = count_below(diagonal, beside, middle) >= place
        high, low = np.where(above, middle, high), np.where(above, low, middle)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges; pivots are at least ``least``."""
    size = len(diagonal)
    rows = np.zeros((size, 3))
    x = right.copy()
    now = [diagonal[0] - shift, beside[0] if size > 1 else 0.0, 0.0]
    for i in range(size - 1):
        following = [beside[i], diagonal[i + 1] - shift, beside[i + 1] if i + 2 < size else 0.0]
        if abs(following[0]) > abs(now[0]):
            now, following = following, now
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(now[0]) < least:
            now[0] = least
        rows[i] = now
        factor = following[0] / now[0]
        x[i + 1] -= factor * x[i]
        now = [following[1] - factor * now[1], following[2] - factor * now[2], 0.0]
    rows[-1] = now if abs(now[0]) >= least else [least, 0.0, 0.0]
    for i in range(size - 1, -1, -1):
        pivot, first, second = rows[i]
        x[i] -= (first * x[i + 1] if i + 1 < size else 0.0) + (second * x[i + 2] if i + 2 < size else 0.0)
        x[i] /= pivot
    return x


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues in falling order, or all, and their unit vectors as rows."""
    size = len(matrix)
    count = min(count, size)
    scale = float(np.abs(matrix).max()) if size else 0.0
    if not scale:
        return np.zeros(count), np.eye(count, size)
    diagonal, beside, mirrors = tridiagonalise(matrix / scale)
    values = largest_eigenvalues(diagonal, beside, count)
    norm = np.abs(diagonal).max() + 2 * np.abs(np.append(beside, 0)).max()
    draw = np.random.default_rng(1)
    vectors = np.zeros((count, size))
    for i, value in enumerate(values):
        near = vectors[:i][np.abs(values[:i] - value) <= CLUSTER * norm]
        x = draw.standard_normal(size)
        for _ in range(INVERSE_STEPS):
            x = solve_shifted(diagonal, beside, value, x / np.linalg.norm(x), np.finfo(float).eps * norm)
            for _ in range(2):  # once more, for what rounding leaves
                x /= np.linalg.norm(x)
                x -= near.T @ (near @ x)
        vectors[i] = x / np.linalg.norm(x)
    for k, mirror in reversed(list(enumerate(mirrors))):
        vectors[:, k + 1 :] -= 2 * np.outer(vectors[:, k + 1 :] @ mirror, mirror)
    return values * scale, vectors
