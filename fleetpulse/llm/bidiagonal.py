"""Singular values and right singular vectors of a small square matrix.

The matrix is brought to upper bidiagonal form by Householder reflections.
The differential qd algorithm with shifts then finds its singular values, each
to high relative accuracy, and a twisted factorisation gives the vector of each
value.  NumPy's own decompositions are not used.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Values closer than this, relative to their size, have their vectors made orthogonal to each other.
CLUSTER = 1e-3


def reflection(x: np.ndarray) -> tuple[np.ndarray, float]:
    """The unit vector ``u`` for which ``x - 2u(u.x)`` has only its first entry, and that entry."""
    length = float(np.linalg.norm(x))
    if length == 0:
        return np.zeros_like(x), 0.0
    first = -length if x[0] > 0 else length
    u = x.copy()
    u[0] -= first
    return u / np.linalg.norm(u), first


def bidiagonalised(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``B`` in ``a = U B W'``, and ``W``."""
    a, n = np.array(a, float), len(a)
    w = np.eye(n)
    for k in range(n):
        u, first = reflection(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        a[k, k] = first
        if k + 1 < n:
            u, first = reflection(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            a[k, k + 1] = first
            w[:, k + 1 :] -= 2 * np.outer(w[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), w


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One differential qd transform; None if ``shift`` exceeds the least value.  Also returns the least ``d``."""
    d, out_q, out_e = q[0] - shift, [], []
    least = d
    for i in range(len(e)):
        if d < 0:
            return None
        out_q.append(d + e[i])
        ratio = q[i + 1] / out_q[i] if out_q[i] > 0 else 0.0
        out_e.append(e[i] * ratio)
        d = d * ratio - shift if out_q[i] > 0 else q[i + 1] - shift
        least = min(least, d)
    return None if d < 0 else ([*out_q, d], out_e, least)


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an unreduced bidiagonal matrix, falling, by dqds."""
    q, e = (np.asarray(diagonal) ** 2).tolist(), (np.asarray(above) ** 2).tolist()
    found, moved, guess = [], 0.0, 0.0
    while q:
        if len(q) == 1:
            found.append(moved + q.pop())
            break
        if e[-1] <= EPS**2 * (moved + q[-1]) or e[-1] <= EPS * EPS * q[-2]:
            found.append(moved + q.pop())
            e.pop()
            guess = 0.0
            continue
        shift = guess
        while (step := qd_step(q, e, shift)) is None:
            shift = shift / 4 if shift > EPS * (moved + min(q)) else 0.0
        q, e, least = step
        moved += shift
        # The least d bounds the least value from above; once the last entry has settled it is close to it.
        guess = max(0.0, least * (1 - 2 * min(0.5, (e[-1] / q[-1]) ** 0.5 if q[-1] > 0 else 0.5)))
    return np.sort(np.array(found))[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of ``B'B`` for its eigenvalues ``values`` (falling), as columns.

    ``B'B`` is ``L D L'`` with ``D`` the squared diagonal.  Less one eigenvalue, it is
    factored from the top and from the bottom by qd transforms, which keep small
    eigenvalues accurate.  Where both meet with the least remainder, the vector
    has a large entry, and the others follow from it without cancellation.
    """
    n = len(diagonal)
    tiny = EPS**3 * float((diagonal**2).max())

    def nonzero(x: float) -> float:
        return x if abs(x) > tiny else tiny

    d = [nonzero(x) for x in (diagonal**2).tolist()]
    ratios = [float(c * a) / x for a, c, x in zip(diagonal, above, d, strict=False)]
    out = np.zeros((n, len(values)))
    for k, value in enumerate(values.tolist()):
        top, bottom, lower, upper = [-value], [d[-1] - value], [], []
        for i in range(n - 1):
            lower.append(d[i] * ratios[i] / nonzero(top[i] + d[i]))
            top.append(lower[i] * ratios[i] * top[i] - value)
        for i in range(n - 2, -1, -1):
            part = d[i] / nonzero(d[i] * ratios[i] ** 2 + bottom[-1])
            upper.append(ratios[i] * part)
            bottom.append(bottom[-1] * part - value)
        bottom, upper = bottom[::-1], upper[::-1]
        near = [j for j in range(k) if values[j] - value <= CLUSTER * values[j]]
        for twist in np.argsort(np.abs(np.array(top) + bottom + value), kind="stable"):
            z = np.ones(n)
            for i in range(twist - 1, -1, -1):
                z[i] = -lower[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -upper[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= out[:, near] @ (out[:, near].T @ z)
            if (left := np.linalg.norm(z)) > 0.1:
                break
        out[:, k] = z / left
    return out


def right_vectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of a square matrix, falling, and its right singular vectors as columns."""
    size = float(np.abs(a).max(initial=0.0))
    if size == 0:
        return np.zeros(len(a)), np.eye(len(a))
    diagonal, above, w = bidiagonalised(a / size)
    # A negligible entry splits the matrix into blocks that are solved apart.
    cuts = np.flatnonzero(np.abs(above) <= EPS * np.linalg.norm(diagonal)) + 1
    edges = [0, *cuts.tolist(), len(a)]
    values, vectors = np.zeros(len(a)), np.zeros_like(w)
    for x, y in zip(edges[:-1], edges[1:], strict=True):
        squares = squared_values(diagonal[x:y], above[x : y - 1])
        values[x:y] = np.sqrt(squares)
        vectors[x:y, x:y] = twisted_vectors(diagonal[x:y], above[x : y - 1], squares)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, (w @ vectors)[:, order]
