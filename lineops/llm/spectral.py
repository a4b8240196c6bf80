"""Eigenvectors of a symmetric matrix by spectral divide and conquer with the QDWH polar decomposition."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: the same eigenvectors with eigenvalues 1 and -1.

    Dynamically weighted Halley iterations in their QR form, which stay accurate next to singular matrices.
    """
    x, eye = a / max(np.linalg.norm(a), np.finfo(float).tiny), np.eye(len(a))
    low = EPS / len(a)
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        up = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        mid = (up - 1) ** 2 / 4
        over = up + mid - 1
        q = np.linalg.qr(np.concatenate([np.sqrt(over) * x, eye]))[0]
        new = mid / over * x + (up - mid / over) / np.sqrt(over) * q[:len(a)] @ q[len(a):].T
        new, moved = (new + new.T) / 2, np.linalg.norm(new - x)
        x, low = new, min(1 - EPS, low * (up + mid * square) / (1 + over * square))
        if moved < np.cbrt(EPS) and 1 - low < 1e-6:
            break
    return x


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the eigenvectors above a shift, and how many these are."""
    n, rng = len(a), np.random.default_rng(len(a))
    spread = np.linalg.norm(a - np.trace(a) / n * np.eye(n))
    for shift in (np.median(np.diag(a)), *(np.trace(a) / n + spread * part for part in (0, 1e-3, -1e-3, 0.01, -0.01, 0.1, -0.1))):
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(above))
        if 0 < k < n:
            basis = np.linalg.qr(above @ rng.standard_normal((n, k)))[0]
            basis = np.linalg.qr(above @ basis, mode="complete")[0]
            if np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k]) <= 100 * n * EPS * scale:
                return basis, k
    return None


def eigen(a: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and the unit eigenvectors of a symmetric matrix as columns.

    The polar factor of the shifted matrix gives the projector onto the eigenvectors above the shift. The two
    subspaces are split further until the matrix is diagonal to working precision.
    """
    scale = np.linalg.norm(a) if scale is None else scale
    beside = np.linalg.norm(a - np.diag(np.diag(a)))
    parts = None if beside <= EPS * scale else _split(a, scale)
    if parts is None:
        if beside > 100 * len(a) * EPS * scale:
            raise ArithmeticError("no shift splits the spectrum")
        order = np.argsort(-np.diag(a), kind="stable")
        return np.diag(a)[order], np.eye(len(a))[:, order]
    basis, k = parts
    inner = basis.T @ a @ basis
    inner = (inner + inner.T) / 2
    (high, left), (low, right) = eigen(inner[:k, :k], scale), eigen(inner[k:, k:], scale)
    return np.concatenate([high, low]), np.concatenate([basis[:, :k] @ left, basis[:, k:] @ right], axis=1)
