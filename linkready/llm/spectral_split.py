"""Compute the leading eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor U of A - sI has eigenvalue 1 for each eigenvalue of A above the shift s,
and -1 for the rest. So (U + I) / 2 projects onto an invariant subspace, and A decouples into two
smaller matrices. U is computed by the QR-based dynamically weighted Halley iteration, QDWH
(Nakatsukasa and Higham, 2013), which converges in at most six iterations.
"""

from collections.abc import Iterator

import numpy as np
from numpy.linalg import norm, qr

_EPSILON = np.finfo(float).eps
_MAX_SHIFTS = 20


def eigenpairs(matrix: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Yield each eigenvalue with a unit eigenvector, in descending eigenvalue order.

    Subspaces are split lazily, so taking a few pairs is cheaper than a full decomposition.
    """
    tolerance = 8 * _EPSILON * np.sqrt(len(matrix)) * norm(matrix)
    rng = np.random.default_rng(0)
    pending = [(matrix, np.eye(len(matrix)))] if len(matrix) else []
    while pending:
        block, basis = pending.pop()
        mean = np.trace(block) / len(block)
        if norm(block - mean * np.eye(len(block))) <= tolerance:
            yield from ((float(mean), vector) for vector in basis.T)
        else:
            for subspace in _split_spectrum(
                block - mean * np.eye(len(block)), tolerance, rng
            ):
                subblock = subspace.T @ block @ subspace
                pending.append(((subblock + subblock.T) / 2, basis @ subspace))


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the orthogonal factor U of `matrix` = UH, for a square, nonsingular matrix."""
    factor, size = matrix / norm(matrix), len(matrix)
    sigma_min = _EPSILON / 2
    while 1 - sigma_min > 4 * _EPSILON:
        # Weights of the rational function that best maps singular values in [sigma_min, 1] to 1.
        gamma = np.cbrt(4 * (1 - sigma_min**2) / sigma_min**4)
        root = np.sqrt(1 + gamma)
        a = (
            root
            + np.sqrt(8 - 4 * gamma + 8 * (2 - sigma_min**2) / (sigma_min**2 * root))
            / 2
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        sigma_min *= (a + b * sigma_min**2) / (1 + c * sigma_min**2)
    return factor


def _split_spectrum(
    centred: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above an interior shift.

    A shift equal to an eigenvalue gives no projector, so another is tried. Each attempt starts in
    a random basis, which keeps QR without pivoting stable and the diagonal inside the spectrum.
    """
    size = len(centred)
    for _ in range(_MAX_SHIFTS):
        rotation = qr(rng.standard_normal((size, size))).Q
        rotated = rotation.T @ centred @ rotation
        sign = polar_factor(rotated - np.median(np.diag(rotated)) * np.eye(size))
        projector = (sign + sign.T) / 4 + np.eye(size) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            basis = rotation @ qr(projector @ qr(projector[:, :rank]).Q, "complete").Q
            above, below = basis[:, :rank], basis[:, rank:]
            if norm(below.T @ centred @ above) <= tolerance:
                return below, above
    raise ArithmeticError("no shift splits the spectrum")
