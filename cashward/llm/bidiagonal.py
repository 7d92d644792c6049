"""Singular values and right singular vectors of a small square matrix via bidiagonalisation.

Householder reflections reduce the matrix to bidiagonal form (Golub and Kahan, 1965). The
differential qd algorithm with shifts (dqds) computes its singular values to high relative accuracy
(Fernando and Parlett, 1994). A twisted factorisation at each value then gives its vector in linear
time (Dhillon and Parlett, "Orthogonal eigenvectors and relative gaps", 2004).

``q`` and ``e`` are the squared diagonal and superdiagonal entries, and an *eigenvalue* is a
squared singular value.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

EPSILON = float(np.finfo(float).eps)

# Eigenvalues with a smaller relative gap form a cluster, whose vectors must be orthogonalised.
_CLUSTER_TOLERANCE = 1e-6

# Perturbs a shift just enough that no single eigenvalue of a cluster dominates the others.
_CLUSTER_PERTURBATION = 1 + 64 * EPSILON


class Bidiagonal(NamedTuple):
    """The factorisation ``A = U B V'``: ``B`` is ``diagonal`` and ``upper``, ``V`` is ``basis``."""

    diagonal: np.ndarray
    upper: np.ndarray
    basis: np.ndarray


def compute_principal_directions(
    matrix: np.ndarray, num_vectors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values, descending, and the top ``num_vectors`` unit vectors as columns.

    A numerically zero value is returned as zero and has no vector. Equal values get orthogonal
    vectors, and each vector's largest-magnitude entry is positive.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(size), np.zeros((size, 0))
    diagonal, upper, basis = bidiagonalise(matrix / scale)
    tolerance = EPSILON * np.linalg.norm(matrix / scale)
    split_points = [0, *(np.flatnonzero(np.abs(upper) <= tolerance) + 1), size]
    spectrum = sorted(
        (
            (value, start, end)
            for start, end in pairwise(split_points)
            for value in compute_singular_values(
                diagonal[start:end], upper[start : end - 1]
            )
        ),
        reverse=True,
    )
    values = np.array(
        [value if value > 16 * size * tolerance else 0 for value, _, _ in spectrum]
    )

    vectors = np.zeros((size, min(num_vectors, np.count_nonzero(values))))
    for column, (value, start, end) in enumerate(spectrum[: vectors.shape[1]]):
        cluster = vectors[start:end, :column][
            :, values[:column] < value * (1 + _CLUSTER_TOLERANCE)
        ]
        block = diagonal[start:end], upper[start : end - 1]
        if cluster.any():
            vectors[start:end, column] = TwistedFactorisation(
                *block, value**2 * _CLUSTER_PERTURBATION
            ).beside(cluster)
        else:
            vectors[start:end, column] = TwistedFactorisation(*block, value**2).vector()
    directions = basis @ vectors
    largest = np.take_along_axis(
        directions, np.abs(directions).argmax(axis=0)[None], axis=0
    )
    return values * scale, directions * np.sign(largest)


def bidiagonalise(matrix: np.ndarray) -> Bidiagonal:
    """Reduce a square matrix to upper bidiagonal form using Householder reflections."""
    work = matrix.astype(float)
    basis = np.eye(len(matrix))
    for i in range(len(work) - 1):
        reflector = _householder_vector(work[i:, i])
        work[i:, i:] -= np.outer(reflector, reflector @ work[i:, i:])
        reflector = _householder_vector(work[i, i + 1 :])
        for columns in (work[i:, i + 1 :], basis[:, i + 1 :]):
            columns -= np.outer(columns @ reflector, reflector)
    return Bidiagonal(work.diagonal().copy(), work.diagonal(1).copy(), basis)


def compute_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Compute the singular values of a bidiagonal matrix with dqds, in descending order.

    Each transform subtracts a shift from all eigenvalues and drives the last ``e`` towards zero. A
    negligible ``e`` splits the array, and a one-entry block plus its total shift is an eigenvalue.
    """
    eigenvalues = []
    blocks = [(np.square(diagonal).tolist(), np.square(upper).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        if not e:
            eigenvalues.append(q[0] + total_shift)
        elif split := _find_split_point(q, e, total_shift):
            blocks += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
        else:
            for shift in _candidate_shifts(q, e, total_shift):
                if transformed := _dqds_transform(
                    q, e, shift, negligible=EPSILON**2 * total_shift
                ):
                    blocks.append((*transformed, total_shift + shift))
                    break
    return np.sqrt(sorted(eigenvalues, reverse=True))


class TwistedFactorisation:
    """Top-down and bottom-up factorisations of ``B'B - shift``, computed without forming ``B'B``.

    Joining the two at a row gives a twisted factorisation, whose twist pivot is that row's
    ``gamma``. The smallest ``|gamma|`` marks a large entry of the eigenvector nearest the shift.
    """

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, shift: float) -> None:
        q = np.square(diagonal)
        e = np.square(upper)
        size = len(diagonal)
        off_diagonal = diagonal[:-1] * upper
        min_pivot = EPSILON**2 * shift
        self._down = np.empty(size - 1)
        self._up = np.empty(size - 1)
        top_down = np.full(size, -shift)
        bottom_up = np.full(size, q[-1] - shift)
        for i in range(size - 1):
            pivot = q[i] + top_down[i] or min_pivot
            self._down[i] = off_diagonal[i] / pivot
            top_down[i + 1] = e[i] * top_down[i] / pivot - shift
        for i in reversed(range(size - 1)):
            pivot = e[i] + bottom_up[i + 1] or min_pivot
            self._up[i] = off_diagonal[i] / pivot
            bottom_up[i] = q[i] * bottom_up[i + 1] / pivot - shift
        gamma = top_down + bottom_up + shift
        self._gamma = np.where(gamma == 0, min_pivot, gamma)

    def vector(self) -> np.ndarray:
        """Return the unit eigenvector of an isolated eigenvalue equal to the shift."""
        return _unit(self._solved(np.abs(self._gamma).argmin()))

    def beside(self, known_vectors: np.ndarray) -> np.ndarray:
        """Return another unit eigenvector of a cluster, orthogonal to ``known_vectors``' columns.

        The solutions for all twist indices form the inverse, which the cluster's vectors dominate.
        """

        def orthogonalise(columns: np.ndarray) -> np.ndarray:
            return columns - known_vectors @ (known_vectors.T @ columns)

        inverse = (
            np.column_stack([*map(self._solved, range(len(self._gamma)))]) / self._gamma
        )
        residual = orthogonalise(inverse)
        vector = _unit(
            orthogonalise(residual[:, np.linalg.norm(residual, axis=0).argmax()])
        )
        return _unit(orthogonalise(orthogonalise(inverse @ vector)))

    def _solved(self, twist_index: int) -> np.ndarray:
        leading_entries = np.cumprod(-self._down[:twist_index][::-1])[::-1]
        return np.concatenate(
            [leading_entries, [1.0], np.cumprod(-self._up[twist_index:])]
        )


def _unit(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return ``v`` such that ``I - v v'`` reflects ``vector`` onto the first axis."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    reflector = vector / np.abs(vector).max()
    reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
    return np.sqrt(2) * _unit(reflector)


def _find_split_point(q: list[float], e: list[float], total_shift: float) -> int | None:
    """Return the index at which the last negligible ``e`` splits ``q``, or None."""
    if e[-1] <= EPSILON**2 * (total_shift + q[-1]):
        return len(e)
    return next(
        (i + 1 for i in reversed(range(len(e))) if e[i] <= EPSILON**2 * total_shift),
        None,
    )


def _candidate_shifts(
    q: list[float], e: list[float], total_shift: float
) -> list[float]:
    """Return the shifts to try, largest first. The last is zero, which always succeeds.

    The pivots of an unshifted transform bound the smallest eigenvalue: it is at most the smallest
    pivot, and its reciprocal is at most the sum of their reciprocals.
    """
    pivots = [q[0]]
    for q_next, e_i in zip(q[1:], e):
        pivots.append(q_next * (pivots[-1] / (pivots[-1] + e_i)))
    high = min(pivots)
    if high <= EPSILON**2 * total_shift:
        return [0.0]
    low = high / sum(high / pivot for pivot in pivots) * (1 - 4 * len(q) * EPSILON)
    return [(low + high) / 2, low, 0.0] if low < 0.9 * high else [low, 0.0]


def _dqds_transform(
    q: list[float], e: list[float], shift: float, negligible: float
) -> tuple[list[float], list[float]] | None:
    """Return ``(q, e)`` with eigenvalues reduced by ``shift``, or None if one would be negative."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for q_next, e_i in zip(q[1:], e):
        if pivot < 0:
            return None
        pivot = pivot if pivot > negligible else 0.0
        new_q.append(pivot + e_i)
        new_e.append(q_next * (e_i / new_q[-1]))
        pivot = q_next * (pivot / new_q[-1]) - shift
    return ([*new_q, pivot], new_e) if pivot >= 0 else None
