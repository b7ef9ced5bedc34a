"""Leading eigenpairs of a symmetric operator that is only known by its products.

Jacobi-Davidson: a small search space is solved exactly (Rayleigh-Ritz), and each pair
that isn't good enough yet adds a correction from its projected equation, solved
roughly by MINRES. Finished pairs are locked and projected out of
all later equations. The corrections of all open pairs advance together, so that one
product with a block of vectors serves them all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

INNER_STEPS = 5
MOST_ROUNDS = 500

Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the span of ``against``; directions they don't add go."""
    basis = against
    for column in vectors.T:
        size = np.linalg.norm(column)
        for _ in range(2):
            column = column - basis @ (basis.T @ column)
        left = np.linalg.norm(column)
        if left > 1e-10 * size:
            column = column / left
            column = column - basis @ (basis.T @ column)
            basis = np.column_stack([basis, column / np.linalg.norm(column)])
    return basis[:, against.shape[1]:]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column, by ``steps`` steps of MINRES."""
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    before, current = np.zeros_like(right), right / np.maximum(beta, tiny)
    older, old = np.zeros_like(right), np.zeros_like(right)
    found, rest, last_beta = np.zeros_like(right), beta, np.zeros_like(beta)
    cos, sin, last_cos, last_sin = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        following = product(current) - last_beta * before
        alpha = (current * following).sum(0)
        following = following - alpha * current
        beta = np.linalg.norm(following, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        upper = last_sin * last_beta
        middle = cos * last_cos * last_beta + sin * alpha
        corner = cos * alpha - sin * last_cos * last_beta
        diagonal = np.hypot(corner, beta)
        safe = np.maximum(diagonal, tiny)
        last_cos, last_sin, cos, sin = cos, sin, corner / safe, beta / safe
        older, old = old, (current - upper * older - middle * old) / safe
        found = found + np.where(diagonal > 0, cos * rest, 0) * old
        rest = -sin * rest
        before, current, last_beta = current, following / np.maximum(beta, tiny), beta
    return found


def leading_pairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive operator, falling, and their unit eigenvectors as columns.

    A pair is done when its residual is as small as rounding allows. ``product``
    multiplies the operator with the columns of a matrix.
    """
    count = min(count, size)
    most = min(size, max(8 * count, 32))
    precision = 8 * np.sqrt(size) * np.finfo(float).eps
    locked, values = np.zeros((size, 0)), np.zeros(0)
    space = orthonormal(np.random.default_rng(0).standard_normal((size, count)), locked)
    image = product(space)
    for _ in range(MOST_ROUNDS):
        small = space.T @ image
        ritz_values, mix = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-ritz_values)
        ritz_values, mix = ritz_values[order], mix[:, order]
        wanted = count - locked.shape[1]
        vectors, images = space @ mix, image @ mix
        residuals = images[:, :wanted] - ritz_values[:wanted] * vectors[:, :wanted]
        residuals -= locked @ (locked.T @ residuals)
        largest = max([*values, *np.abs(ritz_values)], default=0.0)
        complete = locked.shape[1] + space.shape[1] == size
        good = (np.linalg.norm(residuals, axis=0) <= precision * largest) | complete
        # Only a leading run is locked, so that no larger value is still to come.
        done = len(good) if good.all() else int(np.argmin(good))
        locked = np.column_stack([locked, vectors[:, :done]])
        values = np.append(values, ritz_values[:done])
        if locked.shape[1] == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, ritz_values = vectors[:, done:], images[:, done:], ritz_values[done:]
        wanted -= done
        if locked.shape[1] + space.shape[1] + wanted > most and space.shape[1] > 2 * wanted and most < size:
            space, image = space[:, :2 * wanted], image[:, :2 * wanted]
        near, shifts = space[:, :wanted], ritz_values[:wanted]

        def projected(block: np.ndarray) -> np.ndarray:
            block = block - locked @ (locked.T @ block)
            return block - near * (near * block).sum(0)

        corrections = minres(lambda block: projected(product(projected(block)) - shifts * block),
                             projected(-residuals[:, done:]), INNER_STEPS)
        added = orthonormal(np.column_stack([corrections, residuals[:, done:]]), np.column_stack([locked, space]))
        added = added[:, :wanted]
        if not added.shape[1]:
            added = orthonormal(np.random.default_rng(space.shape[1]).standard_normal((size, wanted)),
                                np.column_stack([locked, space]))
        space, image = np.column_stack([space, added]), np.column_stack([image, product(added)])
    raise ArithmeticError(f"eigenpairs didn't converge in {MOST_ROUNDS} rounds")
