"""Randomised truncated SVD of a row-distributed matrix.

Based on Halko, Martinsson and Tropp, "Finding structure with randomness" (2011), with the final
single-pass step from Tropp et al., "Fixed-rank approximation of a positive-semidefinite matrix from
streaming data" (2017). The matrix ``A`` is accessed only through Gram products ``A'A X``, where
``X`` is tall and skinny.
"""

from collections.abc import Callable

import numpy as np

OVERSAMPLING = 8

_RANK_TOLERANCE = 1e-6


def randomised_svd(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    num_columns: int,
    rank: int,
    power_iterations: int = 0,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` singular values, descending, and right singular vectors as columns.

    Calls ``gram_matmul`` once, plus once per power iteration. More iterations improve accuracy.
    """
    shape = (num_columns, min(num_columns, rank + OVERSAMPLING))
    sketch = np.random.default_rng(seed).standard_normal(shape)
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = gram_matmul(basis)
    core = basis.T @ sketch
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    is_significant = eigenvalues > _RANK_TOLERANCE * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    singular_vectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return singular_values[:rank], singular_vectors[:, :rank]
