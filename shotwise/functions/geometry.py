"""NumPy helpers for processing bounded blocks of points within a single task."""

from collections.abc import Iterator

import numpy as np

# Number of pairs processed per block, chosen to fit in the CPU cache.
_PAIRS_PER_BLOCK = 65_536


def chunk_slices(end: int, chunk_size: int, start: int = 0) -> Iterator[slice]:
    """Split the range ``[start, end)`` into slices of at most ``chunk_size`` rows."""
    return (
        slice(offset, min(offset + chunk_size, end))
        for offset in range(start, end, chunk_size)
    )


def row_blocks(n_rows: int, n_cols: int) -> Iterator[slice]:
    """Split the rows of a pairwise matrix into slices that fit in the CPU cache."""
    return chunk_slices(n_rows, _PAIRS_PER_BLOCK // n_cols + 1)


def allocate_aligned(size: int) -> np.ndarray:
    """Allocate a float32 buffer aligned to a cache line for best SIMD performance."""
    buffer = np.empty(size + 16, np.float32)
    return buffer[-buffer.ctypes.data % 64 // 4 :][:size]


def allocate_block_buffer(max_cols: int) -> np.ndarray:
    """Allocate an aligned buffer that fits any ``row_blocks`` slice of a matrix with up to ``max_cols`` columns."""
    return allocate_aligned(_PAIRS_PER_BLOCK + max_cols)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matmul, accurate to about 1e-15 of the squared norms."""
    result = left @ (-2 * right.T)
    result += np.einsum("ij,ij->i", left, left)[:, None]
    result += np.einsum("ij,ij->i", right, right)
    return np.maximum(result, 0, out=result)


def standard_scores(values: np.ndarray) -> np.ndarray:
    """Compute z-scores per column using the population standard deviation. Constant columns become 0."""
    has_variance = values.min(axis=0) < values.max(axis=0)
    return np.divide(
        values - values.mean(axis=0),
        values.std(axis=0),
        out=np.zeros(values.shape),
        where=has_variance,
    )


def principal_axes(covariances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues in descending order and unit eigenvectors as rows, for a matrix or a stack of matrices.

    Each axis is oriented so that its largest-magnitude loading is positive. Ties go to the first such loading.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariances)
    axes = np.swapaxes(eigenvectors, -1, -2)[..., ::-1, :]
    max_index = np.argmax(
        np.abs(axes) >= np.abs(axes).max(axis=-1, keepdims=True) - 1e-9,
        axis=-1,
        keepdims=True,
    )
    return np.maximum(eigenvalues[..., ::-1], 0), axes * np.sign(
        np.take_along_axis(axes, max_index, axis=-1)
    )


def project_pca_2d(points: np.ndarray) -> np.ndarray:
    """Project centred points onto their first two principal components."""
    return points @ principal_axes(points.T @ points)[1][:2].T
