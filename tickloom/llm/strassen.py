"""Exact integer matrix multiplication with seven block products per recursion level instead of eight (Strassen, 1969)."""

import numpy as np

LEAF_SIZE = 16


def _pad_to_multiple(matrix: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(
        matrix.astype(np.int64, copy=False),
        [(0, -size % multiple) for size in matrix.shape],
    )


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    rows, columns = (size // 2 for size in matrix.shape)
    return (
        matrix[:rows, :columns],
        matrix[:rows, columns:],
        matrix[rows:, :columns],
        matrix[rows:, columns:],
    )


def _multiply(left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    if depth == 0:
        return left @ right
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    m1 = _multiply(a11 + a22, b11 + b22, depth - 1)
    m2 = _multiply(a21 + a22, b11, depth - 1)
    m3 = _multiply(a11, b12 - b22, depth - 1)
    m4 = _multiply(a22, b21 - b11, depth - 1)
    m5 = _multiply(a11 + a12, b22, depth - 1)
    m6 = _multiply(a21 - a11, b11 + b12, depth - 1)
    m7 = _multiply(a12 - a22, b21 + b22, depth - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def strassen_product(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right`` in int64, splitting recursively while every dimension stays at least ``leaf_size``.

    Dimensions are zero-padded so that they halve evenly. Integer overflow wraps around, so every entry that fits in
    int64 is exact, even if an intermediate sum overflows.
    """
    depth = max((min(*left.shape, right.shape[1]) // leaf_size).bit_length() - 1, 0)
    return _multiply(
        _pad_to_multiple(left, 2**depth), _pad_to_multiple(right, 2**depth), depth
    )[: len(left), : right.shape[1]]
