"""Exact products of integer matrices by Strassen's recursion."""

from __future__ import annotations

import numpy as np

SMALLEST = 32
_EXACT = float(1 << 53)


def _leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Doubles hold every partial sum exactly as long as none can reach 2**53.
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices whose products fit 64 bits.

    Each level pads odd sides with zeros, then gets the four quarters of the product
    from seven products of quarters; small matrices are multiplied directly.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= SMALLEST:
        return _leaf(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    product = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return product[:rows, :columns]
