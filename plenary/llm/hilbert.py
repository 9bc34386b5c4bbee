"""Places of points along a Hilbert curve through any number of dimensions."""

from __future__ import annotations

import numpy as np


def places(points: np.ndarray, bits: int) -> np.ndarray:
    """Sortable bytes for each row of whole numbers below ``2**bits``.

    Neighbours on the curve are neighbours in space. Going down from the
    highest bit, each half of a dimension turns the axes of the smaller cubes
    inside it; a Gray code then gives the order of the cubes.
    """
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        half, below = 1 << bit, (1 << bit) - 1
        for axis in x:
            flipped = (axis & half) != 0
            swapped = np.where(flipped, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(flipped, below, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turn
    planes = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)])
    return np.packbits(planes.transpose(2, 0, 1).reshape(x.shape[1], -1).astype(np.uint8), axis=1)
