"""Places of points along a Hilbert curve, which keeps near points together."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """For each row of ``cells`` (from 0 to 2**bits - 1 in every dimension), its place as sortable bytes.

    Skilling's method: the turns of the curve are undone from the coarsest bit to the
    finest, and the Gray code of what is left gives the place.
    """
    x = cells.T.astype(np.int64)
    steps = [1 << b for b in range(bits - 1, 0, -1)]
    for step in steps:
        for i in range(len(x)):
            upper = x[i] & step != 0
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & (step - 1))
            x[0] ^= np.where(upper, step - 1, swapped)
            x[i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for step in steps:
        turned ^= np.where(x[-1] & step != 0, step - 1, 0)
    x ^= turned
    planes = [(x >> b) & 1 for b in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)]
