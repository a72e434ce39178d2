"""Map vectors to positions along randomly projected and shifted Hilbert curves."""

import numpy as np

_AXES, _BITS = 10, 6
# Maximum shift of a curve's grid on each axis, as a fraction of the data range.
_MAX_SHIFT = 0.25


def curve_keys(vectors: np.ndarray, num_curves: int) -> np.ndarray:
    """Return Hilbert keys with shape (vector, curve). Vector magnitude and trailing zeros do not affect the keys."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    keys = np.empty((len(vectors), num_curves), np.int64)
    for curve in range(num_curves):
        rng = np.random.default_rng(curve)
        shift = rng.uniform(0, _MAX_SHIFT, _AXES)
        projected = unit_vectors @ rng.standard_normal((vectors.shape[1], _AXES))
        # Approximate the normal CDF so that the points are spread uniformly over the unit cube.
        uniform_coords = (np.tanh(0.85 * projected) + 1) / 2
        keys[:, curve] = hilbert_index(
            ((uniform_coords + shift) / (1 + _MAX_SHIFT) * 2**_BITS).astype(np.int64),
            _BITS,
        )
    return keys


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell, given as a row of coordinates below 2^bits (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            # If the bit is set, invert the first axis's low bits; otherwise swap them with this axis's.
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_bits_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_bits_mask * is_set
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # Decode the interleaved bits as a Gray code.
            index = index << 1 | (index ^ axis >> level) & 1
    return index
