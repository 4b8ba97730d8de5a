"""Prefilter dissimilar unit vector pairs with half the multiplications and no false negatives.

Two targets are packed into each matrix row: the first, quantized, as the integer part and the
second as the fractional part. A dot product with an integer vector keeps the parts separable, so
it yields both cosines at once. The quantization error is bounded by the Cauchy-Schwarz inequality
and fully included in the returned bounds.
"""

from __future__ import annotations

import numpy as np

# A larger scale would reduce quantization error but leave fewer bits for the fractional part.
_QUANTIZATION_SCALE = 60
_FLOAT_ERROR = 2.0**-24
# Exceeds the floating-point error of computing both the bounds and the cosine itself.
_MARGIN = 1e-4


class CosinePrefilter:
    """Computes upper bounds on cosine similarity to fixed ``targets`` with norms of at most 1."""

    def __init__(self, targets: np.ndarray) -> None:
        self._count, dimensions = targets.shape
        max_norm = _QUANTIZATION_SCALE + dimensions**0.5 / 2 + 1
        self._noise = (dimensions + 2) * _FLOAT_ERROR * max_norm**2
        self._fraction = (0.5 - self._noise) / max_norm
        if self._fraction <= 0:
            raise ValueError(
                f"a float cannot hold two cosines of {dimensions} dimensions"
            )
        padded = np.pad(targets.astype(np.float32), [(0, self._count % 2), (0, 0)])
        quantized, self._moved = _quantize(padded[::2])
        self._packed = quantized + padded[1::2] * self._fraction

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on each target's cosine with any of the unit ``vectors``."""
        quantized, errors = _quantize(vectors)
        max_error = errors.max(initial=0) + _MARGIN
        products = self._packed @ quantized.T
        integer_parts = np.rint(products)
        products -= integer_parts
        even_bounds = integer_parts.max(
            axis=1, initial=0
        ) / _QUANTIZATION_SCALE**2 + self._moved * (1 + max_error)
        odd_bounds = (products.max(axis=1, initial=0) + self._noise) / (
            self._fraction * _QUANTIZATION_SCALE
        )
        return (
            np.stack([even_bounds, odd_bounds], axis=1).ravel()[: self._count]
            + max_error
        )


def _quantize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors scaled and rounded to integers, and each one's unscaled L2 error."""
    scaled = vectors * _QUANTIZATION_SCALE
    quantized = np.rint(scaled)
    scaled -= quantized
    return (
        quantized,
        np.sqrt(np.einsum("ij,ij->i", scaled, scaled)) / _QUANTIZATION_SCALE,
    )
