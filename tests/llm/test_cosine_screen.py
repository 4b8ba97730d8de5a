"""Test the cosine prefilter's upper bounds against double-precision cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from threadmill.llm.cosine_screen import CosinePrefilter


def unit(vectors):
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


@pytest.mark.parametrize("dimensions", [1, 2, 7, 112, 600])
def test_cosine_never_exceeds_upper_bound(dimensions):
    rng = np.random.default_rng(dimensions)
    gaussian = rng.standard_normal((40, dimensions))
    # Components of equal magnitude round in the same direction, so rounding errors accumulate.
    edge_cases = [
        np.sign(gaussian),
        gaussian**7,
        np.eye(dimensions)[:5],
        np.ones((1, dimensions)),
    ]
    unit_vectors = unit(np.vstack([gaussian, gaussian + gaussian[0], *edge_cases]))
    targets = np.vstack(
        [unit_vectors, -unit_vectors, np.zeros((1, dimensions), np.float32)]
    )
    for ordered_targets in (
        targets,
        rng.permutation(targets),
        np.repeat(targets, 2, axis=0),
    ):
        prefilter = CosinePrefilter(ordered_targets)
        for vector in targets:
            assert (
                prefilter.bounds(vector[None]) >= ordered_targets.astype(float) @ vector
            ).all()


def test_prunes_most_unrelated_vectors():
    targets, vectors = map(
        unit, np.random.default_rng(0).standard_normal((2, 501, 112))
    )
    bounds = CosinePrefilter(targets).bounds(vectors)
    assert (bounds >= (targets @ vectors.T).max(axis=1)).all() and np.mean(
        bounds >= 0.5
    ) < 0.05


def test_handles_empty_inputs_and_rejects_too_many_dimensions():
    vectors = np.eye(3, dtype=np.float32)
    assert CosinePrefilter(vectors[:0]).bounds(vectors).tolist() == []
    assert CosinePrefilter(vectors).bounds(vectors[:0]).max() < 0.01
    with pytest.raises(ValueError, match="5000 dimensions"):
        CosinePrefilter(np.zeros((1, 5_000)))
