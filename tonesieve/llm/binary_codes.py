"""Iterative quantisation (ITQ) binary codes (Gong and Lazebnik, 2011), split into multi-index Hamming table keys."""

import math
from dataclasses import dataclass

import numpy as np

# Maximum number of principal components per rotation. Each component yields one bit.
MAX_DIRECTIONS = 64
ITERATIONS = 25
MAX_TABLES = 128
N_TRIAL_PAIRS = 4096
# Shrink the mean as if the sample also contained this many zero vectors. Otherwise, centring a tiny sample
# would point its vectors in opposite directions, however similar they are.
MEAN_SHRINKAGE = 16


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes unit vectors as binary codes of ``n_tables`` substrings, one key per hash table.

    Similar vectors almost always share at least one key and are within Hamming distance ``radius``.
    ``recall`` is the fraction of trial pairs, generated exactly at the cosine threshold, that shared a key.
    """

    mean: np.ndarray
    planes: np.ndarray
    n_tables: int
    radius: int
    recall: float

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of hash table keys per vector."""
        bits = ((unit_vectors - self.mean) @ self.planes > 0).reshape(
            len(unit_vectors), self.n_tables, -1
        )
        return (bits @ (1 << np.arange(bits.shape[2]))).astype(np.int32)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = ITERATIONS
) -> np.ndarray:
    """Fit an ITQ rotation to centred points by alternating binary quantisation and orthogonal Procrustes steps."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    # With fewer points than dimensions, part of the rotation is underdetermined. Weak regularisation keeps it fixed.
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def learn_coder(
    unit_vectors: np.ndarray, min_cosine: float, key_bits: int, recall: float, seed: int
) -> BinaryCoder:
    """Fit a coder to a sample of unit vectors, using enough tables to reach ``recall`` at ``min_cosine``.

    One rotation yields too few bits, so more are fitted from different random initialisations. If ``MAX_TABLES``
    tables are not enough, the keys are shortened, which adds comparisons but never reduces recall.
    """
    rng = np.random.default_rng(seed)
    mean = unit_vectors.sum(axis=0) / (len(unit_vectors) + MEAN_SHRINKAGE)
    centred = unit_vectors - mean
    components = np.linalg.eigh(centred.T @ centred)[1][:, -MAX_DIRECTIONS:]
    trial_pairs = [
        (side - mean) @ components
        for side in _make_trial_pairs(unit_vectors, min_cosine, rng)
    ]
    projected = centred @ components
    rotations = np.empty((projected.shape[1], 0))
    bit_mismatches = np.empty((N_TRIAL_PAIRS, 0), bool)
    for bits_per_key in range(key_bits, -1, -1):
        matched = np.zeros(N_TRIAL_PAIRS, bool)
        for n_tables in range(1, MAX_TABLES + 1):
            code_length = n_tables * bits_per_key
            while rotations.shape[1] < code_length:
                rotation = learn_rotation(projected, rng)
                rotations = np.hstack([rotations, rotation])
                bit_mismatches = np.hstack(
                    [
                        bit_mismatches,
                        (trial_pairs[0] @ rotation > 0)
                        != (trial_pairs[1] @ rotation > 0),
                    ]
                )
            matched |= ~bit_mismatches[:, code_length - bits_per_key : code_length].any(
                axis=1
            )
            if matched.mean() >= recall:
                radius = int(bit_mismatches[:, :code_length].sum(axis=1).max()) + 1
                return BinaryCoder(
                    mean,
                    components @ rotations[:, :code_length],
                    n_tables,
                    radius,
                    matched.mean(),
                )
    raise ValueError("A recall cannot exceed 1.")


def _make_trial_pairs(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to the given cosine: half towards other samples, half at random."""
    samples, directions = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, N_TRIAL_PAIRS))
    ]
    directions[::2] = 0
    directions += 1e-6 * rng.standard_normal(directions.shape)
    directions -= samples * (samples * directions).sum(axis=1, keepdims=True)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    return samples, cosine * samples + math.sqrt(1 - cosine**2) * directions
