"""Binary codes for vectors, learnt by iterative quantisation (ITQ; Gong and Lazebnik, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from starloom.llm.ragged import RaggedArray, concat_ranges

ROTATION_STEPS, MAX_COMPONENTS = 25, 128
MAX_TABLES, TRIAL_PAIRS = 256, 4000


@dataclass(frozen=True)
class BinaryCoder:
    """Binary encoder for unit vectors. Each bit gives the vector's side of a hyperplane through the data mean.

    Each code is split into substrings of `table_bits` bits, one key per hash table in a multi-index.
    """

    centre: np.ndarray
    hyperplanes: np.ndarray
    table_bits: int

    @property
    def tables(self) -> int:
        return self.hyperplanes.shape[1] // self.table_bits

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's key in every hash table."""
        bits = (unit_vectors - self.centre) @ self.hyperplanes[
            :, : self.tables * self.table_bits
        ] > 0
        return bits.reshape(len(unit_vectors), self.tables, self.table_bits) @ (
            1 << np.arange(self.table_bits)
        )


def fit_coder(
    unit_vectors: np.ndarray, table_bits: int, threshold: float, recall: float
) -> BinaryCoder:
    """Fit enough bits for pairs at cosine similarity `threshold` to collide in some table with probability `recall`.

    Recall is estimated on the sample. Each rotation yields one bit per principal component, so longer codes
    concatenate several rotations fitted from different random initialisations. If `MAX_TABLES` tables cannot
    reach the target, for example when all vectors point in nearly the same direction, the keys are shortened.
    """
    rng = np.random.default_rng(0)
    centre = unit_vectors.mean(axis=0)
    _, components = np.linalg.eigh((unit_vectors - centre).T @ (unit_vectors - centre))
    components = components[:, ::-1][:, :MAX_COMPONENTS]
    pairs = _sample_pairs_at_cosine(threshold, unit_vectors, rng)
    hyperplanes = np.zeros((len(centre), 0))
    while True:
        if hyperplanes.shape[1] < MAX_TABLES * table_bits:
            hyperplanes = np.hstack(
                [
                    hyperplanes,
                    components
                    @ fit_itq_rotation((unit_vectors - centre) @ components, rng),
                ]
            )
        elif table_bits > 1:
            table_bits = 3 * table_bits // 4
        else:
            return BinaryCoder(centre, np.zeros((len(centre), 1)), 1)
        coder = BinaryCoder(
            centre, hyperplanes[:, : MAX_TABLES * table_bits], table_bits
        )
        recall_curve = np.logical_or.accumulate(
            coder.keys(pairs[0]) == coder.keys(pairs[1]), axis=1
        ).mean(axis=0)
        if (recall_curve >= recall).any():
            num_tables = int(np.argmax(recall_curve >= recall)) + 1
            return BinaryCoder(
                centre, hyperplanes[:, : num_tables * table_bits].copy(), table_bits
            )


def fit_itq_rotation(
    points: np.ndarray, rng: np.random.Generator, steps: int = ROTATION_STEPS
) -> np.ndarray:
    """Fit a rotation that reduces the quantisation error of centred points, alternating sign and Procrustes steps."""
    rotation, _ = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))
    for _ in range(steps):
        # Regularise slightly towards the previous rotation to stabilise directions that the points don't span.
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-9 * rotation
        )
        rotation = u @ vt
    return rotation


def to_unit_vectors(vectors: RaggedArray, dimension: int) -> np.ndarray:
    """Return float64 unit vectors of size `dimension`. Shorter inputs are zero-padded; longer ones wrap around."""
    sizes = vectors.sizes()
    matrix = np.zeros((len(vectors), dimension))
    if (sizes == dimension).all():
        matrix[:] = vectors.values.reshape(matrix.shape)
    else:
        np.add.at(
            matrix,
            (vectors.owners(), concat_ranges(np.zeros_like(sizes), sizes) % dimension),
            vectors.values,
        )
    return _l2_normalise(matrix)


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each non-zero row. Prescaling by a power of two is exact and prevents overflow when squaring."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def _sample_pairs_at_cosine(
    cosine: float, unit_vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with the given cosine similarity by rotating sampled vectors towards other sampled vectors."""
    anchors, targets = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, TRIAL_PAIRS))
    ]
    targets = targets + rng.normal(scale=1e-6, size=targets.shape)
    orthogonal = _l2_normalise(
        targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, _l2_normalise(
        cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
    )
