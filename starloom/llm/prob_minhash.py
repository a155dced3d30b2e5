"""Probability Jaccard similarity of weighted shingles, computed exactly or estimated with ProbMinHash.

The similarity of two weight vectors x and y (Moulton and Jiang, 2018) is the sum, over their shared
shingles i, of 1 / sum_j max(x_j / x_i, y_j / y_i). It equals the Jaccard similarity when no shingle repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starloom.llm.ragged import RaggedArray
from starloom.llm.words import GOLDEN, tokenize_on_whitespace, mix64, hash_shingles

LOW_32_BITS_MASK = (1 << 32) - 1
MAX_HASH_SENTINEL = np.iinfo(np.uint64).max
# Number of shared shingles per batch of the matrix multiplication.
PRODUCT_COLUMNS = 2048


class WeightedShingleSets:
    """The distinct shingles of each text, weighted by their frequency in that text.

    A text shorter than the shingle width, including an empty one, is padded to a single shingle.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = tokenize_on_whitespace(texts)
        padding = np.maximum(width - words.sizes(), 0)
        padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
        self.elements, self.counts = hash_shingles(
            RaggedArray.of_sizes(padded, words.sizes() + padding), width
        ).tally()
        totals = np.add.reduceat(self.counts, self.elements.offsets[:-1])
        self.weights = RaggedArray(
            self.counts / np.repeat(totals, self.elements.sizes()),
            self.elements.offsets,
        )

    def fingerprints(self) -> list[bytes]:
        """Return a 16-byte fingerprint per text, identical for texts with the same weighted shingles."""
        counts = self.counts.astype(np.uint64)
        starts = self.elements.offsets[:-1]
        hashes = [
            np.add.reduceat(mix64(self.elements.values + counts * factor), starts)
            for factor in (1, GOLDEN)
        ]
        return [pair.tobytes() for pair in np.column_stack(hashes)]

    def signatures(self, size: int) -> np.ndarray:
        """Return a ProbMinHash signature (Ertl, 2020) of `size` registers per text.

        Two texts match in each register with probability equal to their similarity. Each shingle drives a
        Poisson process seeded by its hash, with its weight as the rate. Each arrival is assigned to a random
        register, which keeps the earliest one. Sampling stops for a shingle once its arrival time exceeds
        every register of its text, usually after one arrival for long texts. A register packs the time into
        the high bits and the shingle hash into the low bits, so a single minimum updates both.
        """
        registers = np.full((len(self.elements), size), MAX_HASH_SENTINEL)
        shingles = self.elements.values
        rates = self.counts
        row_ids = self.elements.owners()
        elapsed, num_draws = np.zeros(len(shingles)), 0
        while len(shingles):
            draw_ids = (
                np.arange(
                    num_draws, num_draws + max(num_draws // 2, 1), dtype=np.uint64
                )
                + 1
            )
            random_bits = mix64(shingles + (draw_ids * GOLDEN)[:, None])
            times = (
                elapsed
                + np.cumsum(-np.log(((random_bits >> 32) + 0.5) / 2**32), axis=0)
                / rates
            )
            arrivals = (
                times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
                | shingles & LOW_32_BITS_MASK
            )
            register_ids = row_ids * size + (
                (random_bits & LOW_32_BITS_MASK) * size >> 32
            ).view(np.int64)
            np.minimum.at(
                registers.reshape(-1), register_ids.reshape(-1), arrivals.reshape(-1)
            )
            active = np.flatnonzero(arrivals[-1] < registers.max(axis=1)[row_ids])
            shingles = shingles[active]
            rates = rates[active]
            row_ids = row_ids[active]
            elapsed = times[-1, active]
            num_draws += len(draw_ids)
        return registers & LOW_32_BITS_MASK

    def band_keys(self, bands: int, rows: int) -> np.ndarray:
        """Return each text's LSH keys, one per band of `rows` registers. Different bands never share a key."""
        indexed_registers = (
            self.signatures(bands * rows)
            | np.arange(bands * rows, dtype=np.uint64) << 32
        )
        return (
            mix64(indexed_registers).reshape(-1, bands, rows).sum(axis=2).view(np.int64)
        )

    def similarity(self, left: int, right: int) -> float:
        """Return the exact similarity of two texts. Sorting by weight ratio resolves all max terms at once."""
        shingles = self.elements.row(left), self.elements.row(right)
        _, left_indices, right_indices = np.intersect1d(
            *shingles, assume_unique=True, return_indices=True
        )
        x = self.weights.row(left)[left_indices]
        y = self.weights.row(right)[right_indices]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_dominant_mass = 1 - np.cumsum(x)
        y_dominant_mass = 1 - y.sum() + np.cumsum(y)
        return float((1 / (x_dominant_mass / x + y_dominant_mass / y)).sum())

    def similarity_ceilings(self) -> np.ndarray:
        """Return pairwise upper bounds on similarity, which are exact when no shingle repeats.

        If the shared shingles have total weights s and t in the two texts, the bound is 1 / (1/s + 1/t - 1).
        """
        order = np.argsort(self.elements.values)
        _, columns, doc_freqs = np.unique(
            self.elements.values[order], return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[columns] > 1
        order = order[is_shared]
        columns = (np.cumsum(doc_freqs > 1) - 1)[columns[is_shared]]
        row_ids = self.elements.owners()[order]
        weights = self.weights.values[order]

        num_texts = len(self.elements)
        num_columns = int((doc_freqs > 1).sum())
        overlap = np.zeros((num_texts, num_texts), np.float32)
        for start in range(0, num_columns, PRODUCT_COLUMNS):
            batch = slice(*np.searchsorted(columns, [start, start + PRODUCT_COLUMNS]))
            dense = np.zeros(
                (num_texts, min(PRODUCT_COLUMNS, num_columns - start)), np.float32
            )
            dense[row_ids[batch], columns[batch] - start] = weights[batch]
            overlap += dense @ np.sign(dense).T
        with np.errstate(divide="ignore"):
            np.reciprocal(overlap, out=overlap)
        overlap += overlap.T - 1
        return np.reciprocal(overlap, out=overlap)
