"""Shingle sets, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch hashes each MinHash value to one bit and flips it. Values shared by two documents
cancel in the XOR of their sketches, so its population count reflects only the values that differ.
More similar documents have fewer differing values, which makes the estimate more precise.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corkwise.llm import arrays

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512
# Maximum LSH false negative rate for a pair at the threshold. Bands are as long as this allows.
_MISS_RATE = 1e-5
# A pair is rejected only if its sketch distance is this many standard deviations above the
# distance expected at the threshold.
_SKETCH_MARGIN = 5
_SHINGLES_PER_PASS = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """The word shingle size and Jaccard similarity threshold that define near-duplicates."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 5 <= self.percent <= 100:
            raise ValueError(
                "Expected at least one word a shingle and a percent from 5 to 100"
            )

    @property
    def band_rows(self) -> int:
        """The number of MinHash values per LSH band."""
        threshold = self.percent / 100
        return max(
            r
            for r in range(1, 33)
            if (1 - threshold**r) ** (NUM_PERMUTATIONS // r) <= _MISS_RATE
        )

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance between the sketches of a candidate pair."""
        threshold = self.percent / 100
        n_differing = 2 * NUM_PERMUTATIONS * (1 - threshold)
        parity_bias = math.exp(-2 * n_differing / SKETCH_BITS)
        sampling_variance = (
            4 * NUM_PERMUTATIONS * threshold * (1 - threshold) * parity_bias**2
        )
        sketch_variance = (
            SKETCH_BITS / 4 * (1 - parity_bias**2) - n_differing * parity_bias**2
        )
        expected_distance = SKETCH_BITS / 2 * (1 - parity_bias)
        return math.ceil(
            expected_distance
            + _SKETCH_MARGIN * math.sqrt(sampling_variance + sketch_variance)
        )

    def holds(
        self, intersection_sizes: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Check exact Jaccard similarity against the threshold, given set and intersection sizes."""
        return 100 * intersection_sizes >= self.percent * (
            size + other_sizes - intersection_sizes
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted distinct 64-bit hashes of each text's shingles.

    A text shorter than `shingle_size` words produces one shingle, or none if it has no words.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    starts = arrays.sizes_to_offsets(n_words + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], n_words)] = arrays.hash_strings(
        words.vocabulary
    )[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for position in range(shingle_size):
        hashes = arrays.mix_hashes(hashes ^ padded[position : position + len(hashes)])
    counts = np.minimum(n_words, np.maximum(n_words - shingle_size + 1, 1))
    sorted_shingles = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [shingles[arrays.is_run_start(shingles)] for shingles in sorted_shingles]


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute a MinHash signature of `NUM_PERMUTATIONS` values per set. Sets must be non-empty."""
    offsets = arrays.sizes_to_offsets([len(elements) for elements in sets])
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    elements = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
    factors = arrays.mix_hashes(np.arange(NUM_PERMUTATIONS, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    minima = np.full((NUM_PERMUTATIONS, len(sets)), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(elements), _SHINGLES_PER_PASS):
        chunk = elements[start : start + _SHINGLES_PER_PASS]
        set_slice = slice(
            offsets.searchsorted(start, "right") - 1,
            offsets.searchsorted(start + len(chunk)),
        )
        set_starts = np.maximum(offsets[set_slice] - start, 0)
        chunk_minima = [
            np.minimum.reduceat(chunk * factor, set_starts) for factor in factors
        ]
        minima[:, set_slice] = np.minimum(minima[:, set_slice], chunk_minima)
    # Tag each value with its permutation index so that only values of the same permutation match.
    tags = np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << np.uint64(32)
    return arrays.mix_hashes(np.ascontiguousarray(minima.T) | tags)


def band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Compute one LSH bucket key per band of `band_rows` MinHash values."""
    bands = signatures[:, : NUM_PERMUTATIONS // band_rows * band_rows].reshape(
        len(signatures), -1, band_rows
    )
    return bands.sum(axis=2).view(np.int64)


def fold(signatures: np.ndarray) -> np.ndarray:
    """Compute the odd sketch of each MinHash signature, packed into 64-bit words."""
    row_offsets = SKETCH_BITS * np.arange(len(signatures))[:, None]
    bit_indices = row_offsets + (signatures % np.uint64(SKETCH_BITS)).astype(np.int64)
    parities = (
        np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)) & 1
    )
    return np.packbits(parities).view(np.int64).reshape(len(signatures), -1)


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from `sketch` to each sketch in `others`."""
    return np.bitwise_count((others ^ sketch).view(np.uint64)).sum(
        axis=-1, dtype=np.int64
    )


def estimated_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between sketches."""
    parity_bias = np.maximum(1 - 2 * distance / SKETCH_BITS, 1e-12)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)
