"""Shingle sets, MinHash LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014).

Each MinHash sample flips one bit of a bitmap. Samples shared by two sets cancel in the XOR of their bitmaps, so its
population count estimates the number of differing samples. The estimate is most accurate for highly similar sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    hash_strings,
    hash_windows,
    slice_texts_by_bytes,
)

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512

_FALSE_NEGATIVE_RATE = 1e-5
_NUM_STD_DEVS = 5
_SHINGLES_PER_BATCH = 512
_SALTS = hash_strings(pa.array(map(str, range(NUM_PERMUTATIONS)))) | np.uint64(1)
_PERMUTATIONS = _SALTS.astype(np.uint32)
_PARITY_BIASES = np.maximum(1 - 2 * np.arange(SKETCH_BITS + 1) / SKETCH_BITS, 1e-9)
_DIFFERENCE_ESTIMATES = np.minimum(
    -SKETCH_BITS / 4 * np.log(_PARITY_BIASES), NUM_PERMUTATIONS
).astype(np.float32)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``percent`` / 100."""

    width: int = 5
    percent: int = 80

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

        A text with fewer than ``width`` words produces a single shingle.
        """
        for batch_slice in slice_texts_by_bytes(texts):
            tokens = TokenizedTexts(pc.ascii_lower(texts[batch_slice]))
            for hashes in np.split(
                hash_strings(tokens.vocabulary)[tokens.codes], tokens.bounds[1:-1]
            ):
                shingles = np.sort(hash_windows(hashes, min(self.width, len(hashes))))
                yield np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return LSH bucket keys, using the largest band size that meets the false negative rate at the threshold."""
        valid_sizes = [
            size
            for size in range(1, 33)
            if (1 - (self.percent / 100) ** size) ** (NUM_PERMUTATIONS // size)
            <= _FALSE_NEGATIVE_RATE
        ]
        band_size = max(valid_sizes, default=1)
        salted = (signatures * _SALTS)[
            :, : NUM_PERMUTATIONS - NUM_PERMUTATIONS % band_size
        ]
        return salted.reshape(len(signatures), -1, band_size).sum(axis=2).view(np.int64)

    def plausible(self, sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Return whether each pair's estimated similarity is at most five standard deviations below the threshold."""
        threshold = self.percent / 100
        expected_diff = NUM_PERMUTATIONS * (1 - threshold)
        variance = expected_diff * threshold + 2 * expected_diff**2 / SKETCH_BITS
        return estimate_differing_samples(
            sketches, other_sketches
        ) <= expected_diff + _NUM_STD_DEVS * math.sqrt(variance)

    def linked(
        self, intersection_sizes: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * (
            sizes + other_sizes - intersection_sizes
        )


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature: the minimum shingle hash under each of ``NUM_PERMUTATIONS`` permutations."""
    hashes32 = (shingles * GOLDEN_RATIO_64 >> 32).astype(np.uint32)[:, None]
    signature = np.full(NUM_PERMUTATIONS, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
        np.minimum(
            signature,
            (hashes32[start : start + _SHINGLES_PER_BATCH] * _PERMUTATIONS).min(axis=0),
            out=signature,
        )
    return signature


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compute each signature's odd sketch: the parity of the sample count per bit, packed into 64-bit words."""
    bit_indices = ((signatures * _SALTS >> 40) % SKETCH_BITS).astype(
        np.int64
    ) + SKETCH_BITS * np.arange(len(signatures))[:, None]
    parity = np.zeros(len(signatures) * SKETCH_BITS, np.uint8)
    np.add.at(parity, bit_indices.ravel(), np.uint8(1))
    return np.packbits(parity & 1).view(np.uint64).reshape(len(signatures), -1)


def estimate_differing_samples(
    sketches: np.ndarray, other_sketches: np.ndarray
) -> np.ndarray:
    """Estimate how many MinHash samples differ between two sets. The matching fraction estimates Jaccard similarity."""
    word_pairs = zip(
        np.moveaxis(sketches, -1, 0).copy(), np.moveaxis(other_sketches, -1, 0).copy()
    )
    hamming_distances = sum(
        (np.bitwise_count(word ^ other_word) for word, other_word in word_pairs),
        np.uint16(0),
    )
    return _DIFFERENCE_ESTIMATES[hamming_distances]
