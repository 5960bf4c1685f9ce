"""Helpers for the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 * 2**20

# 2^64 divided by the golden ratio, the multiplier of Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive runs that, but for their last item, stay within ``limit`` in size."""
    window = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(window, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_texts_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """``runs`` of texts by their bytes, which bound a task's working memory.

    What a run has freed goes back to the system. Otherwise a reused worker holds Arrow's peak and NumPy's for good.
    """
    for run in slice_by_size(byte_sizes(texts), limit):
        yield run
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into the ``text_runs`` of their ``text`` column."""
    return (
        batch[run]
        for batch in batches
        for run in slice_texts_by_bytes(batch["text"], limit)
    )


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; none for a null."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(string, seed) for string in as_bytes(strings)],
        np.uint64,
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive hashes, sensitive to their order."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count]
    for place in range(1, width):
        windows = (windows ^ (windows >> np.uint64(29))) * GOLDEN_RATIO_64 + hashes[
            place : place + count
        ]
    return windows


class TokenizedTexts:
    """The words of several texts, split at ASCII white space, so that work is done once per distinct word.

    Text ``i`` consists of the words ``vocabulary[codes[bounds[i] : bounds[i + 1]]]``. A null text has none.
    """

    def __init__(self, texts: pa.Array) -> None:
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = parts.values.dictionary_encode()
        empty = np.flatnonzero(byte_sizes(parts.values) == 0)
        offsets = parts.offsets.to_numpy()
        self.vocabulary = encoded.dictionary
        self.codes = np.delete(encoded.indices.to_numpy(), empty)
        self.bounds = offsets - np.searchsorted(empty, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Given a value for each vocabulary entry, the sum over the words of each text."""
        totals = np.zeros(len(self.bounds) - 1, values.dtype)
        filled = self.counts > 0
        totals[filled] = np.add.reduceat(values[self.codes], self.bounds[:-1][filled])
        return totals
