"""Executor-side NumPy and Arrow utilities for tokenization, hashing and ragged arrays.

A ragged array is a flat array plus *offsets*: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, stored as a ragged array of indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        return cls.of(
            words.filter(non_empty),
            lengths_to_offsets(segment_sums(non_empty, list_offsets(word_lists))),
        )

    def rewritten(self, transform: Callable[[pa.Array], pa.Array]) -> "Words":
        """Transform each distinct word once and re-encode, so that words that become equal share a code."""
        transformed = Words.of(transform(self.distinct), self.offsets)
        return Words(transformed.distinct, transformed.codes[self.codes], self.offsets)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum word values per text. ``values`` holds one scalar or row per distinct word."""
        return segment_sums(values.take(self.codes, axis=0), self.offsets)

    def concatenate(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the per-word lists for each text. ``lists`` holds one list per distinct word."""
        gathered = lists.take(self.codes)
        return to_list_array(gathered.flatten(), list_offsets(gathered)[self.offsets])


class WordCache:
    """Memory-bounded cache that memoizes a vectorized function of distinct words.

    When full, it evicts the newer half of its entries, since the older half holds the frequent words.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._results.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        # Build the hash table on the requested words (the smaller side) and probe it with the cached words.
        request_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[request_indices[hit_indices]] = hit_indices
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._results = pa.concat_arrays([self._results, self._compute(uncached_words)])
        return self._results.take(cache_indices)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets into ``lists.flatten()``."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to zero."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totaling at most ``limit`` plus the size of its last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of non-null string or binary values as a zero-copy ragged array."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buf, data = strings.buffers()
    return (
        np.frombuffer(
            data,
            np.uint8,
            offsets[-1],
            np.frombuffer(offsets_buf, np.int32)[strings.offset],
        ),
        offsets,
    )


def from_raw_bytes(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Inverse of :func:`raw_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of non-null strings as a ragged array."""
    points = np.frombuffer(
        raw_bytes(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return points, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Update each sequence's polynomial hash with the hash of its next element."""
    return hashes * _GOLDEN_GAMMA + next_hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every sliding window of ``width`` elements within each segment, returning a ragged array."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        combined = combine_hashes(combined, hashes[shift : shift + len(combined)])
    return combined[concat_ranges(offsets[:-1], window_counts)], lengths_to_offsets(
        window_counts
    )


def hash_char_ngrams(
    words: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a ragged array of character n-gram hashes per order, padding each word with a space on both sides."""
    points, offsets = code_points(pc.binary_join_element_wise(" ", words, " ", ""))
    char_hashes = mix64(points.astype(np.uint64) + _GOLDEN_GAMMA)
    for order in orders:
        ngram_hashes, ngram_offsets = window_hashes(char_hashes, offsets, order)
        yield mix64(ngram_hashes), ngram_offsets
