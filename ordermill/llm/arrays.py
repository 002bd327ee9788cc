"""Vectorized helpers that tokenize and hash batches of texts as flat arrays on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left * _GOLDEN
    mixed ^= mixed >> 30
    mixed += right
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def compute_window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values by repeatedly doubling the window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slice_bounds(texts: pa.Array) -> Iterable[tuple[int, int]]:
    """Split a batch into row ranges of about ``SLICE_BYTES`` to bound memory use. Individual texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return pairwise(
        [*find_run_starts(byte_offsets // SLICE_BYTES).tolist(), len(texts)]
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch with about ``SLICE_BYTES`` in the text column."""
    for batch in batches:
        for start, end in iter_slice_bounds(batch["text"]):
            yield batch[start:end]


@dataclass(frozen=True)
class TextSegments:
    """Flattened words or lines of a batch of texts. Text ``i`` maps to ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array | pa.ChunkedArray) -> TextSegments:
        return cls._not_empty(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> TextSegments:
        return cls._not_empty(pc.split_pattern(texts, "\n"))

    @classmethod
    def _not_empty(cls, lists: pa.Array | pa.ChunkedArray) -> TextSegments:
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        segments = cls(
            lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())
        )
        is_nonempty = segments.byte_lengths() > 0
        return segments if is_nonempty.all() else segments.where(is_nonempty)

    def __len__(self) -> int:
        return len(self.values)

    def counts(self) -> np.ndarray:
        """Return the number of segments in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each segment belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def byte_lengths(self) -> np.ndarray:
        return pc.binary_length(self.values).to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each segment, deterministic across tasks."""
        encoded = self.values.cast(pa.binary()).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[encoded.indices.to_numpy()]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of each window of ``window_size`` segments that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + window_size
            <= np.repeat(self.offsets[1:], self.counts())
        )

    def where(self, mask: np.ndarray) -> TextSegments:
        return TextSegments(
            self.values.filter(mask), lengths_to_offsets(mask)[self.offsets]
        )

    def joined(self) -> pa.Array:
        """Join each text's segments with a single space."""
        return pc.binary_join(
            list_array(self.offsets, self.values), pa.scalar(" ", self.values.type)
        )
