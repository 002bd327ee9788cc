"""Recompression (Jeż, 2015): each round replaces runs, then pairs, of symbols with new symbols.

A new symbol is identified by a hash of the symbols it replaces, and is assigned to the left or right side of a
pair by hashing that value with the round number. All tasks therefore produce consistent symbols without a shared
dictionary, and identical passages get identical symbols except near their boundaries. Each symbol tracks this
dependency as its *context*: the range of words that produces the symbol wherever those words occur.
"""

from __future__ import annotations

from math import ceil, log
from typing import NamedTuple

import numpy as np

from ordermill.llm.arrays import combine, find_run_starts

# Each round merges a quarter of all adjacent pairs, so the average symbol length grows by this factor.
_GROWTH_FACTOR = 4 / 3


class Symbols(NamedTuple):
    """Symbol ``i`` has hash ``name[i]``, covers words ``start[i]:end[i]`` and has context ``low[i]:high[i]``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(values[indices] for values in self))


def build_high_level_symbols(word_hashes: np.ndarray, window: int) -> Symbols:
    """Return the symbols from all rounds that span at least a sixth of ``window`` and whose context fits in it."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    selected = [symbols.take(positions[:0])]
    # Stop once symbols reach a third of a window, since the context of a longer symbol rarely fits.
    for round_no in range(
        ceil(log(window / 3, _GROWTH_FACTOR)) if len(word_hashes) else 0
    ):
        symbols, new_idx = _compress_runs(symbols, word_hashes)
        selected.append(_filter_informative_symbols(symbols.take(new_idx), window))
        symbols, new_idx = _compress_pairs(symbols, round_no)
        selected.append(_filter_informative_symbols(symbols.take(new_idx), window))
    return Symbols(*map(np.concatenate, zip(*selected)))


def _filter_informative_symbols(symbols: Symbols, window: int) -> Symbols:
    long_enough = 6 * (symbols.end - symbols.start) >= window
    return symbols.take(
        np.flatnonzero(long_enough & (symbols.high - symbols.low <= window))
    )


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Collapse each maximal run into one symbol. Return the sequence and the indices of the new symbols."""
    first_idx = find_run_starts(symbols.name)
    last_idx = np.append(first_idx[1:], len(symbols.name)) - 1
    runs = symbols.take(first_idx)
    new_idx = np.flatnonzero(last_idx > first_idx)
    runs.name[new_idx] = combine(
        runs.name[new_idx], (last_idx[new_idx] - first_idx[new_idx]).astype(np.uint64)
    )
    runs.end[new_idx] = symbols.end[last_idx[new_idx]]
    repeat_idx = np.flatnonzero(symbols.name[1:] == symbols.name[:-1]) + 1
    _extend_context(
        runs, repeat_idx - np.arange(1, len(repeat_idx) + 1), symbols, repeat_idx
    )

    # The adjacent word usually determines a run's boundary. If it is ambiguous, add the adjacent symbol's context.
    np.minimum(runs.low, runs.start - 1, out=runs.low)
    np.maximum(runs.high, runs.end + 1, out=runs.high)
    first_words = word_hashes[runs.start]
    last_words = word_hashes[runs.end - 1]
    ambiguous_idx = np.flatnonzero(last_words[:-1] == last_words[1:])
    _extend_context(runs, ambiguous_idx + 1, symbols, last_idx[ambiguous_idx])
    ambiguous_idx = np.flatnonzero(first_words[:-1] == first_words[1:])
    _extend_context(runs, ambiguous_idx, symbols, first_idx[ambiguous_idx + 1])
    return runs, new_idx


def _extend_context(
    target: Symbols, target_idx: np.ndarray, source: Symbols, source_idx: np.ndarray
) -> None:
    np.minimum.at(target.low, target_idx, source.low[source_idx])
    np.maximum.at(target.high, target_idx, source.high[source_idx])


def _compress_pairs(symbols: Symbols, round_no: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair into one symbol. Return the sequence and the indices of the new symbols."""
    is_left = combine(symbols.name, round_no << 32).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first_idx = np.flatnonzero(~np.roll(is_pair_start, 1))
    pairs = symbols.take(first_idx)
    new_idx = np.flatnonzero(is_pair_start[first_idx])
    pairs.name[new_idx] = combine(
        pairs.name[new_idx], symbols.name[first_idx[new_idx] + 1]
    )
    pairs.end[new_idx] = symbols.end[first_idx[new_idx] + 1]

    # Merged or not, each symbol depends on its candidate partner. Edge contexts already extend past the sequence.
    neighbour_idx = first_idx + 2 * is_left[first_idx] - 1
    np.minimum(pairs.low, symbols.low.take(neighbour_idx, mode="clip"), out=pairs.low)
    np.maximum(
        pairs.high, symbols.high.take(neighbour_idx, mode="clip"), out=pairs.high
    )
    return pairs, new_idx
