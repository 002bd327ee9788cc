"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for a sequence of 32-bit token ids.

Each id is split into chunks, least significant bits first. Level 0 holds the first chunk of every id, level 1 the
second chunk of the ids that need one, and so on. Each level has a continuation bitmap, where the rank of a set bit
gives the position of the next chunk. A rank directory allows any id to be fetched with a few small reads, without
decoding a whole block.

All numbers are little-endian, and every section is padded to a multiple of eight bytes:

    u64 level count, then for each level: u64 width in bits, u64 chunk count
    for each level: the bit-packed chunks
        and, except for the last level: the bitmap, then one u32 rank per ``RANK_BITS`` bits of the bitmap
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np

RANK_BITS = 512
_BITS_PER_FLAG = 1 + 32 / RANK_BITS


def encode(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids using the chunk widths that minimise the output size."""
    widths = find_optimal_widths(ids)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(ids)]
        sections.append(_pack_bits(ids & np.uint32(2**width - 1), width))
        if level < len(widths):
            has_next = ids >= 2**width
            bitmap = np.pad(
                np.packbits(has_next, bitorder="little"),
                (0, -len(ids) % RANK_BITS // 8),
            ).view("<u8")
            popcounts = (
                np.bitwise_count(bitmap).reshape(-1, RANK_BITS // 64).sum(axis=1)
            )
            sections += [
                bitmap[: _bits_to_words(len(ids))],
                _pack_bits((np.cumsum(popcounts) - popcounts).astype(np.uint32), 32),
            ]
            ids = ids.compress(has_next) >> width
    return b"".join(part.tobytes() for part in (np.array(header, "<u8"), *sections))


def find_optimal_widths(ids: np.ndarray) -> tuple[int, ...]:
    """Find the chunk widths that minimise the encoded size, by dynamic programming over each level's start bit."""
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    chunk_counts = [
        len(ids),
        *(np.count_nonzero(ids >= 2**bit) for bit in range(1, max_bits)),
    ]

    @cache
    def find_best_split(bit: int) -> tuple[float, tuple[int, ...]]:
        candidates = [(chunk_counts[bit] * (max_bits - bit), (max_bits - bit,))]
        for width in range(1, max_bits - bit):
            tail_size, tail_widths = find_best_split(bit + width)
            candidates.append(
                (
                    chunk_counts[bit] * (width + _BITS_PER_FLAG) + tail_size,
                    (width, *tail_widths),
                )
            )
        return min(candidates)

    return find_best_split(0)[1]


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class DacReader:
    """Random-access reader for encoded ids that fetches bytes through the ``read_at(size, offset)`` callback."""

    def __init__(self, read_at: Callable[[int, int], bytes]):
        self._read_at = read_at
        n_levels = int.from_bytes(read_at(8, 0), "little")
        level_headers = (
            np.frombuffer(read_at(16 * n_levels, 8), "<u8")
            .reshape(n_levels, 2)
            .tolist()
        )
        self._length = level_headers[0][1]
        self._levels = []
        offset = 8 + 16 * n_levels
        for width, n_chunks in level_headers:
            bitmap_offset = offset + 8 * _bits_to_words(n_chunks * width)
            ranks_offset = bitmap_offset + 8 * _bits_to_words(n_chunks)
            self._levels.append(_Level(width, offset, bitmap_offset, ranks_offset))
            offset = ranks_offset + 8 * _bits_to_words(32 * -(-n_chunks // RANK_BITS))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, 1)[0])

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids beginning at position ``start``."""
        if not 0 <= start <= start + count <= len(self):
            raise IndexError(f"ids {start} to {start + count} of {len(self)}")
        return self._read(0, start, count)

    def _read(self, depth: int, start: int, count: int) -> np.ndarray:
        if not count:
            return np.zeros(0, np.uint32)
        level = self._levels[depth]
        n_skipped = start % 8
        first_byte = (start - n_skipped) * level.width // 8
        end_bit = (start + count) * level.width
        packed = self._read_at(
            -(-end_bit // 8) - first_byte, level.chunks_at + first_byte
        )
        ids = _unpack_bits(packed, level.width, n_skipped + count)[n_skipped:]
        if depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, RANK_BITS)
            bitmap = self._read_at(
                -(-(bit_offset + count) // 8), level.bitmap_at + block * RANK_BITS // 8
            )
            flags = np.unpackbits(
                np.frombuffer(bitmap, np.uint8),
                count=bit_offset + count,
                bitorder="little",
            ).view(bool)
            rank = int.from_bytes(
                self._read_at(4, level.ranks_at + 4 * block), "little"
            ) + int(flags[:bit_offset].sum())
            continued_indices = np.flatnonzero(flags[bit_offset:])
            ids[continued_indices] |= (
                self._read(depth + 1, rank, len(continued_indices)) << level.width
            )
        return ids


def _bits_to_words(n_bits: int) -> int:
    return -(-n_bits // 64)


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Pack chunks into 64-bit words. Every 64 chunks fill ``width`` words, so each lane takes one vectorised shift."""
    lanes = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T.copy()
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word_index, shift = divmod(lane * width, 64)
        words[word_index] |= values.astype(np.uint64) << shift
        if shift + width > 64:
            words[word_index + 1] |= values >> (64 - shift)
    return words.T.ravel()[: _bits_to_words(len(chunks) * width)]


def _unpack_bits(packed: bytes, width: int, count: int) -> np.ndarray:
    """Unpack ``count`` chunks. Every eight chunks fill ``width`` bytes, so each lane takes one strided load."""
    n_rows = -(-count // 8)
    padded = packed.ljust(n_rows * width + 8, b"\0")
    chunks = np.empty((n_rows, 8), np.uint32)
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        chunks[:, lane] = (
            np.ndarray(n_rows, "<u8", padded, byte_offset, (width,)) >> shift
        )
    return chunks.ravel()[:count] & np.uint32(2**width - 1)
