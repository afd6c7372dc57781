"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): compressed integers with random access.

Level 0 stores the lowest bits of every value. A continuation bitmap flags the values that have more bits, whose
next chunks are stored in level 1 in the same order, and so on. The index of a value's next chunk is the number
of set bits before its own, which a rank directory gives in constant time. A value can therefore be read without
decoding its neighbours.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from zonepulse.llm.arrays import lengths_to_offsets

WORD = np.dtype("<u8")

_WORDS_PER_RANK = 8


@dataclass(frozen=True)
class Level:
    """``count`` packed chunks of ``width`` bits, none crossing a word boundary. The last level has no bitmap."""

    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    @classmethod
    def pack(cls, width: int, chunks: np.ndarray, has_next: np.ndarray) -> "Level":
        num_lanes = 64 // width
        words = np.zeros(-(-len(chunks) // num_lanes), WORD)
        for lane in range(num_lanes):
            values = chunks[lane::num_lanes].astype(WORD)
            words[: len(values)] |= values << np.uint64(lane * width)
        packed_flags = np.packbits(has_next, bitorder="little")
        bitmap = np.pad(
            packed_flags, (0, -len(packed_flags) % (8 * _WORDS_PER_RANK))
        ).view(WORD)
        ranks = lengths_to_offsets(np.bitwise_count(bitmap))[:-1:_WORDS_PER_RANK]
        return cls(width, len(chunks), words, bitmap, ranks.astype(WORD))

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word_indices, lanes = np.divmod(indices, 64 // self.width)
        return self._low_bits(
            self.chunks[word_indices] >> (lanes * self.width).astype(WORD)
        )

    def all_chunks(self) -> np.ndarray:
        lanes = [
            self._low_bits(self.chunks >> np.uint64(lane * self.width))
            for lane in range(64 // self.width)
        ]
        return np.column_stack(lanes).ravel()[: self.count]

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[indices >> 6] >> (indices & 63).astype(WORD) & np.uint64(1)
        ).astype(bool)

    def marks_before(self, indices: np.ndarray) -> np.ndarray:
        """Return each index's rank: a directory entry plus the popcount of at most ``_WORDS_PER_RANK`` words."""
        blocks, bit_offsets = np.divmod(indices, 64 * _WORDS_PER_RANK)
        num_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_RANK), 0, 64
        )
        preceding_bits = self.bitmap.reshape(-1, _WORDS_PER_RANK)[blocks] << (
            64 - num_bits
        ).astype(WORD)
        return (
            self.ranks[blocks] + np.bitwise_count(preceding_bits).sum(axis=1)
        ).astype(np.int64)

    def _low_bits(self, words: np.ndarray) -> np.ndarray:
        return (words & np.uint64((1 << self.width) - 1)).astype(np.uint32)


@dataclass(frozen=True)
class AddressableCodes:
    """A compressed sequence of unsigned 32-bit integers."""

    levels: Sequence[Level]

    @classmethod
    def encode(
        cls, values: np.ndarray, widths: Sequence[int] | None = None
    ) -> "AddressableCodes":
        """Split the values into chunks of the given bit widths. The default widths minimize the encoded size."""
        widths = find_optimal_chunk_widths(values) if widths is None else widths
        if int(values.max(initial=0)).bit_length() > sum(widths):
            raise ValueError(f"Chunks of {widths} bits cannot hold these values.")
        levels = []
        values = values.astype(np.uint32, copy=False)
        for width in widths[:-1]:
            high_bits = values >> np.uint32(width)
            has_next = high_bits > 0
            levels.append(
                Level.pack(width, values & np.uint32((1 << width) - 1), has_next)
            )
            values = high_bits.compress(has_next)
        return cls([*levels, Level.pack(widths[-1], values, np.zeros(0, bool))])

    def __len__(self) -> int:
        return self.levels[0].count

    def take(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the values at the given positions without decoding the rest of the sequence."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"Positions must be from 0 to {len(self) - 1}.")
        values = self.levels[0].chunks_at(indices)
        pending = np.arange(len(indices))
        shift = 0
        for prev_level, level in zip(self.levels, self.levels[1:]):
            has_next = prev_level.goes_on(indices)
            shift = shift + prev_level.width
            indices = prev_level.marks_before(indices[has_next])
            pending = pending[has_next]
            values[pending] |= level.chunks_at(indices) << np.uint32(shift)
        return values

    def decode(self) -> np.ndarray:
        """Decode all values in order, without rank lookups."""
        values = self.levels[-1].all_chunks()
        for level in reversed(self.levels[:-1]):
            continued = np.flatnonzero(
                np.unpackbits(level.bitmap.view(np.uint8), bitorder="little").view(bool)
            )
            high_bits, values = values, level.all_chunks()
            values[continued] |= high_bits << np.uint32(level.width)
        return values


def find_optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the total size of the chunks, bitmaps and rank directories."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    level_counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0.0, [])}
    for start in reversed(range(max_bits)):
        candidates = []
        for end in range(start + 1, max_bits + 1):
            bits_per_value = 64 / (64 // (end - start)) + (end < max_bits) * (
                1 + 1 / _WORDS_PER_RANK
            )
            candidates.append(
                (
                    level_counts[start] * bits_per_value + best[end][0],
                    [end - start, *best[end][1]],
                )
            )
        best[start] = min(candidates)
    return best[0][1]
