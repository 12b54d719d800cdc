"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is replaced by its frequency rank, and that value is split into chunks, least significant
first. Level 0 stores every first chunk, level 1 the second chunks of the values that have one, and
so on. Each level has a continuation bitmap, and the number of set bits before a value is its
position on the next level. A rank directory of these counts makes each step constant time.

A code is serialized as a sequence of little-endian arrays, each prefixed with its byte length as a
``uint64`` and padded to a multiple of eight bytes::

    alphabet (uint32), widths (uint8), and per level: chunks (uint8), bitmap (uint64),
    directory (uint32)
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Chunk width in bits for each level. Each divides 8, and together they cover 32-bit ids.
WIDTHS = (8, 2, 2, 4, 8, 8)

# Number of 64-bit bitmap words per rank directory entry.
_WORDS = 8

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class Level:
    """Packed chunks of ``width`` bits, their continuation bitmap and its rank directory."""

    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, width: int, chunks: np.ndarray, has_next: np.ndarray) -> "Level":
        """Bit-pack one chunk and one continuation flag for each value on this level."""
        lanes = (
            np.pad(chunks, (0, -len(chunks) % (8 // width))).reshape(-1, 8 // width).T
        )
        packed = np.bitwise_or.reduce(
            [lane << (i * width) for i, lane in enumerate(lanes)]
        )
        padded = np.pad(has_next, (0, -len(has_next) % (64 * _WORDS)))
        bitmap = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(bitmap).reshape(-1, _WORDS).sum(axis=1)
        return cls(
            width, packed, bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")
        )

    def chunk(self, positions: np.ndarray) -> np.ndarray:
        """Return the chunks at ``positions``."""
        bit_offsets = positions * self.width
        return self.chunks[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.width) - 1
        )

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each value at ``positions`` has another chunk."""
        return (
            self.bitmap.view(np.uint8)[positions >> 3] >> (positions & 7) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each of ``positions``."""
        block, bit_offsets = np.divmod(positions, 64 * _WORDS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(_WORDS), 0, 64)
        ]
        popcounts = np.bitwise_count(self.bitmap.reshape(-1, _WORDS)[block] & masks)
        return self.directory[block] + popcounts.sum(axis=1, dtype=np.int64)


@dataclass(frozen=True)
class DirectCode:
    """An encoded sequence of ids that supports random access without decoding other ids."""

    alphabet: np.ndarray
    levels: list[Level]

    @classmethod
    def of(cls, ids: np.ndarray) -> "DirectCode":
        """Encode a sequence of vocabulary ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        ranks = np.zeros(len(counts), np.uint32)
        ranks[alphabet] = np.arange(len(alphabet))
        values, levels = ranks[ids], []
        for width in WIDTHS:
            high_bits = values >> width
            levels.append(
                Level.of(
                    width, values.astype(np.uint8) & ((1 << width) - 1), high_bits > 0
                )
            )
            values = np.compress(high_bits > 0, high_bits)
            if not len(values):
                break
        return cls(alphabet.astype("<u4"), levels)

    @classmethod
    def from_arrays(cls, arrays: Iterator[np.ndarray]) -> "DirectCode":
        """Build a code from the output of ``unpack``. Zero-copy for memory-mapped files."""
        alphabet = next(arrays).view("<u4")
        widths = next(arrays).tolist()
        levels = [
            Level(
                width, next(arrays), next(arrays).view("<u8"), next(arrays).view("<u4")
            )
            for width in widths
        ]
        return cls(alphabet, levels)

    def arrays(self) -> Iterator[np.ndarray]:
        """Yield the arrays to serialize with ``pack``."""
        yield self.alphabet
        yield np.array([level.width for level in self.levels], np.uint8)
        for level in self.levels:
            yield from (level.chunks, level.bitmap, level.directory)

    def __len__(self) -> int:
        return len(self.levels[0].chunks)

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the ids at ``indices``, at the cost of one step per chunk."""
        positions = np.asarray(indices, np.int64)
        if np.any((positions < 0) | (positions >= len(self))):
            raise IndexError(f"the code has only {len(self)} ids")
        values = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            values[pending] |= level.chunk(positions) << shift
            has_next = level.goes_on(positions)
            pending = pending[has_next]
            positions = level.rank(positions[has_next])
            shift += level.width
        return self.alphabet[values]

    def decode(self) -> np.ndarray:
        """Decode all ids. Sequential decoding does not need the rank directory."""
        values = self.levels[0].chunks.astype(np.int64)
        pending = None
        shift = 0
        for level, next_level in zip(self.levels, self.levels[1:]):
            flags = np.unpackbits(level.bitmap.view(np.uint8), bitorder="little").view(
                bool
            )
            continued = np.flatnonzero(flags)
            pending = continued if pending is None else pending[continued]
            shift += level.width
            values[pending] |= next_level.chunk(np.arange(len(pending))) << shift
        return self.alphabet[values]


def pack(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize the arrays, each length-prefixed and padded to a multiple of eight bytes."""
    return b"".join(
        array.nbytes.to_bytes(8, "little") + array.tobytes() + bytes(-array.nbytes % 8)
        for array in arrays
    )


def unpack(buffer: bytes | memoryview) -> Iterator[np.ndarray]:
    """Yield a byte view of each array serialized by ``pack``."""
    data, offset = np.frombuffer(buffer, np.uint8), 0
    while offset < len(data):
        size = int.from_bytes(data[offset : offset + 8], "little")
        yield data[offset + 8 : offset + 8 + size]
        offset += 8 + size + -size % 8
