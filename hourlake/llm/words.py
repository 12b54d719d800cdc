"""Vectorised tokenisation of text batches into arrays of word hashes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size to bound memory use and improve CPU cache locality.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 2048

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_VISIBLE = bytes(not bytes([byte]).isspace() for byte in range(256))

# UTF-8 lead byte and encoded length of Latin-1 symbols, and of general punctuation and symbols.
_SYMBOL_WIDTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has words ``bounds[t]:bounds[t+1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase alphanumeric runs."""
        data, offsets = to_utf8_buffers(pc.utf8_lower(texts), terminator="\n")
        return cls._at(data, offsets, *_find_runs(_alphanumeric_mask(data)))

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace, preserving case and punctuation."""
        data, offsets = to_utf8_buffers(texts, terminator="\n")
        return cls._at(data, offsets, *_find_runs(_lookup_byte_mask(data, _VISIBLE)))

    @classmethod
    def trimmed(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace, lowercase, and strip leading and trailing punctuation.

        Tokens consisting only of punctuation or symbols are kept intact.
        """
        data, offsets = to_utf8_buffers(pc.utf8_lower(texts), terminator="\n")
        starts, ends = _find_runs(_lookup_byte_mask(data, _VISIBLE))
        alnum_starts, alnum_ends = _find_runs(_alphanumeric_mask(data))
        first_run = np.append(np.searchsorted(alnum_starts, starts), len(alnum_starts))
        alnum_word_idx = np.flatnonzero(np.diff(first_run))
        starts[alnum_word_idx] = alnum_starts[first_run[alnum_word_idx]]
        ends[alnum_word_idx] = alnum_ends[first_run[alnum_word_idx + 1] - 1]
        return cls._at(data, offsets, starts, ends)

    @classmethod
    def _at(
        cls, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Words":
        hashes = hash_ranges(data, starts, ends - starts)
        return cls(
            data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word at ``positions``."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one position per distinct word, and the dictionary code of every word."""
        encoded = pa.array(self.hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        positions = np.empty(len(encoded.dictionary), np.int64)
        positions[codes] = np.arange(len(codes))
        return positions, codes

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """Return the words at ``positions`` as an Arrow binary array."""
        lengths = self.ends[positions] - self.starts[positions]
        data = self.data[concat_ranges(self.starts[positions], lengths)]
        buffers = lengths_to_offsets(lengths).astype(np.int32), data
        return pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
        )

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of every n-gram of ``width`` words within a single text."""
        positions = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )
        ngram_hashes = self.hashes[: max(len(self.hashes) - width + 1, 0)].copy()
        for shift in range(1, width):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes += self.hashes[shift : shift + len(ngram_hashes)]
        return positions, mix64(ngram_hashes[positions])

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to zero-based code point offsets in their text, end exclusive."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_start, start, end = (
            offset - np.searchsorted(continuations, offset)
            for offset in (
                self.offsets[self.text_of(first)],
                self.starts[first],
                self.ends[last],
            )
        )
        return start - text_start, end - text_start


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` bytes and at most ``SLICE_ROWS`` rows."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = min(
            np.searchsorted(offsets, offsets[start] + target_bytes),
            start + SLICE_ROWS,
            len(texts),
        )
        yield slice(start, int(stop))
        start = int(stop)


def to_utf8_buffers(
    texts: pa.Array, terminator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets. Nulls are treated as empty."""
    joined = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", terminator
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_block(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_block(starts, lengths)
    multiblock_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[multiblock_idx] - 1) >> 3
    range_idx = np.repeat(multiblock_idx, n_tail_blocks)
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_hashes = hash_block(
        starts[range_idx] + block_offsets, lengths[range_idx] - block_offsets
    )
    hashes[multiblock_idx] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _lookup_byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), bool)


def _alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    mask = _lookup_byte_mask(data, _ALPHANUMERIC)
    for lead_byte, length in _SYMBOL_WIDTH_BY_LEAD_BYTE.items():
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


def _find_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and end indices of each run of True. The last value must be False."""
    return np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
