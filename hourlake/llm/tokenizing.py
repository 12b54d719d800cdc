"""Tokenize texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from hourlake.llm.words import lengths_to_offsets, concat_ranges, to_utf8_buffers

# The word cache is cleared when the cached words exceed this size.
_MEMORY_BYTES = 16 << 20
_WORDS_PER_CALL = 256

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class Encoder:
    """Caching encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the start of a whitespace run, so a text's token ids are the
    concatenated ids of its words, most of which are cache hits. Other tokenizer types bypass the
    cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _splits_at_spaces(self.tokenizer)
        self.token_bytes = (
            _get_token_byte_lengths(self.tokenizer) if self.by_word else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating null texts as empty."""
        if not self.by_word:
            ids_per_text = [self._ids(text) for text in texts.fill_null("").to_pylist()]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                list(map(len, ids_per_text))
            )

        data, offsets = to_utf8_buffers(texts)
        word_offsets = _find_word_starts(data, offsets)
        buffers = pa.py_buffer(word_offsets.astype(np.int32)), pa.py_buffer(data)
        cache_indices = self._remember(
            pa.StringArray.from_buffers(len(word_offsets) - 1, *buffers)
        )
        lengths = self.lengths[cache_indices]
        ids = self.ids[
            concat_ranges(lengths_to_offsets(self.lengths)[cache_indices], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(word_offsets, offsets)]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached ``words``, and return the cache index of every word."""
        if self.words.nbytes > _MEMORY_BYTES:
            self._forget()
        num_cached = len(self.words)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        self.words = encoded.dictionary
        if len(self.words) > num_cached:
            self._learn(*to_utf8_buffers(self.words[num_cached:]))
        return encoded.indices.to_numpy()[num_cached:]

    def _learn(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Encode new words and append their token ids to the cache.

        Words are concatenated into chunks for speed, with a split wherever adjacent words would
        otherwise merge.
        """
        can_concat = np.isin(offsets, _find_word_starts(data, offsets[:0]))
        can_concat[::_WORDS_PER_CALL] = False
        texts = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets[~can_concat])
        )
        ids = np.concatenate([self._ids(text) for text in texts])
        lengths = np.diff(
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )
        self.ids, self.lengths = np.append(self.ids, ids), np.append(
            self.lengths, lengths
        )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by token id.

    Byte-level tokens represent one byte per character. Added tokens are plain text, so their UTF-8
    length is used.
    """
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model := tokenizer.model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted byte offsets of word boundaries.

    These are ``offsets`` plus each space or newline whose preceding character is known not to be
    whitespace.
    """
    space_offsets = 2 + np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    prev_bytes = data[space_offsets - 1]
    maybe_unicode_space = (prev_bytes > 127) & np.isin(
        data[space_offsets - 2], _WIDE_SPACE_BYTES
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[space_offsets[(prev_bytes > ord(" ")) & ~maybe_unicode_space]] = True
    is_start[offsets] = True
    return np.flatnonzero(is_start)
