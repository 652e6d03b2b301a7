"""Vectorized splitting of text batches into flat word arrays, for counting and hashing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
# The odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The flattened words of a text batch. Text ``i`` spans ``words[offsets[i]:offsets[i + 1]]``."""

    words: pa.Array
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace. Null text produces no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        is_nonempty = pc.greater(pc.binary_length(parts.values), 0)
        empty_indices = np.flatnonzero(~is_nonempty.to_numpy(zero_copy_only=False))
        offsets = parts.offsets.to_numpy()
        return cls(
            parts.values.filter(is_nonempty),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @classmethod
    def between_punctuation(cls, texts: pa.Array) -> "Words":
        """Split on every non-alphanumeric ASCII character."""
        validity, offsets, data = texts.buffers()
        translated = pa.py_buffer(bytes(data or b"").translate(_PUNCTUATION_TO_SPACE))
        buffers = [validity, offsets, translated]
        return cls.between_spaces(
            pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its prefix, that is stable across processes."""
        unique_words = self._coded.dictionary
        if prefix_length:
            unique_words = pc.utf8_slice_codeunits(unique_words, 0, prefix_length)
        word_bytes = unique_words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return hashes[self._coded.indices.to_numpy()]

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self.words.dictionary_encode()


def extend_hashes(
    sequence_hashes: np.ndarray, word_hashes: np.ndarray | np.uint64
) -> np.ndarray:
    """Combine the hash of each word sequence with the hash of the next word."""
    mixed = sequence_hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += word_hashes
    mixed *= _HASH_MULTIPLIER
    return mixed
