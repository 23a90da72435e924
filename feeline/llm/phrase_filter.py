"""A Bloom filter for pruning most texts that contain none of a set of phrases."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from feeline.llm.shingles import extend_hashes, word_hashes

# Gives a false positive rate of about 1 in 70,000 per word position and phrase length.
_BYTES_PER_PHRASE = 8
_PROBES = 4
# Above eight million phrases, the filter saturates and its false positive rate rises.
_MAX_BYTES = 64 << 20


class PhraseBloomFilter:
    """A Bloom filter over phrases, with no false negatives.

    ``translation_table`` normalizes the bytes of a text and maps separators to spaces.
    """

    def __init__(self, n_phrases: int, translation_table: bytes):
        self._bits = np.zeros(
            min(max(n_phrases, 1) * _BYTES_PER_PHRASE, _MAX_BYTES), np.uint8
        )
        self._normal = translation_table
        self._lengths: set[int] = set()

    def add(self, phrases: pa.Array) -> None:
        """Insert phrases into the filter. Each must contain at least one word."""
        if not len(phrases):
            return
        hashed_words, offsets = word_hashes(phrases, self._normal)
        lengths = np.diff(offsets)
        self._lengths.update(lengths.tolist())
        for length, hashes in self._runs(hashed_words):
            phrase_hashes = hashes[offsets[:-1][lengths == length]]
            for probe in range(_PROBES):
                np.bitwise_or.at(self._bits, *self._places(phrase_hashes, probe))

    def may_occur_in(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask that is false only for texts containing none of the phrases."""
        hashed_words, offsets = word_hashes(texts, self._normal)
        may_match = np.zeros(len(texts), bool)
        for _, hashes in self._runs(hashed_words):
            starts = np.arange(len(hashes))
            for probe in range(_PROBES):
                byte_index, bit_mask = self._places(hashes[starts], probe)
                starts = starts[self._bits[byte_index] & bit_mask > 0]
            may_match[np.searchsorted(offsets, starts, side="right") - 1] = True
        return may_match

    def _runs(self, hashed_words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each phrase length with the hashes of all word n-grams of that length."""
        hashes = np.zeros(len(hashed_words) + 1, np.uint64)
        for length in range(1, max(self._lengths, default=0) + 1):
            hashes = extend_hashes(hashes[:-1], hashed_words[length - 1 :])
            if length in self._lengths:
                yield length, hashes

    def _places(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        byte_index, bit_index = np.divmod(
            extend_hashes(hashes, probe) % (8 * len(self._bits)), 8
        )
        return byte_index, (1 << bit_index).astype(np.uint8)
