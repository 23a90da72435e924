"""Convert texts to sets of 64-bit word shingle hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from feeline.llm.arrays import LOWER_ASCII, SPACE, DictionaryEncodedPieces, join_bytes

# Lowercases A-Z and maps all ASCII whitespace to spaces.
_NORMALIZATION_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in LOWER_ASCII
)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``size``
    words yields one shingle, and a text with no words yields none.
    """
    words, offsets = word_hashes(texts, _NORMALIZATION_TABLE)
    # Zero-pad each text so shingles never cross into the next and short texts still fill one.
    padded = np.insert(words, np.repeat(offsets[1:], size - 1), 0)
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for shift in range(size):
        hashes = extend_hashes(hashes, padded[shift : shift + len(hashes)])

    sets = []
    for row, (first, end) in enumerate(pairwise(offsets.tolist())):
        start = first + row * (size - 1)
        count = max(end - first - size + 1, min(end - first, 1))
        ordered = np.sort(hashes[start : start + count].view(np.int64))
        sets.append(np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))
    return sets


def hash_shingle_set(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles)


def extend_hashes(hashes: np.ndarray, words: np.ndarray | int) -> np.ndarray:
    """Return the n-gram hashes after appending one word to each n-gram."""
    extended = hashes + words
    extended *= _MULTIPLIER
    extended ^= extended >> 32
    return extended


def word_hashes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``translation_table``, then return the word hashes and each text's offset into them."""
    content, boundaries = join_bytes(texts, b" ")
    data = np.frombuffer(content.translate(translation_table), np.uint8)
    is_word_start = np.append(False, (data[1:] != SPACE) & (data[:-1] == SPACE))
    # Each piece is a word plus its trailing spaces, except the first, which is only spaces.
    pieces = DictionaryEncodedPieces.cut(data, np.array([0, len(data)]), is_word_start)
    words = map(bytes.rstrip, pieces.distinct.to_numpy(zero_copy_only=False))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    return hashes.take(pieces.index[1:]), np.searchsorted(
        np.flatnonzero(is_word_start), boundaries
    )
