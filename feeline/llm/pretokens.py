"""Vectorized pre-tokenization for byte-level BPE vocabularies.

Letter and number classes come from the ``tokenizers`` library. Other regex engines use different
Unicode versions and would produce different token IDs around recently assigned characters.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

from feeline.llm.arrays import (
    NUM_CODE_POINTS,
    SPACE,
    DictionaryEncodedPieces,
    decode_code_points,
    flatten_bytes,
    utf8_lengths,
)

# The split pattern that the public 50k byte-level vocabularies were built with.
STANDARD_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CHAR_CLASSES = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _BLANK: r"\s"}
_UNICODE_PLANES = 17


def pretokenize(
    texts: pa.Array, pattern: str = STANDARD_SPLIT_PATTERN
) -> DictionaryEncodedPieces:
    """Split each text into ``pattern`` matches. The standard pattern bypasses the regex engine."""
    if pattern == STANDARD_SPLIT_PATTERN:
        data, offsets = flatten_bytes(texts)
        return DictionaryEncodedPieces.cut(
            data, offsets, _mark_pretoken_starts(data, offsets)
        )
    pretokens = [
        [match[0] for match in regex.finditer(pattern, text)]
        for text in texts.to_pylist()
    ]
    matches = pa.array(pretokens, pa.list_(pa.large_binary()))
    encoded = matches.values.dictionary_encode()
    return DictionaryEncodedPieces(
        encoded.dictionary, encoded.indices.to_numpy(), matches.offsets.to_numpy()
    )


def _mark_pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a match of the standard pattern."""
    char_classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word; a plain space attaches to the word.
    is_whitespace = char_classes == _BLANK
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != SPACE
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes[apostrophes + len(suffix) < len(data)]
        for offset, byte in enumerate(suffix, 1):
            starts = starts[
                (data[starts + offset] == byte) & ~is_text_boundary[starts + offset]
            ]
        is_start[starts + 1], is_start[starts + 1 + len(suffix)] = False, True
    return is_start[:-1]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    table = _build_char_class_table()
    char_classes = np.frombuffer(
        bytearray(data).translate(table[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = decode_code_points(data[non_ascii])
    char_classes[non_ascii] = np.repeat(table[code_points], utf8_lengths(code_points))
    return char_classes


@cache
def _build_char_class_table() -> np.ndarray:
    table = np.full(NUM_CODE_POINTS, _OTHER, np.uint8)
    non_surrogates = np.r_[:0xD800, 0xE000:NUM_CODE_POINTS].astype("<u4")
    for code_points in np.array_split(non_surrogates, _UNICODE_PLANES):
        matched_chars = _filter_chars(
            code_points.tobytes().decode("utf-32-le"), "".join(_CHAR_CLASSES.values())
        )
        for char_class, pattern in _CHAR_CLASSES.items():
            table[list(map(ord, _filter_chars(matched_chars, pattern)))] = char_class
    return table


def _filter_chars(characters: str, classes: str) -> str:
    """Return the ``characters`` that match any of the regex character ``classes``."""
    return Replace(Regex(f"[^{classes}]+"), "").normalize_str(characters)
